"""Results do not depend on partitioning or row order; volume is conserved from line to quarter."""

from __future__ import annotations

from pyspark.sql import functions as F

from mixline.operators import demand, dispatch
from mixline.plans.bronze import loaded_dispatches, loaded_orders

AUDIT = ("created_at", "fecha_calculo")


def _rows(df):
    return sorted(map(tuple, df.drop(*[c for c in AUDIT if c in df.columns]).collect()), key=repr)


def test_independent_of_partitioning(spark, sf001):
    lines, tickets = loaded_orders(spark, sf001), loaded_dispatches(spark, sf001)
    results = []
    for n, shuffle in ((2, "3"), (9, "17")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        shuffled = lines.repartition(n).orderBy(F.rand(n))
        daily = demand.daily_demand(shuffled)
        results.append((
            _rows(daily),
            _rows(demand.monthly_demand(daily)),
            _rows(dispatch.order_otif(tickets.repartition(n).orderBy(F.rand(n + 1)))),
            _rows(dispatch.plant_daily_performance(tickets.repartition(n))),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_volume_is_conserved(spark, sf001):
    lines = loaded_orders(spark, sf001).where(F.col("cust_code").isNotNull() & F.col("order_date").isNotNull())
    total = lines.agg(F.sum(F.coalesce("order_qty", F.lit(0)))).first()[0]
    daily = demand.daily_demand(lines)
    monthly = demand.monthly_demand(daily)
    quarterly = demand.quarterly_demand(monthly)
    assert daily.agg(F.sum("volumen_pedido_dia")).first()[0] == total
    assert monthly.agg(F.sum("volumen_pedido_mes")).first()[0] == total
    assert quarterly.agg(F.sum("volumen_pedido_trimestre")).first()[0] == total
    shares = monthly.groupBy("periodo_mes").agg(F.sum("participacion_volumen_mercado_pct").alias("s"))
    assert shares.where(F.abs(F.col("s") - 100) > 0.05).count() == 0


def test_tickets_are_shuffled_without_second_copies(spark):
    rows = [("t", 1, "2020-06-01", "f"), ("t", 2, "2020-06-08", "a"), ("t", 3, "2020-06-08", "b"), ("u", 4, None, "f")]
    tickets = spark.createDataFrame(rows, "tkt_code string, n int, file_date string, source_file_path string")
    kept = dispatch.distinct_tickets(tickets)
    assert {(r.tkt_code, r.n) for r in kept.collect()} == {("t", 3), ("u", 4)}
    before_shuffle = kept._jdf.queryExecution().sparkPlan()
    while "partial_max" not in before_shuffle.verboseStringWithOperatorId():
        before_shuffle = before_shuffle.children().head()
    assert before_shuffle.schema().catalogString().count("source_file_path") == 1
