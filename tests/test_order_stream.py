"""Orders stay current while their tickets arrive in several batches."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mixline.operators.dispatch import order_otif
from mixline.streaming import tickets

SCHEMA = (
    "order_code bigint, order_date timestamp_ntz, cust_code string, de_obr string, plant_name string, "
    "order_qty decimal(10,2), delv_qty decimal(10,2), start_time timestamp_ntz, on_job_time timestamp_ntz, file_date date"
)


def _ticket(order, month, customer, delivered, minutes):
    start = dt.datetime(2020, month, 5, 8)
    arrival = start + dt.timedelta(minutes=minutes)
    return (order, start, customer, None, "p", Decimal("8.10"), Decimal(delivered), start, arrival, dt.date(2020, 3, 2))


def test_late_tickets_update_their_order_without_kept_state(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("source", "out", "progress"))
    arrivals = (
        [_ticket(1, 1, "c", "8.10", 10), _ticket(1, 1, None, "7.00", 10), _ticket(2, 2, "c", "8.10", 50)],
        [_ticket(1, 1, "c", "3.30", 45), _ticket(3, 2, "c", "8.10", 5)],
        [_ticket(1, 1, None, "8.10", 20)],
    )
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = tickets.read_tickets(spark, source, spark.read.parquet(source).schema)
        tickets.start_order_otif(stream, out, progress).awaitTermination()
    got = spark.read.parquet(out).drop("order_month")
    want = order_otif(spark.createDataFrame([r for rows in arrivals for r in rows], SCHEMA)).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.where(F.col("cust_code").isNull()).first().total_despachos == 2
    assert not (tmp_path / "progress" / "progress" / "state").exists()
