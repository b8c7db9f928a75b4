"""Continuous dispatch datasets over a stream of typed tickets.

* :func:`start_truck_cycles` is stateless: each ticket becomes one cycle row,
  appended through the exactly-once Parquet file sink.
* :func:`start_order_otif` stores each micro-batch's totals per order by month
  and derives the months it touched again from the totals of all batches, so a
  late ticket updates its order's row whenever it comes.  A replayed batch
  overwrites its own totals and counts once.  No order is held in memory.
* :func:`start_plant_hourly` keeps running aggregates in the state store
  without a watermark, because no ticket may be dropped for lateness; there
  are only as many as plants and hours.  Each micro-batch's updated keys
  replace their rows in the result table (the partitions they live in are
  rewritten), so a replayed batch rewrites the same values.
"""

from __future__ import annotations

from decimal import Decimal
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixline.functions.joins import join_null_safe
from mixline.operators import dispatch as ops
from mixline.workspace import cut_lineage, table_exists

STREAM_CYCLE_COLUMNS = (
    "despacho_id", "order_code", "truck_code", "plant_name", "start_time", "tiempo_ciclo_total", "categoria_ciclo",
    "file_date",
)


def read_tickets(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_truck_cycles(tickets: DataFrame, out_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Append one cycle row per arriving ticket (exactly once through the file sink)."""
    rows = ops.truck_cycles(tickets).select(*STREAM_CYCLE_COLUMNS)
    return (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def merge_by_key(updates: DataFrame, table_path: str, keys: list[str], part: str) -> None:
    """Replace the rows of ``updates``' keys in a table partitioned by ``part``.

    Only partitions holding updated keys are rewritten: their current rows
    without the updated keys, plus the updates.  The merged partitions are
    checkpointed to the shared folder first, so the write never reads the
    files it replaces.  The rows of a partition are gathered, so that not every
    task writes a file to each partition.
    """
    spark = updates.sparkSession
    updates = cut_lineage(updates)
    if table_exists(spark, table_path):
        parts = updates.select(part).distinct()
        current = spark.read.schema(updates.schema).parquet(table_path).join(F.broadcast(parts), part, "left_semi")
        kept = join_null_safe(current, updates.select(*keys), keys, "left_anti")
        merged = cut_lineage(kept.unionByName(updates).repartition(part))
    else:
        merged = updates.repartition(part)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table_path)


def order_running_totals(tickets: DataFrame) -> DataFrame:
    """Per-order running aggregates that the OTIF figures derive from."""
    t = tickets.where(F.col("order_code").isNotNull() & F.col("order_date").isNotNull())
    return t.groupBy(
        "order_code", F.to_date("order_date").alias("order_date"), "cust_code", "de_obr", "plant_name", "file_date"
    ).agg(
        F.sum("order_qty").alias("order_qty"),
        F.sum("delv_qty").alias("delv_qty"),
        F.count(F.lit(1)).alias("total_despachos"),
        F.min("start_time").alias("planned_delivery_time"),
        F.max("on_job_time").alias("actual_delivery_time"),
    )


#: How the totals of two batches of tickets make those of both.
MERGED_TOTALS = {
    "order_qty": F.sum, "delv_qty": F.sum, "total_despachos": F.sum, "planned_delivery_time": F.min,
    "actual_delivery_time": F.max,
}


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per order from its totals in several batches, with the types these have."""
    merged = [f(c).cast(totals.schema[c].dataType).alias(c) for c, f in MERGED_TOTALS.items()]
    return totals.groupBy(*ops.OTIF_KEYS).agg(*merged)


def otif_from_totals(totals: DataFrame) -> DataFrame:
    delay = ops.seconds_between("planned_delivery_time", "actual_delivery_time") / 60.0
    has_qty = F.col("order_qty") > 0
    on_time = F.coalesce(delay <= 30.0, F.lit(False))
    in_full = F.coalesce(has_qty & (F.col("delv_qty") >= F.col("order_qty") * F.lit(Decimal("0.95"))), F.lit(False))
    category = (
        F.when(on_time & in_full, "Perfect").when(in_full, "Late").when(on_time, "Short").otherwise("Late&Short")
    )
    return totals.select(
        *ops.OTIF_KEYS, "total_despachos",
        delay.cast("double").alias("delivery_delay_minutes"),
        F.when(has_qty, F.round(F.col("delv_qty") * 100 / F.col("order_qty"), 2)).cast("double").alias("qty_fill_rate"),
        (on_time & in_full).alias("is_otif"),
        category.alias("otif_category"),
        F.date_format("order_date", "yyyy-MM").alias("order_month"),
    )


def start_order_otif(tickets: DataFrame, out_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain per-order OTIF rows as tickets arrive, late tickets included."""
    spark, staging, month = tickets.sparkSession, f"{checkpoint_dir}/totals", "order_month"

    def by_month(rows: DataFrame) -> DataFrameWriter:
        return rows.hint("rebalance", month).write.mode("overwrite").partitionBy(month)

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{staging}/batch_id={batch_id}"
        totals = order_running_totals(batch).withColumn(month, F.date_format("order_date", "yyyy-MM"))
        by_month(totals).parquet(target)
        reader = spark.read.schema(totals.schema)
        months = [r[month] for r in reader.parquet(target).select(month).distinct().collect()]
        if months:
            stored = reader.option("basePath", staging).parquet(staging).where(F.col(month).isin(months))
            rows = otif_from_totals(merge_totals(stored))
            by_month(rows).option("partitionOverwriteMode", "dynamic").parquet(out_path)

    return (
        tickets.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )


def start_plant_hourly(tickets: DataFrame, out_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain tickets and delivered volume per plant and start hour."""
    hourly = (
        tickets.where(F.col("plant_code").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("plant_code", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum(F.coalesce("delv_qty", F.lit(0))).alias("volume"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("volume", F.col("volume").cast("decimal(20,2)")).withColumn(
            "day", F.to_date("hour_start")
        )
        merge_by_key(rows, out_path, ["plant_code", "hour_start"], "day")

    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
