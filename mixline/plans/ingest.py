"""Ingestion jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder's ``order_landing`` / ``dispatch_landing`` tables hold the text
rows of the weekly landing files (with ``source_file``), and
``landing_files`` lists every file piece with its header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.operators import orders as order_ops
from mixline.plans import bronze
from mixline.sources import landing
from mixline.sources.loader import load_incremental, read_table, salvage_failed, typed_rows
from mixline.sources.schemas import DISPATCHES, ORDERS, LandingSpec
from mixline.workspace import new_location

RELOAD_DATES = (dt.date(2020, 6, 1), dt.date(2020, 9, 7))
EXPORT_DATE = dt.date(2020, 6, 1)


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landing file piece of orders and dispatches, ordered by path."""
    return landing.file_manifest(
        bronze.raw_landing(spark, data_dir, ORDERS), bronze.raw_landing(spark, data_dir, DISPATCHES)
    )


def landing_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed piece with its file and the business date in the file name."""
    return landing.landing_file_dates(bronze.table(spark, data_dir, "landing_files"))


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order or dispatch file's header against the expected columns."""
    return landing.header_check(bronze.table(spark, data_dir, "landing_files"), [ORDERS, DISPATCHES])


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed order table after an incremental load of every landing file."""
    return bronze.loaded_orders(spark, data_dir)


def load_dispatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed dispatch table after an incremental load of every landing file."""
    return bronze.loaded_dispatches(spark, data_dir)


def order_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file outcome of loading the order files into an empty table."""
    return bronze.first_load_report(spark, data_dir, ORDERS)


def dispatch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file outcome of loading the dispatch files into an empty table."""
    return bronze.first_load_report(spark, data_dir, DISPATCHES)


def fresh_load(spark: SparkSession, data_dir: str, spec: LandingSpec, **kwargs):
    """Load the folder's files of ``spec`` into a new table (not the shared bronze one)."""
    path = new_location(spark, f"load_{spec.entity}")
    result = load_incremental(
        spark, bronze.raw_landing(spark, data_dir, spec), bronze.table(spark, data_dir, "landing_files"),
        spec, path, **kwargs,
    )
    return path, result


def reload_file_dates(spark: SparkSession, data_dir: str, dates=RELOAD_DATES) -> DataFrame:
    """Load the order files, then force a reload of ``dates``; every other date keeps its rows."""
    path, _ = fresh_load(spark, data_dir, ORDERS)
    load_incremental(
        spark, bronze.raw_landing(spark, data_dir, ORDERS), bronze.table(spark, data_dir, "landing_files"),
        ORDERS, path, reload_dates=list(dates),
    )
    return read_table(spark, path, ORDERS)


def salvage_failed_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files, then recover the good rows of those that failed for a few bad cells."""
    path, _ = fresh_load(spark, data_dir, ORDERS)
    dates = salvage_failed(
        spark, bronze.raw_landing(spark, data_dir, ORDERS), bronze.table(spark, data_dir, "landing_files"),
        ORDERS, path, new_location(spark, "order_quarantine"),
    )
    return read_table(spark, path, ORDERS).where(F.col("file_date").isin(dates))


def rescue_dispatch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw dispatch row typed, with cells that do not fit kept in ``rescued_data``."""
    rescued = landing.rescue_values(bronze.raw_landing(spark, data_dir, DISPATCHES), DISPATCHES)
    return rescued.select("tkt_code", "source_file", "start_time", "order_qty", "delv_qty", "on_job_time",
                          "rescued_data")


EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',  # quotes within a cell are doubled, and backslashes are plain text
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def export_path(landing_dir: str, spec: LandingSpec, day: dt.date) -> str:
    return f"{landing_dir.rstrip('/')}/{spec.entity}_{day:%Y%m%d}.csv"


def export_dated(loaded: DataFrame, spec: LandingSpec, landing_dir: str, day: dt.date) -> str:
    """Write the loaded rows of one file date as ``<entity>_YYYYMMDD.csv/`` with a header.

    The folder is overwritten, so a second export of the same date replaces
    the first.  Columns carry their file header names.
    """
    rows = loaded.where(F.col("file_date") == F.lit(day)).select(
        *[F.col(n).alias(h) for n, h in zip(spec.names, spec.header_names)]
    )
    path = export_path(landing_dir, spec, day)
    rows.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, spec: LandingSpec) -> DataFrame:
    """Read an export back as text rows and type them as the loader does."""
    files = [r.p for r in spark.read.text(path).select(F.col("_metadata.file_path").alias("p")).distinct().collect()]
    raw = landing.read_landing_csv(spark, files, spec)
    return typed_rows(raw, spec)


def export_dated_orders(spark: SparkSession, data_dir: str, day: dt.date = EXPORT_DATE) -> DataFrame:
    """Export the loaded orders of ``day`` to a landing folder and read the export back, typed."""
    landing_dir = new_location(spark, "landing_export")
    path = export_dated(bronze.loaded_orders(spark, data_dir), ORDERS, landing_dir, day)
    back = read_export(spark, path, ORDERS)
    return back.select(*ORDERS.names, "file_date")


def compact(spark: SparkSession, src: str, dst: str, spec: LandingSpec) -> DataFrame:
    """Rewrite a loaded table into few, large files per file date at a new location.

    ``rebalance`` on the partition column lets adaptive execution pack each
    date into files near the advisory partition size, splitting large dates.
    """
    df = read_table(spark, src, spec)
    df.hint("rebalance", "file_date").write.mode("errorifexists").partitionBy("file_date").parquet(dst)
    return read_table(spark, dst, spec)


def compact_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded order table rewritten into fewer files per date, rows unchanged."""
    src = bronze.load(spark, data_dir, ORDERS).table_path
    return compact(spark, src, new_location(spark, "orders_compacted"), ORDERS)


DAILY_KEYS = ("cust_code", "no_cli", "fecha_pedido")


def merge_daily_volume(spark: SparkSession, loaded_path: str, daily_path: str, new_file_dates: list[dt.date]) -> None:
    """Recompute and replace only the order days touched by newly loaded file dates.

    The touched days are those of the new files' lines (a small set, joined by
    broadcast).  Each touched day is recomputed from every loaded line, since
    late lines of a day can arrive in any later file, and its partition of the
    daily table (partitioned by day) is replaced.
    """
    if not new_file_dates:
        return
    lines = read_table(spark, loaded_path, ORDERS)
    fresh = lines.where(F.col("file_date").isin(new_file_dates))
    days = fresh.where(F.col("order_date").isNotNull()).select(F.to_date("order_date").alias("fecha_pedido")).distinct()
    touched = lines.withColumn("_day", F.to_date("order_date")).join(
        F.broadcast(days.withColumnRenamed("fecha_pedido", "_day")), "_day", "left_semi"
    ).drop("_day")
    (
        order_ops.daily_customer_volume(touched)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fecha_pedido")
        .parquet(daily_path)
    )


DAILY_SCHEMA = (
    "cust_code string, no_cli string, lines bigint, volumen_pedido decimal(20,2), "
    "volumen_entregado decimal(20,2), fecha_pedido date"
)


def daily_volume_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Keep a daily customer volume table current through several incremental loads.

    The landing files are loaded in ``batches`` runs by file date (as weekly
    refreshes would), and after each run only the touched days are merged.
    """
    raw = bronze.raw_landing(spark, data_dir, ORDERS)
    listing = bronze.table(spark, data_dir, "landing_files")
    loaded_path = new_location(spark, "orders_incremental")
    daily_path = new_location(spark, "daily_volume")
    dates = sorted(
        r.d for r in raw.select(landing.file_date("source_file", "pedidos").alias("d")).distinct().collect()
        if r.d is not None
    )
    step = max(1, -(-len(dates) // batches))
    for i in range(0, len(dates), step):
        upto = dates[min(i + step, len(dates)) - 1]
        result = load_incremental(spark, raw, listing, ORDERS, loaded_path, until=upto)
        new = [r["file_date"] for r in result.report if r["status"] == "success"]
        merge_daily_volume(spark, loaded_path, daily_path, new)
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_path).select(
        "cust_code", "no_cli", "fecha_pedido", "lines", "volumen_pedido", "volumen_entregado"
    )
