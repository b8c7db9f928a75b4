"""Customer jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixline.operators import customers as ops
from mixline.plans import dispatch as dispatch_jobs
from mixline.plans import orders as order_jobs
from mixline.plans.bronze import loaded_dispatches, loaded_orders, silver, table
from mixline.sources.landing import read_csv_folder
from mixline.sources.schemas import CUSTOMERS
from mixline.workspace import new_location

AS_OF = dt.date(2021, 3, 1)


def replace_snapshot(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Replace the customer table at ``table_path`` with the typed snapshot and return it."""
    ops.type_snapshot(raw).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def load_customer_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Replace the customer table with the rows of a dated folder of CSV files (``clientes_YYYYMMDD.csv``)."""
    return replace_snapshot(spark, read_csv_folder(spark, folder, CUSTOMERS), table_path)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer code: its rows in the customer, order and dispatch feeds, and the spellings of its name."""
    return ops.reconcile_feeds(
        snapshot_table(spark, data_dir), loaded_orders(spark, data_dir), loaded_dispatches(spark, data_dir)
    )


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's current customer snapshot, typed and stored."""
    return silver(spark, data_dir, "customers", lambda: ops.type_snapshot(table(spark, data_dir, "customer_landing")))


def load_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after replacing it with the current snapshot."""
    return snapshot_table(spark, data_dir).select(*ops.SNAPSHOT_COLUMNS)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer record: credit ratio, segments, potential and priority."""
    return ops.segment_customers(snapshot_table(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, means and share per main segment."""
    return ops.segment_summary(customer_segments(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active customers with credit ratio, tenure, location and contact."""
    return ops.active_customers(snapshot_table(spark, data_dir), as_of)


def upsert_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot into a customer table with one current row per code (merged twice: idempotent)."""
    raw = table(spark, data_dir, "customer_landing")
    cols = ["cust_code", "no_cli", "active_flg", "credit_line", "available_credit", "average_delay",
            "corporative_segmentation", "last_modified_ts"]
    snap = raw.select(*cols).withColumn("last_modified_ts", raw["last_modified_ts"].cast("timestamp_ntz"))
    first = new_location(spark, "customer_current")
    ops.merge_snapshot(None, snap).write.parquet(first)
    second = new_location(spark, "customer_current")
    ops.merge_snapshot(spark.read.parquet(first), snap).write.parquet(second)
    return spark.read.parquet(second).select(*cols)


def customer_profile(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cross-domain profile: segments, latest demand and punctuality into score, class and status."""
    return ops.customer_profile(
        snapshot_table(spark, data_dir),
        order_jobs.monthly_demand(spark, data_dir),
        dispatch_jobs.customer_punctuality(spark, data_dir, as_of),
    )
