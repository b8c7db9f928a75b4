"""Inventory and sales jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.operators import inventory as inv
from mixline.operators import sales
from mixline.plans.bronze import table
from mixline.sources.landing import read_csv_folder, typed_columns
from mixline.sources.schemas import INVENTORY
from mixline.workspace import new_location

AS_OF = dt.date(2021, 3, 1)
FIRST_AS_OF = dt.date(2019, 2, 1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def load_inventory_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Replace the inventory table with the typed rows of a folder of monthly CSV files."""
    rows = read_csv_folder(spark, folder, INVENTORY).select(
        *typed_columns(INVENTORY), F.current_timestamp().alias("inserted_at")
    )
    rows.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def product_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold over stock per product and month, ranked across all months."""
    return inv.product_rotation(table(spark, data_dir, "stock_levels"), table(spark, data_dir, "unit_sales"))


def store_snapshot(spark: SparkSession, data_dir: str, history_path: str, as_of: dt.date) -> None:
    """Run one monthly snapshot into the history table, replacing its period."""
    rows = inv.rotation_snapshot(table(spark, data_dir, "stock_levels"), table(spark, data_dir, "unit_sales"), as_of)
    inv.write_period(rows, history_path, inv.previous_period(as_of))


def rotation_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The month before ``as_of``, stored as one period of a fresh history table (run twice: replaced)."""
    history = new_location(spark, "rotation_history")
    store_snapshot(spark, data_dir, history, as_of)
    store_snapshot(spark, data_dir, history, as_of)
    return inv.read_history(spark, history)


def backfill_history(spark: SparkSession, data_dir: str, history_path: str,
                     first: dt.date = FIRST_AS_OF, last: dt.date = AS_OF) -> None:
    """Run every monthly snapshot from ``first`` to ``last``, one period per run."""
    for as_of in month_starts(first, last):
        store_snapshot(spark, data_dir, history_path, as_of)


def rotation_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rotation history after every monthly snapshot of the data has run."""
    history = new_location(spark, "rotation_history")
    backfill_history(spark, data_dir, history)
    return inv.read_history(spark, history)


def latest_rotation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest period of the backfilled history."""
    return inv.latest_period(rotation_history_backfill(spark, data_dir))


def sales_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units times unit price for every sales line."""
    return sales.line_totals(table(spark, data_dir, "sales_ledger"))


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales value per product, written as a CSV file and returned as written."""
    totals = sales.product_totals(table(spark, data_dir, "sales_ledger"))
    path = new_location(spark, "product_sales_summary")
    sales.write_csv(totals, path)
    return sales.read_totals_csv(spark, path)
