"""Inventory rotation: units sold over stock per product and month, ranked.

``product_rotation`` ranks every product-month of the data together;
``rotation_snapshot`` builds one month of the rotation history, ranked within
that month.  Sales are aggregated to one row per (month, product) before they
meet the stock rows, so the join never multiplies sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixline.operators.ranking import rank_desc

HISTORY_COLUMNS = (
    "periodo", "producto_id", "producto_nombre", "total_ventas", "stock_actual", "rotacion", "ranking_rotacion",
    "inserted_at",
)
HISTORY_SCHEMA = (
    "producto_id string, producto_nombre string, total_ventas bigint, stock_actual int, rotacion decimal(20,2), "
    "ranking_rotacion int, inserted_at timestamp, periodo string"
)


def rotation_ratio(units: str = "total_ventas", stock: str = "stock_actual"):
    """Units over stock, half-up to 2 places; NULL unless there is stock."""
    ratio = F.col(units).cast("decimal(20,0)") / F.col(stock).cast("decimal(20,0)")
    return F.when(F.col(stock) > 0, F.round(ratio, 2)).cast("decimal(20,2)")


def product_rotation(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Rotation per stock row group (month, product, name, stock), ranked over all months.

    Stock rows join the month's sales rows of their product.  Groups merge
    repeated stock rows, whose joined units therefore add up once per copy.
    The rank orders product-months with sales first, by unrounded rotation
    (0 without stock), descending.
    """
    per = sales.groupBy("cod_mes", "producto_id").agg(
        F.sum("cantidad").alias("units"), F.count(F.lit(1)).alias("sales_rows")
    )
    joined = stock.join(per, ["cod_mes", "producto_id"], "left")
    g = joined.groupBy("cod_mes", "producto_id", "producto_nombre", "stock").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_ventas"),
        F.sum("sales_rows").alias("sales_rows"),
    )
    g = g.withColumn(
        "_score",
        F.when(F.col("sales_rows").isNull(), F.lit(None)).otherwise(
            F.when(F.col("stock") > 0, F.col("total_ventas") / F.col("stock")).otherwise(0.0)
        ),
    )
    ranked = rank_desc(g, "_score", "ranking_rotacion")
    return ranked.select(
        F.col("cod_mes").alias("periodo"), "producto_id", "producto_nombre", "total_ventas",
        F.col("stock").alias("stock_actual"),
        rotation_ratio("total_ventas", "stock").alias("rotacion"),
        "ranking_rotacion",
        F.current_timestamp().alias("inserted_at"),
    )


def previous_period(as_of: dt.date) -> str:
    """``yyyyMM`` of the month before ``as_of``."""
    first = as_of.replace(day=1)
    last_month = first - dt.timedelta(days=1)
    return f"{last_month.year:04d}{last_month.month:02d}"


def _rotation_rows(stock: DataFrame, sales: DataFrame) -> DataFrame:
    per = sales.groupBy("cod_mes", "producto_id").agg(F.sum("cantidad").alias("units"))
    rows = stock.join(per, ["cod_mes", "producto_id"], "left")
    return rows.select(
        F.col("cod_mes").alias("periodo"), "producto_id", "producto_nombre",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_ventas"),
        F.col("stock").alias("stock_actual"),
    ).withColumn("rotacion", rotation_ratio())


def rotation_snapshot(stock: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Rotation for the month before ``as_of``, ranked within that month (NULL rotation last)."""
    period = previous_period(as_of)
    rows = _rotation_rows(
        stock.where(F.col("cod_mes") == period), sales.where(F.col("cod_mes") == period)
    )
    ranked = rank_desc(rows, "rotacion", "ranking_rotacion")
    return ranked.withColumn("inserted_at", F.current_timestamp()).select(*HISTORY_COLUMNS)


def write_period(rows: DataFrame, history_path: str, period: str) -> None:
    """Make ``rows`` the whole content of one period of the history table (partitioned by ``periodo``).

    A rerun that finds no rows leaves the period empty.
    """
    rows.drop("periodo").write.mode("overwrite").parquet(f"{history_path}/periodo={period}")


def read_history(spark, history_path: str) -> DataFrame:
    """The rotation history with ``periodo`` kept as ``yyyyMM`` text."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).select(*HISTORY_COLUMNS)


def latest_period(history: DataFrame) -> DataFrame:
    """Rows of the newest period, selected with a semi-join to the one-row maximum."""
    newest = history.agg(F.max("periodo").alias("periodo"))
    return history.join(F.broadcast(newest), "periodo", "left_semi")
