"""Sales lines of the building-materials shop: line totals and totals per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_TEXT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def line_totals(lines: DataFrame) -> DataFrame:
    """``total = cantidad x precio`` for every line; NULL when either is NULL."""
    return lines.select("producto", "cantidad", "precio", (F.col("cantidad") * F.col("precio")).alias("total"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Sum of line totals per product name (exact text); lines without a product are dropped.

    NULL totals are skipped and a product whose totals are all NULL sums to 0.
    """
    return (
        line_totals(lines)
        .where(F.col("producto").isNotNull())
        .groupBy("producto")
        .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV dataset with a header and no index column, keeping blanks in text as they are."""
    df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def read_totals_csv(spark, path: str) -> DataFrame:
    """Read a product totals CSV written by :func:`write_csv`."""
    return spark.read.options(**CSV_TEXT_OPTIONS).schema("producto string, total double").csv(path)
