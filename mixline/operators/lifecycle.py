"""Customers over time: the record valid at each order, ABC classes, and how long customers keep ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions.rules import pct, z
from mixline.operators.customers import current_records
from mixline.operators.ranking import ROWS_PER_BUCKET, cumulate, lead_within

RECORD = ("corporative_segmentation", "credit_line", "available_credit")


def record_validity(records: DataFrame, rows_per_slice: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each customer's records with the time from which (``registro_desde``) and before which (``hasta``) they hold.

    A record holds until the next later one.  Without a modification time it
    comes before all others.  Of records with one time, the greatest credit line
    counts, then available credit, then segmentation, NULL lowest.
    """
    best = F.max(F.struct("credit_line", "available_credit", "corporative_segmentation")).alias("best")
    since = F.col("last_modified_ts").cast("timestamp_ntz")
    versions = (
        records.where(F.col("cust_code").isNotNull())
        .groupBy("cust_code", since.alias("registro_desde"))
        .agg(best)
        .select("cust_code", "registro_desde", *[F.col(f"best.{c}").alias(c) for c in RECORD])
        .withColumn("desde", F.coalesce("registro_desde", F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")))
    )
    return lead_within(versions, ["cust_code"], ["desde"], "desde", "hasta", rows_per_slice)


def orders_with_customer_record(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Every order line with the customer record valid at its date; NULL where none was valid yet."""
    valid = record_validity(records).withColumnRenamed("cust_code", "_code")
    order = F.col("order_date")
    holds = (F.col("cust_code") == F.col("_code")) & (order >= F.col("desde")) & (F.col("hasta").isNull() | (order < F.col("hasta")))
    return lines.select("order_code", "cust_code", "order_date", "order_qty").join(valid, holds, "left").select(
        "order_code", "cust_code", "order_date", "order_qty", *RECORD, "registro_desde"
    )


def abc_classes(lines: DataFrame, as_of: dt.date, rows_per_slice: int = ROWS_PER_BUCKET) -> DataFrame:
    """Customers by their share of the year's volume before ``as_of``, largest first.

    Class A are those before whom less than 80 % of the volume has gone by, B less
    than 95 %, C the others.
    """
    day = F.to_date("order_date")
    year = (day >= F.lit(as_of - dt.timedelta(days=365))) & (day < F.lit(as_of))
    volume = F.sum(z("order_qty")).cast("decimal(20,2)").alias("volumen")
    customers = lines.where(F.col("cust_code").isNotNull() & year).groupBy("cust_code").agg(volume)
    placed = cumulate(customers, [F.desc("volumen"), F.asc("cust_code")], "volumen", "posicion", "so_far", rows_per_slice)
    before, total = F.col("so_far") - F.col("volumen"), F.lit(placed.agg(F.sum("volumen")).first()[0])
    return placed.select(
        "cust_code", "volumen", F.col("posicion").cast("long").alias("posicion"),
        pct("so_far", total).cast("decimal(20,2)").alias("acumulado_pct"),
        F.when((total > 0) & (before * 100 < total * 80), "A").when((total > 0) & (before * 100 < total * 95), "B").otherwise("C")
        .alias("clase"),
    )


def survival_curves(lines: DataFrame, customers: DataFrame, as_of: dt.date, silence: int = 90) -> DataFrame:
    """Per segment and number of days: the share of customers still ordering after so many (Kaplan-Meier).

    A customer lasts from its first to its last order day.  It has stopped if it
    has been silent for more than ``silence`` days; otherwise its time is a lower
    bound, and it counts among those at risk up to then.  Customers without a
    segment are a group of their own.
    """
    day = F.to_date("order_date")
    spans = lines.where(F.col("cust_code").isNotNull() & (day < F.lit(as_of))).groupBy("cust_code").agg(
        F.datediff(F.max(day), F.min(day)).alias("dias"), (F.datediff(F.lit(as_of), F.max(day)) > silence).alias("stopped")
    )
    segments = current_records(customers).select("cust_code", F.col("corporative_segmentation").alias("segmento"))
    counts = spans.join(segments, "cust_code", "left").groupBy("segmento", "dias").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("stopped").alias("abandonos")
    )
    longer = Window.partitionBy("segmento").orderBy(F.desc("dias"))  # a row for each number of days
    at_risk = counts.withColumn("en_riesgo", F.sum("customers").over(longer)).where(F.col("abandonos") > 0)
    shorter = Window.partitionBy("segmento").orderBy("dias").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        "segmento", "dias", "en_riesgo", "abandonos",
        F.product(1 - F.col("abandonos") / F.col("en_riesgo")).over(shorter).alias("supervivencia"),
    )
