"""Distinct customers and sites over any period, from a daily summary that can be merged.

Distinct counts of days don't add up.  So the summary keeps a sketch of the
customers and one of the sites for each day and zone; sketches of any days and
zones merge into one that estimates their distinct values together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixline.functions.geo import geo_zone

ALL_ZONES = "TODAS"
#: Sketches of 2**14 registers: a standard error of 0.8 %, and 16 kB at most.
_PRECISION = 14


def daily_reach(lines: DataFrame) -> DataFrame:
    """Per day and zone: order lines, and sketches of their customers and sites."""
    return (
        lines.where(F.col("cust_code").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("dia"), geo_zone("obra_latitud", "obra_longitud").alias("zona_geografica_obra"))
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.hll_sketch_agg("cust_code", _PRECISION).alias("clientes"),
            F.hll_sketch_agg("co_obr", _PRECISION).alias("obras"),
        )
    )


def reach_by_period(summary: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Lines and estimated distinct customers and sites per period and zone, and over all zones.

    ``periods`` are first and last days, both included; they may overlap.
    """
    asked = F.array(*[F.struct(F.lit(first).alias("desde"), F.lit(last).alias("hasta")) for first, last in periods])
    within = F.filter(asked, lambda p: F.col("dia").between(p["desde"], p["hasta"]))
    rows = summary.select(F.explode(within).alias("p"), "*").select(
        "p.*", F.explode(F.array("zona_geografica_obra", F.lit(ALL_ZONES))).alias("zona_geografica_obra"),
        "lineas", "clientes", "obras",
    )
    return rows.groupBy("desde", "hasta", "zona_geografica_obra").agg(
        F.sum("lineas").alias("lineas"),
        F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("clientes_aprox"),
        F.hll_sketch_estimate(F.hll_union_agg("obras")).alias("obras_aprox"),
    )
