"""Learning jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixline.operators import dispatch as dispatch_ops
from mixline.operators import modeling
from mixline.plans.bronze import loaded_dispatches, loaded_orders

RISK_CUTOFF = dt.date(2020, 12, 1)


def site_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job sites grouped into seven delivery zones by nearest-centre clustering."""
    return modeling.site_clusters(loaded_orders(spark, data_dir))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered volume per customer in the month after the last one, from its whole history."""
    return modeling.volume_forecast(loaded_orders(spark, data_dir))


def otif_risk_model(spark: SparkSession, data_dir: str, cutoff: dt.date = RISK_CUTOFF) -> DataFrame:
    """Probability that an order misses OTIF, learned from orders before ``cutoff`` and scored after it."""
    tickets = loaded_dispatches(spark, data_dir)
    features = modeling.order_features(tickets, dispatch_ops.order_otif(tickets))
    return modeling.otif_risk(features, cutoff)
