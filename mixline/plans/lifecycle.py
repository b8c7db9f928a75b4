"""Jobs on customers, their reach and their history: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixline.operators import groups, lifecycle, reach
from mixline.plans.bronze import loaded_dispatches, loaded_orders, silver, table
from mixline.plans.customers import snapshot_table

AS_OF = dt.date(2021, 3, 1)
#: Two calendar years, the first lockdown, and the last quarter.
PERIODS = [
    (dt.date(2019, 1, 1), dt.date(2019, 12, 31)), (dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
    (dt.date(2020, 3, 16), dt.date(2020, 6, 30)), (dt.date(2020, 12, 1), dt.date(2021, 2, 28)),
]


def zone_reach_by_period(spark: SparkSession, data_dir: str, periods: list[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Distinct customers and sites per zone over any periods, from a stored daily summary."""
    summary = silver(spark, data_dir, "daily_reach", lambda: reach.daily_reach(loaded_orders(spark, data_dir)))
    return reach.reach_by_period(summary, periods)


def orders_with_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the customer record valid on its date."""
    return lifecycle.orders_with_customer_record(loaded_orders(spark, data_dir), table(spark, data_dir, "customer_landing"))


def customer_abc_classes(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers in classes A, B and C by their share of the year's volume."""
    return lifecycle.abc_classes(loaded_orders(spark, data_dir), as_of)


def customer_survival_curves(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, silence: int = 90) -> DataFrame:
    """Per segment: the share of customers still ordering after each number of days."""
    return lifecycle.survival_curves(loaded_orders(spark, data_dir), table(spark, data_dir, "customer_landing"), as_of, silence)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes that belong to one customer, by name, e-mail and site."""
    return groups.identity_groups(snapshot_table(spark, data_dir), loaded_orders(spark, data_dir), loaded_dispatches(spark, data_dir))


def delivery_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where ordered volume concentrates, to place plants and trucks."""
    return groups.delivery_hot_spots(loaded_orders(spark, data_dir))
