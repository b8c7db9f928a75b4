"""Order and demand jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the typed order table of the folder (loaded once per session by
:mod:`mixline.plans.bronze`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixline.operators import demand, orders
from mixline.plans.bronze import loaded_orders, silver


def site_zone_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order site with its zone, distance ring and distance from the centre."""
    return orders.site_zone_ring(loaded_orders(spark, data_dir))


def site_quadrant_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order site with its quadrant and urban density class."""
    return orders.site_quadrant_density(loaded_orders(spark, data_dir))


def daily_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rank and share of volume within each zone and day."""
    return orders.daily_zone_ranking(loaded_orders(spark, data_dir))


def month_to_date_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running month-to-date lines and volume per customer and zone."""
    return orders.month_to_date_zone_volume(loaded_orders(spark, data_dir))


def monthly_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume per customer with month-on-month and year-on-year growth."""
    return orders.monthly_volume_growth(loaded_orders(spark, data_dir))


def monthly_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rank and share of each month's volume and lines."""
    return orders.monthly_market_share(loaded_orders(spark, data_dir))


def latest_customer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent active month (from the customer-month rows the market share ranks)."""
    return orders.latest_customer_month(orders.customer_months(loaded_orders(spark, data_dir)))


def zone_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes, lines, customers and sites per zone and month."""
    return orders.zone_month_demand(loaded_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month and how many order again each later month."""
    return orders.cohort_retention(loaded_orders(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 68-column daily demand dataset (stored once per session)."""
    return silver(spark, data_dir, "daily_demand", lambda: demand.daily_demand(loaded_orders(spark, data_dir)))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 81-column monthly demand dataset (stored once per session)."""
    return silver(spark, data_dir, "monthly_demand", lambda: demand.monthly_demand(daily_demand(spark, data_dir)))


def quarterly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly demand dataset."""
    return demand.quarterly_demand(monthly_demand(spark, data_dir))
