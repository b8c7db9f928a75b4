"""Dispatch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the typed dispatch table of the folder (loaded once per session by
:mod:`mixline.plans.bronze`) and apply the operators of
:mod:`mixline.operators.dispatch`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixline.operators import dispatch as ops
from mixline.operators import fleet
from mixline.plans.bronze import loaded_dispatches, loaded_orders, silver

AS_OF = ops.DEFAULT_AS_OF


def truck_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket: cycle split, efficiency, speed class, distance and productivity."""
    return ops.truck_cycles(loaded_dispatches(spark, data_dir)).select(*ops.TRUCK_CYCLE_COLUMNS)


def order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: delay, fill rate, on-time / in-full / OTIF flags and category (stored once per session)."""
    return silver(spark, data_dir, "order_otif", lambda: ops.order_otif(loaded_dispatches(spark, data_dir)))


def _distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    build = lambda: ops.distinct_tickets(loaded_dispatches(spark, data_dir).select(*ops.TICKET_COLUMNS))
    return silver(spark, data_dir, "distinct_tickets", build)


def otif_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean fill, mean delay and share per OTIF category."""
    return ops.otif_distribution(order_otif(spark, data_dir))


def customer_punctuality(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Trailing-year punctuality per customer and plant."""
    return ops.customer_punctuality(order_otif(spark, data_dir), as_of)


def customer_punctuality_detail(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The full 28-column trailing-year punctuality dataset per customer and plant."""
    return ops.customer_punctuality_detail(order_otif(spark, data_dir), as_of)


def site_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality per customer site."""
    return ops.site_punctuality(order_otif(spark, data_dir))


def plant_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality per plant over orders."""
    return ops.plant_punctuality(order_otif(spark, data_dir))


def plant_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, day and file date: service figures and ticket-level OTIF rate."""
    return ops.plant_daily_service(loaded_dispatches(spark, data_dir))


def recent_plant_activity(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The twenty busiest plant-days of the week before ``as_of``."""
    return ops.recent_plant_activity(plant_daily_service(spark, data_dir), as_of)


def plant_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: the 47-column plant performance dataset."""
    return ops.plant_daily_performance(loaded_dispatches(spark, data_dir))


def distinct_dispatch_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket code, latest file first."""
    return _distinct_tickets(spark, data_dir).select(*ops.DISTINCT_TICKET_COLUMNS)


def truck_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and day: trips, volume, time out of plant and idle time between trips."""
    return ops.truck_daily_trips(_distinct_tickets(spark, data_dir))


def weekday_hour_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per plant by weekday and start hour, and per active day."""
    return ops.weekday_hour_profile(_distinct_tickets(spark, data_dir))


def order_dispatch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered against dispatched and delivered volume per order code."""
    return ops.order_reconciliation(
        loaded_orders(spark, data_dir), _distinct_tickets(spark, data_dir)
    )


def approx_plant_month_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers, sites and trucks per plant and month."""
    return ops.approx_plant_month_reach(loaded_dispatches(spark, data_dir))


def cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 cycle time per plant and month."""
    return ops.cycle_time_quantiles(ops.truck_cycles(loaded_dispatches(spark, data_dir)))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p95 delivery delay per customer."""
    return ops.delivery_delay_quantiles(order_otif(spark, data_dir))


def plant_peak_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: the most truck trips under way at once and when, to size the fleet."""
    return fleet.plant_peak_trucks(loaded_dispatches(spark, data_dir))


def pour_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and product: minutes between truck arrivals against the plan, to find interrupted pours."""
    return fleet.pour_continuity(loaded_dispatches(spark, data_dir))


def site_nearest_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job site: the nearest plant, and what was served from plants farther away."""
    return fleet.site_nearest_plant(loaded_dispatches(spark, data_dir))


def plant_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, day and file date: mean minutes of the outbound, waiting, pouring and return legs."""
    return fleet.plant_leg_times(loaded_dispatches(spark, data_dir))


def truck_shifts(spark: SparkSession, data_dir: str, pause: int = 240) -> DataFrame:
    """Each truck's working shifts, over midnight too, with the time spent under way."""
    return fleet.truck_shifts(_distinct_tickets(spark, data_dir), pause)


def plant_cycle_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: the day on which the truck cycle time changed most, and by how much."""
    return fleet.plant_cycle_shift(ops.truck_cycles(loaded_dispatches(spark, data_dir)))
