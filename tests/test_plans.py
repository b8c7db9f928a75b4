"""Physical plans: no Python evaluation, pruned scans, no single-partition exchange on row-level data."""

from __future__ import annotations

import pytest

from mixline.plans import customers, dispatch, orders

ROW_LEVEL = {
    "order_otif": dispatch.order_otif,
    "truck_cycles": dispatch.truck_cycles,
    "plant_daily_service": dispatch.plant_daily_service,
    "plant_daily_performance": dispatch.plant_daily_performance,
    "truck_daily_trips": dispatch.truck_daily_trips,
    "daily_zone_ranking": orders.daily_zone_ranking,
    "monthly_market_share": orders.monthly_market_share,
    "customer_cohort_retention": orders.customer_cohort_retention,
    "customer_segments": customers.customer_segments,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_plan_shape(spark, sf001, name):
    plan = _plan(ROW_LEVEL[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dispatch.truck_cycles(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("descr" not in line.split("ReadSchema")[-1].replace("short_prod_descr", "") for line in scans)
    assert "guia" not in plan


def test_file_date_filter_prunes_partitions(spark, sf001):
    from pyspark.sql import functions as F

    from mixline.plans.bronze import loaded_orders

    df = loaded_orders(spark, sf001).where(F.col("file_date") == F.lit("2020-06-01").cast("date"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(file_date" in plan


def test_shared_tickets_keep_only_columns_that_are_read(spark, sf001):
    assert set(dispatch.truck_shifts(spark, sf001).columns) >= {"truck_code", "inicio"}
    assert sorted(dispatch._distinct_tickets(spark, sf001).columns) == sorted(dispatch.ops.TICKET_COLUMNS)
