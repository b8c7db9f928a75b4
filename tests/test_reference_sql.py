"""Each dataset that has reference SQL matches it at sf0.01."""

from __future__ import annotations

import pytest

from mixline.plans import customers, dispatch, ingest, inventory, orders
from mixline.plans.reference_sql import reference_sql

from compare import assert_same_rows, duck_frame

JOBS = {
    "order_otif": dispatch.order_otif,
    "plant_punctuality": dispatch.plant_punctuality,
    "truck_cycles": dispatch.truck_cycles,
    "zone_month_demand": orders.zone_month_demand,
    "customer_cohort_retention": orders.customer_cohort_retention,
    "landing_file_manifest": ingest.landing_file_manifest,
    "landing_file_dates": ingest.landing_file_dates,
    "sales_line_totals": inventory.sales_line_totals,
    "product_sales_summary": inventory.product_sales_summary,
    "customer_segments": customers.customer_segments,
    "customer_punctuality": dispatch.customer_punctuality,
    "site_punctuality": dispatch.site_punctuality,
    "distinct_dispatch_tickets": dispatch.distinct_dispatch_tickets,
    "weekday_hour_load_profile": dispatch.weekday_hour_load_profile,
    "monthly_market_share": orders.monthly_market_share,
    "daily_zone_ranking": orders.daily_zone_ranking,
    "site_quadrant_density": orders.site_quadrant_density,
    "month_to_date_zone_volume": orders.month_to_date_zone_volume,
    "monthly_volume_growth": orders.monthly_volume_growth,
    "order_dispatch_reconciliation": dispatch.order_dispatch_reconciliation,
    "truck_daily_trips": dispatch.truck_daily_trips,
    "landing_header_check": ingest.landing_header_check,
    "plant_daily_service": dispatch.plant_daily_service,
    "otif_distribution": dispatch.otif_distribution,
    "recent_plant_activity": dispatch.recent_plant_activity,
}


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), duck_frame(sf001, reference_sql()[name]))
