"""Contract checks of the published datasets, one job per contract.

The contracts name an ``order_id`` column that none of the checked datasets
has, so that rule reports a failure with NULL violations, as a missing column
should.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixline.operators.contracts import Contract, Freshness, check_contract
from mixline.plans import customers as customer_jobs
from mixline.plans import dispatch as dispatch_jobs
from mixline.plans import orders as order_jobs

AS_OF = dt.date(2021, 3, 1)

DEMAND = Contract("monthly_demand", "comercial", not_null=("order_id", "cust_code"),
                  freshness=Freshness("ultima_fecha_actividad_mes", "day"))
CUSTOMER_PUNCTUALITY = Contract("customer_punctuality", "operaciones", not_null=("order_id",),
                                freshness=Freshness("ultima_orden", "day"))
SITE_PUNCTUALITY = Contract(
    "site_punctuality", "operaciones", not_null=("order_id",),
    freshness=Freshness("periodo_mes", "month", "to_date(concat(periodo_mes, '-01'))"),
)
PLANT_PUNCTUALITY = Contract("plant_punctuality", "operaciones", not_null=("order_id",),
                             freshness=Freshness("order_date", "day"))
CUSTOMERS = Contract("customers", "marketing", not_null=("cust_code",), email=("email_id",),
                     freshness=Freshness("file_date", "day"))

NATURAL_PERSONS = Contract("customers", "marketing", birth_date=("birth_date",))


def contract_check_demand(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly demand: non-null order_id and cust_code, refreshed daily."""
    return check_contract(order_jobs.monthly_demand(spark, data_dir), DEMAND, as_of)


def contract_check_customer_punctuality(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer punctuality: non-null order_id, refreshed daily."""
    return check_contract(dispatch_jobs.customer_punctuality(spark, data_dir, as_of), CUSTOMER_PUNCTUALITY, as_of)


def contract_check_site_punctuality(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Site punctuality: non-null order_id, refreshed monthly."""
    return check_contract(dispatch_jobs.site_punctuality(spark, data_dir), SITE_PUNCTUALITY, as_of)


def contract_check_plant_punctuality(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Plant punctuality: non-null order_id, refreshed daily."""
    return check_contract(dispatch_jobs.plant_punctuality(spark, data_dir), PLANT_PUNCTUALITY, as_of)


def contract_check_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer snapshot: non-null code, well-formed e-mails, fresh file date."""
    return check_contract(customer_jobs.snapshot_table(spark, data_dir), CUSTOMERS, as_of)


def check_birth_dates(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers with a text column ``birth_date``: real calendar dates, none after ``as_of``."""
    return check_contract(customers, NATURAL_PERSONS, as_of)
