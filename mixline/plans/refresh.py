"""The daily refresh: load new files, rebuild every silver and gold dataset, run the contract checks.

Each step's completion is recorded in a run log under the refresh folder
(written after the step's output commits), with the ``as_of`` date and the state
of the landing tables.  A rerun after a failure skips the steps already recorded
and redoes the rest.  Once files have arrived, all steps run again; the loads
themselves only add the files not loaded yet.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.operators import contracts
from mixline.operators import customers as customer_ops
from mixline.operators import demand, dispatch, inventory
from mixline.plans import bronze
from mixline.plans import customers as customer_jobs
from mixline.plans import quality
from mixline.plans.inventory import store_snapshot
from mixline.plans.publish import materialize
from mixline.sources.loader import load_incremental, read_table
from mixline.sources.schemas import DISPATCHES, ORDERS
from mixline.workspace import new_location, table_exists

AS_OF = dt.date(2021, 3, 1)
LOG_SCHEMA = "as_of date, landing string, layer string, step string, rows bigint, seconds double, finished_at timestamp"

#: What each published dataset holds, and comments on its columns.
GOLD_COMMENTS = {
    "monthly_demand": ("Monthly demand per customer",
                       {"segmentacion_estrategica": "Strategic tier from volume rank and activity"}),
    "quarterly_demand": ("Quarterly demand per customer", {}),
    "customer_punctuality": ("Trailing-year punctuality per customer and plant",
                             {"tasa_otif_pct": "Share of orders on time and in full, %"}),
    "site_punctuality": ("Monthly punctuality per customer site", {}),
    "plant_punctuality": ("Daily punctuality per plant",
                          {"tasa_otif_pct": "Share of orders on time and in full, %"}),
    "customer_profile": ("Segments, demand and punctuality per customer",
                         {"score_operacional": "Weighted punctuality, delivery and fulfilment score"}),
}


def _finished(spark: SparkSession, root: str, as_of: dt.date, landing: str) -> DataFrame:
    """The log entries of ``as_of`` for this state of the landing tables."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_run_log")
    return log.where((F.col("as_of") == F.lit(as_of)) & (F.col("landing") == landing))


def _record(spark: SparkSession, root: str, entry: tuple) -> None:
    spark.createDataFrame([(*entry, dt.datetime.now())], LOG_SCHEMA).write.mode("append").parquet(f"{root}/_run_log")


def run_refresh(
    spark: SparkSession, data_dir: str, root: str, as_of: dt.date = AS_OF, only: list[str] | None = None
) -> DataFrame:
    """Run (or resume) the refresh for ``as_of`` with its tables under ``root``; returns the run log.

    ``only`` limits the run to the named steps (in their fixed order); steps
    already recorded for ``as_of`` are skipped unless the landing tables have changed.  Gold datasets are
    also registered by name, with comments, in the database ``refreshed_gold``.
    """
    listing = bronze.table(spark, data_dir, "landing_files")
    stock, sales = (bronze.table(spark, data_dir, name) for name in ("stock_levels", "unit_sales"))
    orders_path, dispatch_path = f"{root}/bronze/pedidos", f"{root}/bronze/despachos"
    history_path = f"{root}/rotation_history"

    def lines() -> DataFrame:
        return read_table(spark, orders_path, ORDERS)

    def tickets() -> DataFrame:
        return read_table(spark, dispatch_path, DISPATCHES)

    def customers() -> DataFrame:
        return spark.read.parquet(f"{root}/bronze/clientes")

    def silver(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/silver/{name}")

    def gold(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/gold/{name}")

    def load(spec, path) -> int:
        load_incremental(spark, bronze.raw_landing(spark, data_dir, spec), listing, spec, path)
        return read_table(spark, path, spec).count()

    def rotation() -> DataFrame:
        store_snapshot(spark, data_dir, history_path, as_of)
        return inventory.read_history(spark, history_path).where(F.col("periodo") == inventory.previous_period(as_of))

    loads = {
        "load_order_files": lambda: load(ORDERS, orders_path),
        "load_dispatch_files": lambda: load(DISPATCHES, dispatch_path),
        "load_customer_snapshot": lambda: customer_jobs.replace_snapshot(
            spark, bronze.table(spark, data_dir, "customer_landing"), f"{root}/bronze/clientes").count(),
    }
    silver_sets = {
        "daily_demand": lambda: demand.daily_demand(lines()),
        "truck_cycles": lambda: dispatch.truck_cycles(tickets()),
        "plant_daily_performance": lambda: dispatch.plant_daily_performance(tickets()),
        "plant_daily_service": lambda: dispatch.plant_daily_service(tickets()),
        "order_otif": lambda: dispatch.order_otif(tickets()),
        "customer_segments": lambda: customer_ops.segment_customers(customers()),
        "active_customers": lambda: customer_ops.active_customers(customers(), as_of),
        "product_rotation": lambda: inventory.product_rotation(stock, sales),
        "rotation_snapshot": rotation,
        "latest_rotation_period": lambda: inventory.latest_period(inventory.read_history(spark, history_path)),
    }
    gold_sets = {
        "monthly_demand": lambda: demand.monthly_demand(silver("daily_demand")),
        "quarterly_demand": lambda: demand.quarterly_demand(gold("monthly_demand")),
        "customer_punctuality": lambda: dispatch.customer_punctuality(silver("order_otif"), as_of),
        "site_punctuality": lambda: dispatch.site_punctuality(silver("order_otif")),
        "plant_punctuality": lambda: dispatch.plant_punctuality(silver("order_otif")),
        "customer_profile": lambda: customer_ops.customer_profile(
            customers(), gold("monthly_demand"), gold("customer_punctuality")),
    }

    def save_silver(name: str) -> int:
        silver_sets[name]().write.mode("overwrite").parquet(f"{root}/silver/{name}")
        return silver(name).count()

    def save_gold(name: str) -> int:
        comment, columns = GOLD_COMMENTS[name]
        materialize(gold_sets[name](), "refreshed_gold", name, comment, columns, f"{root}/gold/{name}")
        return gold(name).count()

    def check() -> int:
        contracts_frame(spark, root, as_of).write.mode("overwrite").parquet(f"{root}/contract_checks")
        return spark.read.parquet(f"{root}/contract_checks").count()

    steps = [("bronze", name, step) for name, step in loads.items()]
    steps += [("silver", name, partial(save_silver, name)) for name in silver_sets]
    steps += [("gold", name, partial(save_gold, name)) for name in gold_sets]
    steps += [("checks", "contracts", check)]
    landing = bronze.landing_state(spark, data_dir, "*")
    recorded = table_exists(spark, f"{root}/_run_log")
    done = {r["step"] for r in _finished(spark, root, as_of, landing).collect()} if recorded else set()
    for layer, name, step in steps:
        if name in done or (only is not None and name not in only):
            continue
        start = time.perf_counter()
        rows = step()
        _record(spark, root, (as_of, landing, layer, name, int(rows), round(time.perf_counter() - start, 3)))
    return _finished(spark, root, as_of, landing)


def contracts_frame(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Every contract check of the refreshed datasets, one row per dataset, rule and column."""
    checks = [
        ("monthly_demand", quality.DEMAND),
        ("customer_punctuality", quality.CUSTOMER_PUNCTUALITY),
        ("site_punctuality", quality.SITE_PUNCTUALITY),
        ("plant_punctuality", quality.PLANT_PUNCTUALITY),
    ]
    out = None
    for name, contract in checks:
        part = contracts.check_contract(spark.read.parquet(f"{root}/gold/{name}"), contract, as_of).withColumn(
            "dataset", F.lit(name)
        )
        out = part if out is None else out.unionByName(part)
    customers = contracts.check_contract(
        spark.read.parquet(f"{root}/bronze/clientes"), quality.CUSTOMERS, as_of
    ).withColumn("dataset", F.lit("customers"))
    return out.unionByName(customers)


def daily_refresh_run(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the whole refresh for ``as_of`` into a fresh folder, then run it again (nothing left to do)."""
    root = new_location(spark, "refresh")
    run_refresh(spark, data_dir, root, as_of)
    return run_refresh(spark, data_dir, root, as_of)


def refresh_run_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Refresh everything for ``as_of`` from an empty store: the layer and row count of each dataset."""
    log = run_refresh(spark, data_dir, new_location(spark, "refresh"), as_of).where("layer != 'checks'")
    return log.select(F.col("step").alias("dataset"), F.col("layer").alias("capa"), F.col("rows").alias("filas"))
