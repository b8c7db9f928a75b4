"""Publishing derived datasets by name, with table and column comments.

Each dataset is stored as a Parquet table at a location under the shared
folder and registered in the session catalog as ``<domain>_<layer>.<name>``,
so other domains query it by name.  Column comments travel as field metadata
and the table comment as a table property.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.operators.inventory import HISTORY_COLUMNS
from mixline.plans import customers, dispatch, inventory, orders
from mixline.workspace import new_location, shared_dir

AS_OF = dt.date(2021, 3, 1)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` with its files under the shared folder, if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/catalog/{database}.db'")


def materialize(df: DataFrame, database: str, name: str, comment: str, column_comments: dict[str, str],
                location: str | None = None) -> str:
    """Store ``df`` as ``database.name`` with comments, replacing an earlier version; returns the location."""
    spark = df.sparkSession
    ensure_database(spark, database)
    for c, text in column_comments.items():
        df = df.withMetadata(c, {"comment": text})
    location = location or new_location(spark, f"{database}.{name}")
    df.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{name}")
    spark.sql(f"ALTER TABLE {database}.{name} SET TBLPROPERTIES ('comment' = '{comment}')")
    return location


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a dataset to other jobs of the session by name."""
    df.createOrReplaceTempView(name)


def publish_table_view(spark: SparkSession, view: str, table: str, columns: list[str]) -> None:
    """A stored view over a saved table that passes the given columns through unchanged."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM {table}")


GOLD = (
    ("operaciones_silver", "mv_despachos_otif", "OTIF per order", dispatch.order_otif,
     {"delivery_delay_minutes": "Minutes from planned start to latest arrival on site",
      "qty_fill_rate": "Delivered over ordered volume, %"}),
    ("operaciones_gold", "vw_puntualidad_cliente", "Trailing-year punctuality per customer and plant",
     dispatch.customer_punctuality, {"tasa_otif_pct": "Share of orders on time and in full, %"}),
    ("comercial_gold", "vw_demanda_pedidos", "Monthly demand per customer", orders.monthly_demand,
     {"segmentacion_estrategica": "Strategic tier from volume rank and activity"}),
    ("marketing_gold", "vw_perfil_clientes", "Cross-domain customer profile", customers.customer_profile,
     {"score_operacional": "Weighted punctuality, delivery and fulfilment score"}),
    ("comercial_silver", "mv_producto_performance", "Monthly product rotation history",
     inventory.rotation_history_backfill, {"rotacion": "Units sold over stock, 2 places"}),
)


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gold datasets with comments and list what was published (one row per column)."""
    rows = []
    for database, name, comment, job, cols in GOLD:
        materialize(job(spark, data_dir), database, name, comment, cols)
        publish_view(spark.table(f"{database}.{name}"), name)
        for c in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((database, name, comment, c.name, c.dataType, c.description))
    ensure_database(spark, "comercial_gold")
    publish_table_view(spark, "comercial_gold.vw_producto_performance", "comercial_silver.mv_producto_performance",
                       list(HISTORY_COLUMNS))
    listing = spark.createDataFrame(
        rows, "database string, table string, table_comment string, column string, data_type string, comment string"
    )
    counts = [
        spark.table(f"{d}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(d).alias("database"), F.lit(n).alias("table"), "rows")
        for d, n, *_ in GOLD
    ]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, ["database", "table"])
