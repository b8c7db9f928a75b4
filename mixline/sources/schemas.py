"""Landing file layouts and the typed (bronze) schemas they load into.

Order and dispatch files arrive as CSV text.  Each column is listed in file
order with the Spark type it is cast to.  ``tamano_de_carga`` is spelled
``tamaño_de_carga`` in file headers; the table uses the plain spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = "timestamp_ntz"

ORDER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("proj_code", "bigint"),
    ("order_date", TS),
    ("order_code", "bigint"),
    ("cust_code", "string"),
    ("no_cli", "string"),
    ("co_obr", "string"),
    ("de_obr", "string"),
    ("obra_latitud", "decimal(12,8)"),
    ("obra_longitud", "decimal(12,8)"),
    ("start_time", TS),
    ("prod_code", "bigint"),
    ("short_prod_descr", "string"),
    ("elemento", "string"),
    ("frecuencia", "int"),
    ("tamano_de_carga", "decimal(10,2)"),
    ("order_qty", "decimal(10,2)"),
    ("delv_qty", "decimal(10,2)"),
    ("promedio_tiempo_a_obra", "decimal(12,2)"),
    ("promedio_tiempo_espera", "decimal(10,2)"),
    ("promedio_tiempo_vaciado", "decimal(10,2)"),
    ("promedio_tiempo_salida", "decimal(12,2)"),
    ("promedio_tiempo_a_planta", "decimal(12,2)"),
)

DISPATCH_COLUMNS: tuple[tuple[str, str], ...] = (
    ("proj_code", "bigint"),
    ("order_date", TS),
    ("order_code", "bigint"),
    ("order_code2", "bigint"),
    ("cust_code", "string"),
    ("no_cli", "string"),
    ("co_obr", "string"),
    ("de_obr", "string"),
    ("obra_latitud", "decimal(12,8)"),
    ("obra_longitud", "decimal(12,8)"),
    ("tkt_code", "string"),
    ("guia", "string"),
    ("pivot_plant_code", "string"),
    ("pivot_plant_name", "string"),
    ("pivot_plant_latitud", "decimal(12,8)"),
    ("pivot_plant_longitud", "decimal(12,8)"),
    ("plant_code", "string"),
    ("plant_name", "string"),
    ("plant_latitud", "decimal(12,8)"),
    ("plant_longitud", "decimal(12,8)"),
    ("truck_code", "string"),
    ("short_prod_descr", "string"),
    ("delv_qty", "decimal(10,2)"),
    ("descr", "string"),
    ("to_job_time", TS),
    ("on_job_time", TS),
    ("begin_unld_time", TS),
    ("end_unld_time", TS),
    ("to_plant_time", TS),
    ("at_plant_time", TS),
    ("tiempo_a_obra", "decimal(12,2)"),
    ("tiempo_espera", "decimal(10,2)"),
    ("tiempo_vaciado", "decimal(10,2)"),
    ("tiempo_salida", "decimal(10,2)"),
    ("tiempo_a_planta", "decimal(12,2)"),
    ("order_qty", "decimal(10,2)"),
    ("start_time", TS),
    ("frecuencia", "int"),
    ("prod_code", "bigint"),
    ("truck_type", "string"),
    ("load_num", "string"),
    ("tamano_de_carga", "string"),
    ("sched_num", "bigint"),
)

LINEAGE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("file_date", "date"),
    ("source_file_path", "string"),
    ("inserted_at", "timestamp"),
)

# Header spelling of the one column whose file name differs from the table name.
HEADER_SPELLING = {"tamano_de_carga": "tamaño_de_carga"}


@dataclass(frozen=True)
class LandingSpec:
    """How one entity's weekly files are named, laid out and typed."""

    entity: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def header_names(self) -> list[str]:
        return [HEADER_SPELLING.get(n, n) for n, _ in self.columns]

    @property
    def bronze_columns(self) -> tuple[tuple[str, str], ...]:
        return self.columns + LINEAGE_COLUMNS

    def bronze_schema(self) -> T.StructType:
        return ddl_schema(self.bronze_columns)


ORDERS = LandingSpec("pedidos", ORDER_COLUMNS)
DISPATCHES = LandingSpec("despachos", DISPATCH_COLUMNS)


def ddl_schema(columns) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns))


# Customer snapshot columns with their declared types, in snapshot order.
CUSTOMER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("cust_code", "string"),
    ("no_cli", "string"),
    ("brand_name", "string"),
    ("client_desc", "string"),
    ("client_address", "string"),
    ("client_phone", "string"),
    ("email_id", "string"),
    ("zip_code", "string"),
    ("country_name", "string"),
    ("region_name", "string"),
    ("province_name", "string"),
    ("district_name", "string"),
    ("zone_name", "string"),
    ("quadrant_name", "string"),
    ("urbanization_name", "string"),
    ("active_flg", "boolean"),
    ("available_credit", "double"),
    ("credit_line", "double"),
    ("average_delay", "double"),
    ("corporative_segmentation", "string"),
    ("customer_behaviour_calification", "string"),
    ("client_type", "string"),
    ("client_nature", "string"),
    ("client_origin", "string"),
    ("client_currency_code", "string"),
    ("client_source_name", "string"),
    ("person_department_name", "string"),
    ("customer_behaviour_ranking", "int"),
    ("created_ts", "timestamp"),
    ("last_modified_ts", "timestamp"),
    ("effective_start_ts", "timestamp"),
    ("effective_end_ts", "timestamp"),
    ("dwh_created_ts", "timestamp"),
    ("dwh_modified_ts", "timestamp"),
    ("client_dimkey", "string"),
    ("client_fax", "string"),
    ("client_parent_holding_id", "string"),
    ("client_parent_holding_name", "string"),
    ("legacy_code_a", "string"),
    ("legacy_code_b", "string"),
    ("crm_id", "string"),
)
CUSTOMERS = LandingSpec("clientes", CUSTOMER_COLUMNS)

INVENTORY = LandingSpec("inventario", (
    ("cod_mes", "string"),
    ("producto_id", "string"),
    ("producto_nombre", "string"),
    ("stock", "int"),
))
