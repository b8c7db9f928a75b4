"""Customer datasets: snapshot typing, segments, active customers, merge and the cross-domain profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixline.functions.rules import band_at_least, band_at_most, first_match, pct, zi
from mixline.operators.dispatch import share_of_total
from mixline.sources.landing import file_date
from mixline.sources.schemas import CUSTOMER_COLUMNS

SNAPSHOT_COLUMNS = (
    "cust_code", "no_cli", "brand_name", "active_flg", "available_credit", "credit_line", "average_delay",
    "corporative_segmentation", "customer_behaviour_calification", "customer_behaviour_ranking", "client_type",
    "created_ts", "last_modified_ts", "email_id", "zone_name", "file_date", "ingestion_timestamp", "rescued_data",
)


def type_snapshot(raw: DataFrame) -> DataFrame:
    """Cast every declared column, stamp file date and ingestion time, and drop ``source_file``.

    Snapshot files are read with inferred types, so values either fit their
    declared type or the whole column is rescued; ``rescued_data`` keeps, per
    row, the original text of every cell that did not fit.
    """
    present = set(raw.columns)
    typed, rescued = [], []
    for name, t in CUSTOMER_COLUMNS:
        if name not in present:
            typed.append(F.lit(None).cast(t).alias(name))
            continue
        src = F.col(name)
        if dict(raw.dtypes)[name] == t:
            typed.append(src.alias(name))
        else:
            cast = src.cast("string").try_cast(t)
            typed.append(cast.alias(name))
            rescued.append((name, F.when(src.isNotNull() & cast.isNull(), src.cast("string"))))
    if rescued:
        entries = F.map_from_arrays(F.array(*[F.lit(n) for n, _ in rescued]), F.array(*[c for _, c in rescued]))
        kept = F.map_filter(entries, lambda k, v: v.isNotNull())
        rescued_col = F.when(F.size(kept) > 0, F.to_json(kept))
    else:
        rescued_col = F.lit(None).cast("string")
    return raw.select(
        *typed,
        file_date("source_file", "clientes").alias("file_date"),
        F.current_timestamp().alias("ingestion_timestamp"),
        rescued_col.alias("rescued_data"),
    )


def credit_ratio() -> Column:
    """Available credit as a % of the credit line (NULL on a zero or NULL line)."""
    return pct("available_credit", "credit_line", 2)


def segment_customers(customers: DataFrame) -> DataFrame:
    """Per customer record: credit ratio and payment, credit and main segments, potential and priority."""
    good = F.col("customer_behaviour_calification") == "BUENO"
    bad = F.col("customer_behaviour_calification") == "MALO"
    seg = F.col("corporative_segmentation")
    delay = F.col("average_delay")
    ratio = F.col("credit_utilization_pct")
    c = customers.withColumn("credit_utilization_pct", credit_ratio())
    return c.select(
        "cust_code", "no_cli", "corporative_segmentation", "customer_behaviour_calification", "average_delay",
        "credit_line", "available_credit", "credit_utilization_pct",
        band_at_most(delay, ((5, "Excelente"), (15, "Bueno"), (30, "Regular")), "Deficiente").alias("segmento_pago"),
        band_at_least("credit_line", ((500000, "Alto"), (100000, "Medio"), (20000, "Bajo")), "Mínimo").alias(
            "segmento_credito"
        ),
        first_match(
            [
                (good & (seg == "PREMIUM") & (delay <= 10), "VIP"),
                (good & (seg == "PREMIUM"), "Premium"),
                (good & (seg == "CORPORATIVO") & (delay <= 15), "Corporativo A"),
                (good & (seg == "CORPORATIVO"), "Corporativo B"),
                (good & (seg == "MASIVO"), "Masivo A"),
                (bad, "Riesgo"),
            ],
            "Estándar",
        ).alias("segmento_principal"),
        first_match(
            [(good & (ratio <= 30), "Alto Potencial"), (good & (ratio <= 60), "Medio Potencial"), (ratio > 90, "Saturado")],
            "Bajo Potencial",
        ).alias("potencial_crecimiento"),
        first_match(
            [
                (good & (seg == "PREMIUM"), 1),
                (good & (seg == "CORPORATIVO"), 2),
                (good & (seg == "MASIVO"), 3),
                (bad, 5),
            ],
            4,
        ).alias("prioridad_comercial"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, mean ratio, delay and credit line, and share of customers per main segment."""
    # Means in exact decimals, then half-up rounding (ratios carry two places).
    def mean(c: str, scale: int, places: int) -> Column:
        return F.round(F.avg(F.col(c).cast(f"decimal(30,{scale})")), places).cast("double")

    per = segments.groupBy("segmento_principal").agg(
        F.count(F.lit(1)).alias("total_clientes"),
        mean("credit_utilization_pct", 2, 2).alias("utilizacion_credito_promedio"),
        mean("average_delay", 6, 1).alias("delay_promedio_dias"),
        mean("credit_line", 6, 0).alias("linea_credito_promedio"),
    )
    return share_of_total(per, "total_clientes", "porcentaje_total").orderBy(F.desc("total_clientes"))


def active_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Active customers (keyed, flag true) with credit ratio, tenure in days, location and contact.

    Snapshot times are wall-clock values, so the creation date is the same in any session time zone.
    """
    keep = customers.where(F.col("cust_code").isNotNull() & F.coalesce(F.col("active_flg"), F.lit(False)))
    return keep.select(
        "cust_code", "no_cli", "active_flg", "credit_line",
        credit_ratio().alias("credit_utilization_pct"),
        "created_ts",
        F.datediff(F.lit(as_of), F.to_date("created_ts")).alias("days_since_creation"),
        "district_name", "zone_name", "email_id", "client_phone",
    )


def current_records(records: DataFrame) -> DataFrame:
    """One current record per customer code.

    The latest ``last_modified_ts`` wins (NULL oldest), then the greatest
    credit line, then the greatest available credit (NULL lowest); records
    still tied are identical.  ``max_by`` over that ordering aggregates
    partially before the shuffle, so a code repeated in a large share of the
    rows does not end up whole in one task.
    """
    cols = records.columns
    key = F.struct(
        F.col("last_modified_ts").isNotNull(), F.col("last_modified_ts"),
        F.col("credit_line").isNotNull(), F.col("credit_line"),
        F.col("available_credit").isNotNull(), F.col("available_credit"),
    )
    return (
        records.where(F.col("cust_code").isNotNull())
        .groupBy("cust_code")
        .agg(F.max_by(F.struct(*cols), key).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def merge_snapshot(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the current customer table: one current record per code.

    Customers absent from the snapshot keep their record; merging the same
    snapshot twice gives the same table.
    """
    both = snapshot if current is None else current.unionByName(snapshot.select(*current.columns))
    return current_records(both)


def reconcile_feeds(customers: DataFrame, order_lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer code: its rows in each of three feeds, ordered volume, and how many ways its name is spelled.

    Codes and names are compared as exact text; ``nombres_sin_estilo`` ignores
    case and blanks at either end.  Rows shrink to one for each code and name
    before names are counted, so a customer with most of the rows is no burden.
    """
    counts = ("registros_maestro", "lineas_pedido", "despachos")
    feeds = [
        feed.select(
            "cust_code", "no_cli", *[F.lit(int(c == count)).alias(c) for c in counts],
            (zi("order_qty") if count == "lineas_pedido" else F.lit(0)).cast("decimal(10,2)").alias("volume"),
        )
        for feed, count in zip((customers, order_lines, tickets), counts)
    ]
    names = feeds[0].unionByName(feeds[1]).unionByName(feeds[2]).where(F.col("cust_code").isNotNull())
    names = names.groupBy("cust_code", "no_cli").agg(*[F.sum(c).alias(c) for c in (*counts, "volume")])
    return names.groupBy("cust_code").agg(
        (F.sum("registros_maestro") > 0).alias("en_maestro"),
        *[F.sum(c).alias(c) for c in counts],
        F.sum("volume").cast("decimal(20,2)").alias("volumen_pedido"),
        F.count("no_cli").alias("nombres"),
        F.count_distinct(F.lower(F.trim("no_cli"))).alias("nombres_sin_estilo"),
    )


# --------------------------------------------------------------------------- profile

CLASS_ORDER = ("VIP", "PREMIUM", "CORPORATIVO_A", "FRECUENTE", "CORPORATIVO_B", "REGULAR", "OCASIONAL", "RIESGO")


def latest_month(monthly: DataFrame) -> DataFrame:
    """Each customer's most recent month, over all spellings of its name.

    Volumes and the rates made of them add up over the spellings.  What can't be
    added (zone, share of active days, share of days with alerts) comes from the
    spelling with the most volume, of equals the first by name.
    """
    main = F.min_by(
        F.struct("zona_predominante_mes", "frecuencia_actividad_mes_pct", "porcentaje_dias_con_alertas"),
        F.struct(-F.col("volumen_pedido_mes"), F.col("no_cli")),
    )
    months = monthly.groupBy("cust_code", "periodo_mes").agg(
        F.max("ano_pedido").alias("ano_pedido"),
        F.sum("volumen_pedido_mes").cast("decimal(20,2)").alias("volumen_pedido_mes"),
        F.sum("volumen_entregado_mes").alias("entregado"),
        F.sum("total_pedidos_mes").alias("pedidos"),
        F.sum("pedidos_cumplidos_mes").alias("cumplidos"),
        main.alias("main"),
    )
    latest = months.groupBy("cust_code").agg(F.max_by(F.struct(*months.columns[1:]), "periodo_mes").alias("m"))
    return latest.select("cust_code", "m.*").select(
        "cust_code", "periodo_mes", "ano_pedido", "volumen_pedido_mes", "main.*",
        pct("entregado", "volumen_pedido_mes", 2).alias("eficiencia_entrega_mes_pct"),
        pct("cumplidos", "pedidos", 2).cast("double").alias("tasa_cumplimiento_completo_mes_pct"),
    )


def punctuality_per_customer(punctuality: DataFrame) -> DataFrame:
    """Roll per-plant punctuality up to one row per customer."""
    return punctuality.groupBy("cust_code").agg(
        F.sum("total_ordenes").alias("total_ordenes"),
        F.sum("ordenes_puntuales").alias("ordenes_puntuales"),
    ).withColumn("tasa_puntualidad_pct", pct("ordenes_puntuales", "total_ordenes", 2).cast("double"))


def customer_profile(customers: DataFrame, monthly: DataFrame, punctuality: DataFrame) -> DataFrame:
    """Join segments, latest monthly demand and punctuality into a score, class, status and order.

    Each input is first reduced to one row per customer, so both joins are
    one-to-one on ``cust_code``; customers without activity keep their row.
    """
    base = current_records(customers).select(
        "cust_code", "brand_name", "corporative_segmentation", "active_flg"
    )
    latest = latest_month(monthly).select(
        "cust_code", "volumen_pedido_mes", "eficiencia_entrega_mes_pct", "tasa_cumplimiento_completo_mes_pct",
        "frecuencia_actividad_mes_pct", "porcentaje_dias_con_alertas", "zona_predominante_mes", "ano_pedido",
    )
    punct = punctuality_per_customer(punctuality).select("cust_code", "tasa_puntualidad_pct")
    p = base.join(latest, "cust_code", "left").join(punct, "cust_code", "left")
    on_time = zi("tasa_puntualidad_pct")
    vol = zi("volumen_pedido_mes")
    seg = F.col("corporative_segmentation")
    score = F.round(
        on_time * 0.5 + zi("eficiencia_entrega_mes_pct").cast("double") * 0.3
        + zi("tasa_cumplimiento_completo_mes_pct") * 0.2,
        1,
    )
    klass = first_match(
        [
            ((seg == "PREMIUM") & (on_time >= 90) & (vol >= 1000), "VIP"),
            ((seg == "PREMIUM") & (on_time >= 75), "PREMIUM"),
            ((seg == "CORPORATIVO") & (on_time >= 80), "CORPORATIVO_A"),
            (seg == "CORPORATIVO", "CORPORATIVO_B"),
            ((zi("frecuencia_actividad_mes_pct") >= 80) & (vol >= 300), "FRECUENTE"),
            ((on_time < 50) | (zi("porcentaje_dias_con_alertas") > 50), "RIESGO"),
            (vol < 50, "OCASIONAL"),
        ],
        "REGULAR",
    )
    active = F.coalesce(F.col("active_flg"), F.lit(False))
    out = p.select(
        "cust_code", "brand_name", "corporative_segmentation",
        vol.alias("volumen_pedido_mes"),
        F.col("tasa_puntualidad_pct"),
        F.coalesce("zona_predominante_mes", F.lit("Sin Zona")).alias("zona_principal"),
        score.alias("score_operacional"),
        klass.alias("clasificacion_cliente"),
        F.coalesce(F.col("ano_pedido").cast("string"), F.lit("Sin Actividad")).alias("ultimo_periodo_activo"),
        first_match([(active & (vol > 0), "ACTIVO"), (active, "INACTIVO")], "SUSPENDIDO").alias("estado_cliente"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), F.col("clasificacion_cliente"))
    return out.orderBy(order, F.desc("score_operacional"), F.desc("volumen_pedido_mes"), "cust_code")
