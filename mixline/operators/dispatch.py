"""Dispatch (truck ticket) datasets: cycles, plant performance, OTIF and punctuality.

Every function takes typed tickets (the bronze dispatch table) or a dataset
derived from them and returns a lazy DataFrame.  Aggregations are plain
``groupBy`` with partial (map-side) aggregation; windows are partitioned by a
business key so none runs in a single task on row-level data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions.joins import join_null_safe
from mixline.functions.rules import (
    band_at_least, band_at_most, exact_moments, first_match, month_label, pct, sample_sd, z,
)
from mixline.operators.ranking import ROWS_PER_BUCKET, lead_within

DEFAULT_AS_OF = dt.date(2021, 3, 1)


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double: an exact sum divided once by the count.

    Unlike an average of doubles, the result does not depend on how rows are
    split across tasks or in which order they arrive.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


# --------------------------------------------------------------------------- cycles

CYCLE_CLASSES = ((120, "Rápido"), (180, "Normal"), (240, "Lento"))
LEGS = ("tiempo_a_obra", "tiempo_espera", "tiempo_vaciado", "tiempo_salida", "tiempo_a_planta")


def truck_cycles(tickets: DataFrame, speed_kmh: float = 30.0) -> DataFrame:
    """Per ticket: the five-leg cycle split into productive, transport and idle parts.

    Tickets need a start time, order, truck and plant name.  Missing legs count
    as zero.  Efficiency (pouring share of the cycle) and productivity (m3 per
    cycle minute) are 0 for a zero cycle.  Distance assumes ``speed_kmh`` over
    the transport minutes.
    """
    a, e, v, s, p = (z(c) for c in LEGS)
    cycle = a + e + v + s + p
    transport = a + p
    idle = e + s
    t = tickets.where(
        F.col("start_time").isNotNull()
        & F.col("order_code").isNotNull()
        & F.col("truck_code").isNotNull()
        & F.col("plant_name").isNotNull()
    ).select(
        "order_code", "truck_code", "plant_name", "start_time", "on_job_time", "at_plant_time",
        "delv_qty", "file_date", *LEGS,
        cycle.alias("tiempo_ciclo_total"),
        v.alias("tiempo_productivo"),
        transport.alias("tiempo_transporte"),
        idle.alias("tiempo_no_productivo"),
    )
    cyc = F.col("tiempo_ciclo_total")
    return t.select(
        F.concat_ws(
            "_", F.col("order_code").cast("string"), "truck_code", F.date_format("start_time", "yyyyMMddHHmm")
        ).alias("despacho_id"),
        "order_code", "truck_code", "plant_name",
        F.to_date("start_time").alias("fecha_despacho"),
        "start_time", "on_job_time", "at_plant_time", *LEGS,
        "tiempo_ciclo_total", "tiempo_productivo", "tiempo_transporte", "tiempo_no_productivo",
        F.when(cyc > 0, F.round(F.col("tiempo_productivo") * 100 / cyc, 2))
        .otherwise(0)
        .cast("decimal(20,2)")
        .alias("eficiencia_ciclo"),
        band_at_most(cyc, CYCLE_CLASSES, "Muy Lento").alias("categoria_ciclo"),
        (F.col("tiempo_transporte").cast("double") / 60 * speed_kmh).alias("distancia_estimada"),
        F.when(F.col("tiempo_transporte") > 0, F.lit(speed_kmh)).otherwise(0.0).alias("velocidad_promedio"),
        "delv_qty",
        F.when(cyc > 0, z("delv_qty").cast("double") / cyc.cast("double")).otherwise(0.0).alias("productividad"),
        "file_date",
    )


TRUCK_CYCLE_COLUMNS = (
    "despacho_id", "order_code", "truck_code", "plant_name", "start_time", "tiempo_ciclo_total",
    "tiempo_productivo", "tiempo_transporte", "tiempo_no_productivo", "eficiencia_ciclo",
    "categoria_ciclo", "distancia_estimada", "productividad", "file_date",
)


# --------------------------------------------------------------------------- OTIF

OTIF_KEYS = ("order_code", "order_date", "cust_code", "de_obr", "plant_name", "file_date")


def order_otif(tickets: DataFrame, max_delay_min: float = 30.0, min_fill: Decimal = Decimal("0.95")) -> DataFrame:
    """Per order (and date, customer, site, plant, file date): delay, fill rate and OTIF flags.

    Delay runs from the earliest planned start to the latest arrival on site.
    Fill is delivered over ordered volume, NULL on a zero or NULL divisor.
    Orders are on time when the delay is at most ``max_delay_min`` minutes and
    in full when the fill reaches ``min_fill``; unknown counts as not.
    """
    t = tickets.where(F.col("order_code").isNotNull() & F.col("order_date").isNotNull())
    agg = t.groupBy(
        "order_code", F.to_date("order_date").alias("order_date"), "cust_code", "de_obr", "plant_name", "file_date"
    ).agg(
        F.sum("order_qty").alias("order_qty"),
        F.sum("delv_qty").alias("delv_qty"),
        F.count(F.lit(1)).alias("total_despachos"),
        F.count_if(F.col("delv_qty") >= F.col("order_qty")).alias("despachos_completos"),
        F.min("start_time").alias("planned_delivery_time"),
        F.max("on_job_time").alias("actual_delivery_time"),
    )
    delay = seconds_between("planned_delivery_time", "actual_delivery_time") / 60.0
    has_qty = F.col("order_qty") > 0
    on_time = F.coalesce(F.col("delivery_delay_minutes") <= max_delay_min, F.lit(False))
    in_full = F.coalesce(has_qty & (F.col("delv_qty") >= F.col("order_qty") * F.lit(min_fill)), F.lit(False))
    out = agg.withColumn("delivery_delay_minutes", delay.cast("double")).withColumn(
        "qty_fill_rate",
        F.when(has_qty, F.round(F.col("delv_qty") * 100 / F.col("order_qty"), 2)).cast("double"),
    )
    out = out.withColumn("is_on_time", on_time).withColumn("is_in_full", in_full)
    out = out.withColumn("is_otif", F.col("is_on_time") & F.col("is_in_full"))
    category = first_match(
        [
            (F.col("is_otif"), "Perfect"),
            (~F.col("is_on_time") & F.col("is_in_full"), "Late"),
            (F.col("is_on_time") & ~F.col("is_in_full"), "Short"),
        ],
        "Late&Short",
    )
    return out.withColumn("otif_category", category).select(
        *OTIF_KEYS, "order_qty", "delv_qty", "total_despachos", "despachos_completos",
        "planned_delivery_time", "actual_delivery_time", "delivery_delay_minutes", "qty_fill_rate",
        "is_on_time", "is_in_full", "is_otif", "otif_category",
    )


def share_of_total(counts: DataFrame, count_col: str, out: str, scale: int = 2) -> DataFrame:
    """Add each row's percentage of the column total.

    Only for small summary frames (one row per category): the total is a
    window over the whole frame.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out, pct(count_col, total, scale).cast("double"))


def otif_distribution(otif: DataFrame) -> DataFrame:
    """Orders, mean fill and delay, and share of all orders per OTIF category."""
    # Means are taken in exact decimals (fill rates have two places, delays are whole
    # seconds over 60) so that the half-up rounding is exact.
    seconds = F.round(F.col("delivery_delay_minutes") * 60).cast("decimal(38,0)")
    per = otif.groupBy("otif_category").agg(
        F.count(F.lit(1)).alias("total_ordenes"),
        F.round(F.avg(F.col("qty_fill_rate").cast("decimal(20,2)")), 2).cast("double").alias("fill_rate_promedio"),
        F.round(F.sum(seconds) / (F.count(seconds) * 60), 1).cast("double").alias("delay_promedio_min"),
    )
    return share_of_total(per, "total_ordenes", "porcentaje_total").orderBy(F.desc("total_ordenes"))


def _rate(flag: str) -> Column:
    return pct(F.count_if(flag), F.count(F.lit(1)), 2).cast("double")


def customer_punctuality(otif: DataFrame, as_of: dt.date = DEFAULT_AS_OF, lookback_days: int = 365) -> DataFrame:
    """Trailing-year punctuality per customer and plant, with a class from the OTIF rate."""
    recent = otif.where(F.col("order_date") >= F.date_sub(F.lit(as_of), lookback_days))
    agg = recent.groupBy("cust_code", "plant_name").agg(
        F.count(F.lit(1)).alias("total_ordenes"),
        F.count_if("is_on_time").alias("ordenes_puntuales"),
        F.count_if("is_otif").alias("ordenes_perfectas"),
        F.min("order_date").alias("primera_orden"),
        F.max("order_date").alias("ultima_orden"),
    )
    otif_pct = F.col("ordenes_perfectas") * 100.0 / F.col("total_ordenes")
    return agg.select(
        "cust_code", "plant_name", "total_ordenes", "ordenes_puntuales",
        pct("ordenes_puntuales", "total_ordenes").cast("double").alias("tasa_puntualidad_pct"),
        "ordenes_perfectas",
        pct("ordenes_perfectas", "total_ordenes").cast("double").alias("tasa_otif_pct"),
        band_at_least(otif_pct, ((95, "EXCELENTE"), (85, "BUENO"), (70, "REGULAR")), "NECESITA_MEJORA").alias(
            "categoria_cliente"
        ),
        "primera_orden", "ultima_orden",
        (F.datediff("ultima_orden", "primera_orden") + 1).alias("dias_como_cliente"),
    )


def customer_punctuality_detail(
    otif: DataFrame, as_of: dt.date = DEFAULT_AS_OF, lookback_days: int = 365, recent_days: int = 30
) -> DataFrame:
    """The full trailing-year punctuality dataset per customer and plant (28 columns).

    Adds to :func:`customer_punctuality` the sites and plants served, ticket
    and volume totals, completeness and fill rates, delay mean and deviation,
    a count per OTIF category, orders per day of tenure, the OTIF orders of
    the last ``recent_days`` days as a share of the year's orders, and the
    customer's main plant (most orders; ties to the smallest name), which is
    read from a per-customer-and-plant count, never from line-level rows.
    """
    recent = otif.where(F.col("order_date") >= F.date_sub(F.lit(as_of), lookback_days))
    n = F.count(F.lit(1))
    agg = recent.groupBy("cust_code", "plant_name").agg(
        F.count_distinct("de_obr").alias("obras_atendidas"),
        F.count_distinct("plant_name").alias("plantas_utilizadas"),
        n.alias("total_ordenes"),
        F.sum("total_despachos").alias("total_despachos"),
        F.sum("order_qty").alias("volumen_ordenado_total"),
        F.sum("delv_qty").alias("volumen_entregado_total"),
        F.count_if("is_on_time").alias("ordenes_puntuales"),
        (exact_mean(F.round(F.col("delivery_delay_minutes") * 60).cast("decimal(38,0)")) / 60).alias("_delay"),
        *exact_moments(F.round(F.col("delivery_delay_minutes") * 60).cast("decimal(38,0)"), 0.0, "sec"),
        F.count_if("is_in_full").alias("ordenes_completas"),
        F.avg(F.col("qty_fill_rate").cast("decimal(20,2)")).alias("_fill"),
        F.count_if("is_otif").alias("ordenes_perfectas"),
        *[F.count_if(F.col("otif_category") == c).alias(a) for c, a in (
            ("Perfect", "ordenes_perfect"), ("Late", "ordenes_late"), ("Short", "ordenes_short"),
            ("Late&Short", "ordenes_late_short"))],
        F.min("order_date").alias("primera_orden"),
        F.max("order_date").alias("ultima_orden"),
        F.count_if(F.col("is_otif") & (F.col("order_date") >= F.date_sub(F.lit(as_of), recent_days))).alias("_otif30"),
    )
    main = (
        recent.groupBy("cust_code", "plant_name").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_r", F.row_number().over(
            Window.partitionBy("cust_code").orderBy(F.desc("_n"), F.asc_nulls_last("plant_name"))))
        .where(F.col("_r") == 1)
        .select("cust_code", F.col("plant_name").alias("planta_principal"))
    )
    otif_pct = F.col("ordenes_perfectas") * 100.0 / F.col("total_ordenes")
    tenure = F.datediff("ultima_orden", "primera_orden") + 1
    return join_null_safe(agg, main, ["cust_code"], "left").select(
        "cust_code", "plant_name", "obras_atendidas", "plantas_utilizadas", "total_ordenes", "total_despachos",
        "volumen_ordenado_total", "volumen_entregado_total", "ordenes_puntuales",
        pct("ordenes_puntuales", "total_ordenes").cast("double").alias("tasa_puntualidad_pct"),
        F.round("_delay", 1).alias("delay_promedio_minutos"),
        F.round(sample_sd("sec") / 60, 1).alias("delay_desviacion_std"),
        "ordenes_completas",
        pct("ordenes_completas", "total_ordenes").cast("double").alias("tasa_completitud_pct"),
        F.round("_fill", 2).alias("fill_rate_promedio_pct"),
        "ordenes_perfectas",
        pct("ordenes_perfectas", "total_ordenes").cast("double").alias("tasa_otif_pct"),
        "ordenes_perfect", "ordenes_late", "ordenes_short", "ordenes_late_short",
        band_at_least(otif_pct, ((95, "EXCELENTE"), (85, "BUENO"), (70, "REGULAR")), "NECESITA_MEJORA").alias(
            "categoria_cliente"
        ),
        "primera_orden", "ultima_orden", tenure.alias("dias_como_cliente"),
        F.round(F.col("total_ordenes") / tenure, 2).alias("ordenes_por_dia"),
        pct("_otif30", "total_ordenes").cast("double").alias("otif_ultimos_30_dias"),
        "planta_principal",
        F.current_timestamp().alias("updated_at"),
    )


def site_punctuality(otif: DataFrame) -> DataFrame:
    """Monthly on-time, in-full and OTIF rates per customer site."""
    return otif.groupBy("cust_code", "de_obr", month_label("order_date").alias("periodo_mes")).agg(
        F.count(F.lit(1)).alias("total_ordenes"),
        _rate("is_on_time").alias("tasa_puntualidad_pct"),
        _rate("is_in_full").alias("tasa_completitud_pct"),
        _rate("is_otif").alias("tasa_otif_pct"),
    )


def plant_punctuality(otif: DataFrame) -> DataFrame:
    """Daily on-time, in-full and OTIF rates per plant over orders."""
    return otif.groupBy("plant_name", "order_date").agg(
        F.count(F.lit(1)).alias("total_ordenes"),
        F.sum("total_despachos").alias("total_despachos"),
        _rate("is_on_time").alias("tasa_puntualidad_pct"),
        _rate("is_in_full").alias("tasa_completitud_pct"),
        _rate("is_otif").alias("tasa_otif_pct"),
    )


# --------------------------------------------------------------------------- plants

PLANT_SITE = ("plant_code", "plant_name", "plant_latitud", "plant_longitud")


def plant_daily_service(tickets: DataFrame, shift_minutes: float = 480.0) -> DataFrame:
    """Per plant, day and file date: tickets, reach, volume, four-leg cycle, utilisation and OTIF rate.

    The cycle here has four legs (no leaving leg) and is unknown if any leg is.
    A ticket is OTIF when at least 95 % was delivered and the truck reached the
    site within 30 minutes of the planned start.
    """
    cycle4 = F.col("tiempo_a_obra") + F.col("tiempo_espera") + F.col("tiempo_vaciado") + F.col("tiempo_a_planta")
    ticket_otif = (F.col("delv_qty") >= F.col("order_qty") * F.lit(Decimal("0.95"))) & (
        seconds_between("start_time", "on_job_time") <= 30 * 60
    )
    t = tickets.where(F.col("plant_code").isNotNull()).select(
        *PLANT_SITE,
        F.to_date("order_date").alias("fecha_analisis"),
        "file_date", "order_code", "cust_code", "prod_code", "delv_qty",
        cycle4.alias("cycle"),
        F.coalesce(ticket_otif, F.lit(False)).alias("otif"),
    )
    return t.groupBy(*PLANT_SITE, "fecha_analisis", "file_date").agg(
        F.count(F.lit(1)).alias("total_despachos"),
        F.count_distinct("order_code").alias("total_ordenes"),
        F.count_distinct("cust_code").alias("total_clientes"),
        F.count_distinct("prod_code").alias("productos_despachados"),
        F.sum("delv_qty").alias("volumen_total"),
        exact_mean("delv_qty").alias("volumen_promedio"),
        exact_mean("cycle").alias("tiempo_ciclo_promedio"),
        (exact_mean("cycle") / shift_minutes * 100).alias("utilizacion_camiones"),
        F.count_if("otif").alias("despachos_otif"),
        (F.count_if("otif") * 100.0 / F.count(F.lit(1))).alias("tasa_otif"),
    )


def recent_plant_activity(service: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` busiest plant-days of the last ``days`` days, newest first (a top-k report)."""
    recent = service.where(F.col("fecha_analisis") >= F.date_sub(F.lit(as_of), days))
    top = recent.orderBy(
        F.desc("fecha_analisis"), F.desc("total_despachos"),
        F.asc_nulls_last("plant_code"), F.asc_nulls_last("plant_name"), F.asc_nulls_last("file_date"),
    ).limit(k)
    return top.select(
        "plant_name", "fecha_analisis", "total_despachos", "total_ordenes", "volumen_total",
        F.round("tasa_otif", 1).alias("tasa_otif_pct"),
        F.round("tiempo_ciclo_promedio", 1).alias("tiempo_ciclo_min"),
    )


def speed_mix() -> tuple[tuple[str, Column], ...]:
    """Speed buckets of the cycle; cycles strictly between 120 and 121, or 180 and 181, fall in none."""
    c = F.col("tiempo_ciclo_total")
    return (
        ("porcentaje_despachos_rapidos", c <= 120),
        ("porcentaje_despachos_normales", c.between(121, 180)),
        ("porcentaje_despachos_lentos", c.between(181, 240)),
        ("porcentaje_despachos_muy_lentos", c > 240),
    )


def plant_daily_performance(tickets: DataFrame) -> DataFrame:
    """Per plant and day: 47 columns of volume and cycle statistics, speed mix and classes.

    Tickets need a plant code and name, an order date and a start time.  Legs
    and volumes are zero-filled; coordinates are grouped raw and output
    zero-filled.  The volume gap compares each plant-day's mean ticket volume
    with the mean over all tickets, unfiltered (a scalar aggregate).
    """
    base = tickets.where(
        F.col("plant_code").isNotNull() & F.col("plant_name").isNotNull()
        & F.col("order_date").isNotNull() & F.col("start_time").isNotNull()
    )
    a, e, v, s, p = (z(c) for c in LEGS)
    cycle = a + e + v + s + p
    rows = base.select(
        *PLANT_SITE,
        F.to_date("order_date").alias("fecha_analisis"),
        "order_code", "truck_code", "cust_code", "co_obr", "start_time", "file_date",
        z("delv_qty").alias("vol"),
        *[z(c).alias(c) for c in LEGS],
        cycle.alias("tiempo_ciclo_total"),
        (a + p).alias("transporte"), (e + s).alias("no_productivo"),
        ((a + p).cast("double") / 60 * 30).alias("distancia"),
    )
    n = F.count(F.lit(1))
    agg = rows.groupBy(*PLANT_SITE, "fecha_analisis").agg(
        n.alias("total_despachos"),
        F.count_distinct("order_code").alias("total_ordenes_unicas"),
        F.count_distinct("truck_code").alias("total_camiones_utilizados"),
        F.count_distinct("cust_code").alias("total_clientes_atendidos"),
        F.count_distinct("co_obr").alias("total_obras_atendidas"),
        F.sum("vol").alias("volumen_total_entregado"),
        exact_mean("vol").alias("vol_mean"),
        F.min("vol").alias("volumen_minimo"),
        F.max("vol").alias("volumen_maximo"),
        *exact_moments("vol", 0.0, "vol"),
        *[exact_mean(c).alias(f"m_{c}") for c in LEGS],
        exact_mean("tiempo_ciclo_total").alias("m_ciclo"),
        F.min("tiempo_ciclo_total").alias("tiempo_minimo_ciclo"),
        F.max("tiempo_ciclo_total").alias("tiempo_maximo_ciclo"),
        exact_mean("transporte").alias("m_transporte"),
        exact_mean("no_productivo").alias("m_no_productivo"),
        (exact_mean("transporte") / 60 * 30).alias("distancia_promedio_estimada"),
        *[(F.count_if(cond) * 100.0 / n).alias(name) for name, cond in speed_mix()],
        F.avg(F.hour("start_time")).alias("hora_media"),
        F.min(F.hour("start_time")).alias("hora_inicio_mas_temprana"),
        F.max(F.hour("start_time")).alias("hora_inicio_mas_tardia"),
        F.mode(F.dayofweek("start_time"), deterministic=True).alias("dia_semana_mas_frecuente"),
        F.min("file_date").alias("fecha_primer_registro"),
        F.max("file_date").alias("fecha_ultimo_registro"),
        F.count_distinct("file_date").alias("dias_con_actividad"),
    )
    # The overall mean is a scalar: one aggregate row, read back and used as a literal.
    overall = tickets.agg(exact_mean(z("delv_qty")).alias("m")).first()["m"]
    agg = agg.withColumn("global_mean", F.lit(overall).cast("double"))
    out = agg.select(
        *PLANT_SITE[:2],
        F.coalesce(F.col("plant_latitud"), F.lit(0)).alias("plant_latitud"),
        F.coalesce(F.col("plant_longitud"), F.lit(0)).alias("plant_longitud"),
        month_label("fecha_analisis").alias("periodo_mes"),
        F.year("fecha_analisis").alias("ano"),
        F.month("fecha_analisis").alias("mes"),
        "fecha_analisis", "total_despachos", "total_ordenes_unicas", "total_camiones_utilizados",
        "total_clientes_atendidos", "total_obras_atendidas", "volumen_total_entregado",
        F.round("vol_mean", 2).alias("volumen_promedio_por_despacho"),
        "volumen_minimo", "volumen_maximo",
        F.round(sample_sd("vol"), 2).alias("volumen_desviacion_estandar"),
        F.round("m_tiempo_a_obra", 1).alias("tiempo_promedio_a_obra"),
        F.round("m_tiempo_espera", 1).alias("tiempo_promedio_espera"),
        F.round("m_tiempo_vaciado", 1).alias("tiempo_promedio_vaciado"),
        F.round("m_tiempo_salida", 1).alias("tiempo_promedio_salida"),
        F.round("m_tiempo_a_planta", 1).alias("tiempo_promedio_a_planta"),
        F.round("m_ciclo", 1).alias("tiempo_promedio_ciclo_total"),
        "tiempo_minimo_ciclo", "tiempo_maximo_ciclo",
        F.round("m_transporte", 1).alias("tiempo_promedio_transporte"),
        F.round("m_no_productivo", 1).alias("tiempo_promedio_no_productivo"),
        F.round("m_tiempo_vaciado", 1).alias("tiempo_promedio_productivo"),
        F.round("distancia_promedio_estimada", 2).alias("distancia_promedio_estimada"),
        F.when(F.col("m_ciclo") > 0, F.round(F.col("m_tiempo_vaciado") / F.col("m_ciclo") * 100, 2))
        .otherwise(0.0).alias("eficiencia_promedio_ciclo"),
        F.when(F.col("m_ciclo") > 0, F.round(F.col("vol_mean") / F.col("m_ciclo"), 4))
        .otherwise(0.0).alias("productividad_promedio"),
        *[F.round(name, 2).alias(name) for name, _ in speed_mix()],
        F.round("hora_media", 1).alias("hora_promedio_inicio"),
        "hora_inicio_mas_temprana", "hora_inicio_mas_tardia", "dia_semana_mas_frecuente",
        band_at_most("m_ciclo", ((150, "Planta Eficiente"), (200, "Planta Normal")), "Planta a Mejorar").alias(
            "clasificacion_eficiencia"
        ),
        band_at_least("total_despachos", ((100, "Alto Volumen"), (50, "Volumen Medio")), "Bajo Volumen").alias(
            "clasificacion_volumen"
        ),
        F.round(F.col("vol_mean") - F.col("global_mean"), 2).alias("diferencia_volumen_vs_promedio_general"),
        "fecha_primer_registro", "fecha_ultimo_registro", "dias_con_actividad",
        F.current_timestamp().alias("fecha_calculo"),
    )
    return out


# --------------------------------------------------------------------------- tickets and trucks

def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket code: the copy from the latest file date, then the greatest path.

    Tied copies are exact; the one read last is kept.  The greatest row wins as
    a whole, with what it is compared by in front, so that nothing of it is
    sorted and shuffled twice.  It aggregates partially before the shuffle, so
    even a ticket repeated in a large share of all rows is reduced on each map
    task instead of landing in one task.
    """
    cols, first = tickets.columns, ["file_date", "source_file_path", "_read"]
    best = F.max(F.struct(*first, *[c for c in cols if c not in (*first, "tkt_code")]))
    return (
        tickets.where(F.col("tkt_code").isNotNull())
        .withColumn("_read", F.monotonically_increasing_id())
        .groupBy("tkt_code")
        .agg(best.alias("_row"))
        .select(*[F.col("tkt_code" if c == "tkt_code" else f"_row.{c}").alias(c) for c in cols])
    )


DISTINCT_TICKET_COLUMNS = (
    "tkt_code", "order_code", "plant_code", "truck_code", "delv_qty", "start_time", "file_date", "source_file_path",
)
#: What the datasets over distinct tickets read; the shared table of tickets keeps no more.
TICKET_COLUMNS = (*DISTINCT_TICKET_COLUMNS, "order_qty", "to_job_time", "at_plant_time")


def truck_daily_trips(tickets: DataFrame, rows_per_slice: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per truck and day: trips, delivered volume, minutes out of plant and idle minutes between trips.

    Idle time is the gap from one trip's return to the plant to the next trip's
    departure that day; overlapping trips count 0.  Minutes come from whole
    seconds summed exactly, so they do not depend on row order.  A truck-day
    with more than ``rows_per_slice`` tickets (a placeholder truck code, say)
    is ordered in slices rather than in one task.
    """
    t = tickets.where(
        F.col("truck_code").isNotNull() & F.col("to_job_time").isNotNull() & F.col("at_plant_time").isNotNull()
    ).select("truck_code", "tkt_code", "to_job_time", "at_plant_time", "delv_qty",
             F.to_date("to_job_time").alias("dia"))
    t = lead_within(t, ["truck_code", "dia"], ["to_job_time", "tkt_code"], "to_job_time", "_next_start",
                    rows_per_slice)
    t = t.withColumn("gap", F.greatest(seconds_between("at_plant_time", "_next_start"), F.lit(0)))
    return t.groupBy("truck_code", "dia").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum(z("delv_qty")).alias("volumen"),
        (F.sum(seconds_between("to_job_time", "at_plant_time")) / 60.0).alias("minutos_fuera"),
        (F.coalesce(F.sum("gap"), F.lit(0)) / 60.0).alias("minutos_en_planta"),
    )


def weekday_hour_profile(tickets: DataFrame) -> DataFrame:
    """Tickets per plant, weekday (1 Sunday..7 Saturday) and start hour, and per active day."""
    t = tickets.where(F.col("start_time").isNotNull() & F.col("plant_code").isNotNull())
    agg = t.groupBy(
        "plant_code", F.dayofweek("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct(F.to_date("start_time")).alias("days"))
    return agg.withColumn("tickets_per_day", F.col("tickets") / F.col("days"))


def order_reconciliation(order_lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ordered against dispatched and delivered volume per order code across both feeds.

    Each side is aggregated to one row per order before the full outer join,
    so the join moves one row per order and side.
    """
    ordered = (
        order_lines.where(F.col("order_code").isNotNull())
        .groupBy("order_code")
        .agg(F.sum(z("order_qty")).alias("ordered"))
    )
    sent = (
        tickets.where(F.col("order_code").isNotNull())
        .groupBy("order_code")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum(z("order_qty")).alias("dispatched"),
            F.sum(z("delv_qty")).alias("delivered"),
        )
    )
    both = ordered.join(sent, "order_code", "full_outer")
    return both.select(
        "order_code", "ordered",
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        "dispatched", "delivered",
        first_match(
            [(F.col("tickets").isNull(), "sin_despachos"), (F.col("ordered").isNull(), "sin_pedido")], "ambos"
        ).alias("estado"),
    )


# --------------------------------------------------------------------------- sketches

def approx_plant_month_reach(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct customers, sites and trucks per plant and month."""
    return tickets.groupBy("plant_code", month_label("order_date").alias("periodo_mes")).agg(
        F.approx_count_distinct("cust_code", rsd).alias("clientes_aprox"),
        F.approx_count_distinct("co_obr", rsd).alias("obras_aprox"),
        F.approx_count_distinct("truck_code", rsd).alias("camiones_aprox"),
    )


def cycle_time_quantiles(cycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cycle minutes per plant and month (mergeable sketches)."""
    q = F.percentile_approx(F.col("tiempo_ciclo_total").cast("double"), [0.5, 0.9], accuracy)
    agg = cycles.groupBy("plant_name", month_label("start_time").alias("periodo_mes")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("plant_name", "periodo_mes", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def delivery_delay_quantiles(otif: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of order delay minutes per customer."""
    d = otif.where(F.col("delivery_delay_minutes").isNotNull())
    q = F.percentile_approx("delivery_delay_minutes", [0.5, 0.95], accuracy)
    agg = d.groupBy("cust_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("cust_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
