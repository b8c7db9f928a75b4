"""Customer demand datasets: the daily (68 columns), monthly (81) and quarterly views.

Daily rows group order lines per customer, name, day and site geography.
Monthly rows summarize the *rounded* daily rows per customer and month (means
are means of daily rows, modes count daily rows), and quarterly rows
summarize monthly ones.  Labels are computed from unrounded values except
where the business rounds first (cycle efficiency, diagonal and area).

All ties are pinned: row numbers and running frames order by the rest of the
grain, modes take the smallest value, value lists are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions import geo
from mixline.functions.rules import (
    band_at_least, band_at_most, exact_moments, first_match, quarter_label, sample_sd, z,
)
from mixline.operators.ranking import ROWS_PER_BUCKET, partition_sizes, rank_within
from mixline.workspace import cut_lineage

DAY_KEYS = (
    "cust_code", "no_cli", "fecha_pedido", "mes_pedido", "trimestre_pedido", "ano_pedido",
    "zona_geografica_obra", "cuadrante_obra", "anillo_distancia_obra", "densidad_urbana_obra",
)
MONTH_ZONE = ("cust_code", "zona_geografica_obra", "mes_pedido")
WEEKDAYS = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")


def _legs() -> dict[str, Column]:
    return {
        "t_obra": z("promedio_tiempo_a_obra"),
        "t_espera": z("promedio_tiempo_espera"),
        "t_vaciado": z("promedio_tiempo_vaciado"),
        "t_salida": z("promedio_tiempo_salida"),
        "t_planta": z("promedio_tiempo_a_planta"),
    }


def enrich_lines(lines: DataFrame, city: geo.CityModel = geo.DEFAULT_CITY) -> DataFrame:
    """Per line: calendar parts, site geography, zero-filled measures, fulfilment % and cycle."""
    lat, lon = "obra_latitud", "obra_longitud"
    legs = _legs()
    d = lines.where(F.col("cust_code").isNotNull() & F.col("order_date").isNotNull())
    d = d.withColumns(
        {
            "fecha_pedido": F.to_date("order_date"),
            "zona_geografica_obra": geo.geo_zone(lat, lon, city),
            "cuadrante_obra": geo.geo_quadrant(lat, lon, city),
            "anillo_distancia_obra": geo.distance_ring(lat, lon, city),
            "densidad_urbana_obra": geo.urban_density(lat, lon, city),
            "q_ord": z("order_qty"),
            "q_del": z("delv_qty"),
            **legs,
        }
    )
    return d.withColumns(
        {
            "mes_pedido": F.trunc("fecha_pedido", "month"),
            "trimestre_pedido": F.trunc("fecha_pedido", "quarter"),
            "ano_pedido": F.year("fecha_pedido"),
            "cumplimiento": F.when(F.col("q_ord") > 0, F.col("q_del") * 100 / F.col("q_ord")).otherwise(0),
            "ciclo": sum((F.col(c) for c in legs), F.lit(0)),
        }
    )


def _sorted_list(c: Column, max_len: int | None = None) -> Column:
    joined = F.array_join(F.sort_array(F.collect_set(c)), ", ")
    return F.substring(joined, 1, max_len) if max_len else joined


def _distinct(c: str) -> Column:
    """An exact distinct count from the values of a day group; unlike ``count_distinct`` it does not multiply the rows."""
    return F.size(F.collect_set(c)).cast("bigint")


def aggregate_daily(enriched: DataFrame) -> DataFrame:
    """Counts, distinct counts, volumes, fulfilment buckets, leg means and footprint per day group."""
    n = F.count(F.lit(1))
    # A group has few lines, so the lines are shuffled as they are: partial sets and sums would be larger.
    # Shuffled by the month's keys, the groups need no other shuffle for the month's running totals.
    return enriched.repartition(*MONTH_ZONE).groupBy(*DAY_KEYS).agg(
        n.alias("total_pedidos_dia"),
        _distinct("order_code").alias("ordenes_unicas_dia"),
        _distinct("co_obr").alias("obras_dia"),
        _distinct("prod_code").alias("productos_diferentes_dia"),
        _distinct("proj_code").alias("proyectos_diferentes_dia"),
        F.sum("q_ord").alias("volumen_pedido_dia"),
        F.sum("q_del").alias("volumen_entregado_dia"),
        F.avg("q_ord").alias("m_ord"),
        F.avg("q_del").alias("m_del"),
        F.avg("cumplimiento").alias("m_cumpl"),
        F.count_if(F.col("cumplimiento") >= 100).alias("pedidos_cumplidos_completos"),
        F.count_if(F.col("cumplimiento") >= 95).alias("pedidos_casi_completos"),
        F.count_if(F.col("cumplimiento") < 80).alias("pedidos_con_faltante"),
        F.count_if(F.col("q_del") == 0).alias("pedidos_no_entregados"),
        _sorted_list(F.col("short_prod_descr"), 200).alias("muestra_productos_utilizados"),
        _sorted_list(F.col("tamano_de_carga").cast("string")).alias("tamanos_carga_utilizados"),
        _sorted_list(F.col("elemento")).alias("elementos_utilizados"),
        _sorted_list(F.col("proj_code").cast("string"), 100).alias("muestra_proyectos_atendidos"),
        *[F.avg(c).alias(f"m_{c}") for c in ("t_obra", "t_espera", "t_vaciado", "t_salida", "t_planta", "ciclo")],
        F.avg("frecuencia").alias("m_frec"),
        F.min("frecuencia").alias("frecuencia_minima"),
        F.max("frecuencia").alias("frecuencia_maxima"),
        F.avg("obra_latitud").alias("lat_avg"),
        F.avg("obra_longitud").alias("lon_avg"),
        F.min("obra_latitud").alias("latitud_min_obras"),
        F.max("obra_latitud").alias("latitud_max_obras"),
        F.min("obra_longitud").alias("longitud_min_obras"),
        F.max("obra_longitud").alias("longitud_max_obras"),
        *exact_moments("obra_latitud", geo.DEFAULT_CITY.centre_lat, "lat"),
        *exact_moments("obra_longitud", geo.DEFAULT_CITY.centre_lon, "lon"),
        F.max("file_date").alias("file_date"),
    )


def with_month_totals(groups: DataFrame) -> DataFrame:
    """Add each customer's running lines and volume within a zone and month."""
    month_zone = (
        Window.partitionBy(*MONTH_ZONE)
        .orderBy("fecha_pedido", "no_cli", "cuadrante_obra", "anillo_distancia_obra", "densidad_urbana_obra")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return groups.withColumns(
        {
            "pedidos_acumulados_mes_zona": F.sum("total_pedidos_dia").over(month_zone),
            "volumen_acumulado_mes_zona": F.sum("volumen_pedido_dia").over(month_zone),
        }
    )


def daily_demand(lines: DataFrame, city: geo.CityModel = geo.DEFAULT_CITY) -> DataFrame:
    """The 68-column daily demand dataset per customer, name, day, zone, quadrant, ring and density."""
    # Stored once: the ranking below sizes its zone-day groups before ranking them.
    g = cut_lineage(with_month_totals(aggregate_daily(enrich_lines(lines, city))))
    n = F.col("total_pedidos_dia")
    # Without both coordinates there is no rectangle around the day's sites.
    has_geo = F.col("lat_avg").isNotNull() & F.col("lon_avg").isNotNull()
    h = F.lit(geo.KM_PER_DEGREE) * (F.col("latitud_max_obras") - F.col("latitud_min_obras")).cast("double")
    w = (
        F.lit(geo.KM_PER_DEGREE)
        * (F.col("longitud_max_obras") - F.col("longitud_min_obras")).cast("double")
        * F.cos(F.radians(((F.col("latitud_max_obras") + F.col("latitud_min_obras")) / 2).cast("double")))
    )
    g = g.withColumns(
        {
            "sd_lat": sample_sd("lat"),
            "sd_lon": sample_sd("lon"),
        }
    ).withColumn("dispersion", F.coalesce("sd_lat", F.lit(0.0)) + F.coalesce("sd_lon", F.lit(0.0)))
    g = g.withColumns(
        {
            "area": F.when(has_geo, F.round(h * w, 2)).otherwise(0.0),
            "diag": F.when(has_geo, F.round(F.sqrt(h * h + w * w), 2)).otherwise(0.0),
            "ef_ciclo": F.when(F.col("m_ciclo") > 0, F.round(F.col("m_t_vaciado") / F.col("m_ciclo") * 100, 2))
            .otherwise(F.lit(0).cast("decimal(20,2)")),
        }
    )
    zone_day = ["zona_geografica_obra", "fecha_pedido"]
    g = rank_within(g, zone_day, "volumen_pedido_dia",
                    ["cust_code", "no_cli", "cuadrante_obra", "anillo_distancia_obra", "densidad_urbana_obra"],
                    "ranking_cliente_dia_zona")
    totals = g.groupBy(*zone_day).agg(F.sum("volumen_pedido_dia").alias("_zone_total"))
    g = g.join(totals, zone_day)
    zone_total = F.col("_zone_total")
    m_cumpl = F.col("m_cumpl")
    alert = first_match(
        [
            (F.col("pedidos_no_entregados") > 0, "ALERTA: Pedidos no entregados"),
            (m_cumpl < 70, "ALERTA: Bajo cumplimiento"),
            (F.col("pedidos_con_faltante") > n / 2, "ALERTA: Muchos faltantes"),
            (F.col("m_ciclo") > 400, "ALERTA: Ciclos muy largos"),
            (n > 20, "ALERTA: Sobrecarga operativa"),
            (F.col("ef_ciclo") < 15, "ALERTA: Baja eficiencia ciclo"),
            (F.col("diag") > 50, "ALERTA: Obras muy dispersas geográficamente"),
            (F.col("area") > 100, "ALERTA: Área de cobertura muy amplia"),
            (F.col("zona_geografica_obra") == "ZONA_SIN_COORDENADAS", "ALERTA: Faltan coordenadas geográficas"),
        ],
        "OPERACION_NORMAL",
    )
    return g.select(
        *DAY_KEYS[:3],
        F.col("mes_pedido").cast("timestamp_ntz").alias("mes_pedido"),
        F.col("trimestre_pedido").cast("timestamp_ntz").alias("trimestre_pedido"),
        "ano_pedido", *DAY_KEYS[6:],
        "total_pedidos_dia", "ordenes_unicas_dia", "obras_dia", "productos_diferentes_dia",
        "proyectos_diferentes_dia",
        F.lit(1).cast("bigint").alias("zonas_diferentes_dia"),
        F.lit(1).cast("bigint").alias("cuadrantes_diferentes_dia"),
        "volumen_pedido_dia", "volumen_entregado_dia",
        F.round("m_ord", 2).alias("volumen_promedio_pedido"),
        F.round("m_del", 2).alias("volumen_promedio_entregado"),
        F.round(m_cumpl, 2).alias("cumplimiento_promedio_dia"),
        "pedidos_cumplidos_completos", "pedidos_casi_completos", "pedidos_con_faltante", "pedidos_no_entregados",
        F.round(F.col("pedidos_cumplidos_completos") * 100 / n, 2).alias("tasa_cumplimiento_completo_pct"),
        F.when(F.col("volumen_pedido_dia") > 0,
               F.round(F.col("volumen_entregado_dia") * 100 / F.col("volumen_pedido_dia"), 2))
        .otherwise(F.lit(0).cast("decimal(20,2)")).alias("eficiencia_entrega_pct"),
        F.lit("CONCENTRADO_ZONA_UNICA").alias("patron_concentracion_geografica"),
        band_at_most(
            "dispersion",
            ((0.01, "DISPERSION_MUY_BAJA"), (0.05, "DISPERSION_BAJA"), (0.1, "DISPERSION_MEDIA"),
             (0.2, "DISPERSION_ALTA")),
            "DISPERSION_MUY_ALTA",
        ).alias("categoria_dispersion_geografica"),
        first_match(
            [
                (F.col("densidad_urbana_obra") == "DENSIDAD_ALTA_COMERCIAL", "CLIENTE_ZONA_COMERCIAL"),
                (F.col("densidad_urbana_obra") == "DENSIDAD_MEDIA_RESIDENCIAL", "CLIENTE_ZONA_RESIDENCIAL"),
                (F.col("densidad_urbana_obra") == "DENSIDAD_BAJA_PERIFERICA", "CLIENTE_ZONA_PERIFERICA"),
            ],
            "CLIENTE_ZONA_MIXTA",
        ).alias("perfil_cliente_por_zona"),
        first_match(
            [
                (F.col("anillo_distancia_obra") == "ANILLO_CENTRO_5KM", "CLIENTE_CENTRO_CIUDAD"),
                (F.col("anillo_distancia_obra") == "ANILLO_MEDIO_10KM", "CLIENTE_ZONA_INTERMEDIA"),
                (F.col("anillo_distancia_obra") == "ANILLO_EXTERIOR_20KM", "CLIENTE_ZONA_EXTERIOR"),
            ],
            "CLIENTE_ZONA_LEJANA",
        ).alias("perfil_cliente_por_distancia"),
        band_at_least(n, ((10, "DIA_INTENSIVO"), (5, "DIA_ALTO"), (3, "DIA_MODERADO"), (2, "DIA_BAJO")),
                      "DIA_MINIMAL").alias("intensidad_dia"),
        band_at_least("volumen_pedido_dia", ((1000, "VOLUMEN_ALTO"), (500, "VOLUMEN_MEDIO"), (100, "VOLUMEN_BAJO")),
                      "VOLUMEN_MINIMAL").alias("categoria_volumen_dia"),
        band_at_least(
            "productos_diferentes_dia",
            ((5, "ALTA_DIVERSIDAD_PRODUCTOS"), (3, "MEDIA_DIVERSIDAD_PRODUCTOS"), (2, "BAJA_DIVERSIDAD_PRODUCTOS")),
            "SIN_DIVERSIDAD_PRODUCTOS",
        ).alias("diversidad_productos"),
        "muestra_productos_utilizados", "tamanos_carga_utilizados", "elementos_utilizados",
        "muestra_proyectos_atendidos",
        F.round("m_t_obra", 1).alias("tiempo_obra_promedio"),
        F.round("m_t_espera", 1).alias("tiempo_espera_promedio"),
        F.round("m_t_vaciado", 1).alias("tiempo_vaciado_promedio"),
        F.round("m_t_salida", 1).alias("tiempo_salida_promedio"),
        F.round("m_t_planta", 1).alias("tiempo_retorno_promedio"),
        F.round("m_ciclo", 1).alias("ciclo_total_promedio"),
        F.round("m_frec", 1).alias("frecuencia_promedio_dia"),
        "frecuencia_minima", "frecuencia_maxima",
        F.col("ef_ciclo").alias("eficiencia_ciclo_promedio_pct"),
        F.round("lat_avg", 6).alias("latitud_promedio_obras"),
        F.round("lon_avg", 6).alias("longitud_promedio_obras"),
        "latitud_min_obras", "latitud_max_obras", "longitud_min_obras", "longitud_max_obras",
        F.round(F.coalesce("sd_lat", F.lit(0.0)), 6).alias("dispersion_latitud"),
        F.round(F.coalesce("sd_lon", F.lit(0.0)), 6).alias("dispersion_longitud"),
        F.col("area").alias("area_cobertura_aproximada_km2"),
        F.col("diag").alias("distancia_maxima_entre_obras_km"),
        "pedidos_acumulados_mes_zona", "volumen_acumulado_mes_zona",
        "ranking_cliente_dia_zona",
        F.when(zone_total > 0, F.round(F.col("volumen_pedido_dia") * 100 / zone_total, 2))
        .alias("participacion_cliente_zona_dia_pct"),
        F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek("fecha_pedido")).alias("dia_semana_nombre"),
        first_match(
            [
                ((m_cumpl >= 98) & (n >= 3), "PERFORMANCE_EXCELENTE"),
                ((m_cumpl >= 90) & (n >= 2), "PERFORMANCE_BUENA"),
                (m_cumpl >= 80, "PERFORMANCE_REGULAR"),
                (m_cumpl >= 60, "PERFORMANCE_DEFICIENTE"),
            ],
            "PERFORMANCE_CRITICA",
        ).alias("categoria_performance"),
        alert.alias("alerta_operacional"),
        "file_date",
        F.current_timestamp().alias("created_at"),
    )


# --------------------------------------------------------------------------- monthly

MONTH_KEYS = ("cust_code", "no_cli", "ano_pedido", "mes_numero")
MODES = {
    "zona_predominante_mes": "zona_geografica_obra",
    "cuadrante_predominante_mes": "cuadrante_obra",
    "anillo_predominante_mes": "anillo_distancia_obra",
    "densidad_predominante_mes": "densidad_urbana_obra",
    "perfil_zona_predominante_mes": "perfil_cliente_por_zona",
    "perfil_distancia_predominante_mes": "perfil_cliente_por_distancia",
    "patron_concentracion_predominante": "patron_concentracion_geografica",
    "dispersion_predominante": "categoria_dispersion_geografica",
    "intensidad_predominante_mes": "intensidad_dia",
    "categoria_volumen_predominante_mes": "categoria_volumen_dia",
    "performance_predominante_mes": "categoria_performance",
    "diversidad_productos_predominante": "diversidad_productos",
    "dia_semana_mas_activo": "dia_semana_nombre",
    "tipo_alerta_predominante": "alerta_operacional",
}


def _distinct(c: str) -> Column:
    """Distinct count over a customer-month's daily rows (bounded by days x labels)."""
    return F.size(F.collect_set(c))


def monthly_demand(daily: DataFrame) -> DataFrame:
    """The 81-column monthly dataset: totals, rates, growth, trends, rankings, shares, modes and labels."""
    d = daily.withColumn("mes_numero", F.month("fecha_pedido"))
    # The calendar bounds a customer's month, so its days are shuffled as they are: partial modes would be larger.
    agg = d.repartition(*MONTH_KEYS).groupBy(*MONTH_KEYS).agg(
        _distinct("fecha_pedido").alias("dias_activos_mes"),
        F.sum("total_pedidos_dia").alias("total_pedidos_mes"),
        F.sum("ordenes_unicas_dia").alias("total_ordenes_mes"),
        F.sum("obras_dia").alias("total_obras_mes"),
        F.sum("productos_diferentes_dia").alias("total_productos_mes"),
        F.sum("proyectos_diferentes_dia").alias("total_proyectos_mes"),
        F.sum("volumen_pedido_dia").alias("volumen_pedido_mes"),
        F.sum("volumen_entregado_dia").alias("volumen_entregado_mes"),
        F.avg("volumen_promedio_pedido").alias("m_vol_ped"),
        F.avg("volumen_promedio_entregado").alias("m_vol_ent"),
        F.avg("cumplimiento_promedio_dia").alias("m_cumpl"),
        F.sum("pedidos_cumplidos_completos").alias("pedidos_cumplidos_mes"),
        F.sum("pedidos_casi_completos").alias("pedidos_casi_completos_mes"),
        F.sum("pedidos_con_faltante").alias("pedidos_con_faltante_mes"),
        F.sum("pedidos_no_entregados").alias("pedidos_no_entregados_mes"),
        *[F.mode(src, deterministic=True).alias(out) for out, src in MODES.items()],
        _distinct("zona_geografica_obra").alias("zonas_diferentes_mes"),
        _distinct("cuadrante_obra").alias("cuadrantes_diferentes_mes"),
        _distinct("anillo_distancia_obra").alias("anillos_diferentes_mes"),
        _distinct("densidad_urbana_obra").alias("densidades_diferentes_mes"),
        F.avg(F.col("area_cobertura_aproximada_km2").cast("decimal(20,2)")).alias("m_area"),
        F.max("area_cobertura_aproximada_km2").alias("area_maxima_cobertura_mes"),
        F.avg(F.col("distancia_maxima_entre_obras_km").cast("decimal(20,2)")).alias("m_diag"),
        F.max("distancia_maxima_entre_obras_km").alias("distancia_maxima_obras_mes"),
        F.avg("latitud_promedio_obras").alias("m_lat"),
        F.avg("longitud_promedio_obras").alias("m_lon"),
        F.avg("tiempo_obra_promedio").alias("m_obra"),
        F.avg("tiempo_espera_promedio").alias("m_espera"),
        F.avg("tiempo_vaciado_promedio").alias("m_vaciado"),
        F.avg("ciclo_total_promedio").alias("m_ciclo"),
        F.avg("eficiencia_entrega_pct").alias("m_eficiencia"),
        F.count_if(F.col("alerta_operacional") != "OPERACION_NORMAL").alias("dias_con_alertas_mes"),
        F.min("fecha_pedido").alias("primera_fecha_actividad_mes"),
        F.max("fecha_pedido").alias("ultima_fecha_actividad_mes"),
    )
    days = F.greatest(F.col("dias_activos_mes"), F.lit(1))
    month_len = F.when(F.col("mes_numero") == 2, 28).otherwise(F.dayofmonth(F.last_day(F.col("_first"))))
    agg = agg.withColumns(
        {
            "_first": F.make_date("ano_pedido", "mes_numero", F.lit(1)),
            "periodo_mes": F.concat(F.col("ano_pedido").cast("string"), F.lit("-"),
                                    F.lpad(F.col("mes_numero").cast("string"), 2, "0")),
            "trimestre_numero": F.quarter(F.make_date("ano_pedido", "mes_numero", F.lit(1))),
        }
    )
    agg = agg.withColumns(
        {
            "periodo_trimestre": quarter_label("_first"),
            "frecuencia_actividad_mes_pct": F.round(F.col("dias_activos_mes") * 100.0 / month_len, 2),
            "eficiencia_entrega_mes_pct": F.when(
                F.col("volumen_pedido_mes") > 0,
                F.round(F.col("volumen_entregado_mes") * 100 / F.col("volumen_pedido_mes"), 2),
            ).otherwise(F.lit(0).cast("decimal(20,2)")),
            "tasa_cumplimiento_completo_mes_pct": F.when(
                F.col("total_pedidos_mes") > 0,
                F.round(F.col("pedidos_cumplidos_mes") * 100.0 / F.col("total_pedidos_mes"), 2),
            ).otherwise(0.0),
            "porcentaje_dias_con_alertas": F.round(F.col("dias_con_alertas_mes") * 100.0 / days, 2),
        }
    )
    agg = cut_lineage(agg)
    cust = Window.partitionBy("cust_code").orderBy("periodo_mes", "no_cli")
    cust_year = Window.partitionBy("cust_code", "ano_pedido").orderBy("periodo_mes", "no_cli").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ped, vol = F.col("total_pedidos_mes"), F.col("volumen_pedido_mes")
    out = agg.withColumns(
        {
            "crecimiento_pedidos_mes_pct": _growth(ped, F.lag(ped, 1).over(cust)),
            "crecimiento_volumen_mes_pct": _growth(vol, F.lag(vol, 1).over(cust)),
            "crecimiento_pedidos_ano_pct": _growth(ped, F.lag(ped, 12).over(cust)),
            "crecimiento_volumen_ano_pct": _growth(vol, F.lag(vol, 12).over(cust)),
            "promedio_movil_3m_pedidos": F.round(F.avg(ped).over(cust.rowsBetween(-2, 0)), 2),
            "promedio_movil_3m_volumen": F.round(F.avg(vol).over(cust.rowsBetween(-2, 0)), 2),
            "pedidos_acumulados_ano": F.sum(ped).over(cust_year),
            "volumen_acumulado_ano": F.sum(vol).over(cust_year),
        }
    )
    by_month = partition_sizes(agg, ["periodo_mes"], ROWS_PER_BUCKET)
    by_zone = partition_sizes(agg, ["periodo_mes", "zona_predominante_mes"], ROWS_PER_BUCKET)
    for name, score in (
        ("ranking_pedidos_general_mes", "total_pedidos_mes"),
        ("ranking_volumen_general_mes", "volumen_pedido_mes"),
        ("ranking_eficiencia_general_mes", "eficiencia_entrega_mes_pct"),
        ("ranking_cumplimiento_general_mes", "tasa_cumplimiento_completo_mes_pct"),
    ):
        out = rank_within(out, ["periodo_mes"], score, ["cust_code", "no_cli"], name, sizes=by_month)
    out = rank_within(out, ["periodo_mes", "zona_predominante_mes"], "volumen_pedido_mes", ["cust_code", "no_cli"],
                      "ranking_volumen_zona_predominante_mes", sizes=by_zone)
    month_totals = agg.groupBy("periodo_mes").agg(F.sum(ped).alias("_m_ped"), F.sum(vol).alias("_m_vol"))
    zone_totals = agg.groupBy("periodo_mes", "zona_predominante_mes").agg(F.sum(vol).alias("_z_vol"))
    out = out.join(F.broadcast(month_totals), "periodo_mes").join(
        F.broadcast(zone_totals), ["periodo_mes", "zona_predominante_mes"], "left"
    )
    tier = first_match(
        [
            ((F.col("ranking_volumen_general_mes") <= 10) & (F.col("frecuencia_actividad_mes_pct") >= 80),
             "CLIENTE_ESTRATEGICO_A+"),
            ((F.col("ranking_volumen_general_mes") <= 20) & (F.col("frecuencia_actividad_mes_pct") >= 60),
             "CLIENTE_ESTRATEGICO_A"),
            ((F.col("ranking_volumen_general_mes") <= 50) & (F.col("frecuencia_actividad_mes_pct") >= 40),
             "CLIENTE_IMPORTANTE_B+"),
            ((F.col("ranking_volumen_general_mes") <= 100) & (F.col("frecuencia_actividad_mes_pct") >= 20),
             "CLIENTE_IMPORTANTE_B"),
            (F.col("frecuencia_actividad_mes_pct") >= 30, "CLIENTE_REGULAR_C+"),
            (F.col("frecuencia_actividad_mes_pct") >= 10, "CLIENTE_REGULAR_C"),
        ],
        "CLIENTE_OCASIONAL_D",
    )
    growth = band_at_least(
        "crecimiento_volumen_ano_pct",
        ((50, "CRECIMIENTO_ACELERADO"), (20, "CRECIMIENTO_ALTO"), (5, "CRECIMIENTO_MODERADO"),
         (-5, "CRECIMIENTO_ESTABLE"), (-20, "DECRECIMIENTO_MODERADO")),
        "DECRECIMIENTO_ALTO",
    )
    ef, fr, al = (F.col("eficiencia_entrega_mes_pct"), F.col("tasa_cumplimiento_completo_mes_pct"),
                  F.col("porcentaje_dias_con_alertas"))
    health = first_match(
        [
            ((ef >= 95) & (fr >= 90) & (al <= 10), "SALUD_EXCELENTE"),
            ((ef >= 85) & (fr >= 80) & (al <= 20), "SALUD_BUENA"),
            ((ef >= 70) & (fr >= 70) & (al <= 40), "SALUD_REGULAR"),
            ((ef >= 50) & (fr >= 50), "SALUD_DEFICIENTE"),
        ],
        "SALUD_CRITICA",
    )
    return out.select(
        "cust_code", "no_cli", "ano_pedido", "mes_numero", "periodo_mes", "trimestre_numero", "periodo_trimestre",
        "dias_activos_mes", "total_pedidos_mes", "total_ordenes_mes", "total_obras_mes", "total_productos_mes",
        "total_proyectos_mes", "volumen_pedido_mes", "volumen_entregado_mes",
        F.round("m_vol_ped", 2).alias("volumen_promedio_pedido_mes"),
        F.round("m_vol_ent", 2).alias("volumen_promedio_entregado_mes"),
        F.round(ped / days, 2).alias("pedidos_promedio_por_dia_activo"),
        F.round(vol / days, 2).alias("volumen_promedio_por_dia_activo"),
        F.round(F.col("total_obras_mes") / days, 2).alias("obras_promedio_por_dia_activo"),
        "frecuencia_actividad_mes_pct",
        F.round("m_cumpl", 2).alias("cumplimiento_promedio_mes"),
        "eficiencia_entrega_mes_pct", "tasa_cumplimiento_completo_mes_pct",
        "pedidos_cumplidos_mes", "pedidos_casi_completos_mes", "pedidos_con_faltante_mes",
        "pedidos_no_entregados_mes",
        "crecimiento_pedidos_mes_pct", "crecimiento_volumen_mes_pct", "crecimiento_pedidos_ano_pct",
        "crecimiento_volumen_ano_pct", "promedio_movil_3m_pedidos", "promedio_movil_3m_volumen",
        "pedidos_acumulados_ano", "volumen_acumulado_ano",
        "zona_predominante_mes", "cuadrante_predominante_mes", "anillo_predominante_mes",
        "densidad_predominante_mes", "perfil_zona_predominante_mes", "perfil_distancia_predominante_mes",
        "zonas_diferentes_mes", "cuadrantes_diferentes_mes", "anillos_diferentes_mes", "densidades_diferentes_mes",
        "patron_concentracion_predominante", "dispersion_predominante",
        F.round("m_area", 2).alias("area_promedio_cobertura_mes"), "area_maxima_cobertura_mes",
        F.round("m_diag", 2).alias("distancia_promedio_maxima_mes"), "distancia_maxima_obras_mes",
        F.round("m_lat", 6).alias("latitud_centro_gravedad_mes"),
        F.round("m_lon", 6).alias("longitud_centro_gravedad_mes"),
        F.round("m_obra", 1).alias("tiempo_obra_promedio_mes"),
        F.round("m_espera", 1).alias("tiempo_espera_promedio_mes"),
        F.round("m_vaciado", 1).alias("tiempo_vaciado_promedio_mes"),
        F.round("m_ciclo", 1).alias("ciclo_total_promedio_mes"),
        F.round("m_eficiencia", 2).alias("eficiencia_promedio_mes"),
        "ranking_pedidos_general_mes", "ranking_volumen_general_mes", "ranking_eficiencia_general_mes",
        "ranking_cumplimiento_general_mes", "ranking_volumen_zona_predominante_mes",
        F.when(F.col("_m_ped") > 0, F.round(ped * 100.0 / F.col("_m_ped"), 3)).alias(
            "participacion_pedidos_mercado_pct"),
        F.when(F.col("_m_vol") > 0, F.round(vol * 100 / F.col("_m_vol"), 3)).alias(
            "participacion_volumen_mercado_pct"),
        F.when(F.col("_z_vol") > 0, F.round(vol * 100 / F.col("_z_vol"), 2)).alias(
            "participacion_volumen_zona_predominante_pct"),
        "intensidad_predominante_mes", "categoria_volumen_predominante_mes", "performance_predominante_mes",
        "diversidad_productos_predominante", "dia_semana_mas_activo", "dias_con_alertas_mes",
        "porcentaje_dias_con_alertas", "tipo_alerta_predominante",
        tier.alias("segmentacion_estrategica"),
        growth.alias("clasificacion_crecimiento"),
        health.alias("salud_cliente"),
        "primera_fecha_actividad_mes", "ultima_fecha_actividad_mes",
        F.current_timestamp().alias("fecha_calculo"),
    )


def _growth(now: Column, before: Column) -> Column:
    return F.when(before > 0, F.round((now - before) * 100.0 / before, 2))


def quarterly_demand(monthly: DataFrame) -> DataFrame:
    """Per customer, name and quarter: active months, totals, mean rates and modal labels."""
    return monthly.groupBy(
        "cust_code", "no_cli", "ano_pedido", "trimestre_numero", "periodo_trimestre"
    ).agg(
        F.size(F.collect_set("mes_numero")).alias("meses_activos_trimestre"),
        F.sum("total_pedidos_mes").alias("total_pedidos_trimestre"),
        F.sum("volumen_pedido_mes").alias("volumen_pedido_trimestre"),
        F.sum("volumen_entregado_mes").alias("volumen_entregado_trimestre"),
        F.avg("eficiencia_entrega_mes_pct").alias("eficiencia_promedio_trimestre"),
        F.avg(F.col("tasa_cumplimiento_completo_mes_pct").cast("decimal(20,2)"))
        .cast("double").alias("cumplimiento_promedio_trimestre"),
        F.mode("zona_predominante_mes", deterministic=True).alias("zona_predominante_trimestre"),
        F.mode("segmentacion_estrategica", deterministic=True).alias("segmentacion_predominante_trimestre"),
        F.mode("salud_cliente", deterministic=True).alias("salud_predominante_trimestre"),
    ).withColumn("fecha_calculo", F.current_timestamp())
