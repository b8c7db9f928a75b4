"""Order-line datasets: site geography, zone-day rankings, running totals, shares and cohorts.

Inputs are typed order lines (the bronze order table).  Lines without a
customer or an order date carry no demand and are dropped by
:func:`demand_lines`; repeated lines count each time, as the files deliver
them.  Every aggregation runs per business key; per-month rankings run over
customer-month rows in score ranges, never as one task per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions import geo
from mixline.functions.rules import month_label, pct, z
from mixline.operators.ranking import rank_within
from mixline.workspace import cut_lineage

SITE = ("co_obr", "obra_latitud", "obra_longitud")


def demand_lines(lines: DataFrame, city: geo.CityModel = geo.DEFAULT_CITY) -> DataFrame:
    """Lines with a customer and a date, with their day and site zone."""
    return lines.where(F.col("cust_code").isNotNull() & F.col("order_date").isNotNull()).withColumns(
        {
            "fecha_pedido": F.to_date("order_date"),
            "zona_geografica_obra": geo.geo_zone("obra_latitud", "obra_longitud", city),
        }
    )


def distinct_sites(lines: DataFrame) -> DataFrame:
    """Distinct (site code, latitude, longitude); NULL equals NULL."""
    return lines.select(*SITE).distinct()


def site_zone_ring(lines: DataFrame, city: geo.CityModel = geo.DEFAULT_CITY) -> DataFrame:
    """Each distinct site with its geographic zone, distance ring and distance from the centre."""
    lat, lon = "obra_latitud", "obra_longitud"
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return distinct_sites(lines).select(
        *SITE,
        geo.geo_zone(lat, lon, city).alias("zona_geografica_obra"),
        geo.distance_ring(lat, lon, city).alias("anillo_distancia_obra"),
        F.when(known, geo.distance_km(lat, lon, city)).alias("distancia_km"),
    )


def site_quadrant_density(lines: DataFrame, city: geo.CityModel = geo.DEFAULT_CITY) -> DataFrame:
    """Each distinct site with its quadrant around the centre and its urban density class."""
    lat, lon = "obra_latitud", "obra_longitud"
    return distinct_sites(lines).select(
        *SITE,
        geo.geo_quadrant(lat, lon, city).alias("cuadrante_obra"),
        geo.urban_density(lat, lon, city).alias("densidad_urbana_obra"),
    )


def customer_zone_days(lines: DataFrame) -> DataFrame:
    """Lines and ordered volume per customer, zone and day."""
    return demand_lines(lines).groupBy("cust_code", "zona_geografica_obra", "fecha_pedido").agg(
        F.count(F.lit(1)).alias("total_pedidos_dia"),
        F.sum(z("order_qty")).alias("volumen_pedido_dia"),
    )


def daily_zone_ranking(lines: DataFrame) -> DataFrame:
    """Customers ranked by ordered volume within each zone and day, with their share of it.

    Zone-day totals are an aggregate joined back; the rank runs in score ranges
    (see :func:`mixline.operators.ranking.rank_within`), so a zone-day with very
    many customers is not ranked in one task.
    """
    days = cut_lineage(customer_zone_days(lines))
    zone_day = ["zona_geografica_obra", "fecha_pedido"]
    ranked = rank_within(days, zone_day, "volumen_pedido_dia", ["cust_code"], "ranking_cliente_dia_zona")
    totals = days.groupBy(*zone_day).agg(F.sum("volumen_pedido_dia").alias("_total"))
    return ranked.join(totals, zone_day).select(
        "cust_code", "zona_geografica_obra", "fecha_pedido", "volumen_pedido_dia", "ranking_cliente_dia_zona",
        pct("volumen_pedido_dia", "_total", 2).cast("decimal(20,2)").alias("participacion_cliente_zona_dia_pct"),
    )


def month_to_date_zone_volume(lines: DataFrame) -> DataFrame:
    """Running month-to-date lines and volume per customer and zone, day by day."""
    days = customer_zone_days(lines)
    mtd = (
        Window.partitionBy("cust_code", "zona_geografica_obra", F.trunc("fecha_pedido", "month"))
        .orderBy("fecha_pedido")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "cust_code", "zona_geografica_obra", "fecha_pedido", "total_pedidos_dia", "volumen_pedido_dia",
        F.sum("total_pedidos_dia").over(mtd).alias("pedidos_acumulados_mes_zona"),
        F.sum("volumen_pedido_dia").over(mtd).cast("decimal(22,2)").alias("volumen_acumulado_mes_zona"),
    )


def customer_months(lines: DataFrame) -> DataFrame:
    """Lines and ordered volume per customer and calendar month (``YYYY-MM``)."""
    return demand_lines(lines).groupBy("cust_code", month_label("fecha_pedido").alias("periodo_mes")).agg(
        F.count(F.lit(1)).alias("total_pedidos_mes"),
        F.sum(z("order_qty")).alias("volumen_pedido_mes"),
    )


def growth_pct(now, before) -> F.Column:
    """``(now - before) x 100 / before`` rounded half-up to 2; NULL unless ``before > 0``."""
    return F.when(before > 0, F.round((now - before) * 100 / before, 2))


def monthly_volume_growth(lines: DataFrame) -> DataFrame:
    """Monthly volume per customer with growth over the previous and twelfth-previous active month.

    Growth counts rows (active months), not calendar months.
    """
    months = customer_months(lines)
    w = Window.partitionBy("cust_code").orderBy("periodo_mes")
    v = F.col("volumen_pedido_mes")
    return months.select(
        "cust_code", "periodo_mes", "volumen_pedido_mes",
        growth_pct(v, F.lag(v, 1).over(w)).cast("decimal(20,2)").alias("crecimiento_volumen_mes_pct"),
        growth_pct(v, F.lag(v, 12).over(w)).cast("decimal(20,2)").alias("crecimiento_volumen_ano_pct"),
        F.round(F.avg(v).over(w.rowsBetween(-2, 0)), 2).cast("decimal(20,2)").alias("promedio_movil_3m_volumen"),
    )


def monthly_market_share(lines: DataFrame) -> DataFrame:
    """Each customer's volume rank and share of the month's volume and lines.

    Customer-month rows are stored once (lineage cut), month totals are a
    small aggregate joined by broadcast, and the rank runs per month in
    score ranges (see :func:`mixline.operators.ranking.rank_within`), so no
    single task has to hold a whole month of customers.
    """
    months = cut_lineage(customer_months(lines))
    totals = months.groupBy("periodo_mes").agg(
        F.sum("total_pedidos_mes").alias("_lines"), F.sum("volumen_pedido_mes").alias("_vol")
    )
    ranked = rank_within(months, ["periodo_mes"], "volumen_pedido_mes", ["cust_code"], "ranking_volumen_general_mes")
    return ranked.join(F.broadcast(totals), "periodo_mes").select(
        "cust_code", "periodo_mes", "total_pedidos_mes", "volumen_pedido_mes", "ranking_volumen_general_mes",
        pct("total_pedidos_mes", "_lines", 3).cast("decimal(20,3)").alias("participacion_pedidos_mercado_pct"),
        pct("volumen_pedido_mes", "_vol", 3).cast("decimal(20,3)").alias("participacion_volumen_mercado_pct"),
    )


def latest_customer_month(share: DataFrame) -> DataFrame:
    """Each customer's most recent month of the monthly share dataset."""
    w = Window.partitionBy("cust_code").orderBy(F.desc("periodo_mes"))
    return (
        share.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("cust_code", "periodo_mes", "total_pedidos_mes", "volumen_pedido_mes")
    )


def zone_month_demand(lines: DataFrame) -> DataFrame:
    """Volumes, lines, customers and sites per geographic zone and month."""
    d = demand_lines(lines)
    agg = d.groupBy("zona_geografica_obra", month_label("fecha_pedido").alias("periodo_mes")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("cust_code").alias("clientes"),
        F.count_distinct("co_obr").alias("obras"),
        F.sum(z("order_qty")).alias("volumen_pedido"),
        F.sum(z("delv_qty")).alias("volumen_entregado"),
    )
    return agg.withColumn(
        "eficiencia_entrega_pct",
        pct("volumen_entregado", "volumen_pedido", 2, when_zero=0).cast("decimal(20,2)"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again k months later.

    Works on distinct customer-months, so the join and grouping move one row
    per customer and active month, never per line.
    """
    active = demand_lines(lines).select("cust_code", F.trunc("fecha_pedido", "month").alias("mes")).distinct()
    first = active.groupBy("cust_code").agg(F.min("mes").alias("cohort_mes"))
    offsets = active.join(first, "cust_code").select(
        month_label("cohort_mes").alias("cohort"),
        F.months_between("mes", "cohort_mes").cast("int").alias("month_offset"),
        "cust_code",
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    size = counts.where(F.col("month_offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return counts.join(size, "cohort").select("cohort", "month_offset", "cohort_size", "active")


def daily_customer_volume(lines: DataFrame) -> DataFrame:
    """Lines, ordered and delivered volume per customer, name and order day."""
    return (
        lines.where(F.col("cust_code").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("cust_code", "no_cli", F.to_date("order_date").alias("fecha_pedido"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(z("order_qty")).alias("volumen_pedido"),
            F.sum(z("delv_qty")).alias("volumen_entregado"),
        )
    )
