"""The demand datasets on hand-computed rows that lie on, above and below the thresholds."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mixline.operators import demand
from mixline.operators.customers import latest_month
from mixline.sources.schemas import ORDERS

DAY = dt.datetime(2020, 6, 1)
CENTRE = (Decimal("-12.05"), Decimal("-77.05"))
LEGS = ("promedio_tiempo_a_obra", "promedio_tiempo_espera", "promedio_tiempo_vaciado", "promedio_tiempo_salida", "promedio_tiempo_a_planta")


def _lines(spark, rows):
    """Made-up order lines; what a row doesn't give is a complete delivery of 10 m3 in the centre, poured for 50 of 100 minutes."""
    plain = dict(order_date=DAY, no_cli="Name", prod_code=1, co_obr="s", order_qty=Decimal(10), obra_latitud=CENTRE[0], obra_longitud=CENTRE[1],
                 **dict(zip(LEGS, map(Decimal, (20, 10, 50, 10, 10)))))
    full = [plain | {"order_code": i} | r for i, r in enumerate(rows)]
    full = [r | {"delv_qty": r.get("delv_qty", r["order_qty"])} for r in full]
    schema = ORDERS.bronze_schema()
    texts = {f.name for f in schema.fields if f.dataType.simpleString() == "string"}
    cells = [tuple(str(v) if (v := r.get(f.name)) is not None and f.name in texts else v for f in schema.fields) for r in full]
    return spark.createDataFrame(cells, schema)


@pytest.fixture(scope="module")
def days(spark):
    """One day of each made-up customer, by its code."""
    at = lambda lat, lon: {"obra_latitud": lat and Decimal(lat), "obra_longitud": lon and Decimal(lon)}
    qty = lambda ordered, delivered: {"order_qty": Decimal(ordered), "delv_qty": Decimal(delivered)}
    legs = lambda *minutes: dict(zip(LEGS, map(Decimal, minutes)))
    cases = {
        "no latitude": [at(None, "-77.05")], "no longitude": [at("-12.05", None)], "no site": [at(None, None)],
        "each one coordinate": [at(None, "-77.05"), at("-12.05", None)],
        "not delivered": [qty(10, 0), {}], "filled 69.9": [qty(1000, 699)], "filled 70": [qty(1000, 700)], "half short": [qty(10, 7), {}],
        "most short": [qty(100, 79), qty(100, 79), {}], "cycle 400": [legs(100, 50, 150, 50, 50)], "cycle 401": [legs(101, 50, 150, 50, 50)],
        "20 lines": [{}] * 20, "21 lines": [{}] * 21, "pours 15 %": [legs(40, 20, 15, 15, 10)], "pours 14 %": [legs(41, 20, 14, 15, 10)],
        "wide": [at("-12.29", "-77.05"), at("-12.16", "-76.82")],
        "98 % of 3": [qty(100, 98)] * 3, "98 % of 2": [qty(100, 98)] * 2, "90 % of 1": [qty(100, 90)], "80 %": [qty(100, 80)], "60 %": [qty(100, 60)], "59 %": [qty(100, 59)],
        "volume 100": [qty(100, 100)], "volume 99": [qty(99, 99)], "volume 500": [qty(500, 500)], "volume 1000": [qty(1000, 1000)],
        "products 2": [{"prod_code": i} for i in range(2)], "products 5": [{"prod_code": i} for i in range(5)], "lines 10": [{}] * 10,
    }
    rows = [{"cust_code": name} | row for name, lines in cases.items() for row in lines]
    found = demand.daily_demand(_lines(spark, rows)).orderBy("cust_code").collect()
    return {r.cust_code: r for r in found}


def test_alerts(days):
    want = {
        "no latitude": "Faltan coordenadas geográficas", "no longitude": "Faltan coordenadas geográficas", "no site": "Faltan coordenadas geográficas",
        "each one coordinate": "Faltan coordenadas geográficas", "not delivered": "Pedidos no entregados", "filled 69.9": "Bajo cumplimiento",
        "filled 70": "Muchos faltantes", "half short": None, "most short": "Muchos faltantes", "cycle 400": None, "cycle 401": "Ciclos muy largos",
        "20 lines": None, "21 lines": "Sobrecarga operativa", "pours 15 %": None, "pours 14 %": "Baja eficiencia ciclo",
    }
    assert {c: days[c].alerta_operacional for c in want} == {c: f"ALERTA: {a}" if a else "OPERACION_NORMAL" for c, a in want.items()}


def test_footprint_needs_both_coordinates(days):
    for customer in ("no latitude", "no longitude", "no site"):
        assert (days[customer].area_cobertura_aproximada_km2, days[customer].distancia_maxima_entre_obras_km) == (0, 0)
        assert days[customer].zona_geografica_obra == "ZONA_SIN_COORDENADAS"
    wide = days["wide"]
    high, across = 111 * 0.13, 111 * 0.23 * math.cos(math.radians(-12.225))
    assert wide.area_cobertura_aproximada_km2 == pytest.approx(high * across, abs=0.006)
    assert wide.distancia_maxima_entre_obras_km == pytest.approx(math.hypot(high, across), abs=0.006)
    assert wide.alerta_operacional == "ALERTA: Área de cobertura muy amplia"


def test_daily_labels(days):
    performance = {"98 % of 3": "EXCELENTE", "98 % of 2": "BUENA", "90 % of 1": "REGULAR", "80 %": "REGULAR", "60 %": "DEFICIENTE", "59 %": "CRITICA"}
    assert {c: days[c].categoria_performance for c in performance} == {c: f"PERFORMANCE_{p}" for c, p in performance.items()}
    volume = {"volume 99": "MINIMAL", "volume 100": "BAJO", "volume 500": "MEDIO", "volume 1000": "ALTO"}
    assert {c: days[c].categoria_volumen_dia for c in volume} == {c: f"VOLUMEN_{v}" for c, v in volume.items()}
    assert [days[c].diversidad_productos for c in ("lines 10", "products 2", "products 5")] == [
        "SIN_DIVERSIDAD_PRODUCTOS", "BAJA_DIVERSIDAD_PRODUCTOS", "ALTA_DIVERSIDAD_PRODUCTOS"]
    assert [days[c].intensidad_dia for c in ("80 %", "products 2", "98 % of 3", "products 5", "lines 10")] == [
        "DIA_MINIMAL", "DIA_BAJO", "DIA_MODERADO", "DIA_ALTO", "DIA_INTENSIVO"]
    one = days["half short"]
    assert (one.total_pedidos_dia, one.volumen_pedido_dia, one.volumen_entregado_dia, one.pedidos_con_faltante) == (2, 20, 17, 1)
    assert (one.cumplimiento_promedio_dia, one.eficiencia_entrega_pct, one.tasa_cumplimiento_completo_pct) == (85, 85, 50)
    assert (one.ciclo_total_promedio, one.eficiencia_ciclo_promedio_pct, one.dia_semana_nombre) == (100, 50, "Lunes")


@pytest.fixture(scope="module")
def months(spark):
    """Made-up customers by the days they are active in June 2020, their daily volume and the part that is delivered."""
    cases = {"top 24": (24, 900, 100), "top 23": (23, 800, 100), "health 95": (12, 50, 95), "health 85": (12, 50, 85), "3 days": (3, 5, 100), "2 days": (2, 5, 100)}
    rows = [{"cust_code": c, "order_date": DAY + dt.timedelta(days=i), "order_qty": Decimal(q), "delv_qty": Decimal(q) * pct / 100}
            for c, (n, q, pct) in cases.items() for i in range(n)]
    rows += [{"cust_code": "grows", "order_date": dt.datetime(2020, m, 3), "order_qty": Decimal(q)} for m, q in ((4, 100), (5, 150), (6, 120))]
    rows += [{"cust_code": "two names", "no_cli": n, "order_qty": Decimal(q), "delv_qty": Decimal(d)} for n, q, d in (("A", 30, 30), ("B", 90, 60))]
    return demand.monthly_demand(demand.daily_demand(_lines(spark, rows))).cache()


def test_monthly_values(months):
    june = {(r.cust_code, r.no_cli): r for r in months.where("mes_numero = 6").collect()}
    of = lambda column: {c: r[column] for (c, _), r in june.items()}
    assert {c: of("frecuencia_actividad_mes_pct")[c] for c in ("top 24", "top 23", "3 days")} == {"top 24": 80, "top 23": 76.67, "3 days": 10}
    tiers = of("segmentacion_estrategica")
    assert (tiers["top 24"], tiers["top 23"], tiers["3 days"], tiers["2 days"]) == (
        "CLIENTE_ESTRATEGICO_A+", "CLIENTE_ESTRATEGICO_A", "CLIENTE_REGULAR_C", "CLIENTE_OCASIONAL_D")
    assert (of("salud_cliente")["top 24"], of("salud_cliente")["health 95"]) == ("SALUD_EXCELENTE", "SALUD_CRITICA")
    assert of("ranking_volumen_general_mes")["top 24"] == 1 and of("volumen_pedido_mes")["top 24"] == 21600
    grows = {r.mes_numero: r for r in months.where("cust_code = 'grows'").collect()}
    assert [grows[m].crecimiento_volumen_mes_pct for m in (4, 5, 6)] == [None, 50, -20]
    assert [grows[m].promedio_movil_3m_volumen for m in (4, 5, 6)] == [100, 125, Decimal("123.33")]
    assert [grows[m].volumen_acumulado_ano for m in (4, 5, 6)] == [100, 250, 370]


def test_quarterly_values(months):
    quarter = demand.quarterly_demand(months).where("cust_code = 'grows'").collect()
    assert len(quarter) == 1
    assert (quarter[0].periodo_trimestre, quarter[0].meses_activos_trimestre, quarter[0].volumen_pedido_trimestre) == ("2020-Q2", 3, 370)


def test_latest_month_adds_up_spellings(months):
    both = latest_month(months).where(F.col("cust_code") == "two names").first()
    assert (both.volumen_pedido_mes, both.eficiencia_entrega_mes_pct, both.tasa_cumplimiento_completo_mes_pct) == (120, 75, 50)
    assert latest_month(months).where("cust_code = 'grows'").first().volumen_pedido_mes == 120


def test_distinct_counts_do_not_multiply_rows(spark):
    codes = [(1, "a", 5, None), (1, "b", 5, None), (None, "b", 6, 7), (2, None, 5, 7)]
    names = ("order_code", "co_obr", "prod_code", "proj_code")
    lines = _lines(spark, [{"cust_code": "c"} | dict(zip(names, row)) for row in codes])
    daily = demand.aggregate_daily(demand.enrich_lines(lines))
    assert "Expand" not in daily._jdf.queryExecution().optimizedPlan().toString()
    found = daily.select("ordenes_unicas_dia", "obras_dia", "productos_diferentes_dia", "proyectos_diferentes_dia").first()
    assert tuple(found) == (2, 2, 2, 1)


def test_order_lines_are_shuffled_once_for_day_groups_and_running_totals(spark):
    rows = [{"cust_code": "c", "order_date": dt.datetime(2020, 5, day), "order_qty": Decimal(5)} for day in (4, 4, 6)]
    daily = demand.with_month_totals(demand.aggregate_daily(demand.enrich_lines(_lines(spark, rows))))
    assert daily._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = daily.orderBy("fecha_pedido").select("pedidos_acumulados_mes_zona", "volumen_acumulado_mes_zona").collect()
    assert [tuple(r) for r in found] == [(2, 10), (3, 15)]
