"""Queries without reference SQL against pandas computations over the same inputs (sf0.01)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from mixline.operators import dispatch as dispatch_ops
from mixline.plans import bronze, customers, dispatch, inventory, orders


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_reach_estimates_within_tolerance(spark, sf001):
    tickets = bronze.loaded_dispatches(spark, sf001)
    exact = tickets.groupBy("plant_code", F.date_format("order_date", "yyyy-MM").alias("periodo_mes")).agg(
        F.count_distinct("cust_code").alias("c"), F.count_distinct("co_obr").alias("o"),
        F.count_distinct("truck_code").alias("t"))
    got = dispatch.approx_plant_month_reach(spark, sf001)
    rows = got.join(exact, ["plant_code", "periodo_mes"], "full_outer").collect()
    for r in rows:
        for est, true in ((r.clientes_aprox, r.c), (r.obras_aprox, r.o), (r.camiones_aprox, r.t)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    cycles = dispatch_ops.truck_cycles(bronze.loaded_dispatches(spark, sf001)).select(
        "plant_name", F.date_format("start_time", "yyyy-MM").alias("periodo_mes"),
        F.col("tiempo_ciclo_total").cast("double").alias("v")).toPandas()
    got = {(r.plant_name, r.periodo_mes): r for r in dispatch.cycle_time_quantiles(spark, sf001).collect()}
    for (plant, month), g in cycles.groupby(["plant_name", "periodo_mes"], dropna=False):
        values = sorted(g["v"])
        n = len(values)
        r = got[(plant, month)]
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_product_rotation_matches_pandas(spark, sf001):
    stock = bronze.table(spark, sf001, "stock_levels").toPandas()
    sales = bronze.table(spark, sf001, "unit_sales").toPandas()
    got = inventory.product_rotation(spark, sf001).drop("inserted_at").toPandas()
    joined = stock.merge(sales, on=["cod_mes", "producto_id"], how="left", indicator=True)
    keys = ["cod_mes", "producto_id", "producto_nombre", "stock"]
    g = joined.groupby(keys, dropna=False).agg(
        total=("cantidad", lambda s: int(s.fillna(0).sum())),
        has_sales=("_merge", lambda s: bool((s == "both").any())),
    ).reset_index()
    g["score"] = [
        (t / s if s is not None and not pd.isna(s) and s > 0 else 0.0) if h else None
        for t, s, h in zip(g["total"], g["stock"], g["has_sales"])
    ]
    scores = pd.Series(g["score"], dtype="float64")
    known = int(scores.notna().sum())
    g["rank"] = [known + 1 if pd.isna(v) else int(r) for v, r in
                 zip(scores, scores.rank(method="min", ascending=False))]
    assert len(got) == len(g)
    want = sorted((str(a), str(b), str(c), int(t), int(k)) for a, b, c, t, k in
                  zip(g["cod_mes"], g["producto_id"], g["producto_nombre"], g["total"], g["rank"]))
    have = sorted((str(a), str(b), str(c), int(t), int(k)) for a, b, c, t, k in
                  zip(got["periodo"], got["producto_id"], got["producto_nombre"], got["total_ventas"],
                      got["ranking_rotacion"]))
    assert have == want


def test_latest_customer_month_matches_pandas(spark, sf001):
    share = orders.monthly_market_share(spark, sf001).toPandas()
    want = share.sort_values("periodo_mes").groupby("cust_code", dropna=False).tail(1)
    got = orders.latest_customer_demand(spark, sf001).toPandas()
    assert sorted(map(tuple, got[["cust_code", "periodo_mes", "total_pedidos_mes"]].values.tolist())) == \
        sorted(map(tuple, want[["cust_code", "periodo_mes", "total_pedidos_mes"]].values.tolist()))


def test_active_customers_and_segment_summary_match_pandas(spark, sf001):
    snap = bronze.table(spark, sf001, "customer_landing").select("cust_code", "active_flg", "created_ts").toPandas()
    as_of = dt.date(2021, 3, 1)
    active = snap[snap["cust_code"].notna() & snap["active_flg"].fillna(False).astype(bool)]
    got = customers.active_customers(spark, sf001).toPandas()
    assert len(got) == len(active)
    want_days = sorted((as_of - ts.date()).days for ts in active["created_ts"] if not pd.isna(ts))
    assert sorted(d for d in got["days_since_creation"] if not pd.isna(d)) == want_days
    seg = customers.customer_segments(spark, sf001).toPandas()
    summary = {r.segmento_principal: r for r in customers.segment_summary(spark, sf001).collect()}
    for name, g in seg.groupby("segmento_principal"):
        r = summary[name]
        assert r.total_clientes == len(g)
        assert math.isclose(r.porcentaje_total, half_up(len(g) * 100 / len(seg), 2), abs_tol=1e-9)
        delays = g["average_delay"].dropna()
        if len(delays):
            assert abs(r.delay_promedio_dias - delays.mean()) <= 0.05 + 1e-9


def test_site_zone_ring_matches_pandas(spark, sf001):
    sites = orders.site_zone_ring(spark, sf001).toPandas()
    for r in sites.itertuples():
        if r.obra_latitud is None or r.obra_longitud is None or pd.isna(r.obra_latitud) or pd.isna(r.obra_longitud):
            assert r.zona_geografica_obra == "ZONA_SIN_COORDENADAS" and r.anillo_distancia_obra == "SIN_COORDENADAS"
            assert r.distancia_km is None or pd.isna(r.distancia_km)
            continue
        lat, lon = float(r.obra_latitud), float(r.obra_longitud)
        km = math.sqrt((111 * (lat + 12.05)) ** 2 + (111 * (lon + 77.05) * math.cos(math.radians(lat))) ** 2)
        assert abs(r.distancia_km - km) < 1e-9
        ring = ("ANILLO_CENTRO_5KM" if km <= 5 else "ANILLO_MEDIO_10KM" if km <= 10 else
                "ANILLO_EXTERIOR_20KM" if km <= 20 else "ANILLO_LEJANO_MAS20KM")
        assert r.anillo_distancia_obra == ring
        if -77.2 <= lon <= -76.8 and -12.0 <= lat <= -11.8:
            zone = "ZONA_NORTE"
        elif -77.2 <= lon <= -76.8 and -12.15 <= lat <= -12.0:
            zone = "ZONA_CENTRO"
        elif -77.2 <= lon <= -76.8 and -12.35 <= lat <= -12.15:
            zone = "ZONA_SUR"
        elif -76.8 <= lon <= -76.5:
            zone = "ZONA_ESTE"
        elif -77.5 <= lon <= -77.2:
            zone = "ZONA_OESTE"
        elif -12.1 <= lat <= -11.9 and -77.3 <= lon <= -77.0:
            zone = "ZONA_CALLAO"
        else:
            zone = "ZONA_PERIFERICA"
        assert r.zona_geografica_obra == zone


def test_demand_contract_check_job(spark, sf001):
    from mixline.plans import quality

    monthly = orders.monthly_demand(spark, sf001)
    n = monthly.count()
    newest = monthly.agg(F.max("ultima_fecha_actividad_mes")).first()[0]
    fresh = {(r.rule, r.column_name): r for r in quality.contract_check_demand(spark, sf001, newest).collect()}
    assert fresh[("not_null", "order_id")].violations is None and not fresh[("not_null", "order_id")].passed
    assert fresh[("not_null", "cust_code")].rows_checked == n and fresh[("not_null", "cust_code")].passed
    assert fresh[("freshness", "ultima_fecha_actividad_mes")].passed
    late = newest + dt.timedelta(days=2)
    stale = {(r.rule, r.column_name): r for r in quality.contract_check_demand(spark, sf001, late).collect()}
    assert stale[("freshness", "ultima_fecha_actividad_mes")].violations == 1


def test_customer_profile_shape_and_order(spark, sf001):
    from mixline.operators.customers import CLASS_ORDER

    rows = customers.customer_profile(spark, sf001).collect()
    codes = [r.cust_code for r in rows]
    snap = bronze.table(spark, sf001, "customer_landing")
    assert len(codes) == len(set(codes)) == snap.where(F.col("cust_code").isNotNull()).select("cust_code").distinct().count()
    keys = [(CLASS_ORDER.index(r.clasificacion_cliente), -r.score_operacional, -float(r.volumen_pedido_mes)) for r in rows]
    assert keys == sorted(keys)
    assert {r.estado_cliente for r in rows} <= {"ACTIVO", "INACTIVO", "SUSPENDIDO"}
