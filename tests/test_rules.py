"""Boundary cases of the column rules: OTIF flags, cycle classes, geography, contracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mixline.functions import geo
from mixline.operators import dispatch
from mixline.operators.contracts import Contract, Freshness, check_contract
from mixline.sources.schemas import DISPATCHES

T0 = dt.datetime(2020, 6, 1, 8, 0, 0)


def _tickets(spark, rows):
    schema = DISPATCHES.bronze_schema()
    full = []
    for r in rows:
        values = {f.name: None for f in schema.fields}
        values.update(order_date=dt.datetime(2020, 6, 1), file_date=dt.date(2020, 6, 8), plant_name="P",
                      plant_code="PL1", truck_code="T1", start_time=T0)
        values.update(r)
        full.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_otif_boundaries(spark):
    rows = [
        dict(order_code=1, on_job_time=T0 + dt.timedelta(minutes=30), order_qty=Decimal("10"), delv_qty=Decimal("9.5")),
        dict(order_code=2, on_job_time=T0 + dt.timedelta(minutes=30, seconds=1), order_qty=Decimal("10"),
             delv_qty=Decimal("10")),
        dict(order_code=3, on_job_time=T0, order_qty=Decimal("10"), delv_qty=Decimal("9.49")),
        dict(order_code=4, on_job_time=T0, order_qty=Decimal("0"), delv_qty=Decimal("1")),
        dict(order_code=5, on_job_time=None, order_qty=Decimal("10"), delv_qty=Decimal("10")),
    ]
    out = {r.order_code: r for r in dispatch.order_otif(_tickets(spark, rows)).collect()}
    assert out[1].otif_category == "Perfect" and out[1].qty_fill_rate == 95.0
    assert out[2].otif_category == "Late"
    assert out[3].otif_category == "Short"
    assert out[4].qty_fill_rate is None and out[4].otif_category == "Short"
    assert out[5].delivery_delay_minutes is None and out[5].otif_category == "Late"


def test_cycle_classes(spark):
    legs = [Decimal("0"), Decimal("120"), Decimal("120.5"), Decimal("180"), Decimal("180.5"), Decimal("240.01")]
    rows = [dict(order_code=i, tiempo_a_obra=x) for i, x in enumerate(legs)]
    out = {r.order_code: r for r in dispatch.truck_cycles(_tickets(spark, rows)).collect()}
    assert [out[i].categoria_ciclo for i in range(6)] == ["Rápido", "Rápido", "Normal", "Normal", "Lento", "Muy Lento"]
    assert out[0].eficiencia_ciclo == 0 and out[0].productividad == 0.0


def test_geo_edges(spark):
    pts = [(-12.0, -77.2), (-12.15, -76.8), (-12.36, -77.0), (None, -77.0), (-12.05, -77.05), (-11.5, -77.6)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    out = df.select(
        geo.geo_zone("lat", "lon").alias("z"), geo.geo_quadrant("lat", "lon").alias("q"),
        geo.distance_ring("lat", "lon").alias("r"), geo.urban_density("lat", "lon").alias("d"),
    ).collect()
    assert [r.z for r in out] == ["ZONA_NORTE", "ZONA_CENTRO", "ZONA_PERIFERICA", "ZONA_SIN_COORDENADAS",
                                  "ZONA_CENTRO", "ZONA_PERIFERICA"]
    assert out[4].q == "CUADRANTE_NOROESTE" and out[4].r == "ANILLO_CENTRO_5KM"
    assert out[4].d == "DENSIDAD_ALTA_COMERCIAL" and out[5].d == "DENSIDAD_BAJA_PERIFERICA"
    assert out[3].q == "SIN_COORDENADAS" and out[3].d == "DENSIDAD_DESCONOCIDA"


def test_contract_rules(spark):
    # Made-up e-mail addresses, some deliberately malformed.
    emails = ["a@b.co", "a@@b.co", "a@b", "a b@c.de", "@b.co", "a@b..co", None, "x.y@mail.example.pe"]
    df = spark.createDataFrame([(str(i), e, dt.date(2021, 2, 28)) for i, e in enumerate(emails)],
                               "cust_code string, email_id string, file_date date")
    c = Contract("t", not_null=("cust_code", "order_id"), email=("email_id",), freshness=Freshness("file_date"))
    out = {(r.rule, r.column_name): r for r in check_contract(df, c, dt.date(2021, 3, 1)).collect()}
    assert out[("email", "email_id")].violations == 5
    assert out[("not_null", "order_id")].violations is None and not out[("not_null", "order_id")].passed
    assert out[("freshness", "file_date")].passed
    stale = check_contract(df, c, dt.date(2021, 3, 5)).where(F.col("rule") == "freshness").first()
    assert stale.violations == 1
