"""Distributed ranking and the learning jobs against brute-force computations."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
import pandas as pd

from mixline.operators import modeling
from mixline.operators.ranking import rank_desc


def test_rank_desc_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, 0.0, 1.5, 2.0]) if i % 7 == 0 else round(rnd.random() * 20, 1) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s double")
    got = {r.id: r.rk for r in rank_desc(df, "s", "rk", rows_per_bucket=37).collect()}
    s = pd.Series(values, dtype="float64")
    want = s.rank(method="min", ascending=False, na_option="bottom")
    n_known = int(s.notna().sum())
    want = [int(n_known + 1) if pd.isna(v) else int(w) for v, w in zip(values, want)]
    assert [got[i] for i in range(len(values))] == want


def test_site_clusters_match_numpy(spark):
    rnd = random.Random(5)
    pts = [(f"S{i}", round(-12.5 + rnd.random() * 0.7, 6), round(-77.4 + rnd.random() * 0.8, 6)) for i in range(300)]
    lines = spark.createDataFrame(pts, "co_obr string, obra_latitud double, obra_longitud double").selectExpr(
        "co_obr", "cast(obra_latitud as decimal(12,8)) obra_latitud", "cast(obra_longitud as decimal(12,8)) obra_longitud")
    got = {r.co_obr: r.cluster for r in modeling.site_clusters(lines).collect()}
    x = np.array([[p[1], p[2]] for p in pts])
    c = np.array(modeling.ZONE_CENTRES, dtype=float)
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(c)):
            if (assign == k).any():
                c[k] = x[assign == k].mean(axis=0)
    assert [got[p[0]] for p in pts] == list(assign)


def test_volume_forecast_weighs_every_month(spark):
    from mixline.operators import modeling

    # Made-up volumes by month of 2020; the second customer skips months and stops early.
    volumes = {"C1": {1: 10.0, 2: 12.5, 3: 11.0, 4: 15.0, 5: 16.5, 6: 18.0}, "C2": {2: 30.0, 4: 5.0}}
    rows = [(c, f"2020-{m:02d}-15 00:00:00", v) for c, months in volumes.items() for m, v in months.items()]
    lines = spark.createDataFrame(rows, "cust_code string, order_date string, order_qty double").selectExpr(
        "cust_code", "cast(order_date as timestamp_ntz) order_date", "cast(order_qty as decimal(10,2)) order_qty",
        "'S1' co_obr", "cast(-12.0 as decimal(12,8)) obra_latitud", "cast(-77.0 as decimal(12,8)) obra_longitud")
    found = {r.cust_code: r for r in modeling.volume_forecast(lines, keep=0.7).collect()}
    for customer, months in volumes.items():
        span = range(min(months), 7)
        want = np.average([months.get(m, 0.0) for m in span], weights=[0.7 ** (6 - m) for m in span])
        assert found[customer].periodo_pronostico == "2020-07"
        assert abs(found[customer].volumen_pronosticado - want) < 0.006


def test_volume_forecast_beats_last_month(spark, sf001):
    from pyspark.sql import functions as F

    from mixline.operators import modeling
    from mixline.plans.bronze import loaded_orders

    lines = loaded_orders(spark, sf001).select("cust_code", "order_date", "order_qty", "co_obr", "obra_latitud", "obra_longitud")
    past = lines.where("order_date < timestamp_ntz'2021-02-01'")
    forecasts = modeling.volume_forecast(past).toPandas().set_index("cust_code").volumen_pronosticado
    months = lines.groupBy("cust_code", F.date_format("order_date", "yyyy-MM").alias("m")).agg(F.sum("order_qty").cast("double").alias("v"))
    months = months.where("m >= '2021-01'").toPandas().pivot(index="cust_code", columns="m", values="v")
    months = months.reindex(forecasts.index).fillna(0.0)
    error, naive = ((x - months["2021-02"]).pow(2).mean() ** 0.5 for x in (forecasts, months["2021-01"]))
    assert error < naive


def test_rank_within_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from mixline.operators.ranking import rank_within

    rnd = random.Random(11)
    rows = [(m, f"C{i:03d}", None if i % 13 == 0 else float(rnd.randint(0, 30)))
            for m in ("2020-01", "2020-02", "2020-03") for i in range(120 if m != "2020-02" else 9)]
    df = spark.createDataFrame(rows, "month string, cust string, vol double")
    for share in (False, True):
        got = rank_within(df, ["month"], "vol", ["cust"], "r", rows_per_bucket=25, ties_share=share)
        fn = F.rank() if share else F.row_number()
        want = df.withColumn("r", fn.over(
            Window.partitionBy("month").orderBy(F.desc_nulls_last("vol"), F.asc("cust"))))
        assert sorted(map(tuple, got.select("month", "cust", "r").collect())) == \
            sorted(map(tuple, want.select("month", "cust", "r").collect()))


def test_otif_risk_beats_base_rate_on_held_out_orders(spark, sf001):
    from pyspark.sql import functions as F

    from mixline.plans.modeling import otif_risk_model

    scored = otif_risk_model(spark, sf001)
    rows = scored.select("probabilidad_fallo_otif", "fallo_otif").collect()
    assert rows and all(0.0 <= r[0] <= 1.0 for r in rows)
    base = sum(r[1] for r in rows) / len(rows)
    brier = sum((r[0] - r[1]) ** 2 for r in rows) / len(rows)
    assert brier < base * (1 - base)
    assert scored.where(F.col("order_date") < F.lit("2020-12-01").cast("date")).count() == 0


def test_rank_within_hot_score(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from mixline.operators.ranking import rank_desc, rank_within

    rnd = random.Random(17)
    # Made-up volumes where a third of the rows share one value.
    rows = [("2020-01", f"C{i:03d}", 7.0 if i % 3 == 0 else float(rnd.randint(0, 30))) for i in range(300)]
    df = spark.createDataFrame(rows, "month string, cust string, vol double")
    for share in (False, True):
        got = rank_within(df, ["month"], "vol", ["cust"], "r", rows_per_bucket=40, ties_share=share)
        fn = F.rank() if share else F.row_number()
        want = df.withColumn("r", fn.over(Window.partitionBy("month").orderBy(F.desc_nulls_last("vol"), "cust")))
        assert sorted(map(tuple, got.select("cust", "r").collect())) == \
            sorted(map(tuple, want.select("cust", "r").collect()))
    got = rank_desc(df, "vol", "r", rows_per_bucket=40)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.desc_nulls_last("vol"))))
    assert sorted(map(tuple, got.select("cust", "r").collect())) == sorted(map(tuple, want.select("cust", "r").collect()))


def test_truck_trips_with_a_hot_truck_day(spark):
    import datetime as dt

    from mixline.operators.dispatch import truck_daily_trips

    rnd = random.Random(23)
    base = dt.datetime(2020, 6, 1, 6, 0)
    rows = []
    # Made-up tickets: one placeholder truck with many trips in a day, two ordinary trucks.
    for i in range(240):
        start = base + dt.timedelta(minutes=rnd.randint(0, 900))
        rows.append(("TK0000", f"T{i:04d}", start, start + dt.timedelta(minutes=rnd.randint(30, 200)), 5.0))
    for truck in ("TK1", "TK2"):
        for i in range(5):
            start = base + dt.timedelta(hours=2 * i)
            rows.append((truck, f"{truck}-{i}", start, start + dt.timedelta(minutes=90), 7.5))
    df = spark.createDataFrame(
        rows, "truck_code string, tkt_code string, to_job_time timestamp_ntz, at_plant_time timestamp_ntz, "
              "delv_qty double").withColumn("delv_qty", F.col("delv_qty").cast("decimal(10,2)"))
    sliced = {r.truck_code: r for r in truck_daily_trips(df, rows_per_slice=50).collect()}
    whole = {r.truck_code: r for r in truck_daily_trips(df).collect()}
    assert sliced == whole
    order = sorted((r[2], r[1], r[3]) for r in rows if r[0] == "TK0000")
    gaps = sum(max((b[0] - a[2]).total_seconds(), 0) for a, b in zip(order, order[1:])) / 60.0
    assert abs(whole["TK0000"].minutos_en_planta - gaps) < 1e-9
