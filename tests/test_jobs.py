"""Jobs without reference SQL, checked against brute-force or round-trip versions at sf0.001/sf0.01."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from mixline.operators import inventory as inv
from mixline.operators import orders as order_ops
from mixline.operators.customers import merge_snapshot
from mixline.plans import bronze, customers, ingest, inventory
from mixline.sources import landing
from mixline.sources.landing import header_check, rescue_values
from mixline.sources.schemas import DISPATCHES, ORDERS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_volume_upsert_equals_full_recomputation(spark, sf001):
    got = ingest.daily_volume_upsert(spark, sf001)
    want = order_ops.daily_customer_volume(bronze.loaded_orders(spark, sf001)).select(*got.columns)
    assert _same(got, want)


def test_backfill_equals_monthly_snapshots(spark, sf001):
    history = inventory.rotation_history_backfill(spark, sf001).drop("inserted_at")
    stock, sales = bronze.table(spark, sf001, "stock_levels"), bronze.table(spark, sf001, "unit_sales")
    for as_of in (dt.date(2019, 2, 1), dt.date(2020, 1, 1), dt.date(2021, 3, 1)):
        one = inv.rotation_snapshot(stock, sales, as_of).drop("inserted_at")
        assert _same(history.where(F.col("periodo") == inv.previous_period(as_of)), one)
    latest = inventory.latest_rotation_period(spark, sf001)
    assert latest.select("periodo").distinct().collect()[0][0] == "202102"


def test_rerun_without_stock_empties_its_period(spark):
    from mixline.workspace import new_location

    stock = spark.createDataFrame([("202101", "p", "Cement", 4), ("202102", "p", "Cement", 5)],
                                  "cod_mes string, producto_id string, producto_nombre string, stock int")
    sales = spark.createDataFrame([("202102", "p", 10)], "cod_mes string, producto_id string, cantidad int")
    history = new_location(spark, "rotation_history")
    for rows, as_of in ((stock, dt.date(2021, 2, 1)), (stock, dt.date(2021, 3, 1)), (stock.where("cod_mes = '202101'"), dt.date(2021, 3, 1))):
        inv.write_period(inv.rotation_snapshot(rows, sales, as_of), history, inv.previous_period(as_of))
        found = [(r.periodo, r.stock_actual, r.total_ventas) for r in inv.read_history(spark, history).orderBy("periodo").collect()]
        assert found == [("202101", 4, 0), ("202102", 5, 10)][: 1 + (as_of.month == 3 and rows is stock)]
    assert [r.periodo for r in inv.latest_period(inv.read_history(spark, history)).collect()] == ["202101"]


def test_files_that_arrive_later_change_reports_and_refreshes(spark, sf0001):
    from mixline.plans.refresh import run_refresh
    from mixline.workspace import new_location

    folder, root = new_location(spark, "growing_data"), new_location(spark, "refresh_test")
    late = F.col("source_file").contains("_20200601")
    copy = lambda name, rows: rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("dispatch_landing", "customer_landing", "landing_files", "stock_levels", "unit_sales"):
        copy(name, bronze.table(spark, sf0001, name))
    orders = bronze.table(spark, sf0001, "order_landing")
    copy("order_landing", orders.where(~late))
    load = lambda: {r.step: r.rows for r in run_refresh(spark, folder, root, only=["load_order_files"]).collect()}
    before, first = load()["load_order_files"], ingest.order_load_report(spark, folder).count()
    assert load()["load_order_files"] == before
    orders.where(late).write.mode("append").parquet(f"{folder}/order_landing.parquet")
    assert load()["load_order_files"] == before + orders.where(late & F.col("source_file").contains("/pedidos/")).count()
    after = ingest.order_load_report(spark, folder)
    assert after.count() >= first and _same(after, ingest.fresh_load(spark, folder, ORDERS)[1].report_frame(spark))


def test_export_round_trip(spark, sf001):
    day = dt.date(2020, 6, 1)
    back = ingest.export_dated_orders(spark, sf001, day)
    src = bronze.loaded_orders(spark, sf001).where(F.col("file_date") == F.lit(day)).select(*back.columns)
    assert back.count() > 0 and _same(back, src)


def test_compaction_keeps_rows(spark, sf001):
    out = ingest.compact_bronze_orders(spark, sf001)
    assert _same(out, bronze.loaded_orders(spark, sf001))
    files = out.select(F.input_file_name().alias("f"), "file_date").distinct()
    per_date = files.groupBy("file_date").count().agg(F.max("count")).first()[0]
    assert per_date <= 2


def test_snapshot_merge_is_idempotent(spark, sf001):
    snap = bronze.table(spark, sf001, "customer_landing")
    once = merge_snapshot(None, snap)
    twice = merge_snapshot(once, snap)
    assert _same(once, twice)
    assert once.count() == snap.where(F.col("cust_code").isNotNull()).select("cust_code").distinct().count()
    got = {r.cust_code: r for r in customers.upsert_customer_snapshot(spark, sf001).collect()}
    rows = [r for r in snap.collect() if r.cust_code is not None]
    for code in {r.cust_code for r in rows}:
        mine = [r for r in rows if r.cust_code == code]
        best = max(mine, key=lambda r: (r.last_modified_ts is not None, r.last_modified_ts or dt.datetime.min,
                                        r.credit_line is not None, r.credit_line or 0.0,
                                        r.available_credit is not None, r.available_credit or 0.0))
        assert got[code].credit_line == best.credit_line and got[code].available_credit == best.available_credit


def test_rescue_keeps_misfit_text(spark):
    # Made-up dispatch cells: a comma decimal and a day-first timestamp.
    values = {n: None for n in DISPATCHES.names}
    values.update(tkt_code="T1", order_qty="1,5", start_time="28/02/2020 10:00", delv_qty="2.345")
    raw = spark.createDataFrame([tuple(values[n] for n in DISPATCHES.names) + ("p",)],
                                ", ".join(f"`{n}` string" for n in DISPATCHES.names + ["source_file"]))
    row = rescue_values(raw, DISPATCHES).first()
    assert row.order_qty is None and row.start_time is None and str(row.delv_qty) == "2.35"
    assert json.loads(row.rescued_data) == {"order_qty": "1,5", "start_time": "28/02/2020 10:00"}


def test_header_check(spark):
    good = ",".join(ORDERS.header_names)
    swapped = ",".join([ORDERS.header_names[1], ORDERS.header_names[0]] + ORDERS.header_names[2:])
    plain = good.replace("tamaño_de_carga", "tamano_de_carga")
    listing = spark.createDataFrame(
        [("a", "pedidos", good), ("b", "pedidos", swapped), ("c", "pedidos", plain)],
        "path string, entity string, header string",
    )
    out = {r.path: r for r in header_check(listing, [ORDERS, DISPATCHES]).collect()}
    assert out["a"].matches and out["a"].same_order and out["a"].missing == ""
    assert out["b"].matches and not out["b"].same_order
    assert not out["c"].matches and out["c"].missing == "tamaño_de_carga"


def test_csv_landing_folder_loads_like_the_source(spark, sf001, monkeypatch):
    from mixline.sources.landing import read_landing
    from mixline.sources.loader import load_folder, load_incremental, read_table
    from mixline.workspace import new_location

    landing_dir = new_location(spark, "csv_landing")
    loaded = bronze.loaded_orders(spark, sf001)
    days = [dt.date(2020, 6, 1), dt.date(2020, 6, 8), dt.date(2019, 1, 7)]
    for day in days:
        ingest.export_dated(loaded, ORDERS, landing_dir, day)
    raw, listing = read_landing(spark, landing_dir, ORDERS)
    assert listing.count() >= len(days)
    table = new_location(spark, "csv_bronze")
    result = load_incremental(spark, raw, listing, ORDERS, table)
    assert sorted(r["file_date"] for r in result.report if r["status"] == "success") == sorted(days)
    cols = [*ORDERS.names, "file_date"]
    got = read_table(spark, table, ORDERS).select(*cols)
    want = loaded.where(F.col("file_date").isin(days)).select(*cols)
    assert _same(got, want)

    opened = []
    heads = landing.first_lines
    monkeypatch.setattr(landing, "first_lines", lambda s, paths: opened.extend(paths) or heads(s, paths))
    assert {r["status"] for r in load_folder(spark, landing_dir, ORDERS, table).report} == {"skipped"} and not opened
    day = dt.date(2020, 6, 15)
    ingest.export_dated(loaded, ORDERS, landing_dir, day)
    assert load_folder(spark, landing_dir, ORDERS, table).summary()["processed"] == 1
    assert opened and all("20200615" in path for path in opened)
    assert _same(read_table(spark, table, ORDERS).select(*cols), loaded.where(F.col("file_date").isin([*days, day])).select(*cols))


def test_customer_dates_do_not_follow_session_zone(spark, sf001):
    from mixline.operators.customers import active_customers

    snap = bronze.table(spark, sf001, "customer_landing")
    as_of = dt.date(2021, 3, 1)
    base = {r.cust_code: r.days_since_creation for r in active_customers(snap, as_of).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Lima", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert {r.cust_code: r.days_since_creation for r in active_customers(snap, as_of).collect()} == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refresh_resumes_without_repeating_steps(spark, sf0001):
    from mixline.plans.refresh import run_refresh
    from mixline.workspace import new_location

    root = new_location(spark, "refresh_test")
    first = run_refresh(spark, sf0001, root, only=["load_order_files", "load_dispatch_files", "load_customer_snapshot"])
    assert sorted(r.step for r in first.collect()) == ["load_customer_snapshot", "load_dispatch_files", "load_order_files"]
    log = run_refresh(spark, sf0001, root).collect()
    steps = [r.step for r in log]
    assert len(steps) == len(set(steps)) and "contracts" in steps and "customer_profile" in steps
    checks = spark.read.parquet(f"{root}/contract_checks")
    assert checks.select("dataset").distinct().count() == 5
    rows = {r.step: r.rows for r in log}
    assert rows["latest_rotation_period"] == rows["rotation_snapshot"] > 0
    published = spark.table("refreshed_gold.customer_profile")
    assert published.count() == rows["customer_profile"] > 0
    comments = {c.name: c.description for c in spark.catalog.listColumns("refreshed_gold.customer_profile")}
    assert comments["score_operacional"].startswith("Weighted punctuality")


def test_csv_file_stream_matches_loaded_rows(spark, sf001):
    from mixline.sources.loader import read_table
    from mixline.streaming.loads import start_file_load
    from mixline.workspace import new_location

    landing_dir = new_location(spark, "csv_stream_landing")
    loaded = bronze.loaded_orders(spark, sf001)
    days = [dt.date(2019, 1, 7), dt.date(2020, 6, 1), dt.date(2020, 6, 8)]
    table, ckpt = new_location(spark, "csv_stream_table"), new_location(spark, "csv_stream_ckpt")
    for wave in (days[:1], days[1:]):
        for day in wave:
            ingest.export_dated(loaded, ORDERS, landing_dir, day)
        start_file_load(spark, landing_dir, ORDERS, table, ckpt, files_per_batch=1, source_format="csv") \
            .awaitTermination()
    cols = [*ORDERS.names, "file_date"]
    got = read_table(spark, table, ORDERS).select(*cols)
    want = loaded.where(F.col("file_date").isin(days)).select(*cols)
    assert _same(got, want)


def test_punctuality_detail_matches_pandas(spark, sf001):
    import math

    from mixline.plans import dispatch as dispatch_jobs

    as_of = dt.date(2021, 3, 1)
    otif = dispatch_jobs.order_otif(spark, sf001).toPandas()
    year = otif[otif["order_date"] >= as_of - dt.timedelta(days=365)]
    got = {(r.cust_code, r.plant_name): r for r in dispatch_jobs.customer_punctuality_detail(spark, sf001).collect()}
    keyed = year.fillna({"cust_code": "<null>", "plant_name": "<null>"})
    assert len(got) == keyed.groupby(["cust_code", "plant_name"]).ngroups
    for (cust, plant), g in keyed.groupby(["cust_code", "plant_name"]):
        r = got[(None if cust == "<null>" else cust, None if plant == "<null>" else plant)]
        n = len(g)
        assert r.total_ordenes == n and r.total_despachos == g["total_despachos"].sum()
        assert r.ordenes_puntuales == g["is_on_time"].sum() and r.ordenes_perfectas == g["is_otif"].sum()
        assert r.ordenes_late == (g["otif_category"] == "Late").sum()
        assert r.obras_atendidas == g["de_obr"].nunique()
        delays = g["delivery_delay_minutes"].dropna()
        if len(delays):
            assert abs(r.delay_promedio_minutos - delays.mean()) <= 0.05 + 1e-9
        if len(delays) > 1:
            assert abs(r.delay_desviacion_std - delays.std()) <= 0.05 + 1e-9
        recent = g[(g["order_date"] >= as_of - dt.timedelta(days=30)) & g["is_otif"]]
        assert math.isclose(r.otif_ultimos_30_dias, round(len(recent) * 100 / n + 1e-12, 2), abs_tol=0.006)
        per_plant = year[year["cust_code"] == cust] if cust != "<null>" else year[year["cust_code"].isna()]
        counts = per_plant.fillna({"plant_name": "￿"}).groupby("plant_name").size()
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert r.planta_principal == (None if best == "￿" else best)
