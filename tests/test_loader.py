"""Incremental load: file outcomes, idempotent reruns, resume after a partial write, forced reload."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mixline.plans.bronze import loaded_orders
from mixline.plans.ingest import export_dated, read_export
from mixline.sources.loader import load_incremental, read_table, typed_rows, write_dates
from mixline.sources.schemas import ORDERS
from mixline.streaming import loads
from mixline.workspace import new_location


def _row(path, order_code="1", qty="10.5", order_date="2020-06-01 00:00:00"):
    values = {n: None for n in ORDERS.names}
    values.update(order_code=order_code, cust_code="100", order_date=order_date, order_qty=qty, delv_qty=qty,
                  obra_latitud="-12.0512345678", start_time="2020-06-01 08:00:00")
    return tuple(values[n] for n in ORDERS.names) + (path,)


@pytest.fixture()
def landing(spark):
    # Made-up landing pieces covering each file outcome.
    rows = [
        _row("l/pedidos/pedidos_20200601.csv/part-00000.csv", "1"),
        _row("l/pedidos/pedidos_20200601.csv/part-00001.csv", "2"),
        _row("l/pedidos/pedidos_20200608.csv/part-00000.csv", "3", qty="1,5"),     # comma decimal: fails
        _row("l/pedidos/pedidos_20200608b/pedidos_20200608.csv/part-00000.csv", "4"),  # later good file wins
        _row("l/pedidos/pedidos_20200230.csv/part-00000.csv", "5"),                 # impossible date
        _row("l/pedidos/pedidos_final.csv/part-00000.csv", "6"),                     # no date
        _row("l/pedidos/reenvio/pedidos_20200601.csv/part-00000.csv", "7"),          # resend: skipped
        _row("l/pedidos/pedidos_20200615.csv/part-00000.csv", "8", order_date="15/06/2020 00:00"),
    ]
    schema = ", ".join(f"`{n}` string" for n in ORDERS.names + ["source_file"])
    raw = spark.createDataFrame(rows, schema)
    listing = spark.createDataFrame(
        [(r[-1], "pedidos", "h") for r in rows] + [("l/pedidos/pedidos_20200622.csv/part-00000.csv", "pedidos", "h")],
        "path string, entity string, header string",
    )
    return raw, listing


def _status(result):
    return {r["file_path"]: (r["status"], r["rows"]) for r in result.report}


def test_outcomes(spark, landing):
    raw, listing = landing
    path = new_location(spark, "t_orders")
    result = load_incremental(spark, raw, listing, ORDERS, path)
    got = _status(result)
    assert got["l/pedidos/pedidos_20200601.csv"] == ("success", 2)
    assert got["l/pedidos/pedidos_20200608.csv"] == ("failed", None)
    assert got["l/pedidos/pedidos_20200608b/pedidos_20200608.csv"] == ("success", 1)
    assert got["l/pedidos/pedidos_20200230.csv"] == ("failed", None)
    assert got["l/pedidos/pedidos_final.csv/part-00000.csv"][0] == "failed"
    assert got["l/pedidos/reenvio/pedidos_20200601.csv"] == ("skipped", 2)
    assert got["l/pedidos/pedidos_20200615.csv"] == ("failed", None)
    assert got["l/pedidos/pedidos_20200622.csv"] == ("failed", None)
    assert result.summary()["processed"] == 2
    table = read_table(spark, path, ORDERS)
    assert sorted(r.order_code for r in table.collect()) == [1, 2, 4]
    assert table.where(F.col("obra_latitud") == F.lit(-12.05123457).cast("decimal(12,8)")).count() == 3


def test_second_run_adds_nothing(spark, landing):
    raw, listing = landing
    path = new_location(spark, "t_orders")
    load_incremental(spark, raw, listing, ORDERS, path)
    before = read_table(spark, path, ORDERS).drop("inserted_at").collect()
    again = load_incremental(spark, raw, listing, ORDERS, path)
    assert all(s != "success" for s, _ in _status(again).values())
    assert _status(again)["l/pedidos/pedidos_20200601.csv"] == ("skipped", 2)
    after = read_table(spark, path, ORDERS).drop("inserted_at").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_resume_after_partial_date(spark, landing):
    raw, listing = landing
    clean = new_location(spark, "t_clean")
    load_incremental(spark, raw, listing, ORDERS, clean)
    path = new_location(spark, "t_resume")
    load_incremental(spark, raw, listing, ORDERS, path, max_files=1)
    partial = typed_rows(raw.where(F.col("source_file").contains("20200608b")), ORDERS)
    write_dates(partial.unionByName(partial), path)        # a date written twice, never logged
    load_incremental(spark, raw, listing, ORDERS, path)
    want = read_table(spark, clean, ORDERS).drop("inserted_at")
    got = read_table(spark, path, ORDERS).drop("inserted_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reload_dates(spark, landing):
    raw, listing = landing
    path = new_location(spark, "t_reload")
    load_incremental(spark, raw, listing, ORDERS, path)
    before = sorted(map(tuple, read_table(spark, path, ORDERS).drop("inserted_at").collect()))
    load_incremental(spark, raw, listing, ORDERS, path, reload_dates=[dt.date(2020, 6, 1), dt.date(2020, 6, 15)])
    after = sorted(map(tuple, read_table(spark, path, ORDERS).drop("inserted_at").collect()))
    assert after == before


def _count(spark, path, day):
    return read_table(spark, path, ORDERS).where(F.col("file_date") == F.lit(day)).count()


def test_corrected_file_loads_after_a_failed_reload(spark, landing):
    raw, listing = landing
    path, day = new_location(spark, "t_corrected"), dt.date(2020, 6, 1)
    load_incremental(spark, raw, listing, ORDERS, path)
    broken = raw.withColumn("order_qty", F.when(F.col("source_file").contains("20200601"), "s/n").otherwise(F.col("order_qty")))
    load_incremental(spark, broken, listing, ORDERS, path, reload_dates=[day])
    assert _count(spark, path, day) == 0
    again = load_incremental(spark, raw, listing, ORDERS, path)
    assert _status(again)["l/pedidos/pedidos_20200601.csv"] == ("success", 2) and _count(spark, path, day) == 2


def test_interrupted_reload_is_redone(spark, landing, monkeypatch):
    raw, listing = landing
    path, day = new_location(spark, "t_broken_off"), dt.date(2020, 6, 1)
    load_incremental(spark, raw, listing, ORDERS, path)

    def half(df, table_path):
        write_dates(df.limit(1), table_path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("mixline.sources.loader.write_dates", half)
        load_incremental(spark, raw, listing, ORDERS, path, reload_dates=[day])
    assert _count(spark, path, day) == 1
    load_incremental(spark, raw, listing, ORDERS, path)
    assert _count(spark, path, day) == 2


def test_rows_of_unlisted_pieces_load(spark, landing):
    raw, listing = landing
    path = new_location(spark, "t_unlisted")
    load_incremental(spark, raw, listing.where(~F.col("path").contains("part-00001")), ORDERS, path)
    assert _count(spark, path, dt.date(2020, 6, 1)) == 2


def test_files_that_arrive_during_a_session_load(spark, landing):
    raw, listing = landing
    folder = new_location(spark, "data_folder")
    listing.write.parquet(f"{folder}/landing_files.parquet")
    new = F.col("source_file").contains("20200608b")
    raw.where(~new).write.parquet(f"{folder}/order_landing.parquet")
    assert loaded_orders(spark, folder).count() == 2
    raw.where(new).write.mode("append").parquet(f"{folder}/order_landing.parquet")
    assert loaded_orders(spark, folder).count() == 3


def test_odd_text_survives_export(spark, landing):
    raw, _ = landing
    day = dt.date(2020, 6, 1)
    # Made-up site names with everything that CSV treats specially.
    texts = ["two\nlines", 'a "b", c', "back\\slash", "ends in \\", '\\"', "", None, " blanks ", "ñ"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "order_code int, de_obr string")
    loaded = typed_rows(raw.limit(1).drop("order_code", "de_obr").join(rows), ORDERS).withColumn("file_date", F.lit(day))
    path = export_dated(loaded, ORDERS, new_location(spark, "export"), day)
    back = {r.order_code: r.de_obr for r in read_export(spark, path, ORDERS).collect()}
    assert back == dict(enumerate(texts))


def test_stream_parses_each_row_once_when_it_is_staged(spark, tmp_path):
    """Made-up order files, one with a code that is no number."""
    source, table, progress = (str(tmp_path / n) for n in ("arrived", "table", "progress"))
    codes = {"20200601": "1", "20200608": "x"}
    rows = [
        [code if n == "order_code" else None for n in ORDERS.names] + [f"landing/pedidos/pedidos_{day}.csv"]
        for day, code in codes.items()
    ]
    spark.createDataFrame(rows, loads.raw_schema(ORDERS)).write.parquet(source)
    loads.start_file_load(spark, source, ORDERS, table, progress).awaitTermination()
    staged = spark.read.parquet(f"{progress}/staging")
    assert dict(staged.dtypes)["order_code"] == "bigint"
    assert {(r.order_code, r.misfit) for r in staged.collect()} == {(1, False), (None, True)}
    assert [r.order_code for r in read_table(spark, table, ORDERS).collect()] == [1]


def test_streamed_dates_have_few_files(spark, tmp_path):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    piece = "concat('pedidos_2020010', id % 3 + 1, '.csv')"
    columns = [f"{'id' if n == 'order_code' else 'null'} AS `{n}`" for n in ORDERS.names]
    rows = spark.range(0, 240, 1, 8).selectExpr(*columns, f"{piece} AS source_file")
    rows.selectExpr(*[f"cast(`{c}` AS string) `{c}`" for c in rows.columns]).write.parquet(source)
    loads.start_file_load(spark, source, ORDERS, table, progress).awaitTermination()
    for path in (f"{progress}/staging/batch_id=0", table):
        assert len(spark.read.parquet(path).inputFiles()) == 3
    assert spark.read.parquet(table).count() == 240
