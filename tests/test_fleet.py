"""Fleet and site datasets against plain loops over the same tickets, and small files that the tests write."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F
from mixline.operators.contracts import Contract, check_contract
from mixline.operators.customers import reconcile_feeds
from mixline.plans import bronze, ingest
from mixline.plans.inventory import load_inventory_folder
from mixline.sources.loader import date_states, load_incremental, read_table, salvage_failed
from mixline.sources.schemas import ORDERS
from mixline.workspace import new_location


def _latest(tickets, columns):
    """The chosen copy of each ticket, found by sorting all of them; NULL sorts lowest."""
    chosen = {}
    for row in tickets.select("tkt_code", "file_date", "source_file_path", *columns).collect():
        key = tuple((v is not None, v) if v is not None else (False, 0) for v in row[1:])
        if row.tkt_code is not None and key >= chosen.get(row.tkt_code, (key,))[0]:
            chosen[row.tkt_code] = (key, row)
    return [row for _, row in chosen.values()]


def test_birth_dates_must_be_real_and_past(spark):
    values = ["1982-02-28", "1982-02-29", "2021-03-01", "2021-03-02", "1982-2-28", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "birth_date string")
    got = check_contract(rows, Contract("people", birth_date=("birth_date", "absent")), dt.date(2021, 3, 1)).collect()
    assert [tuple(r) for r in got] == [("dob", "birth_date", 7, 4, False), ("dob", "absent", 7, None, False)]


def test_feeds_are_counted_per_code_and_names_per_spelling(spark):
    names = "cust_code string, no_cli string"
    customers = spark.createDataFrame([("1", "Obras SA"), ("1", None), (None, "x")], names)
    orders = spark.createDataFrame([("1", "OBRAS SA ", Decimal("2.50")), ("01", "Óbras", None)],
                                   names + ", order_qty decimal(10,2)")
    tickets = spark.createDataFrame([("1", "Obras SA"), ("1", "Óbras SA")], names)
    got = {r.cust_code: tuple(r[1:]) for r in reconcile_feeds(customers, orders, tickets).collect()}
    assert got == {"1": (True, 2, 1, 2, Decimal("2.50"), 3, 2), "01": (False, 0, 1, 0, Decimal("0.00"), 1, 1)}


def test_salvage_splits_failed_files_once(spark, sf001):
    raw, listing = bronze.raw_landing(spark, sf001, ORDERS), bronze.table(spark, sf001, "landing_files")
    path, quarantine = new_location(spark, "salvage"), new_location(spark, "quarantine")
    load_incremental(spark, raw, listing, ORDERS, path)
    before = read_table(spark, path, ORDERS).count()
    dates = salvage_failed(spark, raw, listing, ORDERS, path, quarantine)
    table = read_table(spark, path, ORDERS)
    good, bad = table.where(F.col("file_date").isin(dates)).count(), spark.read.parquet(quarantine)
    files = [r[0] for r in bad.select("source_file").distinct().collect()]
    assert dates and good and table.count() == before + good
    assert good + bad.count() == raw.where(F.col("source_file").isin(files)).count()
    assert bad.where("failing_columns = '' OR order_qty IS NULL").count() == 0
    assert salvage_failed(spark, raw, listing, ORDERS, path, quarantine) == []
    assert read_table(spark, path, ORDERS).count() == before + good
    assert {date_states(spark, path)[d][0] for d in dates} == {"success"}


def test_folder_load_keeps_text_and_forgets_files_that_left(spark):
    rows = [("202001", "007", ' a "b", \\c\n d ', 3), ("202001", "008", "", None), (None, None, "x\r\ny", 0), ("202001", "007", "ñ", 3)]
    stock = spark.createDataFrame(rows, "cod_mes string, producto_id string, producto_nombre string, stock int")
    first, second, table = (new_location(spark, n) for n in ("folder", "folder", "inventory"))
    stock.coalesce(1).write.options(**ingest.EXPORT_OPTIONS).csv(first)
    stock.limit(1).write.options(**ingest.EXPORT_OPTIONS).csv(second)
    back = load_inventory_folder(spark, first, table)
    assert sorted(map(repr, (tuple(r[:4]) for r in back.collect()))) == sorted(map(repr, rows))
    assert back.select("inserted_at").distinct().count() == 1
    assert load_inventory_folder(spark, second, table).count() == 1
