"""Null keys neither lose nor repeat rows, and 95 % is in full to the last digit."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mixline.functions.joins import join_null_safe
from mixline.operators.dispatch import order_otif
from mixline.operators.ranking import rank_within
from mixline.streaming.tickets import merge_by_key, otif_from_totals


@pytest.mark.parametrize("rows_per_bucket", [1000, 7])
@pytest.mark.parametrize("score", ["i % 5", "1"])
def test_ranks_within_null_partitions(spark, rows_per_bucket, score):
    rows = spark.range(100).selectExpr("id i").selectExpr("i", "if(i % 2 = 0, null, 'a') part", f"cast({score} as double) s")
    got = rank_within(rows, ["part"], "s", ["i"], "rk", rows_per_bucket=rows_per_bucket).collect()
    assert len(got) == 100
    for part in (None, "a"):
        own = sorted((r for r in got if r.part == part), key=lambda r: (-r.s, r.i))
        assert [r.rk for r in own] == list(range(1, 51))


def test_merge_replaces_rows_with_null_keys(spark, tmp_path):
    path = str(tmp_path / "merged")
    for n in (1, 2):
        updates = spark.createDataFrame([("o", None, n, "d"), ("o", "p", n, "d")], "order_code string, plant string, n int, day string")
        merge_by_key(updates, path, ["order_code", "plant"], "day")
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [2, 2]


def test_null_safe_join_keeps_left_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "k string, y int")
    assert sorted(map(tuple, join_null_safe(left, right, ["k"]).collect())) == [(None, 1, 3)]
    assert join_null_safe(left, right, ["k"], "left").columns == ["k", "x", "y"]


@pytest.mark.parametrize("delivered, in_full", [("15.77", True), ("15.76", False), ("16.60", True)])
def test_ninety_five_percent_is_in_full(spark, delivered, in_full):
    noon = dt.datetime(2020, 1, 1, 12)
    ticket = (noon, "o", "c", "s", "p", Decimal("16.60"), Decimal(delivered), noon, noon, dt.date(2020, 1, 1))
    tickets = spark.createDataFrame(
        [ticket],
        "order_date timestamp, order_code string, cust_code string, de_obr string, plant_name string, order_qty decimal(10,2), "
        "delv_qty decimal(10,2), start_time timestamp, on_job_time timestamp, file_date date",
    )
    assert order_otif(tickets).first().is_in_full is in_full
    totals = tickets.select(
        "*", F.lit(1).alias("total_despachos"), F.col("start_time").alias("planned_delivery_time"), F.col("on_job_time").alias("actual_delivery_time")
    )
    assert otif_from_totals(totals).first().is_otif is in_full


def test_merged_partitions_are_not_split_over_tasks(spark, tmp_path):
    path = str(tmp_path / "merged")
    rows = spark.range(0, 400, 1, 8).selectExpr("id AS k", "id % 5 AS day", "1 AS v")
    for value in (1, 2):
        merge_by_key(rows.withColumn("v", F.lit(value)), path, ["k"], "day")
        table = spark.read.parquet(path)
        assert len(table.inputFiles()) == 5
        assert table.where(F.col("v") == value).count() == table.count() == 400
