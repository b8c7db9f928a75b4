"""Ranking a whole table without funnelling it through one task.

A SQL ``RANK() OVER (ORDER BY score DESC)`` with no partition runs in a
single task.  Here the score range is cut at approximate quantiles into
buckets; equal scores always share a bucket, so the rank of a row is its
rank inside its bucket plus the number of rows in higher buckets.  Bucket
counts are one small aggregate (one row per bucket) and the per-bucket
ranks run in parallel.  NULL scores rank last, all tied.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions.joins import join_null_safe
from mixline.workspace import cut_lineage

ROWS_PER_BUCKET = 2_000_000


def rank_desc(df: DataFrame, score: str, out: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the rank of ``score`` in descending order over the whole frame.

    Ties share a rank and gaps follow; NULL scores rank last, all tied.  The
    frame is ranked in score ranges (see :func:`rank_within`), never in one task.
    """
    whole = df.withColumn("_all", F.lit(0))
    ranked = rank_within(whole, ["_all"], score, [], out, rows_per_bucket=rows_per_bucket, ties_share=True)
    return ranked.drop("_all")


def partition_sizes(df: DataFrame, parts: list[str], above: int) -> dict[tuple, int]:
    """Rows per partition key, for the keys with more than ``above`` rows only.

    Only oversized groups reach the driver, so the result is bounded by the
    row count divided by ``above``, however many groups there are.
    """
    counts = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above)
    return {tuple(r[p] for p in parts): r["n"] for r in counts.collect()}


def rank_within(
    df: DataFrame,
    parts: list[str],
    score: str,
    tiebreak: list[str],
    out: str,
    sizes: dict[tuple, int] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    ties_share: bool = False,
) -> DataFrame:
    """Row number (or rank) by ``score`` descending, then ``tiebreak`` ascending, within ``parts``.

    Partitions up to ``rows_per_bucket`` rows use a plain window.  Larger ones
    are cut into score ranges at approximate quantiles (equal scores always
    share a range); each range is ranked as its own window group and shifted
    by the rows of the higher ranges, so no task holds a whole large partition.
    NULL scores rank last.  ``sizes`` (from :func:`partition_sizes` with the
    same threshold) can be shared between rankings over the same partitioning.
    """
    order = [F.desc_nulls_last(score)] + [F.asc_nulls_last(c) for c in tiebreak]
    fn = F.rank() if ties_share else F.row_number()
    sizes = partition_sizes(df, parts, rows_per_bucket) if sizes is None else sizes
    large = {k: n for k, n in sizes.items() if n > rows_per_bucket}
    if not large:
        return df.withColumn(out, fn.over(Window.partitionBy(*parts).orderBy(*order)))
    spark = df.sparkSession
    keys = spark.createDataFrame([k for k in large], ", ".join(f"`{p}` {t}" for p, t in df.select(*parts).dtypes))
    buckets = max(math.ceil(n / rows_per_bucket) for n in large.values())
    probs = [i / buckets for i in range(1, buckets)]
    sketch = (
        join_null_safe(df, keys, parts, "left_semi", small=True)
        .groupBy(*parts)
        .agg(F.percentile_approx(F.col(score).cast("double"), probs, buckets * 100).alias("_cuts"))
    )
    # Fixed once: an approximate sketch merged in another order could give other cut points, and every
    # later step (range sizes, offsets, ranks) must see the same ones.  One row per oversized partition.
    part_types = ", ".join(f"`{p}` {t}" for p, t in df.select(*parts).dtypes)
    cuts = spark.createDataFrame(
        [tuple(r[p] for p in parts) + (list(r["_cuts"] or []),) for r in sketch.collect()],
        f"{part_types}, _cuts array<double>",
    )
    # Ranges in descending score order: above the highest cut, equal to it, between it and the next, ...
    # A score equal to a cut gets a range of its own, so a heavily repeated score is isolated.
    value = F.col(score).cast("double")
    cut_list = F.coalesce("_cuts", F.array().cast("array<double>"))
    above = F.size(F.filter(cut_list, lambda c: c > value))
    on_cut = F.when(F.array_contains(cut_list, value), 1).otherwise(0)
    tagged = join_null_safe(df, cuts, parts, "left", small=True).withColumn(
        "_bucket", F.when(F.col(score).isNull(), F.lit(2 * buckets + 2)).otherwise(above * 2 + on_cut)
    ).drop("_cuts")
    counts = tagged.groupBy(*parts, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        # a range of one score value, or of NULL scores only (which all rank last, tied)
        F.coalesce(F.min(score) == F.max(score), F.lit(True)).alias("_single"),
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    ranged = join_null_safe(tagged, offsets, [*parts, "_bucket"])
    within = fn.over(Window.partitionBy(*parts, "_bucket").orderBy(*order))
    if not ties_share and tiebreak:
        hot = counts.where(F.col("_single") & (F.col("_n") > rows_per_bucket)).select(*parts, "_bucket", "_n").collect()
        if hot:
            return _number_hot_ranges(ranged, parts, tiebreak, out, hot, rows_per_bucket, within)
    if ties_share and not tiebreak:
        # One score value in the range: every row shares the first rank, no sort needed.
        flat = ranged.where(F.col("_single")).withColumn(out, (F.col("_offset") + 1).cast("int"))
        rest = ranged.where(~F.col("_single")).withColumn(out, (within + F.col("_offset")).cast("int"))
        ranked = flat.unionByName(rest)
    else:
        ranked = ranged.withColumn(out, (within + F.col("_offset")).cast("int"))
    return ranked.drop("_bucket", "_offset", "_single")


def _number_hot_ranges(ranged: DataFrame, parts: list[str], tiebreak: list[str], out: str, hot: list,
                       rows_per_bucket: int, within) -> DataFrame:
    """Row numbers for ranges that hold one score value and too many rows for one task.

    Those rows are ordered by the tie-break alone, so they are range-partitioned
    on it into slices of about ``rows_per_bucket`` rows, stored once (so the
    slicing is fixed), numbered within each slice and shifted by the rows of
    the earlier slices of the same range.
    """
    spark = ranged.sparkSession
    keys = [*parts, "_bucket"]
    hot_keys = spark.createDataFrame([tuple(r[k] for k in keys) for r in hot],
                                     ", ".join(f"`{k}` {t}" for k, t in ranged.select(*keys).dtypes))
    rest = join_null_safe(ranged, hot_keys, keys, "left_anti", small=True).withColumn(
        out, (within + F.col("_offset")).cast("int"))
    slices = sum(math.ceil(r["_n"] / rows_per_bucket) for r in hot)
    order = [F.asc_nulls_last(c) for c in tiebreak]
    sliced = cut_lineage(
        join_null_safe(ranged, hot_keys, keys, "left_semi", small=True)
        .repartitionByRange(slices, *[F.asc_nulls_last(k) for k in keys], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    before = (
        sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_m"))
        .withColumn("_sub", F.coalesce(F.sum("_m").over(
            Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_m")
    )
    local = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    numbered = join_null_safe(sliced, before, [*keys, "_slice"], small=True).withColumn(
        out, (local + F.col("_sub") + F.col("_offset")).cast("int")
    ).drop("_slice", "_sub")
    return rest.unionByName(numbered).drop("_bucket", "_offset", "_single")


def lead_within(
    df: DataFrame, parts: list[str], order_cols: list[str], value: str, out: str,
    rows_per_slice: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row within ``parts`` in ``order_cols`` order (NULL for the last).

    Groups up to ``rows_per_slice`` rows use a plain window.  Larger groups
    are range-partitioned on the ordering into slices (stored once, so the
    slicing is fixed); ``lead`` runs within each slice and the last row of a
    slice takes the first value of the next slice of its group.
    """
    order = [F.asc_nulls_last(c) for c in order_cols]
    sizes = partition_sizes(df, parts, rows_per_slice)
    large = list(sizes)
    if not large:
        return df.withColumn(out, F.lead(value).over(Window.partitionBy(*parts).orderBy(*order)))
    spark = df.sparkSession
    keys = spark.createDataFrame(large, ", ".join(f"`{p}` {t}" for p, t in df.select(*parts).dtypes))
    small = join_null_safe(df, keys, parts, "left_anti", small=True).withColumn(
        out, F.lead(value).over(Window.partitionBy(*parts).orderBy(*order)))
    slices = sum(math.ceil(sizes[k] / rows_per_slice) for k in large)
    sliced = cut_lineage(
        join_null_safe(df, keys, parts, "left_semi", small=True)
        .repartitionByRange(slices, *[F.asc_nulls_last(p) for p in parts], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    in_slice = Window.partitionBy(*parts, "_slice").orderBy(*order)
    # the ordering as a struct: NULLs after values in each column, as in the window order
    key = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order_cols])
    firsts = sliced.groupBy(*parts, "_slice").agg(F.min_by(value, key).alias("_first"))
    nexts = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(*parts).orderBy("_slice"))
    ).drop("_first")
    led = sliced.withColumns({out: F.lead(value).over(in_slice), "_last": F.lead(F.lit(1)).over(in_slice).isNull()})
    stitched = (
        join_null_safe(led, nexts, [*parts, "_slice"], "left", small=True)
        .withColumn(out, F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col(out)))
        .drop("_slice", "_last", "_next_first")
    )
    return small.unionByName(stitched)


def _slices(df: DataFrame, parts: list[str], order: list, slices: int) -> DataFrame:
    """``df`` range-partitioned on its ordering and stored, so that each row's ``_slice`` is fixed."""
    keys = [F.asc_nulls_last(p) for p in parts]
    return cut_lineage(df.repartitionByRange(slices, *keys, *order).withColumn("_slice", F.spark_partition_id()))


def running_max(
    df: DataFrame, parts: list[str], order_cols: list[str], value: str, out: str, with_current: bool = False,
    rows_per_slice: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of all earlier rows within ``parts``, and of the row itself on request.

    Groups of more than ``rows_per_slice`` rows are cut into slices of the
    ordering; a slice starts from the greatest value of those before it.
    """
    order = [F.asc_nulls_last(c) for c in order_cols]
    frame = lambda *keys: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    sizes = partition_sizes(df, parts, rows_per_slice)
    if not sizes:
        return df.withColumn(out, F.max(value).over(frame(*parts)))
    keys = df.sparkSession.createDataFrame(list(sizes), ", ".join(f"`{p}` {t}" for p, t in df.select(*parts).dtypes))
    small = join_null_safe(df, keys, parts, "left_anti", small=True).withColumn(out, F.max(value).over(frame(*parts)))
    large = join_null_safe(df, keys, parts, "left_semi", small=True)
    sliced = _slices(large, parts, order, sum(math.ceil(n / rows_per_slice) for n in sizes.values()))
    earlier = Window.partitionBy(*parts).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*parts, "_slice").agg(F.max(value).alias("_most"))
    before = before.select(*parts, "_slice", F.max("_most").over(earlier).alias("_before"))
    found = join_null_safe(sliced, before, [*parts, "_slice"], small=True)
    found = found.withColumn(out, F.greatest(F.max(value).over(frame(*parts, "_slice")), "_before"))
    return small.unionByName(found.drop("_slice", "_before"))


def cumulate(df: DataFrame, order: list, value: str, position: str, total: str, rows_per_slice: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number all rows from 1 in ``order``, and add ``value`` up over them, the row itself included.

    ``order`` must leave no ties.  The table is cut into slices of the ordering,
    each of which starts from the count and the sum of those before it.
    """
    sliced = _slices(df, [], order, math.ceil(df.count() / rows_per_slice) or 1)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    before = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum")).select(
        "_slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"), F.sum("sum").over(earlier).alias("_sum")
    )
    within = Window.partitionBy("_slice").orderBy(*order)
    so_far = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return sliced.join(F.broadcast(before), "_slice").withColumns({
        position: F.row_number().over(within) + F.col("_n"),
        total: so_far + F.coalesce("_sum", F.lit(0)),
    }).drop("_slice", "_n", "_sum")
