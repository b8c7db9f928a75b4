"""Shards on the ring: sizes are bounded, slots have no gaps, and few rows move."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mixline.llm.sharding import Ring, deal_arcs, room, shard_rows


def one_by_one(ring, sizes, free):
    """Deals row by row: each step clockwise, every waiting row tries the next shard."""
    free, counts = list(free), Counter()
    waiting = [arc for arc, n in sorted(sizes.items()) for _ in range(n)]
    for step in range(len(ring.points)):
        turned_away = []
        for arc in waiting:
            shard = ring.owners[(arc + step) % len(ring.points)]
            if free[shard]:
                free[shard] -= 1
                counts[arc, shard] += 1
            else:
                turned_away.append(arc)
        waiting = turned_away
    assert not waiting
    return counts


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_arcs_overflow_clockwise_as_single_rows_do(slack):
    ring = Ring(5, 8)
    sizes = {arc: arc * 7 % 23 for arc in range(40)} | {11: 900}
    free = room(sum(sizes.values()), 5, slack)
    dealt, counts, slots = deal_arcs(ring, sizes, free), Counter(), defaultdict(list)
    for arc, first, end, shard, slot in dealt:
        counts[arc, shard] += end - first
        slots[shard] += range(slot, slot + end - first)
    assert counts == one_by_one(ring, sizes, free)
    assert all(sorted(s) == list(range(len(s))) and len(s) <= free[shard] for shard, s in slots.items())


def test_rows_keep_their_columns_and_fill_shards_evenly(spark):
    rows = [(i, "copy" if i % 3 == 0 else None if i % 50 == 1 else f"text {i}", -1) for i in range(2003)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(7)
    out = shard_rows(docs, F.col("text"), 8).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((i, t) for i, t, _ in rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_keys_stay_together_and_a_new_shard_moves_few_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(6000)], "doc_id long, text string")
    dealt = [{r.doc_id: (r.shard, r.text) for r in shard_rows(docs, F.col("text"), n, slack=0.25).collect()} for n in (8, 9)]
    parted = sum(len({dealt[0][i][0], dealt[0][i + 1][0]}) - 1 for i in range(0, 6000, 2))
    assert parted <= 8 * 64
    moved = sum(dealt[0][i][0] != dealt[1][i][0] for i in range(6000))
    assert 0 < moved < 6000 * 0.3


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long, text string"), F.col("text"), 8).count() == 0
