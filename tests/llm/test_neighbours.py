"""Nearest neighbours against all cosines."""

import math
import operator
from functools import reduce

import numpy as np
import pytest

import mixline.llm.neighbours as neighbours
from mixline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def expected(rows, k):
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    for q in (i for i in good if i % 10 == 0):
        near = [(-float(good[q] @ v / math.sqrt(good[q] @ good[q]) / math.sqrt(v @ v)), i) for i, v in good.items() if i != q]
        yield q, sorted((round(s, 12), i) for s, i in near)[:k]


@pytest.mark.parametrize("leaf_rows, least, part", [(10_000, 1.0, 5_000), (50, 0.9, 5_000), (10_000, 1.0, 70)])
def test_recall(spark, monkeypatch, leaf_rows, least, part):
    monkeypatch.setattr(neighbours, "_LEAF_PART", part)
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rnd.normal(size=16) * 0.4).astype(np.float32).tolist(), 0) for i in range(2000)]
    rows += [(i, [1.0] * 16, 0) for i in range(3000, 3040)]  # copies, ties go to the smaller id
    rows += [(9000, None, 0), (9010, [0.0] * 16, 0), (9020, [math.nan] * 16, 0), (9030, [None] * 16, 0), (9040, [math.inf] * 16, 0), (9050, [], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), leaf_rows=leaf_rows).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
    want = dict(expected(rows, 5))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= least * 5 * len(want)
    assert [i for _, i in got[3010]] == [3000, 3001, 3002, 3003, 3004]


def test_recall_holds_with_many_leaves(spark):
    """Random directions in many dimensions: true neighbours lie scattered over the leaves."""
    vectors = np.random.default_rng(2).normal(size=(6000, 64)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), leaf_rows=25).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit[::20] @ unit.T
    want = {(20 * i, int(j)) for i, row in enumerate(cosines) for j in np.argsort(-row)[1:6]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_vectors_that_nearly_coincide_pass_on_few_entries():
    """Closer together than single precision can tell; some only differ in length."""
    rnd = np.random.default_rng(4)
    held = np.ones((300, 16)) + rnd.normal(size=(300, 16)) * 1e-9
    held[::3] = np.arange(1, 101)[:, None]
    ids = rnd.permutation(300)
    found = neighbours._best(held, ids, np.full(300, -2.0), held, ids, ids, 6).to_pandas()
    assert len(found) == 1800
    added = lambda products: reduce(operator.add, products, 0.0)  # sum() would correct for rounding
    norms = np.array([math.sqrt(added(x * x for x in v)) for v in held.tolist()])
    for query in (0, 1, 2):
        exact = [added(a * b for a, b in zip(held[query].tolist(), v)) / (norms[query] * norms[j]) for j, v in enumerate(held.tolist())]
        want = sorted((-score, int(i)) for score, i in zip(exact, ids))[:6]
        assert [(-r.score, r.least) for r in found[found["query"] == ids[query]].itertuples()] == want


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0], 0), (10, [1.0, 1.0], 0), (20, None, 0)]
    few = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r)[:3] for r in nearest_neighbours(few, few).orderBy("query_id").collect()] == [(0, 1, 10), (10, 1, 0)]
    assert nearest_neighbours(few.limit(0), few).count() == 0
