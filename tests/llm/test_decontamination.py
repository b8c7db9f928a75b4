"""Benchmark passages are found with words replaced, and other texts are left alone."""

import random
from itertools import combinations

from mixline.llm.decontamination import find_benchmark_passages


def test_passages(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [rnd.choices(words, k=rnd.randint(12, 60)) for _ in range(20)] + [["too", "short"], []]
    rows, want = [], {}
    for i in range(120):
        text = rnd.choices(words, k=rnd.randint(0, 200))
        if i % 3 == 0:
            item, at = rnd.randrange(20), rnd.randint(0, len(text))
            passage = list(items[item])
            if i % 2:  # every tenth word is replaced
                passage[5::10] = ["other"] * len(passage[5::10])
            text[at:at] = passage
            want[i] = (item, at)
        rows.append((i, " \n".join(text).title(), 1.0))
    rows += [(500, None, 1.0), (501, "", 1.0), (502, " ".join(items[0][: len(items[0]) // 2]), 1.0), (0, rows[0][1], 1.0)]
    want[502] = (0, 0)  # half an item is a passage too
    docs = spark.createDataFrame(rows, "doc_id long, text string, overlap double")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {r.doc_id: (r.item_id, r["at"]) for r in found} == want and len(found) == len(want)
    assert all(r.overlap == 1 if r.doc_id % 2 == 0 else 0.8 <= r.overlap < 1 for r in found if r.doc_id != 502)
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_parts_of_items_and_shifted_words(spark):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    long, short = rnd.sample(words, 60), rnd.sample(words, 20)
    noise = lambda n: [f"n{rnd.randrange(500)}" for _ in range(n)]
    texts = {
        1: (noise(30) + long[:30] + noise(30), 0, 30, 0.5),  # half an item
        2: (noise(5) + long[18:] + noise(9), 0, -13, 0.7),
        3: (long[:30] + ["new"] + long[30:], 0, 0, 1.0),  # a word inserted
        4: (noise(7) + long[:29] + long[30:], 0, 6, 59 / 60),  # a word removed
        5: (noise(7) + short[:10] + noise(2) + short[10:], 1, 7, 1.0),
        6: (noise(40) + short[:10], 1, 40, 0.5),
        7: (noise(40) + long[:8] + noise(40), None, None, None),  # too little of a long item
        8: (long[::2] + noise(20), None, None, None),
    }
    docs = spark.createDataFrame([(i, " ".join(t[0])) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r["at"], round(r.overlap, 6)) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == {i: (item, at, round(share, 6)) for i, (_, item, at, share) in texts.items() if share}


def test_short_passages_with_any_words_replaced(spark):
    """Each way to replace 2 words of 13 or 3 of 15, between words of no item."""
    rows = []
    for item, (size, replaced) in enumerate([(13, 2), (15, 3)]):
        for places in combinations(range(size), replaced):
            words = [f"x{i}" if i in places else f"{item}w{i}" for i in range(size)]
            rows.append((len(rows), item, " ".join(["before", *words, "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, item long, text string")
    items = [(item, " ".join(f"{item}w{i}" for i in range(size))) for item, size in enumerate([13, 15])]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r["at"]) for r in found} == {(i, item, 1) for i, item, _ in rows}
