"""The Jaccard join against sets compared pair by pair."""

import itertools
import random
import re

import pytest

import mixline.llm.similarity as similarity
from mixline.llm.components import components
from mixline.llm.similarity import similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(s), least[find(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def made_up_rows():
    """Invented texts: copies with more and more changed words, repeated, short and blank ones."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One two", "one\x0btwo", "one two three", "É é", "a b c d e f"]
    common = " ".join(rnd.choices(vocabulary, k=30))
    for _ in range(12):
        words = rnd.choices(vocabulary, k=rnd.randint(4, 200))
        for _ in range(rnd.randint(1, 12)):
            copy = list(words)
            for _ in range(rnd.randint(0, 6)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(" ".join(words).upper() + " " + common)
    texts += texts[-30:]
    ids = list(range(100, 100 + len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("block", [1000, 4])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "_BLOCK_ROWS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, n string").repartition(5)
    assert sorted(map(tuple, similar_groups(docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}
