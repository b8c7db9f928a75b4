"""Spelling variants against words compared pair by pair."""

import random
import re
from collections import Counter

import pytest

from mixline.llm import spelling
from mixline.llm.spelling import PositionIndex, count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    """Invented words of few letters, so that many are near each other, some in several ways."""
    rnd = random.Random(11)
    words = {"".join(rnd.choices("abñ", k=rnd.randint(1, 9))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "a𝄞b", "a𝄞"}
    return {w: rnd.choice([5, 5, 7, 25, 125, 700, 4000]) for w in sorted(words)}


def expected(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, counts[word], len(near[word]), forms[word], counts.get(forms[word]), root))
    return sorted(rows)


@pytest.mark.parametrize("members", [4096, 7])
def test_variants_match_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(spelling, "_MEMBERS", members)
    counts = made_up_words()
    rows = [*counts.items(), ("", 9), (None, 9)]
    words = spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, root string").repartition(5)
    columns = ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, spelling_variants(words).select(columns).collect())) == expected(counts)


def test_index_finds_each_kind_of_edit():
    words = ["abcd", "abd", "abcde", "xabcd", "abxd", "abcd" * 3]
    index = PositionIndex(words)
    found = lambda **kind: [w for k, w in enumerate(words) if index.one_edit("abcd", **kind) >> k & 1]
    assert found() == ["abd", "abcde", "xabcd", "abxd"]
    assert found(longer=False, same=False) == ["abd"]
    assert found(unlike=2) == ["xabcd"]


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Élan ÉLAN elan", "straße-Straße STRASSE", "one2two x", "word " * 7 + "WORDS"] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    runs = Counter(
        run for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    )
    found = {r.word: r.n for r in count_words(docs, least_length=4, least_count=4).collect()}
    assert found == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 4}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(count_words(docs)).count() == 0
