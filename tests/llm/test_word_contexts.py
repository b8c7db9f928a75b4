"""Contexts within words against plain dictionaries of prefixes."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mixline.llm.suffix_tree import fit_suffix_tree, score_texts
from mixline.llm.word_contexts import REACH, count_words, weigh_words
from mixline.llm.words import word_hashes


def spelled(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [(w, (w.encode().replace(b"\0", b"\1") + b" ")[: REACH + 1]) for w in words]


def texts():
    """Words made up for the test, many with a long common beginning."""
    rnd = random.Random(5)
    word = lambda: rnd.choice(["http://site/", "commonly", "é", "Xy"]) + "".join(rnd.choices("abcé\0", k=rnd.randint(0, 5)))
    long = "http" + "z" * 200
    return [None, "", " \n", long, long + "y " + long, "ab"] + [" ".join(word() for _ in range(rnd.randint(1, 40))) for _ in range(120)]


@pytest.mark.parametrize("part_bytes", [10**9, 700])
def test_changes_match_plain_counts(spark, part_bytes):
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    tree = fit_suffix_tree(docs.where("not held_out"), depth=3, least_share=1e-3, divergence=1e-6)
    seen, every = Counter(), {}
    for _, text, held_out in rows:
        for word, spelling in spelled(text):
            every[word] = spelling
            seen[word] += not held_out
    follows = defaultdict(Counter)
    for word, s in every.items():
        for i in range(3, len(s)):
            follows[s[:i]][s[: i + 1]] += seen[word]

    def log(s):
        """What the tree gives for the last byte of a word's beginning."""
        state = tree.start
        for byte in s[:-1]:
            state = tree.next[state + tree.classes[byte]]
        return float(tree.logs[state + tree.classes[s[-1]]])

    factor = {}
    for context, nexts in follows.items():
        n, gain, left = sum(nexts.values()), 0.0, 1.0
        for s, c in nexts.items():
            p = 10 ** log(s)
            mixed = (c + 3 * p) / (n + 3)
            gain += n * mixed * math.log(mixed / p)
            left -= p
            factor[s] = math.log10(mixed / p)
        gain += n * left * 3 / (n + 3) * math.log(3 / (n + 3))
        if n < 2 or gain < 1:
            factor.update(dict.fromkeys(nexts, 0.0))
    found = {r.word: r for r in weigh_words(count_words(docs, ~F.col("held_out")), tree, part_bytes=part_bytes).collect()}
    assert found.pop(0).seen == sum(not r[2] for r in rows)
    names = list(every)
    hashes = dict(zip(word_hashes(pa.array([" ".join(names)]))[0].view("int64").tolist(), names))
    assert set(found) == set(hashes)
    differ = 0
    for key, r in found.items():
        s = every[hashes[key]]
        assert r.seen == seen[hashes[key]]
        differ += abs(r.change - sum(factor[s[: i + 1]] for i in range(3, len(s)))) > 1e-4
    assert differ == 0  # also where a cut between parts runs through contexts


def test_rare_words_seen_twice_are_likelier_and_clashing_columns_are_replaced(spark):
    common = "some ordinary words stand here and there "
    rows = [(i, common * 3 + ("quixotically" if i in (0, 2) else ""), "x") for i in range(60)]
    rows += [(60, "quixotically", "x"), (61, "quixotizzzzz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    training = docs.where("doc_id < 60")
    tree = fit_suffix_tree(training, least_share=1e-2)
    scores = score_texts(docs, F.col("doc_id") < 60, tree, frequent=3)
    assert scores.columns.count("score") == 1
    found = {r.doc_id: r.score for r in scores.collect()}
    plain = tree.scores(pa.array(["quixotically", "quixotizzzzz"]))
    assert found[60] - plain[0] > found[61] - plain[1] + 2 > 2
