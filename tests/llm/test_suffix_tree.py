"""The suffix tree against plain counting, and word counts against their formula."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from mixline.llm.suffix_tree import fit_suffix_tree, score_texts, symbols
from mixline.llm.word_contexts import count_words, weigh_words
from mixline.llm.words import word_hashes

TEXTS = [None, "", "  ", "Ab  c\n", "ab", "é Ab", "x\0y", "a " * 3000]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words


def test_symbols_are_words_spaces_and_an_end():
    data, bounds = symbols(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, bounds, bounds[1:]):
        assert bytes(data[a:b]) == "".join(w + " " for w in plain(text)).encode().replace(b"\0", b"\1") + b"\0"


def test_scores(spark):
    rnd = random.Random(3)
    parts = ["th", "er", "on", "an", "re", "in"]
    texts = TEXTS + [" ".join("".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i % 4 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tree = fit_suffix_tree(docs.where("not held_out"), depth=3, least_share=1e-3, divergence=1e-6)
    assert tree.retained > 10
    found = {r.doc_id: r for r in score_texts(docs.repartition(3), ~F.col("held_out"), tree, frequent=20).collect()}
    changes = {r.word: r.change for r in weigh_words(count_words(docs, ~F.col("held_out")), tree).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in [*plain(t), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*plain(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base))
        # One text alone, byte by byte, then what contexts within its words change.
        state, alone = tree.start, 0.0
        for byte in bytes(symbols(pa.array([text], pa.string()))[0]):
            cell = state + tree.classes[byte]
            alone, state = alone + float(tree.logs[cell]), tree.next[cell]
        alone += sum(changes[w] for w in word_hashes(pa.array([text], pa.string()))[0].view("int64").tolist())
        assert abs(alone - r.score) < 1e-3 * max(1, abs(alone))
    held = [r for i, r in found.items() if r.held_out and i > 8]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chances_add_up_and_empty_training(spark):
    docs = spark.createDataFrame([(1, "abc abd")], "doc_id long, text string")
    for tree in (fit_suffix_tree(docs), fit_suffix_tree(docs.limit(0))):
        width = int(tree.classes.max()) + 1
        sizes = [sum(tree.classes == c) for c in range(width)]
        for at in range(0, len(tree.logs), width):
            assert abs(sum(n * 10 ** float(x) for n, x in zip(sizes, tree.logs[at : at + width])) - 1) < 1e-4
    assert score_texts(docs, F.lit(False), tree).first().n_known == 0
