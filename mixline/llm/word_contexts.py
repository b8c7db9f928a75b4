"""Contexts that reach back to the start of a word, however rare, learnt from a corpus's vocabulary.

A suffix tree that every task holds can only keep frequent contexts.  From the
``depth``-th byte of a word on, though, what the tree says depends on that word
alone.  So a longer context that starts with the word changes the probability of
the word by the same factor wherever it stands.  That factor is worked out once
for each distinct word, and joined to texts by word.

Contexts are kept by absolute counts, so their number grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixline.llm.words import NOT_SPACE, slices, sums, utf8, word_hashes, word_starts
from mixline.workspace import new_location

#: Bytes of a word that its contexts can reach over; what follows in a longer word is left to the tree.
REACH = 64
#: The hash that stands for the end of a text among the words.
END = 0
_POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(REACH, 0x9E3779B97F4A7C15, np.uint64)))
_VALUES = np.random.default_rng(0).integers(1, 1 << 63, 256).astype(np.uint64)


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Words as the suffix tree reads them, with the space after them, cut after ``REACH`` + 1 bytes."""
    letters = np.minimum(ends - starts, REACH + 1)
    offsets = np.append(0, np.cumsum(np.minimum(letters + 1, REACH + 1)))
    out = np.full(offsets[-1], 32, np.uint8)
    within = np.arange(letters.sum()) - np.repeat(np.cumsum(letters) - letters, letters)
    found = data[within + np.repeat(starts, letters)]
    found = np.where((found >= 65) & (found <= 90), found + 32, np.maximum(found, 1))
    out[within + np.repeat(offsets[:-1], letters)] = found
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def _added_up(words: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the sum of ``seen`` for each, and a place where each stands."""
    order = np.argsort(words)
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    return words[first], np.add.reduceat(seen[order], first) if len(first) else seen, order[first]


def count_words(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Every ``word`` (a hash) of all texts, its ``spelling``, and how often it was ``seen`` where ``training`` holds.

    The row for ``END`` counts texts.
    """

    def merge(held):
        words, seen, at = _added_up(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
        return words, seen, pa.concat_arrays([h[2] for h in held]).take(pa.array(at))

    def count(batches):
        held, texts = [], 0
        for batch in batches:
            for part in slices(batch, text_col):
                column = part.column(text_col)
                learnt = part.column("_training").to_numpy(zero_copy_only=False).astype(np.int64)
                texts += int(learnt.sum())
                hashes, bounds = word_hashes(column)
                words, seen, at = _added_up(hashes.view(np.int64), np.repeat(learnt, np.diff(bounds)))
                data, offsets = utf8(column)
                starts, _ = word_starts(data, offsets)
                stops = np.flatnonzero(~NOT_SPACE[data])  # a word ends at white space or with its text
                space = np.append(stops, len(data))[np.searchsorted(stops, starts[at])]
                text_end = offsets[np.searchsorted(offsets, starts[at], "right")]
                held.append((words, seen, _spellings(data, starts[at], np.minimum(space, text_end))))
                if sum(len(h[0]) for h in held[1:]) > 1_000_000:
                    held = [merge(held)]
        if held:
            held.append((np.array([END]), np.array([texts]), pa.array([b""])))
            words, seen, spellings = merge(held)
            for i in range(0, len(words), 100_000):
                some = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(words[some]), spellings[some], pa.array(seen[some])], ["word", "spelling", "seen"])

    rows = docs.select(text_col, F.coalesce(training, F.lit(False)).alias("_training"))
    counted = rows.mapInArrow(count, "word long, spelling binary, seen long")
    return counted.groupBy("word", "spelling").agg(F.sum("seen").alias("seen"))


def prefix_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word its place, and hashes of what stands before it and of that with the byte."""
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    each = _VALUES[data] * _POWERS[place]
    upto = np.append(np.uint64(0), np.cumsum(each, dtype=np.uint64))
    before = upto[:-1] - np.repeat(upto[bounds[:-1]], np.diff(bounds))
    return place, before, before + each


def changes(
    data: np.ndarray, bounds: np.ndarray, seen: np.ndarray, logs: np.ndarray, words: int,
    depth: int, least_seen: int, least_gain: float, weight: float,
) -> np.ndarray:
    """How much the contexts within each of the first ``words`` words change its log10 probability.

    ``logs`` is what the tree gives for each byte.  What follows the first words
    are branches: a context and one byte after it, ``seen`` as often as in the
    whole vocabulary.  They replace what the first words tell of these contexts.
    """
    place, before, upto = prefix_hashes(data, bounds)
    own = np.arange(len(data)) < bounds[words]
    reached = np.flatnonzero(own & (place >= depth))
    branches = bounds[words + 1 :] - 1
    counted = np.append(reached[~np.isin(before[reached], before[branches])], branches)
    pairs, first, pair = np.unique(upto[counted], return_index=True, return_inverse=True)
    counts = np.bincount(pair, np.repeat(seen, np.diff(bounds))[counted], len(first))
    parent = 10.0 ** logs[counted[first]].astype(np.float64)
    contexts, owner = np.unique(before[counted[first]], return_inverse=True)
    total = np.bincount(owner, counts, len(contexts))
    ratio = (counts / parent + weight) / (total + weight)[owner]
    # Bytes that never follow keep the tree's distribution, scaled down.
    left = np.maximum(1 - np.bincount(owner, parent, len(contexts)), 0) * weight / (total + weight)
    gain = total * (np.bincount(owner, ratio * parent * np.log(ratio), len(contexts)) + left * np.log(weight / (total + weight)))
    keep = (total >= least_seen) & (gain >= least_gain)
    change = np.zeros(bounds[words])
    change[reached] = np.where(keep[owner], np.log10(ratio), 0.0)[np.searchsorted(pairs, upto[reached])]
    return sums(change, bounds[: words + 1])


def _common(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many bytes at the start of each word are those of the other one."""
    a, b = (x.view(np.uint8).reshape(len(x), -1) for x in (words, others))
    return np.logical_and.accumulate((a == b) & (a > 0), axis=1).sum(axis=1)


def weigh_words(
    counted: DataFrame, tree, least_seen: int = 2, least_gain: float = 1.0, weight: float = 3.0, part_bytes: int = 2_000_000
) -> DataFrame:
    """``word``, ``seen`` and ``change``: what contexts within the word add to the tree's log10 probability of it.

    A context counts when it was seen ``least_seen`` times and its next bytes
    diverge from what the tree expects by ``least_gain`` nats over all its places.
    ``weight`` is how many observations the tree's distribution is worth.

    Words are dealt in the order of their spelling to parts of about
    ``part_bytes``, so nearly all contexts have their words in one part, and a
    frequent beginning takes several.  The few contexts that a cut between parts
    runs through are counted over all parts first, so the result does not depend
    on the cuts.
    """
    spark = counted.sparkSession
    path = new_location(spark, "vocabulary")
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    parts = (counted.agg(F.sum(F.length("spelling"))).first()[0] or 0) // part_bytes + 1
    sample = counted.orderBy(F.xxhash64("word"), "word").limit(30 * parts).select("spelling").collect() if parts > 1 else []
    sample = sorted(bytes(r.spelling) for r in sample)
    sizes = np.cumsum([len(w) for w in sample])
    cuts = sorted({b""} | {sample[np.searchsorted(sizes, sizes[-1] * k / parts)] for k in range(1, parts)})

    edges = np.array(cuts, f"S{REACH + 1}")

    def deal(batches):
        for batch in batches:
            spelled = np.array(batch.column("spelling").to_pylist(), edges.dtype)
            yield batch.append_column("part", pa.array(np.searchsorted(edges, spelled, "right").astype(np.int32)))

    def branch(batches):
        """Each context that a word shares with a cut next to it, with the byte that follows in the word."""
        for batch in batches:
            spelled = np.array(batch.column("spelling").to_pylist(), edges.dtype)
            seen = batch.column("seen").to_numpy()
            part = np.searchsorted(edges, spelled, "right")
            shared = np.maximum(*(_common(spelled, edges[np.clip(part - k, 0, len(edges) - 1)]) for k in (0, 1)))
            shared = np.minimum(shared, np.char.str_len(spelled) - 1)
            for size in range(tree.depth, shared.max(initial=0) + 1):
                found, at = np.unique(spelled[shared >= size].astype(f"S{size + 1}"), return_inverse=True)
                counts = np.bincount(at, seen[shared >= size], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.binary()), pa.array(counts)], ["spelling", "seen"])

    def weigh(key, table, branches):
        spelled = [t.column("spelling").combine_chunks().cast(pa.large_binary()) for t in (table, branches)]
        spelled = pa.concat_arrays(spelled)
        _, offsets, data = spelled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[spelled.offset : spelled.offset + len(spelled) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        seen = np.append(table.column("seen").to_numpy(), branches.column("seen").to_numpy())
        change = changes(
            data, bounds, seen, tree.byte_logs(data, bounds), len(table), tree.depth, least_seen, least_gain, weight
        )
        return pa.table({"word": table.column("word"), "seen": table.column("seen"), "change": change})

    dealt = counted.mapInArrow(deal, "word long, spelling binary, seen long, part int")
    cut_through = {(k + side, c[:n]) for k, c in enumerate(cuts) for side in (0, 1) for n in range(tree.depth, len(c) + 1)}
    cut_through = spark.createDataFrame(sorted(cut_through), "part int, context binary")
    branches = counted.mapInArrow(branch, "spelling binary, seen long").groupBy("spelling").agg(F.sum("seen").alias("seen"))
    branches = branches.withColumn("context", F.expr("substring(spelling, 1, length(spelling) - 1)"))
    branches = branches.join(cut_through, "context").select("part", "spelling", "seen")
    return dealt.groupBy("part").cogroup(branches.groupBy("part")).applyInArrow(weigh, "word long, seen long, change double")
