"""A language model of variable memory: a probabilistic suffix tree over bytes.

A text is read as its words (A-Z as a-z), a space after each and an end mark.
The next byte depends on as much of what stands before it as proved useful:

* A context is a string of up to ``depth`` bytes that makes up at least the share
  ``least_share`` of all places in the training texts.  So there are at most
  ``depth / least_share`` of them, however large the corpus is.
* It is retained when its next bytes diverge from those after its longest proper
  suffix; otherwise that suffix speaks for it.
* Its distribution is smoothed toward its suffix's, so no byte is impossible.
* Rarer contexts that start with a word, of any length up to 64 bytes, are kept by
  absolute counts in a table of all words (``word_contexts``), which grows with
  the corpus and is joined to the texts.

For scoring, contexts are the states of an automaton.  As the state depends on
the last ``depth`` bytes only, a batch of texts is cut into many short lanes that
advance together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from mixline.llm.word_contexts import END, count_words, weigh_words
from mixline.llm.words import NOT_SPACE, slices, sums, utf8, word_hashes
from mixline.workspace import cut_lineage, new_location

_END = 0
_LANE = 256


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as bytes to be modelled, and their offsets.  A zero byte, the end mark, closes each."""
    data, offsets = utf8(texts)
    letter = NOT_SPACE[data]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    data[data == _END] = 1
    keep = letter.copy()  # of each run of white space after a word, one byte stays
    keep[1:] |= letter[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[begins] = letter[begins]
    data[~letter] = 32
    counts = np.append(0, np.cumsum(keep))[offsets]
    kept = data[keep]
    sizes = np.diff(counts)
    last = np.zeros(len(sizes), np.uint8)
    last[sizes > 0] = kept[counts[1:][sizes > 0] - 1]
    extra = 1 + ((sizes > 0) & (last != 32))  # a space after the last word too, then the end
    bounds = np.append(0, np.cumsum(sizes + extra))
    out = np.full(bounds[-1], 32, np.uint8)
    out[np.arange(len(kept)) + np.repeat(bounds[:-1] - counts[:-1], sizes)] = kept
    out[bounds[1:] - 1] = _END
    return out, bounds


def count_contexts(texts: DataFrame, depth: int, text_col: str = "text") -> DataFrame:
    """Counts (``seen``) of every ``gram``: ``depth`` bytes and the next, packed into a long.

    Before a text's start stand end marks, so the first byte has a context too.
    """

    def count(batches):
        held, total = [], 0
        for batch in batches:
            for part in slices(batch, text_col):
                data, bounds = symbols(part.column(text_col))
                out = np.zeros(len(data) + depth, np.uint64)
                out[depth:] = data
                place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
                grams = np.zeros(len(data), np.uint64)
                for k in range(depth, -1, -1):
                    byte = out[depth - k : depth - k + len(data)]
                    grams = (grams << np.uint64(8)) | np.where(place >= k, byte, np.uint64(0))
                held.append(np.unique(grams, return_counts=True))
                total += len(held[-1][0])
                if total > 4_000_000:
                    held = [_merged(held)]
                    total = len(held[0][0])
        if held:
            grams, seen = _merged(held)
            for at in range(0, len(grams), 100_000):
                columns = [pa.array(grams[at : at + 100_000].view(np.int64)), pa.array(seen[at : at + 100_000])]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "seen"])

    found = texts.select(text_col).mapInArrow(count, "gram long, seen long")
    return found.groupBy("gram").agg(F.sum("seen").alias("seen"))


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([s for _, s in held]), len(grams)).astype(np.int64)


class SuffixTree:
    """The automaton: for each state and byte the next state and the byte's log10 probability."""

    def __init__(self, contexts: list[tuple[int, int, int, int]], depth: int, divergence: float, weight: float):
        """``contexts``: rows of length, packed context, next byte and count."""
        self.depth = depth
        rows = np.array(contexts, np.int64).reshape(-1, 4)
        used = np.unique(rows[:, 2])
        self.classes = np.full(256, len(used), np.int64)  # bytes never seen share a class
        self.classes[used] = np.arange(len(used))
        width = len(used) + 1
        unseen = 256 - len(used)
        keys, owner = np.unique(rows[:, 0] << 56 | rows[:, 1], return_inverse=True)
        if not len(keys):
            keys, owner = np.zeros(1, np.int64), np.zeros(0, np.int64)
        counts = np.zeros((len(keys), width))
        np.add.at(counts, (owner, self.classes[rows[:, 2]]), rows[:, 3])
        chances = np.zeros_like(counts)
        flat = np.full(width, 1 / 256)
        flat[-1] = max(unseen, 1) / 256
        self.retained = 0
        total = max(counts[0].sum(), 1)
        lengths, packed = keys >> 56, keys & ((1 << 56) - 1)
        for length in range(depth + 1):
            own = np.flatnonzero(lengths == length)
            if length:
                parent = chances[np.searchsorted(keys, length - 1 << 56 | packed[own] & (1 << 8 * (length - 1)) - 1)]
            else:
                parent = np.broadcast_to(flat, (len(own), width))
            n = counts[own].sum(1, keepdims=True)
            mixed = (counts[own] + weight * parent) / (n + weight)
            gain = n[:, 0] / total * np.sum(mixed * np.log(mixed / parent), 1)
            keep = (gain >= divergence) | (length == 0)
            self.retained += int(keep.sum())
            chances[own] = np.where(keep[:, None], mixed, parent)
        chances[:, -1] /= max(unseen, 1)
        self.logs = np.log10(chances).astype(np.float32).ravel()
        self.next = np.zeros((len(keys), width), np.int32)
        for at in range(0, len(keys), 2000):  # the longest suffix that is a context, for each state and byte
            some = keys[at : at + 2000, None]
            longer = (some & ((1 << 56) - 1)) << 8 | used[None, :]
            into = self.next[at : at + 2000, :-1]
            for n in range(1, depth + 1):
                wanted = n << 56 | longer & ((1 << 8 * n) - 1)
                found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                np.copyto(into, found, where=(keys[found] == wanted) & ((some >> 56) + 1 >= n), casting="unsafe")
        self.next = (self.next * width).ravel()
        start = 0
        for n in range(depth, 0, -1):  # before a text stand end marks
            if n << 56 in keys:
                start = int(np.searchsorted(keys, n << 56)) * width
                break
        self.start = start

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The log10 probability of each text."""
        data, bounds = symbols(texts)
        return sums(self.byte_logs(data, bounds).astype(np.float64), bounds)

    def byte_logs(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte; a new text starts at each of ``bounds``."""
        if not len(data):
            return np.zeros(0, np.float32)
        classes = self.classes[data]
        lanes = -(-len(data) // _LANE)
        # Each lane first reads the bytes before it, to reach its state.
        padded = np.concatenate([np.full(self.depth, self.classes[_END]), classes, np.zeros(lanes * _LANE - len(data), np.int64)])
        state = np.full(lanes, self.start, np.int64)
        logs = np.zeros((_LANE, lanes), np.float32)
        begins = np.arange(lanes) * _LANE
        restart = np.zeros(lanes * _LANE + self.depth, bool)
        restart[bounds[:-1][bounds[:-1] < bounds[1:]] + self.depth] = True
        for k in range(_LANE + self.depth):
            at = begins + k
            state = np.where(restart[at], self.start, state)
            cell = state + padded[at]
            if k >= self.depth:
                logs[k - self.depth] = self.logs[cell]
            state = self.next[cell]
        return logs.T.ravel()[: len(data)]


def fit_suffix_tree(
    texts: DataFrame, text_col: str = "text", depth: int = 5, least_share: float = 1e-5, divergence: float = 1e-8, weight: float = 2.0
) -> SuffixTree:
    """Learn from all of ``texts``; null texts count as empty.

    A context needs the share ``least_share`` of all places, and is retained when
    its share times the divergence (in nats) from its suffix is at least
    ``divergence``.  ``weight`` is how many observations the suffix's distribution
    is worth.
    """
    grams = cut_lineage(count_contexts(texts, depth, text_col))
    total = grams.agg(F.sum("seen")).first()[0] or 0
    lengths = F.explode(F.array(*map(F.lit, range(depth + 1)))).alias("length")
    each = grams.select("gram", "seen", lengths).select(
        "length",
        F.expr("shiftright(gram, 8) & (shiftleft(1L, 8 * length) - 1)").alias("context"),
        F.expr("gram & 255").alias("byte"),
        "seen",
    )
    each = each.groupBy("length", "context", "byte").agg(F.sum("seen").alias("seen"))
    common = each.groupBy("length", "context").agg(F.sum("seen").alias("all")).where(F.col("all") >= least_share * total)
    found = each.join(common.drop("all"), ["length", "context"]).select("length", "context", "byte", "seen")
    return SuffixTree(list(map(tuple, found.collect())), depth, divergence, weight)


def score_texts(
    docs: DataFrame, training: Column, tree: SuffixTree, frequent: int = 1 << 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The columns of ``docs`` but the text, with its log10 probability (``score``) and that by word counts.

    Words are counted over the rows where ``training`` holds, with an end after
    each text.  ``n_tokens`` and ``n_known`` count a text's words and end, and those
    of them seen in training; ``train_tokens`` counts all in training.
    ``base_score`` sums log10((c + 1/2) / (N + (V + 1) / 2)) over them.

    ``score`` is the tree's, with the changes that contexts within the words make.

    The ``frequent`` words are looked up in the tasks.  The others meet their
    counts in a join, which no word can skew: each has less than one in
    ``frequent`` of all places.  Null texts count as empty.  Columns of ``docs``
    with the name of a new one are replaced.
    """
    own = {text_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    others = [c for c in docs.columns if c not in own]
    path = new_location(docs.sparkSession, "word-counts")
    weigh_words(count_words(docs, training, text_col), tree).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total, kinds = counts.agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first()
    total = total or 0
    whole = total + 0.5 * (kinds + 1)
    top = counts.orderBy(F.col("seen").desc(), "word").limit(frequent).toArrow().sort_by("word")
    top_words, top_seen = top["word"].to_numpy(), top["seen"].to_numpy()
    top_logs, top_changes = np.log10((top_seen + 0.5) / whole), top["change"].to_numpy()
    end_seen = int(top_seen[top_words == END].sum())

    def score(batches):
        """A row for each text, then rows for its other words; ``row`` ties them."""
        task, row = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for part in slices(batch, text_col):
                words, bounds = word_hashes(part.column(text_col))
                words = words.view(np.int64)
                at = np.minimum(np.searchsorted(top_words, words), max(len(top_words) - 1, 0))
                found = top_words[at] == words if len(top_words) else np.zeros(len(words), bool)
                known = found & (top_seen[at] > 0) if len(top_words) else found
                logs, more = (np.where(found, x[at], 0.0) if len(top_words) else np.zeros(len(words)) for x in (top_logs, top_changes))
                rows = task + row + np.arange(part.num_rows)
                row += part.num_rows
                rare = ~found
                owners = np.repeat(rows, np.diff(bounds))[rare]
                columns = [part.column(c) for c in others] + [
                    pa.array(rows), pa.array(np.diff(bounds) + 1), pa.array(sums(known.astype(np.int64), bounds) + (end_seen > 0)),
                    pa.array(sums(logs, bounds) + np.log10((end_seen + 0.5) / whole)), pa.array(tree.scores(part.column(text_col)) + sums(more, bounds)),
                    pa.nulls(part.num_rows, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                none = [pa.nulls(len(owners), part.schema.field(c).type) for c in others]
                empty = [pa.nulls(len(owners), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([*none, pa.array(owners), *empty, pa.array(words[rare])], names)

    names = [*others, "_row", "n_tokens", "n_known", "base_score", "score", "_word"]
    kinds_of = zip(names[len(others) :], (LongType(), LongType(), LongType(), DoubleType(), DoubleType(), LongType()))
    schema = StructType([StructField(f.name, f.dataType) for f in docs.select(others).schema] + [StructField(*f) for f in kinds_of])
    path = new_location(docs.sparkSession, "text-scores")
    docs.select(*others, text_col).mapInArrow(score, schema).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    rare = scored.where("_word is not null").select("_row", F.col("_word").alias("word")).join(counts, "word")
    rare = rare.groupBy("_row").agg(
        F.count_if(F.col("seen") > 0).alias("more_known"),
        F.sum(F.log10((F.col("seen") + 0.5) / whole)).alias("more_base"),
        F.sum("change").alias("more_score"),
    )
    return scored.where("_word is null").join(rare, "_row", "left").select(
        *others,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
