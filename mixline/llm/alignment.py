"""Align the tokens of two tokenizers over the same texts, and weigh each link by how often the corpus has it.

Both tokenizations of a text end at the same byte, and in most stretches token
for token.  `common_groups` follows the diagonal on which the two end arrays
agree, probing ever longer runs of it at once; only where they part does it step
token by token, until they meet on another diagonal.

Neither tokenizer joins a character to a space after it, so a text's tokens are
those of its words in order.  Each task aligns a word once and remembers it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mixline.llm.words import slices, sums
from mixline.workspace import new_location

#: How the byte-level vocabulary parts a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces at which a text can't be cut into words: at its start, or next to more white space.
_CROWDED = re.compile(r"^ | \s")
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_WORD_CHARS = 40
_WORDS = 200_000
_BLOCK_BYTES = 8_000_000


def run_length(ends_a: list[int], ends_b: list[int], i: int, j: int) -> int:
    """How many tokens from ``i`` and ``j`` on end at the same places, one by one.

    Compares 1, 2, 4... tokens at a time while they agree, then halves the step.
    """
    length, step, agreed = 0, 1, True
    while step:
        ahead = ends_a[i + length : i + length + step]
        if ahead and ahead == ends_b[j + length : j + length + step]:
            length += len(ahead)
        else:
            agreed = False
        step = step * 2 if agreed else step // 2
    return length


def common_groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The smallest groups of tokens that cover the same bytes: (first a, end a, first b, end b).

    Takes where the tokens of each side end; both sides must end at the same place.
    """
    i, shift = 0, 0
    while i < len(ends_a):
        for _ in range(run_length(ends_a, ends_b, i, i + shift)):
            yield i, i + 1, i + shift, i + shift + 1
            i += 1
        if i < len(ends_a):
            a, b = i, i + shift
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            yield i, a + 1, i + shift, b + 1
            i, shift = a + 1, b - a


class PairAligner:
    """Aligns texts between a byte-level vocabulary (a rank file) and a SentencePiece model."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_a = {rank: token for token, rank in ranks.items()}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.space = self.b.piece_to_id("▁")
        self.recent: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _align(self, word: str, b: list[int]) -> tuple[int, int, int, bytes, str] | None:
        """Numbers of both tokens and of groups, all links and the written groups; None if the bytes differ."""
        a = self.a.encode_ordinary(" " + word)
        parts_a, parts_b = [self.bytes_a[t] for t in a], [self.bytes_b[t] for t in b]
        if b"".join(parts_a) != b"".join(parts_b) or b"".join(parts_a) != f" {word}".encode():
            return None
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        links, groups = [], []
        for i, end_a, j, end_b in common_groups(ends_a, ends_b):
            groups.append(f"{','.join(map(str, a[i:end_a]))}|{','.join(map(str, b[j:end_b]))}")
            while i < end_a:  # each pair that overlaps, in order
                links.append(b[j] << 32 | a[i])
                step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
                i, j = i + step_a, j + step_b
        return len(a), len(b), len(groups), np.array(links, np.int64).tobytes(), ";".join(groups)

    def align(self, texts: list[str | None]) -> list[list[tuple]]:
        """The aligned words of each text; none for a null or empty text, and where the bytes of the tokens differ."""
        words = [(_CUT.split(t) if _CROWDED.search(t) else t.split(" ")) if t else [] for t in texts]
        known = {}
        for word in {w for ws in words for w in ws}:
            if word in self.recent:
                known[word] = self.recent[word]
            elif word in self.older:
                known[word] = self.recent[word] = self.older[word]
        new = list({w for ws in words for w in ws}.difference(known))
        for word, b in zip(new, self.b.encode(new, num_threads=1)):
            known[word] = self._align(word, b or [self.space])
            if len(word) <= _WORD_CHARS:
                self.recent[word] = known[word]
        if len(self.recent) > _WORDS:  # words not met since the last time go
            self.older, self.recent = self.recent, {}
        aligned = [[known[w] for w in ws] for ws in words]
        return [[] if None in ws else ws for ws in aligned]


_aligners: dict[tuple[str, str], PairAligner] = {}


def _aligner(*paths: str) -> PairAligner:
    if paths not in _aligners:
        _aligners[paths] = PairAligner(*paths)
    return _aligners[paths]


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizations of every text.

    The texts get a space in front, as the SentencePiece model adds one.  Returns
    one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the smallest groups of tokens that cover the same bytes;
    ``groups``, their ids (``a1,a2|b1;a3|b2``); ``pairs``, the distinct pairs of
    ids whose tokens overlap, and ``times``, how often each does (little-endian
    integers, the second id in a pair's upper half); ``block``, which numbers the
    texts aligned together.

    Null and empty texts, and those that a tokenizer can't give back byte for
    byte, have no tokens: zeros and empty values.  Repeated rows count each;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def aligned(batches):
        aligner, block = _aligner(ranks_path, pieces_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in slices(batch, "text", _BLOCK_BYTES):
                found = []
                for words in aligner.align(some.column("text").to_pylist()):
                    n_a, n_b, n_groups, links, groups = zip(*words) if words else ((),) * 5
                    pairs, times = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
                    numbers = sum(n_a), sum(n_b), sum(n_groups)
                    found.append((*numbers, ";".join(groups), pairs.tobytes(), times.astype("<i4").tobytes(), block))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), _ALIGNED.values())]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *columns], ["doc_id", *_ALIGNED])
                block += 1

    kinds = "n_a long, n_b long, n_groups long, groups string, pairs binary, times binary, block long"
    return rows.mapInArrow(aligned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Weigh the links of aligned texts by how often the corpus links the same ids.

    In place of ``pairs``, ``times`` and ``block``, rows get ``n_links``;
    ``n_best``, the links whose ids are linked as often as any with the same
    second id; and ``count_sum``, the corpus-wide counts of all its links added up.

    A block of texts asks for the count of each pair it holds once, so a pair
    that all texts have makes no more rows than there are blocks.
    """
    spark = aligned.sparkSession
    path = new_location(spark, "aligned")
    aligned.write.parquet(path)
    aligned = spark.read.parquet(path)

    def held_pairs(batches):
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                some = batch.filter(pa.array(blocks == block))
                pairs, which = np.unique(_joined(some, "pairs", "<i8"), return_inverse=True)
                counts = np.bincount(which, _joined(some, "times", "<i4"), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(counts)], ["block", "pair", "count"]
                )

    held = aligned.select("block", "pairs", "times").mapInArrow(held_pairs, "block long, pair long, count long")
    totals = held.groupBy("pair").agg(F.sum("count").alias("total"))
    of_second = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the first vocabulary
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(of_second))
    asked = held.select("block", "pair").join(totals, "pair")

    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block")]
    added = [StructField(n, LongType()) for n in ("n_links", "n_best", "count_sum")]

    def weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        order = np.argsort(counts["pair"].to_numpy())
        known = counts["pair"].to_numpy()[order]
        at = order[np.searchsorted(known, _joined(texts, "pairs", "<i8"))]
        times = _joined(texts, "times", "<i4").astype(np.int64)
        bounds = np.cumsum([0, *(len(x) // 8 for x in texts["pairs"].to_pylist())])
        best, total = counts["best"].to_numpy(), counts["total"].to_numpy()
        weighed = [sums(x, bounds) for x in (times, times * best[at], times * total[at])]
        return pa.table([*(texts[f.name] for f in kept), *map(pa.array, weighed)], [f.name for f in [*kept, *added]])

    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(weigh, StructType([*kept, *added]))


def _joined(rows: pa.RecordBatch | pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)


_ALIGNED = {
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "pairs": pa.binary(),
    "times": pa.binary(), "block": pa.int64(),
}
