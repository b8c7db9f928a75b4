"""Pack documents into fixed token windows that all hold the same source mixture.

Every source is a queue of tokens.  Deficit round-robin gives each queue its
share of every window; the fraction of a token that a window can't give is the
queue's deficit and is paid in a later window.  The deficit after any number of
windows has a closed form (`Mixture.taken`), so each task places its documents
alone, wherever in a queue they stand, and windows run on across partitions.

A source too small for a useful piece in every window saves its share up: small
sources take turns in one queue, each as often as its size asks (`Turns`).
"""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.workspace import new_location

REST = "\0rest"  # sorts before all others
_NO_SOURCE = "\1none"
_WORD_CACHE = 1_500_000
_BROADCAST_ROWS = 500_000
_SIGNS = ".,;:!?%*#&$|"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are, and the others as letters from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    For byte-level tokenizers that lower-case, drop white space and part letters
    from signs: there a text's ids are those of its words in order, and signs
    after a word stand alone.  Texts are taken apart, looked up and put together
    as arrays.  A full memory forgets the words it has not met for longest.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.signs: dict[str, list[int]] = {"": []}
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.met, self.batch = np.zeros(0, np.int64), 0

    def _plain_ids(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Adds new words; those of letters, with signs after them or not, skip the steps that leave them unchanged."""
        found, rest, tokenize = [], [], self.tokenizer.model.tokenize
        for word in words.to_pylist():
            core = word.rstrip(_SIGNS)
            if core.isalpha() and (core.isascii() or core.islower() and is_normalized("NFC", core)):
                letters = core.lower() if core.isascii() else "".join(map(self.letters.get, core.encode()))
                signs = word[len(core) :]
                if signs not in self.signs:
                    self.signs[signs] = self._plain_ids([signs])[0]
                found.append([t.id for t in tokenize(letters)] + self.signs[signs])
            else:
                rest.append((len(found), word))
                found.append([])
        for (at, _), ids in zip(rest, self._plain_ids([word for _, word in rest])):
            found[at] = ids
        self.words = pa.concat_arrays([self.words, words])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.met = np.concatenate([self.met, np.full(len(found), self.batch)])

    def _forget(self) -> None:
        kept = self.met > np.median(self.met)
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.words, self.sizes, self.met = self.words.filter(pa.array(kept)), self.sizes[kept], self.met[kept]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; of a null text none."""
        if len(self.words) > _WORD_CACHE:
            self._forget()
        self.batch += 1
        texts = pa.array([t or "" for t in texts], pa.large_string())
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        new = known.is_null()
        at = known.fill_null(0).to_numpy().astype(np.int64)
        at[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(known.null_count)
        self._learn(coded.dictionary.filter(new))
        self.met[at] = self.batch
        starts, which = np.cumsum(self.sizes) - self.sizes, at[coded.indices.to_numpy()]
        counts = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        found = self.ids[np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], counts)].astype("<u4")
        bounds = ends[words.offsets.to_numpy()].tolist()
        return [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The Python worker's tokenizer for ``path``, loaded once."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Mixture:
    """How many tokens each queue has given after any number of windows.

    ``totals`` are the queues' tokens and ``weights`` their wanted proportions.
    A queue that runs dry leaves its share to the others.  Queues of weight 0 come
    after all others, by their sizes.
    """

    def __init__(self, totals: dict[str, int], weights: dict[str, float], window: int):
        self.window, self.total = window, sum(totals.values())
        self.queues = sorted(q for q in totals if totals[q])
        self.phases: list[tuple[Fraction, list[Fraction], list[Fraction]]] = []  # start, given by then, shares
        wanted = {q: Fraction(weights[q]).limit_denominator(10**12) for q in self.queues}
        given, clock = {q: Fraction(0) for q in self.queues}, Fraction(0)
        while active := [q for q in self.queues if given[q] < totals[q]]:
            if not any(wanted[q] for q in active):
                wanted |= {q: Fraction(totals[q]) for q in active}
            whole = sum(wanted[q] for q in active)
            share = {q: wanted[q] / whole if q in active else Fraction(0) for q in self.queues}
            self.phases.append((clock, list(given.values()), list(share.values())))
            lasts = min((totals[q] - given[q]) / share[q] for q in active if share[q])
            given = {q: given[q] + share[q] * lasts for q in self.queues}
            clock += lasts
        self.lines = [self._lines(*phase) for phase in self.phases]

    @staticmethod
    def _lines(start: Fraction, given: list[Fraction], shares: list[Fraction]) -> list[tuple[int, int, int]]:
        """For each k, what the first k queues gave by clock g is (a + b * g) // d."""
        lines, base, slope = [(0, 0, 1)], Fraction(0), Fraction(0)
        for g, s in zip(given, shares):
            base, slope = base + g, slope + s
            first = base - slope * start
            d = first.denominator * slope.denominator
            lines.append((int(first * d), int(slope * d), d))
        return lines

    def _first(self, k: int, windows: int) -> int:
        """Tokens that the first ``k`` queues gave to the first ``windows`` windows."""
        clock = min(windows * self.window, self.total)
        i = len(self.phases) - 1
        while i and self.phases[i][0] > clock:
            i -= 1
        a, b, d = self.lines[i][k]
        return (a + b * clock) // d

    def taken(self, k: int, windows: int) -> int:
        """Tokens of queue ``k`` in the first ``windows`` windows."""
        return self._first(k + 1, windows) - self._first(k, windows)

    def _window_of(self, k: int, position: int) -> int:
        i = len(self.phases) - 1
        while i and self.phases[i][1][k] > position:
            i -= 1
        start, given, shares = self.phases[i]
        w = int(start + (position - given[k]) / shares[k]) // self.window if shares[k] else 0
        while self.taken(k, w) > position:
            w -= 1
        while self.taken(k, w + 1) <= position:
            w += 1
        return w

    def pieces(self, queue: str, position: int, length: int):
        """Cuts tokens [position, position + length) of a queue into (sequence, offset, start, length)."""
        k, done = self.queues.index(queue), 0
        w = self._window_of(k, position)
        while done < length:
            begin, end = self.taken(k, w), self.taken(k, w + 1)
            size = min(end, position + length) - position - done
            offset = self._first(k, w + 1) - self._first(k, w) + position + done - begin
            if size > 0 and (w + 1) * self.window <= self.total:
                yield w, offset, done, size
            elif size > 0:
                yield from self._tail(w, offset, done, size)
            done, w = done + max(size, 0), w + 1

    def _tail(self, w: int, offset: int, start: int, length: int):
        """The last tokens don't fill a window: they go into sequences whose sizes are powers of two."""
        at, rest = 0, self.total % self.window
        while rest:
            size = 1 << (rest.bit_length() - 1)
            low, high = max(offset, at), min(offset + length, at + size)
            if low < high:
                yield w, low - at, start + low - offset, high - low
            at, rest, w = at + size, rest - size, w + 1


def small_queues(totals: dict[str, int], window: int, least: int) -> dict[str, int]:
    """The queues that can't give ``least`` tokens to every window.

    Where all of these together can't either, the next larger ones join them.
    """
    whole, small, size = sum(totals.values()), {}, 0
    for queue in sorted(totals, key=lambda q: (totals[q], q)):
        if totals[queue] * window >= whole * least and (not small or size * window >= whole * least):
            break
        small[queue] = totals[queue]
        size += totals[queue]
    return small


class Turns:
    """Merges queues into one in which they take turns, ``least`` tokens or more at a time.

    In a round each queue gives its share of the round's tokens.  Queues too small
    for that take turns in a queue of their own, with longer rounds, and so on.
    """

    def __init__(self, totals: dict[str, int], least: int):
        self.level: dict[str, tuple[int, int]] = {}  # of each queue, and its place there
        self.rounds: list[tuple[int, list[int]]] = []  # tokens of a round, and of the queues before each
        size = 2 * least
        while totals:
            small = small_queues(totals, size, least) if size < sum(totals.values()) else {}
            if len(small) < len(totals):
                large = sorted(totals.keys() - small.keys())
                self.level |= {q: (len(self.rounds), k) for k, q in enumerate(large, 1)}
                self.rounds.append((size, [0, *accumulate([sum(small.values()), *(totals[q] for q in large)])]))
                totals, size = small, least
            size *= 2

    def places(self, queue: str, position: int, length: int) -> list[tuple[int, int, int]]:
        """Where tokens [position, position + length) of a queue stand in the merged one: (place, start, length)."""
        level, k = self.level[queue]
        found = [(position, 0, length)]
        while level >= 0:
            found = [(at, start + begin, n) for place, start, size in found for at, begin, n in self._turns(level, k, place, size)]
            level, k = level - 1, 0
        return found

    def _turns(self, level: int, k: int, position: int, length: int):
        size, before = self.rounds[level]
        whole, done = before[-1], 0
        first = lambda k, r: before[k] * min(r * size, whole) // whole  # tokens of the first k queues in r rounds
        taken = lambda r: first(k + 1, r) - first(k, r)
        r = position * whole // ((before[k + 1] - before[k]) * size)
        while taken(r) > position:
            r -= 1
        while taken(r + 1) <= position:
            r += 1
        while done < length:
            n = min(taken(r + 1), position + length) - position - done
            if n > 0:
                yield r * size + first(k, r + 1) - first(k, r) + position + done - taken(r), done, n
                done += n
            r += 1


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    window: int = 2048,
    least_quota: int = 64,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack every token of ``docs`` into windows with the wanted source proportions.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its first
    token's place in the document), ``ids`` (binary, little-endian unsigned 32
    bits), ``doc_tokens``, ``source``, ``sequence_id`` and ``offset`` in the
    sequence.  Sequences are full but for the last few, whose lengths are powers
    of two.

    ``weights`` are the wanted proportions by source; without them, sources keep
    the proportions they have in ``docs``, so all queues end together.  A source
    whose share is below ``least_quota`` tokens of a window comes in only some of
    the windows, with more tokens.  So do sources that ``weights`` doesn't name;
    they share what it leaves, by their sizes.  Null texts count as empty: they
    hold only ``end_id``.  Null is a source too.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source")
    )

    def tokenize(batches):
        """Ids of each row, with the tokens that its queue has before it in this task."""
        encoder, part, queued = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000).to_pydict()
                ids = [x + end for x in encoder.encode(some["text"])]
                queues = [_NO_SOURCE if s is None else s for s in some["source"]]
                before = []
                for queue, x in zip(queues, ids):
                    before.append(queued[queue])
                    queued[queue] += len(x) // 4
                columns = [some["doc_id"], some["source"], queues, [part] * len(ids), before, ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [batch.schema.field("doc_id").type, *_TOKEN_TYPES])],
                    ["doc_id", "source", "queue", "part", "before", "ids"],
                )

    doc_type = rows.schema["doc_id"].dataType.simpleString()
    path = new_location(spark, "tokens")
    rows.mapInArrow(
        tokenize, f"doc_id {doc_type}, source string, queue string, part int, before long, ids binary"
    ).write.parquet(path)
    tokens = spark.read.parquet(path)

    parts = tokens.groupBy("queue", "part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("queue").orderBy("part")) - F.col("size")
    starts = parts.select("queue", "part", earlier.alias("queue_start"))
    found = parts.groupBy("queue").agg(F.sum("size").alias("size"), F.count("*").alias("parts")).collect()
    totals = {r.queue: r.size for r in found}
    if sum(r.parts for r in found) <= _BROADCAST_ROWS:
        starts = F.broadcast(starts)
    if weights is None:
        small = small_queues(totals, window, least_quota)
    else:
        small = {q: n for q, n in totals.items() if q not in weights}
    turns = Turns(small, least_quota)
    totals = {q: n for q, n in totals.items() if q not in small}
    if small:
        totals[REST] = sum(small.values())
    wanted = totals if weights is None else {q: weights.get(q, 0) for q in totals}
    if weights is not None and small:
        wanted[REST] = max(1 - sum(weights.values()), least_quota / window)
    mixture = Mixture(totals, wanted, window)

    def pieces(queue, position, length):
        if queue not in turns.level:
            yield from mixture.pieces(queue, position, length)
            return
        for at, start, size in turns.places(queue, position, length):
            for sequence, offset, begin, n in mixture.pieces(REST, at, size):
                yield sequence, offset, start + begin, n

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500).to_pydict()
                found, ids, starts_at, sequences, offsets = [], [], [], [], []
                for i, (queue, start, x) in enumerate(zip(some["queue"], some["position"], some["ids"])):
                    for sequence, offset, begin, length in pieces(queue, start, len(x) // 4):
                        found.append(i)
                        starts_at.append(begin)
                        ids.append(x[4 * begin : 4 * (begin + length)])
                        sequences.append(sequence)
                        offsets.append(offset)
                whole = batch.slice(at, 500)
                rows_of = pa.array(found, pa.int64())
                sizes = pa.array([len(x) // 4 for x in some["ids"]], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        whole.column("doc_id").take(rows_of), pa.array(starts_at, pa.int64()),
                        pa.array(ids, pa.binary()), sizes.take(rows_of), whole.column("source").take(rows_of),
                        pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
                    ],
                    ["doc_id", "start", "ids", "doc_tokens", "source", "sequence_id", "offset"],
                )

    placed = tokens.join(starts, ["queue", "part"]).select(
        "doc_id", "source", "queue", (F.col("queue_start") + F.col("before")).alias("position"), "ids"
    )
    return placed.mapInArrow(
        place,
        f"doc_id {doc_type}, start long, ids binary, doc_tokens long, source string, sequence_id long, offset long",
    )


_TOKEN_TYPES = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
