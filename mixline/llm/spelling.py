"""Group spelling variants: words one edit apart, led back to the much more frequent spelling.

Within a cell of words that share half their letters, an index holds one bitset
over the words for each position and letter.  Reading a word letter by letter,
two sets are kept for all words of the cell at once: those equal so far, and
those with one edit so far (a set each for a replaced, a dropped and an added
letter, as these shift the positions that follow).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixline.workspace import cut_lineage, new_location

_LETTERS = "a-zÀ-ÿ"
_MEMBERS = 4096
_COUNTED = 500_000
_ROWS = 10_000


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Counts (``n``) of all words of the texts that are long and frequent enough.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z.
    Null texts have none.
    """
    long_runs = re.compile(f"[{_LETTERS}]{{{least_length},}}")

    def counted(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(long_runs.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > _COUNTED:
                    yield _batch(counts)
                    counts = Counter()
        yield _batch(counts)

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
    )


class PositionIndex:
    """Bitsets over words: which have a letter at a position, and which have a length."""

    def __init__(self, words: list[str]):
        places = [defaultdict(list) for _ in range(max(map(len, words), default=0) + 1)]
        lengths = defaultdict(list)
        for k, word in enumerate(words):
            lengths[len(word)].append(k)
            for at, letter in enumerate(word):
                places[at][letter].append(k)
        size = len(words) // 8 + 1
        self.all = (1 << len(words)) - 1
        self.letters = [{c: _bits(ks, size) for c, ks in at.items()} for at in places]
        self.lengths = {n: _bits(ks, size) for n, ks in lengths.items()}

    def _at(self, position: int, letter: str) -> int:
        return self.letters[position].get(letter, 0) if 0 <= position < len(self.letters) else 0

    def one_edit(self, word: str, longer: bool = True, shorter: bool = True, same: bool = True, unlike: int = 0) -> int:
        """The words that differ from ``word`` by exactly one letter added, dropped or replaced, as a bitset.

        ``longer``, ``shorter`` and ``same`` say which lengths to look for.  With
        ``unlike``, words that share the first so many letters are left out.
        """
        equal, replaced, dropped, added, alike = self.all, 0, 0, 0, 0
        for at, letter in enumerate(word):
            here = self._at(at, letter)
            if longer:
                added = (added | equal) & self._at(at + 1, letter)
            if shorter:
                dropped = dropped & self._at(at - 1, letter) | equal
            if same:
                replaced = replaced & here | equal & ~here
            equal &= here
            if at + 1 == unlike:
                alike = equal
        found = 0
        if longer:
            found |= (added | equal) & self.lengths.get(len(word) + 1, 0)
        if shorter:
            found |= dropped & self.lengths.get(len(word) - 1, 0)
        if same:
            found |= replaced & self.lengths.get(len(word), 0)
        return found & ~alike


def _bits(places: list[int], size: int) -> int:
    found = bytearray(size)
    for k in places:
        found[k >> 3] |= 1 << (k & 7)
    return int.from_bytes(found, "little")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Lead each word to the far more frequent one it is a variant of.

    Takes distinct words with their counts: ``word``, ``n``.  Two words are near if
    one letter added, dropped or replaced turns one into the other.  Returns
    ``word``, ``n``; ``n_near``, its near words; ``form``, the most frequent near
    word if that has at least ``times`` as many occurrences (of equals the first in
    code-point order), and ``form_n``, its count, else null; ``root``, where the
    forms of forms end, or the word itself.  Null and empty words are left out.

    Two near words share their first or their last half, so only words of such a
    cell are compared.  A cell of more than a few thousand words is indexed in
    parts, on as many tasks.
    """
    spark = words.sparkSession
    path = new_location(spark, "words")
    words.where("word != ''").select("word", F.col("n").cast("long").alias("n")).write.parquet(path)
    words = spark.read.parquet(path)

    size = F.length("word")
    cells = []
    for longest in (size, size + 1):  # the length of the longer word of a pair
        half = F.floor(longest / 2).cast("int")
        cells += [F.concat_ws(" ", longest, F.lit("<"), F.left("word", half)), F.concat_ws(" ", longest, F.lit(">"), F.right("word", longest - half))]
    placed = words.select("word", "n", F.explode(F.array(*cells)).alias("cell"))
    large = placed.groupBy("cell").count().where(F.col("count") > _MEMBERS)
    parts = F.coalesce(F.ceil(F.col("count") / _MEMBERS).cast("int"), F.lit(1))
    placed = placed.join(large, "cell", "left").select("cell", "word", "n", parts.alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = placed.select("cell", "word", "n", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), own.alias("own"))
    placed = placed.select("cell", "part", (F.col("own") != F.col("part")).alias("guest"), (-F.col("n")).alias("rank"), "word")
    by_cell = placed.repartition("cell", "part").sortWithinPartitions("cell", "part", "guest", "rank", "word")

    found = by_cell.mapInArrow(_near_words, "word string, n_near long, rank long, near string")
    best = F.min(F.struct("rank", "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left")
    leads = -F.col("best.rank") >= times * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.rank")).alias("form_n"),
    )
    return _with_roots(near)


def _near_words(batches):
    """For each word of a cell, how many members of the cell are near, and the most frequent of them.

    Rows come sorted by cell and part, members before guests, frequent ones first:
    the lowest bit of a set is its most frequent word.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out = []
    for (cell, _), group in groupby(rows, lambda row: row[:2]):
        longest, side, _ = cell.split(" ")
        longest, members, guests = int(longest), [], []
        for row in group:
            if row[2]:
                guests.append(row)  # the first; the others stay in the group, which may be large
                break
            members.append(row)
        if len(members) + len(guests) < 2:
            continue
        index = PositionIndex([row[4] for row in members])
        unlike = longest // 2 if side == ">" else 0  # pairs alike there are found by their first half
        for row in chain(members, guests, group):
            is_longest = len(row[4]) == longest
            if near := index.one_edit(row[4], not is_longest, is_longest, is_longest, unlike):
                best = members[(near & -near).bit_length() - 1]
                out.append((row[4], near.bit_count(), best[3], best[4]))
            if len(out) >= _ROWS:
                yield _found(out)
                out = []
    yield _found(out)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["word", "n_near", "rank", "near"])


def _with_roots(near: DataFrame) -> DataFrame:
    """Adds ``root``: where following ``form`` ends.

    Counts grow with each step, so no path comes back.  Each round doubles how far every word has come.
    """
    near = cut_lineage(near)
    paths = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        paths = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return near.join(paths, "word", "left").withColumn("root", F.coalesce("root", "word"))
