"""Find all groups of documents whose word shingles overlap: a Jaccard join by prefix filtering.

Two sets that overlap by at least the threshold share a shingle in their
prefixes, if both list their shingles in one order and the prefix is long
enough.  Rare shingles come first in this order, so prefixes seldom meet.

1. Describe each document: its number of shingles and a hash of the whole set.
   Equal sets are one class from here on.  Count shingles in a table of fixed size.
2. Deal out prefix shingles.  The sets that hold one form a list, led by the
   least of them.  Lists with one leader are merged into a cell, so the sets of a
   large group meet in a few cells rather than once for every shingle they share.
3. Drop members of cells that can't reach the threshold with any other, by length,
   positional and suffix filters.  The last needs a bitmap of each set only.
4. Read the texts of the sets that are left again and compare them within each
   cell.  Large cells are cut into blocks, and each pair of blocks is a task.
5. Links become components.  A pair of blocks returns one link for each row at
   most, enough to keep connected what is connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.llm.components import components
from mixline.llm.disk import freed_shuffles
from mixline.llm.words import mixed, shingle_hashes, slices, sums, word_hashes
from mixline.workspace import new_location

_SLOT_BITS = 18
_SLOTS = 1 << _SLOT_BITS
_MARKS = 4096
_BLOCK_ROWS = 1_000
_BLOCK_SHINGLES = 1_000_000


def _sets(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text, their offsets, and a hash of each set."""
    hashes, bounds = shingle_hashes(*word_hashes(rows.column("text")), size)
    return hashes, bounds, mixed(sums(mixed(hashes), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _marks(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A bitmap of each set, with a bit for each of its shingles; some share one."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    marks = np.zeros((len(bounds) - 1, _MARKS), bool)
    marks[owners, (hashes & np.uint64(_MARKS - 1)).astype(np.int64)] = True
    return [row.tobytes() for row in np.packbits(marks, axis=1)]


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two sets of these sizes share at the threshold."""
    return -(-percent * (n[:, None] + n[None, :]) // (100 + percent))


def _hopeful(table: pa.Table, percent: int) -> np.ndarray:
    """Which members of a cell may reach the threshold with another one."""
    n, rest = table["n"].to_numpy(), table["rest"].to_numpy()
    needed = _needed(n, percent)
    possible = np.minimum(n[:, None], n[None, :]) >= needed  # length
    possible &= np.minimum(rest[:, None], rest[None, :]) >= needed  # positional
    np.fill_diagonal(possible, False)
    if possible.any():  # suffix: a bit that only one set has stands for shingles that the other lacks
        packed = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(n), -1)
        marks = np.unpackbits(packed, axis=1).astype(np.float32)
        alone = marks.sum(1)[:, None] - marks @ marks.T
        possible &= np.minimum(n[:, None] - alone, (n[:, None] - alone).T) >= needed
    return possible.any(1)


def _linked(table: pa.Table, percent: int) -> np.ndarray:
    """Which members of a cell overlap by the threshold, as a matrix."""
    n = table["n"].to_numpy()
    _, columns, counts = np.unique(
        np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_inverse=True, return_counts=True
    )
    shared, owners = counts > 1, np.repeat(np.arange(len(n)), n)
    number, held = np.cumsum(shared) - 1, shared[columns]
    columns, owners = number[columns[held]], owners[held]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    overlap, step = np.zeros((len(n), len(n)), np.float32), 4096
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(columns, [first, first + step])
        part = np.zeros((len(n), step), np.float32)
        part[owners[a:b], columns[a:b] - first] = 1
        overlap += part @ part.T
    np.fill_diagonal(overlap, -1)
    return overlap >= _needed(n, percent)


def _spanning(linked: np.ndarray, names: np.ndarray) -> tuple[list[int], list[int]]:
    """Links each row to one row of its connected component."""
    a, b, seen = [], [], np.zeros(len(names), bool)
    for i in range(len(names)):
        if seen[i]:
            continue
        seen[i], edge = True, [i]
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(0) & ~seen)
            seen[edge] = True
            a += names[edge].tolist()
            b += [int(names[i])] * len(edge)
    return a, b


def _pairs_of_blocks(members: DataFrame, rows: int, shingles: int | None) -> DataFrame:
    """Cuts large cells into blocks; each member goes to every pair (``i``, ``j``) of blocks with its own."""
    size = F.count("*") / rows
    blocks = F.ceil(F.greatest(size, F.sum("n") / shingles) if shingles else size).cast("int")
    own, other = F.col("own"), F.col("other")
    return (
        members.join(members.groupBy("cell").agg(blocks.alias("blocks")), "cell")
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .withColumns({"i": F.least(own, other), "j": F.greatest(own, other)})
        .drop("blocks", "own", "other")
    )


def similar_groups(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` of their union; the component is named by the least id that links
    reach.  A text with fewer words is one shingle.  Null, empty and blank texts
    have no shingle and stand alone under their own id.  Repeated rows and ids
    each keep their row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keyed = rows.withColumn("text_key", F.xxhash64("text"))

    columns = ["doc_id", "text_key", "set_id", "n", "marks", "slot", "seen"]

    def describe(batches):
        seen, ids = np.zeros(_SLOTS, np.int64), None
        for batch in batches:
            ids = batch.schema.field("doc_id").type
            for part in slices(batch, "text"):
                hashes, bounds, names = _sets(part, size)
                seen += np.bincount((hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), minlength=_SLOTS)
                none = pa.nulls(len(names), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_key"), pa.array(names), pa.array(np.diff(bounds)),
                        pa.array(_marks(hashes, bounds), pa.binary()), none, none,
                    ],
                    columns,
                )
        if ids is not None:
            slots = np.flatnonzero(seen)
            none = pa.nulls(len(slots), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(slots), ids), none, none, none, pa.nulls(len(slots), pa.binary()), pa.array(slots), pa.array(seen[slots])],
                columns,
            )

    path = new_location(spark, "shingle-sets")
    keyed.mapInArrow(
        describe, f"doc_id {id_type}, text_key long, set_id long, n long, marks binary, slot long, seen long"
    ).write.parquet(path)
    described = spark.read.parquet(path)
    sets = described.where("slot is null").drop("slot", "seen")

    rarity = np.zeros(_SLOTS, np.uint8)  # eighths of a power of two: 8 bits hold any count
    for slot, seen in described.where("slot is not null").groupBy("slot").agg(F.sum("seen")).collect():
        rarity[slot] = min(255, int(4 * np.log2(seen)))

    def prefixes(batches):
        done: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds, names = _sets(part, size)
                kinds = rarity[(hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
                found, owners, places = [], [], []
                for name, a, b in zip(names.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    if a == b or name in done:
                        continue
                    done.add(name)
                    n = b - a
                    length = n - -(-percent * n // 100) + 1
                    order = np.argsort(kinds[a:b], kind="stable")[:length]
                    found.append(hashes[a:b][order])
                    owners.append(np.full(length, name))
                    places.append(np.arange(length) + (n << 32))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(places))],
                        ["shingle", "set_id", "place"],
                    )

    postings = rows.mapInArrow(prefixes, "shingle long, set_id long, place long")
    leaders = postings.groupBy("shingle").agg(F.min("set_id").alias("cell"), F.max("set_id").alias("last"))
    members = postings.join(leaders.where("cell != last"), "shingle").groupBy("cell", "set_id").agg(F.min("place").alias("place"))
    members = members.select(
        "cell", "set_id", F.shiftright("place", 32).alias("n"),
        (F.shiftright("place", 32) - F.expr("place & 4294967295")).alias("rest"),  # shingles before have no other holder
    )
    by_size = Window.partitionBy("cell").orderBy("n")
    nearest = F.greatest(F.lag("n").over(by_size) * 100 / F.col("n"), F.col("n") * 100 / F.lead("n").over(by_size))
    members = members.withColumn("nearest", nearest).where(F.col("nearest") >= percent).drop("nearest")
    marks = sets.select("set_id", "marks").join(members.select("set_id").distinct(), "set_id", "left_semi")

    def hopeful(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(_hopeful(table, percent))).select(["cell", "set_id", "n"])

    path = new_location(spark, "shingle-cells")
    compared = _pairs_of_blocks(members, _BLOCK_ROWS, None).join(marks.dropDuplicates(["set_id"]), "set_id")
    with freed_shuffles(spark):
        compared.groupBy("cell", "i", "j").applyInArrow(hopeful, "cell long, set_id long, n long").distinct().write.parquet(path)
    members = spark.read.parquet(path)

    # One row of each set that is left is read again.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    some = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct(key.alias("key"), "text_key")).alias("row")
    )
    texts = keyed.withColumn("key", key).join(some.select("row.key", "row.text_key"), ["key", "text_key"], "left_semi")

    def gather(batches):
        done: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds, names = _sets(part, size)
                new = [i for i, name in enumerate(names.tolist()) if name not in done and not done.add(name)]
                data = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in new]
                yield pa.RecordBatch.from_arrays([pa.array(names[new]), pa.array(data, pa.binary())], ["set_id", "shingles"])

    whole = texts.select("text").mapInArrow(gather, "set_id long, shingles binary")

    dealt = _pairs_of_blocks(members, _BLOCK_ROWS, _BLOCK_SHINGLES).join(whole, "set_id")

    def compare(table: pa.Table) -> pa.Table:
        names = table["set_id"].to_numpy()
        _, first = np.unique(names, return_index=True)
        table = table.take(pa.array(first))
        a, b = _spanning(_linked(table, percent), names[first])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    with freed_shuffles(spark):
        roots = components(dealt.groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long"))

    classes = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("root", F.coalesce("root", "set_id"))
    names = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
