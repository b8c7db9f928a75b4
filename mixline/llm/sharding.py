"""Deal rows to shards on a consistent-hash ring whose shards can't overflow.

Each shard stands at many points of the ring and takes the keys of the arcs that
end there.  A key whose shard is full goes on clockwise to the next one with
room.  How many rows each arc sends where follows from the arcs' sizes alone, so
rows are never sorted or gathered: each needs only its number within its arc.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixline.workspace import new_location

_RING = 1 << 32


class Ring:
    """Where the shards stand on the ring: ``points`` in order, and the shard at each (``owners``)."""

    def __init__(self, shards: int, points_each: int = 64):
        places = lambda s: (int.from_bytes(hashlib.sha256(f"{s}/{k}".encode()).digest()[:4]) for k in range(points_each))
        found = {point: shard for shard in reversed(range(shards)) for point in places(shard)}
        self.points = sorted(found)
        self.owners = [found[p] for p in self.points]

    def arc(self, position: int) -> int:
        """Which point a position on the ring comes to first, going clockwise."""
        return bisect_left(self.points, position) % len(self.points)


def room(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard may hold: an equal part of all, and ``slack`` times as many more.

    Without slack the rows fill all shards, so that sizes differ by one at most.
    """
    spare = int(rows * slack)
    return [(rows + spare) // shards + (s < (rows + spare) % shards) for s in range(shards)]


def deal_arcs(ring: Ring, sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Sends each arc's rows clockwise until all have a place.

    Returns (arc, first, end, shard, slot): rows ``first`` to ``end`` of an arc lie in
    a shard from ``slot`` on.  All arcs move on by one point at a time, so rows near
    a shard come before rows that were turned away elsewhere.
    """
    free, used, dealt = list(room), [0] * len(room), []
    waiting = {arc: (0, size) for arc, size in sorted(sizes.items()) if size}
    for step in range(len(ring.points)):
        for arc, (first, size) in list(waiting.items()):
            shard = ring.owners[(arc + step) % len(ring.points)]
            if taken := min(size - first, free[shard]):
                dealt.append((arc, first, first + taken, shard, used[shard]))
                free[shard] -= taken
                used[shard] += taken
            waiting[arc] = (first + taken, size)
            if first + taken == size:
                del waiting[arc]
    return dealt


def shard_rows(rows: DataFrame, key: Column, shards: int, slack: float = 0.0, points_each: int = 64) -> DataFrame:
    """Adds ``shard`` and ``slot`` (its place there, without gaps from 0) to every row.

    Rows with equal keys go to one shard while that has room; null is a key too.
    No shard gets more than its part of all rows and ``slack`` times as many more.
    When a shard is added, the other shards keep most of their rows: more slack
    lets fewer move.  Columns named ``shard`` or ``slot`` are replaced.

    The driver sees one number for each point on the ring, however many rows there are.
    """
    spark = rows.sparkSession
    ring = Ring(shards, points_each)
    kept = rows.drop("shard", "slot")
    position = F.pmod(F.coalesce(F.xxhash64(key), F.lit(0)), F.lit(_RING))
    points = np.array(ring.points)

    def number(batches):
        """Tells each row its arc and how many rows of that arc came before it in this task."""
        part, seen = TaskContext.get().partitionId(), np.zeros(len(points), np.int64)
        for batch in batches:
            arcs = np.searchsorted(points, batch.column("_position").to_numpy()) % len(points)
            order = np.argsort(arcs, kind="stable")
            counts = np.bincount(arcs, minlength=len(points))
            numbers = np.empty(len(arcs), np.int64)
            numbers[order] = np.arange(len(arcs)) - np.repeat(np.cumsum(counts) - counts, counts)
            numbers += seen[arcs]
            seen += counts
            added = [pa.array(np.full(len(arcs), part)), pa.array(arcs), pa.array(numbers)]
            columns = batch.drop_columns(["_position"])
            yield pa.RecordBatch.from_arrays([*columns.columns, *added], [*columns.schema.names, "_part", "_arc", "_number"])

    path = new_location(spark, "numbered")
    schema = kept.withColumns({c: F.lit(0).cast("long") for c in ("_part", "_arc", "_number")}).schema
    kept.withColumn("_position", position).mapInArrow(number, schema).write.parquet(path)
    numbered = spark.read.parquet(path)

    counts = numbered.groupBy("_arc", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_arc").orderBy("_part")) - F.col("n")
    starts = counts.select("_arc", "_part", before.alias("_before"))
    sizes = {r["_arc"]: r["n"] for r in counts.groupBy("_arc").agg(F.sum("n").alias("n")).collect()}

    dealt = deal_arcs(ring, sizes, room(sum(sizes.values()), shards, slack))
    places = spark.createDataFrame(dealt, "_arc long, _first long, _end long, shard int, _slot long")
    place = F.col("_before") + F.col("_number")
    return (
        numbered.join(starts, ["_arc", "_part"])
        .join(F.broadcast(places), "_arc")  # at most a few rows for each point on the ring
        .where((place >= F.col("_first")) & (place < F.col("_end")))
        .select(*kept.columns, "shard", (F.col("_slot") + place - F.col("_first")).alias("slot"))
    )
