"""Nearest neighbours by cosine, from a forest of random-projection trees.

Each tree splits space by random directions at the median of a sample, down to
small leaves.  Every vector lies in one leaf of each tree.  A query takes the
leaves of all trees in one order, nearest boundary first.  What lies in them is
ranked by its exact cosine.  The first few leaves already give each query ``k``
good neighbours; from the others only better ones are passed on.

How many leaves a query needs depends on the vectors and on how many there are.
So it is measured: some queries are compared with every vector, and all queries
then search as many leaves as these need to meet most of their true neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixline.workspace import new_location


class Forest:
    """Trees as arrays: node i has the children 2i + 1 and 2i + 2; the last level are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        rnd = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        inner = (1 << depth) - 1
        width = sample.shape[1]
        self.directions = rnd.standard_normal((trees, depth, width)).astype(np.float32)
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner), np.float32)
        for t in range(trees):
            groups = [np.arange(len(sample))]
            shadow = sample @ self.directions[t].T
            for level in range(depth):
                split = []
                for i, rows in enumerate(groups):
                    values = shadow[rows, level]
                    cut = np.median(values) if len(rows) else 0.0
                    self.cuts[t, (1 << level) - 1 + i] = cut
                    split += [rows[values < cut], rows[values >= cut]]
                groups = split

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(unit), self.trees), np.int64)
        for t in range(self.trees):
            node = np.zeros(len(unit), np.int64)
            shadow = unit @ self.directions[t].T
            for level in range(self.depth):
                node = 2 * node + 1 + (shadow[:, level] >= self.cuts[t, node])
            out[:, t] = node - (1 << self.depth) + 1
        return out

    def distances(self, unit: np.ndarray) -> np.ndarray:
        """For each vector and leaf (tree by tree), the farthest boundary between them; 0 for its own leaves."""
        far = np.zeros((len(unit), self.trees, 1), np.float32)
        for level in range(self.depth):
            cuts = self.cuts[:, (1 << level) - 1 : (2 << level) - 1]
            gap = (unit @ self.directions[:, level].T)[:, :, None] - cuts
            far = np.stack([np.maximum(far, gap), np.maximum(far, -gap)], 3).reshape(len(unit), self.trees, -1)
        return far.reshape(len(unit), -1)

    def search(self, unit: np.ndarray, first: int, end: int) -> np.ndarray:
        """The leaves of each vector from the ``first`` nearest to before the ``end``, numbered tree by tree."""
        far = self.distances(unit)
        end = min(end, far.shape[1])
        nearest = np.argpartition(far, end - 1, axis=1)[:, :end]
        order = np.lexsort((nearest, np.take_along_axis(far, nearest, 1)), axis=1)  # a vector's own leaves come first
        return np.take_along_axis(nearest, order, 1)[:, first:]

    def needed(self, unit: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """How many leaves each vector must search to meet its neighbour in the same row."""
        own = (np.arange(self.trees) << self.depth) + self.leaves(neighbours)
        out = np.zeros(len(unit), np.int64)
        for at in range(0, len(unit), _BLOCK):
            far = self.distances(unit[at : at + _BLOCK])
            met = np.take_along_axis(far, own[at : at + _BLOCK], 1).min(1, keepdims=True)
            out[at : at + _BLOCK] = (far <= met).sum(1)
        return out


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 12,
    leaf_rows: int = 200,
    searched: int = 60,
    recall: float = 0.93,
    tested: int = 500,
    sample_rows: int = 50_000,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query its ``k`` nearest vectors: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id, and a
    query's own id is no candidate.  Null and zero vectors and those with a null
    or non-finite component take no part, nor do vectors of another length than
    most.  The trees are fitted on at most about ``sample_rows`` vectors, but hold
    every one.  Queries search ``searched`` leaves, or more where ``tested`` of them need
    more to find the share ``recall`` of their true neighbours among all vectors.

    Equal vectors are one entry that keeps its ``k + 1`` smallest ids, all that a
    result can name, so copies never fill a leaf.  A leaf that holds many vectors
    all the same is compared in parts, on as many tasks, and each part passes on
    ``k + 1`` entries for a query at most.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        values = F.col(vector_col).cast("array<double>")
        good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = frame.select(F.col(id_col).alias("id"), values.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull() & good)
        return rows.where(F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v"))

    every = usable(vectors)
    width = every.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, width = width["count"], width["size"]
    every = every.where(F.col("size") == width)
    copies = Window.partitionBy("v").orderBy("id")
    entries = every.dropDuplicates(["id", "v"]).withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
    path = new_location(spark, "vectors")
    entries = entries.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    entries.withColumn("entry", F.monotonically_increasing_id()).write.parquet(path)
    entries = spark.read.parquet(path)
    wanted = usable(queries).where(F.col("size") == width).select("id", "v").distinct()
    path = new_location(spark, "queries")
    wanted.select("v").distinct().withColumn("query", F.monotonically_increasing_id()).write.parquet(path)
    asked = spark.read.parquet(path)

    chosen = entries.where(F.rand(seed) <= min(1.0, sample_rows / total)).select("v").toArrow()["v"]
    sample = _unit(_matrix(chosen.combine_chunks(), width)) if len(chosen) else np.zeros((0, width))
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / leaf_rows))))
    depth = min(depth, max(0, int(np.log2(max(len(sample), 1) / 8))))  # deeper cuts would rest on too few
    forest = Forest(sample.astype(np.float32), trees, depth, seed)

    some = asked.orderBy(F.xxhash64("query"), "query").limit(tested)
    searched = max(searched, _leaves_to_search(forest, entries, some, width, k, recall))
    offsets = np.arange(trees) << forest.depth

    def tally(batches):
        for batch in batches:
            cells = offsets + forest.leaves(_unit(_matrix(batch.column("v"), width)).astype(np.float32))
            counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, counts)], ["cell", "n"])

    parts = np.ones(trees << forest.depth, np.int64)  # of each leaf; the driver sees one row for each
    for row in entries.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        parts[row["cell"]] = -(-row["n"] // _LEAF_PART)

    def index(batches):
        for batch in batches:
            vectors, entry = _matrix(batch.column("v"), width), batch.column("entry").to_numpy()
            cells = offsets + forest.leaves(_unit(vectors).astype(np.float32))
            places = cells * _PARTS + entry[:, None] % parts[cells]
            yield _cells(places, batch, ["entry", "least"], vectors)

    def route(first: int, end: int):
        """Sends queries to their nearest leaves, from the ``first`` to before the ``end``."""

        def routed(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    part = batch.slice(at, _BLOCK)
                    vectors = _matrix(part.column("v"), width)
                    cells = forest.search(_unit(vectors).astype(np.float32), first, end)
                    for n in range(int(parts[cells].max(initial=0))):
                        rows, columns = np.nonzero(parts[cells] > n)
                        places = (cells * _PARTS + n)[rows, columns][:, None]
                        yield _cells(places, part.take(pa.array(rows)), ["query", "bound"], vectors[rows])

        return routed

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best entries of one leaf for each query that searches it."""
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        held = _matrix(right["v"].combine_chunks(), width), right["entry"].to_numpy(), right["least"].to_numpy()
        some = (left.slice(at, 1000).combine_chunks() for at in range(0, left.num_rows, 1000))
        return pa.concat_tables(
            _best(_matrix(t["v"].combine_chunks(), width), t["query"].to_numpy(), t["bound"].to_numpy(), *held, k + 1) for t in some
        )

    held = entries.select("entry", F.get("ids", 0).alias("least"), "v").mapInArrow(index, "cell long, entry long, least long, v array<double>")

    def search(queries: DataFrame, first: int, end: int) -> DataFrame:
        routed = queries.mapInArrow(route(first, end), "cell long, query long, bound double, v array<double>")
        return routed.groupBy("cell").cogroup(held.groupBy("cell")).applyInArrow(rank, _FOUND_TYPE)

    path = new_location(spark, "found")
    asked = asked.withColumn("bound", F.lit(-2.0))
    _nearest(search(asked, 0, trees), k + 1).write.parquet(path)
    found = spark.read.parquet(path)
    if searched > trees:
        bounds = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-2.0).alias("bound"))
        again = asked.drop("bound").join(bounds, "query", "left").fillna(-2.0, ["bound"]).select("query", "v", "bound")
        found = _nearest(found.unionByName(search(again, trees, searched)), k + 1)
    found = found.join(entries.select("entry", "ids"), "entry").join(asked.select("query", F.col("v").alias("q")), "query")
    found = found.select("q", F.explode("ids").alias("vec_id"), "score")
    best = Window.partitionBy("query_id", "q").orderBy(F.desc("score"), "vec_id")
    return (
        wanted.select(F.col("id").alias("query_id"), F.col("v").alias("q"))
        .join(found, "q")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _leaves_to_search(forest: Forest, entries: DataFrame, queries: DataFrame, width: int, k: int, recall: float) -> int:
    """So many leaves that ``queries`` meet the share ``recall`` of their ``k`` nearest among all ``entries``."""
    tested = queries.toArrow()
    if not tested.num_rows or not forest.depth:
        return 0
    numbers, vectors = tested["query"].to_numpy(), _matrix(tested["v"].combine_chunks(), width)
    bounds = np.full(len(numbers), -2.0)

    def compare(batches):
        for batch in batches:
            held = _matrix(batch.column("v"), width), batch.column("entry").to_numpy(), batch.column("least").to_numpy()
            yield from _best(vectors, numbers, bounds, *held, k + 1).to_batches()

    true = _nearest(entries.select("entry", F.get("ids", 0).alias("least"), "v").mapInArrow(compare, _FOUND_TYPE), k + 1)
    true = true.join(entries, "entry").select("query", "v").toArrow()
    order = np.argsort(numbers)
    of = order[np.searchsorted(numbers, true["query"].to_numpy(), sorter=order)]
    unit, others = (_unit(x).astype(np.float32) for x in (vectors, _matrix(true["v"].combine_chunks(), width)))
    apart = np.any(unit[of] != others, axis=1)  # a query always meets itself
    if not apart.any():
        return 0
    needed = np.sort(forest.needed(unit[of[apart]], others[apart]))
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def _cells(cells: np.ndarray, batch: pa.RecordBatch, kept: list[str], vectors: np.ndarray) -> pa.RecordBatch:
    """A row for each vector and each of its cells."""
    rows = pa.array(np.repeat(np.arange(len(vectors)), cells.shape[1]))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * vectors.shape[1], pa.int32()), pa.array(vectors.ravel()))
    columns = [pa.array(cells.ravel()), *(batch.column(c).take(rows) for c in kept), lists.take(rows)]
    return pa.RecordBatch.from_arrays(columns, ["cell", *kept, "v"])


def _best(
    asked: np.ndarray, queries: np.ndarray, bounds: np.ndarray, held: np.ndarray, entries: np.ndarray, least: np.ndarray, most: int
) -> pa.Table:
    """The ``most`` nearest of ``held`` for each of ``asked``, if they reach its bound; ties go to the smaller id.

    Single precision finds the candidates; their cosines in double precision decide.
    """
    rough = _unit(asked).astype(np.float32) @ _unit(held).astype(np.float32).T
    most = min(most, len(held))
    near = (asked.shape[1] + 8) * 2.4e-7  # more than single precision can change a difference of two cosines by
    i, j = np.nonzero(rough >= np.maximum(np.partition(rough, -most, axis=1)[:, -most], bounds)[:, None] - near)
    norms = [np.sqrt(_added(x * x)) for x in (asked, held)]
    scores = np.concatenate(
        [np.zeros(0), *(_added(asked[i[at : at + _PAIRS]] * held[j[at : at + _PAIRS]]) for at in range(0, len(i), _PAIRS))]
    ) / (norms[0][i] * norms[1][j])
    order = np.lexsort((least[j], -scores, i))
    i, j, scores = i[order], j[order], scores[order]
    places = np.arange(len(i)) - np.searchsorted(i, i)
    good = (places < most) & (scores >= bounds[i])
    return pa.table([queries[i[good]], entries[j[good]], least[j[good]], scores[good]], _FOUND)


def _added(products: np.ndarray) -> np.ndarray:
    """Each row's sum, added from left to right, so that it doesn't depend on how many rows there are."""
    total = np.zeros(len(products))
    for column in products.T:
        total += column
    return total


def _nearest(found: DataFrame, most: int) -> DataFrame:
    """Of the entries found for each query, the ``most`` nearest; ties go to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "least", "entry")
    found = found.dropDuplicates(["query", "entry"]).withColumn("place", F.row_number().over(order))
    return found.where(F.col("place") <= most).drop("place")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


_BLOCK = 100
_PAIRS = 20_000
_LEAF_PART = 5_000
_PARTS = 1 << 24
_FOUND = pa.schema([("query", pa.int64()), ("entry", pa.int64()), ("least", pa.int64()), ("score", pa.float64())])
_FOUND_TYPE = "query long, entry long, least long, score double"
