"""Find benchmark passages in training texts, even when some of their words were replaced.

Spaced seeds: a mask says which of the words in a window count.  Hashes of the
same masked window in a benchmark item and in a document are a hit, whatever
stands at the ignored places.  Around each hit, the two texts are laid over each
other and compared word by word.  Inserted and removed words shift what follows,
so what several such layings find of an item is joined before it is judged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixline.workspace import cut_lineage

#: Words of a window that count (1) and that are ignored (0).  Together these meet every passage of 13 words
#: with 2 replaced and of 15 with 3, wherever the replaced words stand.
MASKS = ("11011011", "11100111", "1100001011")
_BROADCAST_ROWS = 1_000_000
_AROUND = 4


def words_of(text: Column) -> Column:
    """Lower-case words; none for a null or blank text."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for space in "\n\r\t":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _seed(hashes: str, number: int, mask: str, at: Column) -> Column:
    """A hash of the words that a mask counts from place ``at`` on; null where the mask reaches over the end."""
    seed = F.xxhash64(F.lit(number), *(F.get(hashes, at + i) for i, c in enumerate(mask) if c == "1"))
    return F.when(F.get(hashes, at + len(mask) - 1).isNotNull(), seed)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    least_overlap: float = 0.8,
    least_words: int = 13,
    masks: tuple[str, ...] = MASKS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id``, ``item_id``, ``at`` and ``overlap``.

    A passage is ``least_words`` words of the item or more, or half of a shorter
    item, of which the share ``least_overlap`` stands in the document in order;
    words may be inserted or missing between.  ``at`` is the word of the document
    where the item starts, going by its longest part (below 0, if its start is
    missing), and ``overlap`` the share of all the item's words that were found.

    Passages with fewer words than the shortest mask can't be told from chance and are never
    found.  Null texts hold nothing; repeated documents are reported once for each id.
    """
    width = min(map(len, masks))

    def hashed(rows: DataFrame, name: str, column: str) -> DataFrame:
        rows = rows.select(F.col(column).alias(name), words_of(F.col(text_col)).alias("words"))
        return rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    number = F.greatest(F.size("hashes") - width + 1, F.lit(0))
    places = F.slice(F.sequence(F.lit(0), number), 1, number)
    items = hashed(benchmark, "item_id", item_col)
    test = items.withColumn("item_at", F.explode(places)).select(
        "item_id", "item_at", F.explode(F.array(*(_seed("hashes", k, mask, F.col("item_at")) for k, mask in enumerate(masks)))).alias("seed"),
    )

    if test.count() <= _BROADCAST_ROWS:  # saves a shuffle of all seeds of all documents
        test = F.broadcast(test)
    texts = hashed(docs, "doc_id", id_col)
    seeds = F.concat(*(F.transform(places, partial(_seed, "hashes", k, mask)) for k, mask in enumerate(masks)))
    # The outer form, as the other filters on the array, and so computes all its words again for each of them.
    found = texts.select("doc_id", number.alias("number"), F.posexplode_outer(seeds).alias("place", "seed"))
    hits = found.join(test, "seed").select(
        "doc_id", "item_id", (F.col("place") % F.col("number") - F.col("item_at")).cast("int").alias("start")
    )
    hits = cut_lineage(hits.distinct())

    # Only documents with a hit are read again.
    ids = hits.select("doc_id").distinct()
    if ids.count() <= _BROADCAST_ROWS:
        ids = F.broadcast(ids)
    texts = texts.select(F.col("doc_id").alias("id"), F.col("words").alias("around"))
    texts = texts.join(ids, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    met = hits.join(items.select("item_id", "words").distinct(), "item_id").join(texts, F.col("id").eqNullSafe(F.col("doc_id")))
    every = F.sequence(F.lit(0), F.size("words") - 1)
    equal = F.transform(every, lambda i: F.coalesce(F.get("around", F.col("start") + i) == F.get("words", i), F.lit(False)).cast("int"))
    met = met.select(
        "doc_id", "item_id", "start", F.size("words").alias("size"), F.xxhash64("around", "words").alias("texts"), equal.alias("equal")
    )
    total = lambda values: F.aggregate(values, F.lit(0), lambda n, x: n + x)

    def in_a_stretch(i: Column) -> Column:
        """Whether the word is equal, and half of those around it too: single words are equal by chance."""
        first = F.greatest(i - _AROUND, F.lit(0))
        near = F.least(i + _AROUND + 1, F.col("size")) - first
        return (F.get("equal", i) == 1) & (2 * total(F.slice("equal", first + 1, near)) >= near)

    every = F.sequence(F.lit(0), F.col("size") - 1)
    whole = total(F.col("equal")) >= least_overlap * F.col("size")
    places = F.when(whole, F.filter(every, lambda i: F.get("equal", i) == 1)).otherwise(F.filter(every, in_a_stretch))
    met = met.select("doc_id", "item_id", "texts", "size", "start", places.alias("places")).where(F.size("places") > 0)

    # Parts of an item belong together when they are shifted by no more than its length.
    passage = ["doc_id", "item_id", "texts", "size"]
    order = Window.partitionBy(passage).orderBy("start")
    met = met.withColumn("apart", (F.col("start") - F.lag("start").over(order) > F.col("size")).cast("int"))
    met = met.withColumn("part", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    met = met.select(*passage, "part", "start", F.size("places").alias("found"), F.explode("places").alias("place"))
    met = met.groupBy(*passage, "part").agg(
        F.max_by("start", F.struct("found", -F.col("start"))).alias("at"), F.array_sort(F.collect_set("place")).alias("places")
    )

    # A long stretch with enough equal words has a part of less than twice the least length with as many.
    enough = F.greatest(F.lit(width), F.least(F.lit(least_words), F.ceil(F.col("size") / 2))).cast("int")
    met = met.withColumn("least", F.ceil(enough * least_overlap - 1e-9).cast("int"))

    def begins_passage(place: Column, i: Column) -> Column:
        counts = F.sequence(F.col("least"), 2 * F.col("least") + 1)
        return F.exists(counts, lambda n: (F.get("places", i + n - 1) - place + 1) * least_overlap <= n + 1e-9)

    held = F.exists(F.transform("places", begins_passage), lambda x: x)
    met = met.where(held).withColumn("overlap", F.size("places") / F.col("size"))
    return met.groupBy("doc_id", "item_id").agg(
        F.max_by("at", F.struct("overlap", -F.col("at"))).alias("at"), F.max("overlap").alias("overlap")
    )
