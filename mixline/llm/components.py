"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixline.workspace import cut_lineage


def _stars(links: DataFrame, to_larger: bool) -> DataFrame:
    """Ties neighbours of each node to the least node around it: the larger ones, or all smaller ones and itself."""
    ends = links.select("a", "b")
    if to_larger:
        ends = ends.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    tied = ends.join(least, "a")
    if to_larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) that each linked ``node`` reaches over links (``a``, ``b``).

    Alternates two kinds of stars until each component is one star, in about as
    many steps as the logarithm of its size.  A node that many links share is
    only ever aggregated or joined, never gathered.  Nodes without links have no
    row; links with a null end count as none.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links, before = cut_lineage(_stars(_stars(links, True), False)), state
