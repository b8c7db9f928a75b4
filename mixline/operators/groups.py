"""Things that belong together through chains of links: customer codes of one customer, cells of one hot spot."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixline.functions.rules import pct, z
from mixline.workspace import cut_lineage

CELL_DEGREES = "0.005"


def connected(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the least node it reaches over links (``a``, ``b``), its ``root``.

    In each round every node takes the least root among its neighbours and itself,
    and then that root's own root, so paths get about twice as short.  A node with
    very many links is aggregated, never gathered.
    """
    both = links.where("a != b").select("a", "b").unionByName(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.distinct())
    roots = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        least = near.join(roots, near["a"] == roots["node"]).select("node", F.least("root", "near").alias("next"), F.col("root").alias("old"))
        own = roots.select(F.col("node").alias("next"), F.col("root").alias("further"))
        moved = least.join(own, "next", "left").select("node", F.least("next", "further").alias("root"), "old")
        moved = cut_lineage(moved)
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def _marked_letters() -> tuple[str, str]:
    """Lower-case letters with accents or other marks, and the plain letters in their places."""
    plain = {}
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        bare = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
        if letter.islower() and len(bare) == 1 and bare != letter:
            plain[letter] = bare
    return "".join(plain), "".join(plain.values())


def name_key(name: str | Column) -> Column:
    """A name in lower case without marks, blanks and signs: what different spellings share."""
    lower = F.lower(F.col(name) if isinstance(name, str) else name)
    return F.regexp_replace(F.translate(lower, *_marked_letters()), r"[^\p{L}\p{N}]", "")


def _shorter(text: Column) -> Column:
    """The text, and all that deleting one of its characters leaves."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.when(F.length(text) > 0, F.array_append(cut, text)).otherwise(F.array(text))


def _near_names(sites: DataFrame) -> DataFrame:
    """Links of codes at one site whose names are at most two edits apart.

    Takes ``co_obr``, ``key`` and ``code``, one row for each site and key.  Names two
    edits apart share what is left of them after two deletions at most, so only
    names that share such a rest are compared.
    """
    several = sites.groupBy("co_obr").count().where("count > 1").select("co_obr")
    rests = F.array_distinct(F.flatten(F.transform(_shorter(F.col("key")), _shorter)))
    parts = sites.join(several, "co_obr", "left_semi").select("co_obr", "key", "code", F.explode(rests).alias("rest"))
    parts = parts.withColumn("rest", F.xxhash64("rest"))
    other = parts.select("co_obr", "rest", F.col("key").alias("key_b"), F.col("code").alias("b"))
    pairs = parts.join(other, ["co_obr", "rest"]).where("key < key_b").select("key", "key_b", F.col("code").alias("a"), "b").distinct()
    return pairs.where(F.levenshtein("key", "key_b") <= 2).select("a", "b")


def identity_groups(customers: DataFrame, lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Group customer codes that belong to one customer, over the customer table, orders and tickets.

    Codes are linked by an equal name (apart from case, marks, blanks and signs),
    an equal e-mail address, or nearly equal names at one site.  Returns per code
    its group (the lowest code), the group's size, whether the code is in the
    customer table, and the group's lowest code that is.
    """
    code = F.col("cust_code").alias("code")
    feeds = [(customers, "email_id", None, True), (lines, None, "co_obr", False), (tickets, None, "co_obr", False)]
    text = lambda name: (F.col(name) if name else F.lit(None)).cast("string")
    known = None
    for feed, email, site, master in feeds:
        part = feed.where(F.col("cust_code").isNotNull()).select(
            code, "no_cli", F.lower(F.trim(text(email))).alias("email"), text(site).alias("co_obr"), F.lit(master).alias("master")
        ).distinct()
        known = part if known is None else known.unionByName(part)
    known = cut_lineage(known.withColumn("key", name_key("no_cli")).drop("no_cli").distinct())

    def alike(column: str) -> DataFrame:
        """Ties each code to the lowest one with the same value."""
        shared = known.where(F.col(column) != "").select(column, "code").distinct()
        return shared.join(shared.groupBy(column).agg(F.min("code").alias("first")), column).select(F.col("code").alias("a"), F.col("first").alias("b"))

    keys = known.where("key != ''").select("code", "key").distinct()
    sites = known.where("co_obr != ''").select("code", "co_obr").distinct()
    named = sites.join(keys, "code").groupBy("co_obr", "key").agg(F.min("code").alias("code"))
    roots = connected(alike("key").unionByName(alike("email")).unionByName(_near_names(named)))
    codes = known.groupBy("code").agg(F.max("master").alias("en_maestro"))
    codes = codes.join(roots, codes["code"] == roots["node"], "left").select("code", "en_maestro", F.coalesce("root", "code").alias("grupo"))
    groups = codes.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("codigos"), F.min(F.when(F.col("en_maestro"), F.col("code"))).alias("maestro_grupo")
    )
    return codes.join(groups, "grupo").select(F.col("code").alias("cust_code"), "grupo", "codigos", "en_maestro", "maestro_grupo")


def delivery_hot_spots(lines: DataFrame, times: int = 3) -> DataFrame:
    """Areas where ordered volume concentrates, of any number and shape.

    The map is cut into cells of 0.005 degrees.  Cells with more than ``times`` the
    mean volume are dense; dense cells that touch, also at a corner, form one hot
    spot, named by its cell with the most volume.
    """
    cell = ["celda_lat", "celda_lon"]
    placed = lines.where(F.col("obra_latitud").isNotNull() & F.col("obra_longitud").isNotNull()).select(
        *[F.floor(F.col(c) / F.lit(CELL_DEGREES).cast("decimal(4,3)")).cast("int").alias(n) for n, c in zip(cell, ("obra_latitud", "obra_longitud"))],
        "co_obr", "cust_code", z("order_qty").alias("volume"),
    )
    cells = cut_lineage(placed.groupBy(*cell).agg(F.sum("volume").alias("volume")))
    total, count = cells.agg(F.sum("volume"), F.count(F.lit(1))).first()
    dense = cells.where(F.col("volume") * count > F.lit(times) * F.lit(total))
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))])
    node = F.struct(*cell)
    beside = dense.select(node.alias("a"), F.explode(offsets).alias("o")).select(
        "a", (F.col("a.celda_lat") + F.col("o.i")).alias("celda_lat"), (F.col("a.celda_lon") + F.col("o.j")).alias("celda_lon")
    )
    roots = connected(beside.join(dense, cell).select("a", node.alias("b")))
    spots = dense.withColumn("node", node).join(roots, "node", "left").select(*cell, "volume", F.coalesce("root", "node").alias("spot"))
    spots = cut_lineage(spots)
    visits = placed.select(*cell, "co_obr", "cust_code").distinct().join(spots.select(*cell, "spot"), cell)
    reach = visits.groupBy("spot").agg(F.count_distinct("co_obr").alias("obras"), F.count_distinct("cust_code").alias("clientes"))
    top = F.min(F.struct((-F.col("volume")).alias("v"), *cell)).alias("top")
    return spots.groupBy("spot").agg(top, F.count(F.lit(1)).alias("celdas"), F.sum("volume").cast("decimal(20,2)").alias("volumen")).join(
        reach, "spot"
    ).select(
        "top.celda_lat", "top.celda_lon", "celdas", "obras", "clientes", "volumen",
        pct("volumen", F.lit(total)).cast("decimal(20,2)").alias("participacion_pct"),
    )
