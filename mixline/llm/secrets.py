"""Find secrets in texts: known patterns, and random strings that no pattern names.

Two Markov models of characters are trained, one on random strings and one on
ordinary identifiers.  A string is a secret when the first gives it a clearly
higher likelihood.  Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a pattern, the group that must have a least length, and that length.
PATTERNS = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
#: Strings that the models judge; a text without one holds no access or hex secret either.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Parts of the names in an assignment: a text without any holds none.
_NAMES = ("passw", "secret", "token", "key")
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_SIZE = len(_ALPHABET) + 1
#: Of so many words, one is joined in each of the ways that samples show; the others stay single.
_STYLE_EVERY = 8


def _codes(value: Column) -> Column:
    """Each character's place in the alphabet, from 1; 0 before the first and for others."""
    return F.transform(F.split(F.concat(F.lit("\0"), value), ""), lambda c: F.instr(F.lit(_ALPHABET), c))


def _steps(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    codes = _codes(value)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * _SIZE + b)


def train_markov(samples: DataFrame, value_col: str = "value", label_col: str = "is_random") -> list[float]:
    """For each pair of characters, by how much random strings favour it over identifiers (log ratio).

    ``samples`` holds strings labelled true (random) or false.  Null strings and
    labels are left out.  Rare pairs lean on how common their second character is.
    """
    pairs = (
        samples.where(F.col(value_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(label_col).cast("boolean").alias("random"), F.explode(_steps(F.col(value_col))).alias("step"))
        .groupBy("step")
        .agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("plain"))
        .collect()  # at most one row for each pair of characters
    )
    seen = {r.step: (r.random, r.plain) for r in pairs}
    single = [[0.5] * _SIZE, [0.5] * _SIZE]  # how often each character follows any
    for step, counts in seen.items():
        for k in (0, 1):
            single[k][step % _SIZE] += counts[k]
    ratios = []
    for first in range(_SIZE):
        row = [seen.get(first * _SIZE + second, (0, 0)) for second in range(_SIZE)]
        logs = [
            [math.log((r[k] + 5 * single[k][c] / sum(single[k])) / (sum(x[k] for x in row) + 5)) for c, r in enumerate(row)] for k in (0, 1)
        ]
        ratios += [random - plain for random, plain in zip(*logs)]
    return ratios


def random_score(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's characters: above 0, it looks random."""
    table = F.array(*map(F.lit, ratios))
    steps = _steps(value)
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.get(table, step)) / F.size(steps)


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches, leftmost first, without those whose group is too short."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # Each step adds the text before a match and the match itself to the place reached so far.
    parts = F.arrays_zip(between.alias("gap"), found.alias("match"), tested.alias("tested"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["match"].alias("value"))
        kept = F.when(F.length(part["tested"]) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state["spans"])


_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def scan_secrets(
    docs: DataFrame, ratios: list[float], least_score: float = 1.5, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets``: spans (``start``, ``kind``, ``end``, ``value``) in code points, end exclusive.

    ``kind`` is a place in `PATTERNS`, or the next number for strings found by
    the Markov models alone: those that score ``least_score`` or more and touch no
    other span.  A null text has no secrets.  A column ``secrets`` is replaced.
    """
    text, none = F.coalesce(F.col(text_col), F.lit("")), F.array().cast(_SPANS)
    named = F.lower(text)
    named = named.contains(_NAMES[0]) | named.contains(_NAMES[1]) | named.contains(_NAMES[2]) | named.contains(_NAMES[3])
    assigned, *others = (_matches(text, kind, *rule) for kind, rule in enumerate(PATTERNS.values()))
    rows = docs.withColumn("_long", text.rlike(CANDIDATE))
    rows = rows.withColumn(
        "secrets",
        F.array_sort(F.concat(F.when(named, assigned).otherwise(none), F.when(F.col("_long"), F.concat(*others)).otherwise(none))),
    )
    rows = rows.withColumn("_strings", F.when(F.col("_long"), _matches(text, len(PATTERNS), CANDIDATE, 0, 20)).otherwise(none))
    added = F.filter(
        "_strings",
        lambda s: ~F.exists("secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        & (random_score(s["value"], ratios) >= least_score),
    )
    return rows.withColumn("secrets", F.array_sort(F.concat("secrets", added))).drop("_strings", "_long")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces the spans of ``secrets`` in each text by ``[secret]`` and drops that column.

    Spans that overlap are replaced as one.  A null text stays null.
    """
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("[secret]"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], gap)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = F.aggregate("secrets", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, whole).otherwise(text)).drop("secrets")


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for `train_markov` out of all texts; copies of a text count once.

    Random ones are hashes of texts, in base 64 and in hexadecimal digits.  Ordinary
    ones are words of 8 letters or more, most of them joined the ways that programs
    and addresses join words (``read_table-2``, ``readTable``, ``READ_TABLE``,
    ``read/2021/03/02/table``), and rule lines.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    digest = F.sha2("text", 256)
    labelled = lambda value, is_random: F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))
    random = F.array(labelled(digest, True), labelled(F.base64(F.unhex(digest)), True))
    texts = texts.withColumn("words", F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][A-Za-z_-]{7,}\b"), F.lit(0)))
    day = lambda w: F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(F.xxhash64(w), F.lit(15000)).cast("int")), "yyyy/MM/dd")
    number = lambda w: F.pmod(F.xxhash64(w), F.lit(100)).cast("string")
    halves = lambda w: (F.substr(w, F.lit(1), F.lit(4)), F.substr(w, F.lit(5)))  # two short words out of a long one
    styles = [
        lambda w: F.concat_ws("_", *halves(w), F.concat_ws("-", F.lower(w), number(w))),
        lambda w: F.concat(F.lower(halves(w)[0]), F.initcap(halves(w)[1]), F.initcap(w)),
        lambda w: F.upper(F.concat_ws("_", *halves(w), number(w))),
        lambda w: F.concat_ws("/", halves(w)[0], day(w), F.concat(halves(w)[1], number(w))),
    ]

    def joined(word: Column, place: Column) -> Column:
        styled = word
        for k, style in enumerate(styles):
            styled = F.when(place % _STYLE_EVERY == k, style(word)).otherwise(styled)
        return labelled(styled, False)

    lines = F.array(*[labelled(F.lit(sign * 20), False) for sign in "=-_/+"])
    return texts.select(F.inline(F.concat(random, lines, F.transform("words", joined))))
