"""Tell good documents from junk, with what is known of the site and path they come from.

A classifier reads each document alone.  Its evidence is then summed by host and
by path below the host.  An empirical Bayes hierarchy turns the sums into
posteriors: a path with few documents is drawn to its host's mean, a host with
few to the mean of all.  How strongly is estimated from how much hosts differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mixline.llm.logistic import fit_logistic
from mixline.llm.words import distinct, slices, sums, utf8, word_hashes
from mixline.workspace import cut_lineage

_DIGIT, _UPPER, _SIGN, _STOP, _BREAK, _OTHER = range(6)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER)
    for b in range(128):
        c = chr(b)
        if c.isdigit():
            kinds[b] = _DIGIT
        elif c.isupper():
            kinds[b] = _UPPER
        elif c in ".,;:!?'\"()-":
            kinds[b] = _STOP
        elif c == "\n":
            kinds[b] = _BREAK
        elif not c.isalnum() and not c.isspace():
            kinds[b] = _SIGN
    return kinds


_KINDS = _kinds()


def text_features(texts: pa.Array) -> np.ndarray:
    """Numbers about the form of each text, about 0 to 1 each; the first is 1."""
    data, offsets = utf8(texts)
    words, bounds = word_hashes(texts)
    size = np.maximum(np.diff(offsets), 1)
    n = np.diff(bounds)
    count = np.maximum(n, 1)
    kinds = _KINDS[data]
    share = [sums((kinds == k).astype(np.int64), offsets) / size for k in range(_OTHER)]
    single, ends = distinct(words, bounds)
    again = np.ones(len(words), bool)  # a word that repeats the one before it
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][bounds[:-1] < bounds[1:]]] = False
    length = size / count / 10
    columns = [
        np.ones(len(n)), np.log1p(n) / 8, n == 0, np.diff(ends) / count, sums(again.astype(np.int64), bounds) / count,
        np.minimum(length, 3), share[_DIGIT] * 5, share[_UPPER] * 5, np.minimum(share[_SIGN] * 20, 1), share[_SIGN] * 5,
        share[_STOP] * 10, share[_BREAK] * 10, n < 20,
    ]
    return np.stack(columns, 1).astype(float)


def fit_text_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", most_rows: int = 50_000
) -> np.ndarray:
    """Weights of `text_features`, learnt from at most about ``most_rows`` rows with a 0/1 label.

    Null labels are left out.  Without rows of both labels all weights are 0, and
    every document counts as good as not.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("label")
    )
    share = min(1.0, most_rows / max(1, rows.select("label").count()))

    def describe(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("label"), found], ["label", "x"])

    sample = rows.where(F.rand(7) <= share).mapInArrow(describe, "label int, x array<double>").toPandas()
    width = text_features(pa.array([""])).shape[1]
    if sample.label.nunique() < 2:
        return np.zeros(width)
    return fit_logistic(np.stack(sample.x), sample.label.to_numpy(float), np.eye(width) * 0.1)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents the mean above a group is worth, from the spread within and between groups."""
    t = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum("p").alias("p"), F.sum("pp").alias("pp"),
        F.sum(F.col("p") ** 2 / F.col("n")).alias("means"), F.sum(F.col("n") * 1.0 * F.col("n")).alias("nn"),
    ).first()
    if not t.n or t.groups < 2 or t.n <= t.groups:
        return 100.0
    within = max((t.pp - t.means) / (t.n - t.groups), 1e-9)
    between = (t.means - t.p**2 / t.n - (t.groups - 1) * within) / (t.n - t.nn / t.n)
    return min(max(within / max(between, 1e-12), 1.0), 10_000.0)


def score_quality(
    docs: DataFrame,
    weights: np.ndarray,
    host: Column,
    path: Column,
    text_col: str = "text",
    least: float = 0.5,
) -> DataFrame:
    """All columns of ``docs`` with ``text_quality``, ``site_quality``, ``quality_score`` and ``keep``.

    ``text_quality`` is the classifier's probability for the text alone,
    ``site_quality`` the posterior mean of its path, and ``quality_score`` has
    both: the text's odds, times the path's odds over those of all documents.
    ``keep`` holds from ``least`` on.  Null and empty texts are scored by their
    features; null hosts and paths are a host and a path of their own.  Columns of
    ``docs`` with these names are replaced.
    """
    made = ["text_quality", "site_quality", "quality_score", "keep"]
    docs = docs.drop(*made)

    def judge(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                z = np.clip(text_features(part.column(text_col)) @ weights, -30, 30)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-z)))], [*part.schema.names, "text_quality"])

    def judged(frame: DataFrame) -> DataFrame:
        return frame.mapInArrow(judge, StructType([*frame.schema, StructField("text_quality", DoubleType())]))

    keyed = {"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))}
    evidence = judged(docs.select(F.col(text_col), *(c.alias(k) for k, c in keyed.items())))
    paths = evidence.groupBy("_host", "_path").agg(
        F.count("*").alias("n"), F.sum("text_quality").alias("p"), F.sum(F.col("text_quality") ** 2).alias("pp")
    )
    paths = cut_lineage(paths)
    hosts = paths.groupBy("_host").agg(*(F.sum(c).alias(c) for c in ("n", "p", "pp")))
    total = hosts.agg(F.sum("p"), F.sum("n")).first()
    mean = total[0] / total[1] if total[1] else 0.5
    host_k, path_k = _strength(hosts), _strength(paths)
    host_means = hosts.select("_host", ((F.col("p") + host_k * mean) / (F.col("n") + host_k)).alias("host_mean"))
    sites = paths.join(host_means, "_host").select(
        "_host", "_path", ((F.col("p") + path_k * F.col("host_mean")) / (F.col("n") + path_k)).alias("site_quality")
    )
    if sites.count() <= 200_000:
        sites = F.broadcast(sites)
    odds = _logit(F.col("text_quality")) + _logit(F.col("site_quality")) - _logit(F.lit(mean))
    return (
        judged(docs.withColumns(keyed))
        .join(sites, ["_host", "_path"])
        .drop("_host", "_path")
        .withColumn("quality_score", 1 / (1 + F.exp(-odds)))
        .withColumn("keep", F.col("quality_score") >= least)
    )
