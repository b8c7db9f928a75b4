"""Jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.llm.alignment import align_texts, weigh_links
from mixline.llm.decontamination import find_benchmark_passages
from mixline.llm.neighbours import nearest_neighbours
from mixline.llm.packing import pack
from mixline.llm.quality import fit_text_quality, score_quality
from mixline.llm.secrets import PATTERNS, labelled_strings, scan_secrets, train_markov
from mixline.llm.sharding import shard_rows
from mixline.llm.similarity import similar_groups
from mixline.llm.suffix_tree import fit_suffix_tree, score_texts
from mixline.llm.toxicity import fit_toxicity, score_toxicity
from mixline.llm.warc import read_warc, write_warc
from mixline.workspace import new_location

_BROADCAST_ROWS = 1_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_documents(docs: DataFrame, folder: str, label: str) -> DataFrame:
    """Texts of the documents that have the label; of differing labels the largest counts."""
    labels = _table(docs.sparkSession, folder, "labels").groupBy("doc_id").agg(F.max(label).alias(label))
    if labels.count() <= _BROADCAST_ROWS:  # saves a shuffle of the texts
        labels = F.broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in 2048-token training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(_table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose five-word shingles overlap others' by 80 % or more."""
    return similar_groups(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labelled = labelled_documents(docs.where(~held_out), folder, "toxic")
    scores = score_toxicity(docs, fit_toxicity(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a suffix tree and under word counts, learnt from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), fit_suffix_tree(docs.where("not held_out")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and report what reading them back finds."""
    path = new_location(spark, "warc")
    write_warc(_table(spark, folder, "pages"), path)
    return read_warc(spark, path).drop("payload")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text and from the source and language it comes from."""
    docs = _table(spark, folder, "documents")
    weights = fit_text_quality(labelled_documents(docs, folder, "quality"))
    scored = score_quality(docs, weights, F.col("source"), F.col("lang"))
    return scored.select("doc_id", "text_quality", "site_quality", "quality_score", "keep")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, and how many match a known pattern."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_markov(labelled_strings(docs))).select("doc_id", "secrets")
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)
    ]
    known = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, also with some words replaced."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_texts(_table(spark, folder, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
    return weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents to eight shards of equal size, copies together where there is room."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    return shard_rows(docs, F.col("key"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
