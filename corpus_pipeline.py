"""From raw documents to packed training sequences, in stages that each keep their result.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.llm.decontamination import find_benchmark_passages
from mixline.llm.packing import pack
from mixline.llm.quality import fit_text_quality, score_quality
from mixline.llm.queries import labelled_documents
from mixline.llm.secrets import labelled_strings, redact_secrets, scan_secrets, train_markov
from mixline.llm.similarity import similar_groups
from mixline.workspace import new_location


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    weights = fit_text_quality(labelled_documents(docs, folder, "quality"))
    scored = score_quality(docs, weights, F.col("source"), F.col("lang"))
    return scored.where("keep").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other, keeps the one with the least id.

    Repeated rows of that document are copies too.
    """
    kept = similar_groups(docs).select(F.col("component_id").alias("kept_id")).distinct()
    docs = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    again = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    return docs.join(repeated, again, "left_anti").unionByName(docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = find_benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in texts by a placeholder."""
    clean = redact_secrets(scan_secrets(docs, train_markov(labelled_strings(docs))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences that keep the source mixture."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
