"""The stages one after the other, on a small data folder."""

import os

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, sf0001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = docs.unionByName(docs.limit(3))
    counts = [docs.count()]
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(i)))
        found = spark.read.parquet(str(tmp_path / str(i)))
        if i < len(STAGES) - 1:
            assert found.columns == docs.columns
            counts.append(found.count())
            docs = found
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert docs.select("doc_id").distinct().count() == docs.count() == found.select("doc_id").distinct().count()
    assert docs.where("text rlike '[0-9a-f]{24}'").count() == 0


def test_run_on_a_folder(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("sequence_id is null").count() == 0
