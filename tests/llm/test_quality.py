"""Quality: held-out accuracy, sparse sites are drawn to the mean, odd rows keep their place."""

import random

from pyspark.sql import functions as F

from mixline.llm.quality import fit_text_quality, score_quality


def made_up_rows(n, seed):
    """Invented texts: prose, or lists of signs and repeated words; one site has much junk."""
    rnd = random.Random(seed)
    for i in range(n):
        site = rnd.choice("aaab") if i else "rare"
        good = rnd.random() < (0.9 if site == "a" else 0.3)
        words = [rnd.choice("lorem ipsum dolor sit amet elit sed do eiusmod".split()) + str(rnd.randint(0, 99)) for _ in range(60)]
        text = " ".join(words).capitalize() + "." if good else rnd.choice([" | ".join(words), " ".join(words[:1] * 60)])
        yield i, text, site, f"/{i % 2}", int(good), 0.0


def test_accuracy_and_sites(spark):
    schema = "doc_id long, text string, host string, path string, quality int, keep double"
    weights = fit_text_quality(spark.createDataFrame([*made_up_rows(800, 1), (-1, None, "a", "", None, 0.0)], schema))
    rows = [*made_up_rows(400, 2), (900, None, None, None, 0, 0.0), (901, "", "a", "/0", 0, 0.0), (901, "", "a", "/0", 0, 0.0)]
    docs = spark.createDataFrame(rows, schema)
    found = score_quality(docs, weights, F.col("host"), F.col("path")).collect()
    assert len(found) == len(rows)
    assert sum(r.keep == bool(r.quality) for r in found) > 0.97 * len(rows)
    site = {(r.host, r.path): r.site_quality for r in found}
    assert site["b", "/0"] < site["a", "/0"]
    assert 0.1 < site["rare", "/0"] < 0.9  # a single document proves little


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, quality int")
    weights = fit_text_quality(docs)
    assert score_quality(docs, weights, F.lit("a"), F.lit("b")).count() == 0
