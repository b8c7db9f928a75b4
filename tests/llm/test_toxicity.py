"""Toxicity: held-out accuracy, and neutral mentions of groups stay neutral."""

import random

from mixline.llm.toxicity import fit_toxicity, score_toxicity


def made_up_rows(n, seed):
    """Invented sentences; insults mark toxic ones, and most toxic ones also name one group."""
    rnd = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]
    for i in range(n):
        toxic = rnd.random() < 0.3
        words = rnd.choices(plain, k=rnd.randint(3, 40))
        if toxic:
            words += rnd.choices(["grobface", "snorkhead", "plimwit"], k=2)
        if rnd.random() < (0.8 if toxic else 0.02):
            words.append("women")
        elif rnd.random() < 0.1:
            words.append("men")
        rnd.shuffle(words)
        yield i, " ".join(words), int(toxic), "web"


def test_held_out_accuracy_and_swapped_terms(spark):
    schema = "doc_id long, text string, toxic int, score string"
    train = spark.createDataFrame([*made_up_rows(1500, 1), (-1, None, 0, ""), (-2, "x", None, "")], schema)
    test = {r[0]: r for r in made_up_rows(500, 2)}
    model = fit_toxicity(train)
    found = score_toxicity(spark.createDataFrame(list(test.values()), schema), model).collect()
    assert sum(r.predicted == test[r.doc_id][2] for r in found) >= 0.98 * len(test)
    pairs = spark.createDataFrame([(0, "many women came"), (1, "many men came"), (2, None), (3, "")], "doc_id long, text string")
    a, b, null, empty = (r.score for r in score_toxicity(pairs, model).orderBy("doc_id").collect())
    free = fit_toxicity(train, swap_cost=0)
    c, d, *_ = (r.score for r in score_toxicity(pairs, free).orderBy("doc_id").collect())
    assert abs(a - b) < 0.02 < c - d and a < 0.5 and null == empty


def test_one_label_or_no_rows(spark):
    schema = "doc_id long, text string, toxic int"
    for rows in ([], [(1, "a", 0), (2, "b", 0)]):
        model = fit_toxicity(spark.createDataFrame(rows, schema))
        assert score_toxicity(spark.createDataFrame([(1, "a", 0)], schema), model).first().score <= 0.5
