"""All texts and insults here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from theftstar.llm import queries, toxicity

FIRST = ["blorp", "snarg", "vexxo"]
OTHERS = [f"word{i:03d}".replace("0", "a").replace("1", "b").replace("2", "c").replace("3", "d") for i in range(400)]


def text(pick, toxic):
    words = [pick.choice(OTHERS) for _ in range(pick.randrange(20, 80))]
    for _ in range(pick.choice([2, 3]) if toxic else 0):
        words.insert(pick.randrange(len(words)), pick.choice(FIRST) + pick.choice(["", "en", "ing", "os", "ux"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(2)
    rows = [(i, text(pick, i % 6 == 0), "x", "y", 1) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _features string, score string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(1500)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_unseen_documents_are_told_apart(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit(spark, docs, labels.filter("doc_id < 1000"))
    odd = spark.createDataFrame([(None, None, None, None, None), (7, "", None, None, None), (8, "ab " * 300_000, None, None, None)],
                                docs.schema)
    scored = model.score(docs.filter("doc_id >= 1000").union(odd)).collect()
    assert len(scored) == 503
    assert {r["_features"] for r in scored if r.doc_id and r.doc_id > 999} == {"x"}
    assert all(0 <= r.score <= 1 for r in scored)
    right = sum((r.score >= .7) == (r.doc_id % 6 == 0) for r in scored if r.doc_id and r.doc_id >= 1000)
    assert right >= 490


def test_missing_labels_give_the_share(spark, corpus):
    docs, labels = corpus
    for chosen, share in ((labels.limit(0), 0.0), (labels.filter("toxic = 1"), 1.0)):
        scores = toxicity.fit(spark, docs, chosen).score(docs).agg(F.min("score"), F.max("score")).first()
        assert tuple(scores) == (share, share)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = queries.toxicity_scores(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id").filter("held_out")
    counts = found.agg(*(F.count_if(F.expr(x)) for x in (
        "toxic = 1 and predicted = 1", "toxic = 1", "toxic = 0 and predicted = 1", "toxic = 0"))).first()
    assert counts[0] > 0.85 * counts[1]
    assert counts[2] < 0.01 * counts[3]
