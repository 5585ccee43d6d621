"""All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from theftstar.llm import mixing


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(6)
    ends = {"north": ["ing", "ion"], "south": ["ado", "oso"], "sea": ["eau", "eux"]}
    share = {"north": 8, "south": 3, "sea": 1}
    rows, labels = [], []
    for i in range(1200):
        domain = pick.choices(list(share), list(share.values()))[0]
        mixed = pick.choice(list(share)) if i % 20 == 0 else domain
        words = [pick.choice("abcdefgh") * pick.randrange(1, 5) + pick.choice(ends[pick.choice([domain, mixed])])
                 for _ in range(pick.randrange(5, 200))]
        rows.append((i, " ".join(words), f"row {i}", domain))
        if i % 3 == 0:
            labels.append((i, domain))
    rows += [(5000, None, "x", None), (5001, "", "x", None), (None, "aaing " * 20_000, "x", None), (7, "aado", "again", None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, mixture string, truth string"),
            spark.createDataFrame(labels + [(None, "sea"), (3, None)], "doc_id long, domain string"))


def test_expected_tokens_reach_the_targets(spark, corpus):
    docs, labels = corpus
    targets = {"north": 0.3, "south": 0.3, "sea": 0.4}
    fitted = mixing.fit(spark, docs, labels, targets)
    found = fitted.apply(docs)
    assert "Python" not in found._jdf.queryExecution().toString()
    rows = found.collect()
    assert len(rows) == docs.count()
    tokens = sum(r.mixture.tokens for r in rows)
    for d, name in enumerate(fitted.classifier.domains):
        expected = sum(r.mixture.tokens * r.mixture.rate * r.mixture.p[d] for r in rows)
        assert abs(expected / tokens - targets[name]) < 0.01
    assert min(r.mixture.rate for r in rows) >= 0
    likely = lambda r: max(zip(r.mixture.p, fitted.classifier.domains))[1]
    known = [r for r in rows if r.truth and r.doc_id % 20]
    assert sum(likely(r) == r.truth for r in known) > 0.98 * len(known)


def test_without_labels_or_documents(spark, corpus):
    docs, labels = corpus
    for some, marks in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        fitted = mixing.fit(spark, some, marks, {"north": 1.0})
        assert {r.mixture.rate for r in fitted.apply(docs).collect()} == {1.0}


def test_unreachable_target_keeps_rates_from_falling_below_zero(spark, corpus):
    docs, labels = corpus
    rates = mixing.fit(spark, docs, labels, {"sea": 1.0}).apply(docs).agg(F.min("mixture.rate")).first()[0]
    assert rates == 0


def test_domains_with_many_rare_endings_are_found(spark):
    pick = random.Random(3)
    ends = {name: [f"{a}{b}{mark}" for a in "abcdefgh" for b in "klmnopqr"] for name, mark in (("calm", "."), ("loud", "!"))}
    rows = [(i, " ".join("x" + pick.choice(ends[name]) for _ in range(12)), name) for i in range(600) for name in [("calm", "loud")[i % 5 == 0]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.Mixture(mixing.learn_domains(docs, docs.filter("doc_id < 300")))
    held_out = model.memberships(docs.filter("doc_id >= 300"), "m").collect()
    for d, name in enumerate(model.classifier.domains):
        own = [r for r in held_out if r.domain == name]
        assert sum(r.m.p[d] > 0.5 for r in own) > 0.95 * len(own)
