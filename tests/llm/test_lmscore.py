import math
import re
from collections import Counter

import pytest

from rows import documents
from theftstar.llm import lmscore
from theftstar.llm.lmscore import SMOOTHING, cross_entropy_difference

TEXTS = [None, "", " \n", "a b a b c!", "The cat, the DOG.", "b b b b", "é é a", "x" * 9 + " y" * 3000, "a b", "a b"]


def plain(texts, target):
    """Scores by models counted anew for each text, from all others; ``target`` lists places in ``texts``."""
    tokens = lambda t: re.findall(r"[0-9a-zA-Z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", t or "")
    known = {w.lower() for t in texts for w in tokens(t)}

    def pairs(t):
        own = ["<s>"] + [w.lower() for w in tokens(t)]
        return list(zip(own, own[1:]))

    def model(texts, scale):
        two = Counter(p for t in texts for p in pairs(t))
        single, before = Counter(), Counter()
        for (a, b), n in two.items():
            single[b] += n * scale
            before[a] += n * scale
        total, width = sum(single.values()), len(known) + 2
        one = lambda w: (single[w] + 1) / (total + width)
        return lambda a, b: math.log((two[a, b] * scale + SMOOTHING * one(b)) / (before[a] + SMOOTHING))

    def score(i):
        others, wanted = ([texts[k] for k in ids if k != i] for ids in (range(len(texts)), target))
        count = lambda ts: sum(len(pairs(t)) for t in ts)
        p, q = model(wanted, 1), model(others, count(wanted) / max(count(others), 1))
        return sum(q(*x) - p(*x) for x in pairs(texts[i])) / max(len(pairs(texts[i])), 1)

    return [score(i) for i in range(len(texts))]


@pytest.mark.parametrize("part_bytes", [lmscore.PART_BYTES, 1000])
def test_scores_equal_the_plain_models(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(lmscore, "PART_BYTES", part_bytes)
    docs = documents(spark, TEXTS)
    got = cross_entropy_difference(spark, docs, docs.filter("doc_id in (3, 8)")).orderBy("doc_id").collect()
    want = plain(TEXTS, [3, 8])
    assert all(abs(r.score - w) < 1e-4 for r, w in zip(got, want, strict=True))


def test_rare_words_count_in_a_large_vocabulary(spark):
    common = " ".join(f"w{i} w{i}" for i in range(3000))
    texts = [common, "rare find", "rare find", "odd thing", "odd thing"]
    docs = documents(spark, texts)
    got = [r.score for r in cross_entropy_difference(spark, docs, docs.filter("doc_id in (1, 2)")).orderBy("doc_id").collect()]
    assert got[2] < got[4]
    assert all(abs(s - w) < 1e-4 for s, w in zip(got, plain(texts, [1, 2]), strict=True))


def test_empty_tables(spark):
    docs = documents(spark, TEXTS)
    found = cross_entropy_difference(spark, docs, docs.limit(0)).collect()
    assert len(found) == len(TEXTS) and {r.score for r in found} == {0.0}
    assert cross_entropy_difference(spark, docs.limit(0), docs).count() == 0
