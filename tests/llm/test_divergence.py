import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from theftstar.llm import divergence, perfecthash
from theftstar.llm.perfecthash import PerfectHash, term_hashes

COLUMNS = "lang string, source string, text string, term string"
ROWS = [("en", s, t, "clashing") for s, t in [
    ("a", "The cat, the DOG; the é-cat"), ("a", "cat 12 cats_dog"), ("b", "dog dog dog dog"), ("b", "the Éa cat"), ("c", None), ("c", "12 34 !"),
    (None, "the dog"), ("", "cat cat"), ("d", "x" * 9000 + " cat" * 3000)]]
ROWS += [("de", "a", "der Hund der Hund", ""), ("de", "b", "die Katze", ""), ("de", None, "", ""), (None, "a", "der the", ""), ("fr", "a", "seul", "")]
ROWS += ROWS[:2]


def plain(rows, min_docs, top):
    docs = [(l or "", s or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for l, s, t, _ in rows]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    docs = [(l, s, [w.translate(lower) for w in words]) for l, s, words in docs]
    in_docs, counts = Counter(), defaultdict(Counter)
    for lang, source, words in docs:
        in_docs.update((lang, w) for w in set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = []
    for lang, source in counts:
        kept = [w for (l, w), n in in_docs.items() if l == lang and n >= min_docs]
        share = lambda g: {w: 1 + 10**9 * (counts[g][w] + 5) // (sum(counts[g][k] for k in kept) + 5 * len(kept)) for w in kept}
        if source is None:
            continue
        p, q = share((lang, source)), share((lang, None))
        pairs = [(sum(abs(p[w] - r[w]) for w in kept), other) for l, other in counts if l == lang and other not in (None, source)
                 for r in [share((lang, other))]]
        terms = [(p[w] - q[w], w) for w in kept if counts[lang, source][w] and p[w] > q[w]]
        for part, found in (("pair", pairs), ("term", terms)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.mark.parametrize("min_docs,top,limits", [(1, 50, {}), (2, 2, {"SHARD_TERMS": 2, "BROADCAST_BYTES": 20, "BLOCK_TERMS": 2, "HELD_ROWS": 3, "HELD_BYTES": 40}), (9, 5, {})])
def test_equals_the_plain_count(spark, monkeypatch, min_docs, top, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame(ROWS, COLUMNS).repartition(3)
    found = divergence.source_divergence(spark, docs, min_docs, top)
    assert sorted(map(tuple, found.collect())) == plain(ROWS, min_docs, top)


def test_no_documents(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("levels", [perfecthash.LEVELS, 1])
def test_perfect_hash_fills_every_slot_and_refuses_other_terms(monkeypatch, levels):
    monkeypatch.setattr(perfecthash, "LEVELS", levels)
    terms = pa.array([f"é{i}" for i in range(5000)], pa.large_string())
    built = PerfectHash.build(terms)
    slots = built.find(terms, term_hashes(terms))
    assert sorted(slots) == list(range(5000))
    assert built.terms.take(pa.array(slots)) == terms
    others = pa.array(["", "é", "x", *(f"é{i}" for i in range(5000, 20000))], pa.large_string())
    assert np.all(built.find(others, term_hashes(others)) == -1)
