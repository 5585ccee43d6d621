import random
import re

import xxhash
from pyspark.sql import functions as F

from rows import documents
from theftstar.llm import gray_index
from theftstar.llm.components import connected_components
from theftstar.llm.neardup import fingerprint_groups
from theftstar.llm.simhash import fingerprint


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, close):
    """Smallest reachable node by plain search over all pairs."""
    out = {}
    for start in sorted(nodes):
        if start not in out:
            work = [start]
            while work:
                x = work.pop()
                if x not in out:
                    out[x] = start
                    work += [y for y in nodes if y not in out and close(nodes[x], nodes[y])]
    return out


def test_fingerprints_equal_the_plain_definition(spark):
    pick = random.Random(3)
    texts = [None, "", " \n\t", "One", "one TWO", "one two three", "é ß x", "Z" * 50_000, " a b  c\nd"]
    texts += ["".join(pick.choice(["ab", "Ö", "c", " ", "\n", "  "]) for _ in range(pick.randrange(300))) for _ in range(80)]
    texts.append("some words " * 200_000)
    rows = documents(spark, texts).coalesce(1).select("doc_id", fingerprint(3)("text").alias("fp")).collect()
    assert [r.fp % 2 ** 64 for r in rows] == [expected_print(t) for t in texts]


def test_groups_equal_a_search_over_all_pairs(spark, tmp_path):
    pick = random.Random(4)
    prints = {}
    for base in [pick.getrandbits(64) for _ in range(25)] + [0]:
        near = base
        for _ in range(pick.choice([1, 2, 30])):
            for _ in range(pick.choice([0, 1, 2, 3, 4])):
                near ^= 1 << pick.randrange(64)
            prints[len(prints) + 5] = near
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(i, signed(x)) for i, x in prints.items()] + [(None, 7)], "doc_id long, fp long")
    frame.write.parquet(str(tmp_path / "p"))
    frame = spark.read.parquet(str(tmp_path / "p"))
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = frame.join(fingerprint_groups(spark, frame), "fp").collect()
    assert {r.doc_id: r.component_id for r in got} == want
    nodes = frame.na.drop().groupBy("fp").agg(F.min("doc_id").alias("node"))
    divided = connected_components(spark, gray_index.links(nodes, 3, bucket_rows=4)).collect()
    first = {r.node: r.node for r in nodes.collect()} | {r.node: r.component for r in divided}
    assert all(want[n] == c for n, c in first.items())


def test_long_chain_and_empty(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(spark, chain).collect()} == {(i, 0) for i in range(1, 300)}
    assert connected_components(spark, chain.limit(0)).count() == 0
    none = spark.createDataFrame([], "doc_id long, fp long")
    assert fingerprint_groups(spark, none).count() == 0
