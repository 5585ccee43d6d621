import math
import random

from theftstar.llm.topk import top_products

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, k):
    import struct
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    ints = [(i, [math.floor(256 * single(x)) for x in v]) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ints:
        if q % 50 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ints if i != q and len(a) == len(b))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


def test_equals_all_products(spark):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 1) for _ in range(16)], 1) for i in range(700)]
    rows += [(700 + i, rows[50][1], 1) for i in range(60)]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, 1),
             (950, [1.0, 2.0], 1), (951, [-1.0, 2.0], 1), (1000, [], 1), (None, [1.0] * 16, 1), (1001, [1e7] * 16, 1)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = sorted(map(tuple, top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()))
    assert got == plain(rows, 5)


def test_empty(spark):
    none = spark.createDataFrame([], VECTORS)
    assert top_products(none, none, 5).count() == 0
