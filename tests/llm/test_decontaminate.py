import random
import re

from pyspark.sql import functions as F

from rows import documents
from theftstar.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own = words(text)
    hit, names = set(), set()
    for name, item in items:
        item = words(item)
        n = min(len(item), 13)
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


def cases():
    pick = random.Random(5)
    some = ["ab", "ba", "a", "é", "x9", "Ab", "zz", "ñandú"]
    text = lambda n: "".join(pick.choice(some) + pick.choice([" ", ", ", "\n", "  "]) for _ in range(n))
    items = [(i, text(pick.choice([1, 3, 12, 13, 14, 30, 60]))) for i in range(12)]
    items += [(3, items[3][1]), (40, None), (41, ""), (42, "..."), (43, "a " * 40)]
    texts = [None, "", " . ", "ab", "a " * 5000]
    for _ in range(1500):
        parts = [text(pick.choice([0, 2, 9, 40]))]
        for _ in range(pick.choice([0, 1, 2])):
            item = pick.choice(items)[1] or ""
            cut = pick.randrange(len(item) + 1)
            parts += [item[cut // 2:], " ", text(3)]
        texts.append("".join(parts))
    return texts, items


def test_hits_equal_every_window_looked_up(spark):
    texts, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumn("n_hit", F.lit("clash")).withColumn("hits", F.lit("clash"))
    got = decontaminate.benchmark_hits(spark, docs, bench).orderBy("row.doc_id").collect()
    for (row, h), text in zip(got, texts, strict=True):
        assert (row.text, row.hits) == (text, "clash")
        assert (h.n_words, h.n_hit, h["items"]) == expected(text, items)
        assert sum(s["last"] - s["first"] for s in h.spans) == h.n_hit


def test_one_word_repeated_on_both_sides(spark):
    bench = spark.createDataFrame([(1, "rain " * 400), (2, "rain " * 13 + "sun")], "item_id long, text string")
    docs = documents(spark, ["rain " * 200_000, "rain " * 12, "x " + "rain " * 13 + "y"])
    got = decontaminate.benchmark_hits(spark, docs, bench, ["doc_id"]).orderBy("row.doc_id").collect()
    assert [(h.n_hit, h["items"]) for _, h in got] == [(200_000, ["1", "2"]), (0, []), (13, ["1", "2"])]
    assert [tuple(s) for s in got[2].hits.spans] == [(1, 14)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    h = decontaminate.benchmark_hits(spark, documents(spark, ["a b c"]), none).first().hits
    assert (h.n_words, h.n_hit, h["items"], h.spans) == (3, 0, [], [])
    assert decontaminate.benchmark_hits(spark, documents(spark, []), none).count() == 0
