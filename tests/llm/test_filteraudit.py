import re
from itertools import permutations

from theftstar.llm.filteraudit import filter_interactions, text_failures

WORDS = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", "few words", WORDS, WORDS, WORDS + " # more", "SHOUT " * 300, "same " * 300 + "|", "few words", "\x1fodd one\x0b two", WORDS.upper(),
         "é" * 20000 + " &", "few words", WORDS]
SOURCES = ["a", "b", None, "", "a"]


def plain(rows, labels):
    seen, fails, out = {}, [], []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = {f for f, bad in [("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                                ("C", 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or "")), ("D", re.search(r"[#$%&*|]", text or "")),
                                ("E", (text or "") in seen)] if bad}
        seen[text or ""] = True
        fails.append((doc_id, own))
    part = {doc_id: source or "" for doc_id, _, source in rows}
    for name in set(part.values()):
        mine, total = [(d, f) for d, f in fails if part[d] == name], dict.fromkeys("ABCDE", 0)
        report = []
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                total[letter] += len(gone)
                report.append((name, "".join(order), step, len(left), len(gone), sum(letter in f for _, f in mine) - len(gone),
                               sum(f == {letter} for _, f in mine), sum(labels.get(d, (0, 0))[0] == 1 for d in gone),
                               sum(labels.get(d, (0, 0))[1] == 1 for d in gone)))
        out += [r + (total[r[1][r[2] - 1]],) for r in report]
    return sorted(out)


def test_equals_applying_the_filters_in_every_order(spark):
    rows = [(i * 3, t, SOURCES[i % len(SOURCES)]) for i, t in enumerate(TEXTS)]
    labels = {0: (1, 0), 3: (0, 1), 6: (None, 1), 9: (1, None), 12: (1, 1), 15: (1, 0), 18: (0, 0), 999: (1, 1)}
    docs = spark.createDataFrame([r + ("x", 1) for r in rows[::-1]], "doc_id long, text string, source string, part string, n long")
    marks = spark.createDataFrame([(d, *m) for d, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_interactions(spark, docs, marks, text_failures("text"))
    assert sorted(map(tuple, found.collect())) == plain(rows, labels)
    assert filter_interactions(spark, docs.limit(0), marks, text_failures("text")).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (None, "y", "s")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    found = filter_interactions(spark, docs, marks, text_failures("text")).filter("filter_order = 'EABCD' and step = 1").first()
    assert (found.kept, found.removed, found.good_lost) == (2, 2, 1)
