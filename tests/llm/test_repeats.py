import hashlib
import random

from rows import documents
from theftstar.llm.repeats import without_repeats
from theftstar.llm.suffixes import suffix_order


def test_suffix_order_equals_sorting():
    pick = random.Random(1)
    for _ in range(300):
        texts = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(30))) for _ in range(pick.randrange(1, 5))]
        got = [texts[n][i:] for n, i in suffix_order(texts)]
        assert got == sorted(t[i:] for t in texts for i in range(len(t)))


def plain(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out.append((len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out


def test_equals_a_search_for_every_window(spark):
    pick = random.Random(8)
    words = ["alpha", "é", "beta", "gamma ray", "x", "delta", "ß", "omega"]
    text = lambda n: " ".join(pick.choice(words) + str(pick.randrange(99)) for _ in range(n))
    shared = [text(n) for n in (14, 15, 20, 40, 200)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 3000, "ab" * 400, "é" * 700]
    for _ in range(150):
        parts = [text(pick.randrange(12))]
        for _ in range(pick.choice([0, 1, 2])):
            part = pick.choice(shared)
            cut = pick.randrange(len(part) // 2)
            parts += [part[cut:], text(pick.choice([0, 3]))]
        texts.append(" ".join(parts))
    texts += [texts[20], texts[20], shared[4] * 3]
    got = without_repeats(spark, documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain(texts)


def test_odd_ids_and_empty(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(400))
    docs = documents(spark, [long]).unionByName(documents(spark, [long]).selectExpr("null doc_id", "text", "lang", "source", "n_chars"))
    rows = {r.doc_id: r for r in without_repeats(spark, docs).collect()}
    assert len(rows) == 2
    assert without_repeats(spark, docs.limit(0)).count() == 0


def test_a_line_with_many_surroundings(spark):
    pick = random.Random(5)
    line = "".join(pick.choice("abcdefghij") for _ in range(97))
    word = lambda n, letters: "".join(pick.choice(letters) for _ in range(n))
    texts = [word(70, "klmnopqrst") + word(2, "uv") + line + word(2, "xy") + word(70, "klmnopqrst") for _ in range(2500)]
    got = without_repeats(spark, documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain(texts)
