import hashlib

from theftstar.llm import warc

PAGES = "page_id long, url string, html string, label string"


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "<p>é" * 60
    html = {1: long, 2: long, 5: long, 3: "", 4: None, 6: "tiny", 7: "tiny", 8: "x" * 3_000_000, 9: "\r\n\r\nWARC/1.1\r\n" * 9}
    html |= {i: f"<html><body>page {i} {'text ' * (i % 50)}</body></html>" for i in range(100, 900)}
    rows = [(i, f"http://a.example/{i} ü\n" if i % 2 else None, h, "x") for i, h in html.items()]
    rows += [(1, "again", long, "x"), (None, None, "no id", "x")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path)
    got = sorted(map(tuple, warc.read_archives(spark, path).collect()), key=str)
    first = {}
    for i, _, h, _ in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(i, first.get(h, i))
    want = []
    for i, _, h, _ in rows:
        data = (h or "").encode()
        other = first.get(h, i)
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if other == i else "revisit",
                     None if other == i else other))
    assert got == sorted(want, key=str)


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0


def test_records_are_compressed_with_a_dictionary_from_the_archive():
    import pyarrow as pa

    rows = [(i, None, f"<html>shared header and footer {i * i}</html>".encode() * 3, "0" * 64, None) for i in range(3000)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], names=list("abcde"))
    frames = [f for b in warc._frames(iter([batch])) for f in b.column(0).to_pylist()]
    assert frames[0][:4] == warc.DICTIONARY_MAGIC
    assert len(frames) == 3001
    assert max(map(len, frames[1:])) < 150
    records = list(warc.read_records(warc.SEPARATOR.encode().join(frames)))
    assert [block.partition(b"\r\n\r\n")[2] for _, block in records] == [r[2] for r in rows]
