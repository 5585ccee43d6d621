"""Remove text that stands earlier in the corpus, byte for byte.

A string of SPAN bytes counts as repeated if it also starts earlier. Each such window has
an anchor: the smallest hash among its byte GRAM-grams, the same wherever the window stands.
Consecutive windows with one anchor form a segment. Segments whose anchor is unique hold
no repeats, and a segment that equals an earlier one is repeated as a whole. What remains,
mostly the edges of repeated passages, is put in order of the anchors and compared window by
window with suffix arrays of blocks of segments. An anchor whose segments fill more than one block
has the first window of each kind in a block compared with those of the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm.suffixes import equal_windows
from theftstar.llm.textbytes import SpanHasher, text_runs
from theftstar.session import work_folder

SPAN = 100
GRAM = 40
REACH = SPAN - GRAM + 1

#: A segment has at most this many windows; longer ones are cut.
LONGEST = 512

#: Bytes of segments that one suffix array takes.
BLOCK_BYTES = 1 << 17

RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"

_ROW = ["id", "tag"]


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the anchor of each window that starts at a byte, and which of these lie in one row."""
    count = max(len(data) - SPAN + 1, 0)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    starts = np.arange(len(data) - GRAM + 1)
    grams = SpanHasher(data).spans(starts, starts + GRAM)
    least, width = grams, 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    inside = np.ones(len(data) + 1, bool)
    for cut in offsets[1:]:
        inside[max(cut - SPAN + 1, 0):cut] = False
    return grams, least, inside[:count]


def anchor_places(grams: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors, and all places where one stands, as (number of the anchor << 40) + start, sorted."""
    anchors = np.unique(anchors)
    low = np.flatnonzero(grams <= anchors[-1]) if len(anchors) else np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(anchors, grams[low]), max(len(anchors) - 1, 0))
    same = anchors[at] == grams[low]
    return anchors, np.sort((at[same] << 40) + low[same])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    ids, tags, base = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
    for data, offsets in text_runs(batch.column(2)):
        n = len(offsets) - 1
        yield data, offsets, ids[base:base + n], tags[base:base + n]
        base += n


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every gram that is an anchor, once for each place where it stands."""
    for batch in batches:
        for data, offsets, _, _ in _rows(batch):
            grams, least, inside = windows_of(data, offsets)
            own, places = anchor_places(grams, least[inside])
            counts = np.bincount(places >> 40, minlength=len(own))
            yield pa.record_batch([pa.array(own.view(np.int64)), pa.array(counts.astype(np.int64))], ["anchor", "n"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: its place, a hash of its bytes, and whether its anchor stands in it twice."""
    for batch in batches:
        for data, offsets, ids, tags in _rows(batch):
            grams, least, inside = windows_of(data, offsets)
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]])])
            size = np.diff(np.r_[first, len(at)])
            parts = -(-size // LONGEST)
            step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(at[first], parts) + step * LONGEST
            count = np.minimum(np.repeat(size, parts) - step * LONGEST, LONGEST)
            row = np.searchsorted(offsets, start, "right") - 1
            key = least[start]
            own, places = anchor_places(grams, key)
            low = (np.searchsorted(own, key) << 40) + start
            twice = np.searchsorted(places, low + count + REACH - 1) - np.searchsorted(places, low) > 1
            content = SpanHasher(data).spans(start, start + count + SPAN - 1) + count.astype(np.uint64)
            yield pa.record_batch([pa.array(x) for x in (
                key.view(np.int64), content.view(np.int64), ids[row], tags[row],
                ((start - offsets[row]) << 12) + 2 * count + twice)], ["anchor", "content", "id", "tag", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        for row in batch.to_pylist():
            own = row["segments"]
            texts = [row["text"][s["start"]:s["start"] + s["windows"] + SPAN - 1] for s in own]
            yield pa.record_batch([pa.array([s["anchor"] for s in own], pa.int64()), pa.array([row["id"]] * len(own), pa.int64()),
                                   pa.array([row["tag"]] * len(own), pa.int64()), pa.array([s["start"] for s in own], pa.int32()),
                                   pa.array(texts, pa.binary())], ["anchor", *_ROW, "start", "text"])


def _candidates(texts: list[bytes], shared: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Runs (text, start, bytes) of windows whose hash stands twice in the block; all windows of shared texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets, counts = np.cumsum(sizes) - sizes, sizes - SPAN + 1
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(counts.sum()) + np.repeat(offsets - np.cumsum(counts) + counts, counts)
    _, kinds, times = np.unique(SpanHasher(data).spans(starts, starts + SPAN), return_inverse=True, return_counts=True)
    at = np.flatnonzero((times[kinds] > 1) | shared[rows])
    if len(at):
        edges = np.flatnonzero(np.diff(starts[at]) != 1)
        for first, last in zip(at[np.r_[0, edges + 1]].tolist(), at[np.r_[edges, len(at) - 1]].tolist()):
            n, start = int(rows[first]), int(starts[first] - offsets[rows[first]])
            yield n, start, texts[n][start:start + last - first + SPAN]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that stand earlier in their block of segments, which come in order of their anchors.

    Of equal runs of bytes the first goes to the suffix array; the others are repeated as a whole.
    Equal windows have one anchor, so only the first and last anchor of a block can have more
    of them in other blocks. For these, the first window of each kind is given too, with its hash and length zero.
    """
    def compared(held: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        anchors = np.array([row[0] for row in held])
        shared = (anchors == anchors[0]) | (anchors == anchors[-1])
        rows, later, runs, firsts = [], [], [], {}
        for n, start, text in _candidates([row[4] for row in held], shared):
            if firsts.setdefault(text, (n, start)) != (n, start):
                runs.append((0, 0, *held[n][1:3], held[n][3] + start, len(text)))
        pieces = [(n, start, text) for text, (n, start) in firsts.items()]
        for window, places in equal_windows([text for _, _, text in pieces], SPAN):
            if len(places) == 1 and not shared[pieces[places[0][0]][0]]:
                continue
            at = sorted({(*held[pieces[n][0]][1:3], held[pieces[n][0]][3] + pieces[n][1] + i) for n, i in places})
            if shared[pieces[places[0][0]][0]]:
                digest = xxhash.xxh3_128_digest(window)
                rows.append((int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True), *at[0], 0))
            later += at[1:]
        for at in sorted(later):
            if runs and at[:2] == runs[-1][2:4] and at[2] == runs[-1][4] + runs[-1][5] - SPAN + 1:
                runs[-1] = (*runs[-1][:5], runs[-1][5] + 1)
            else:
                runs.append((0, 0, *at, SPAN))
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2
        columns = zip(*rows, *runs) if rows or runs else [()] * 6
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["high", "low", "id", "tag", "start", "length"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            held.append(row)
            size += len(row[4])
            if size >= BLOCK_BYTES:
                yield compared(held)
                held, size = [], 0
    if held:
        yield compared(held)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that ends; what it wrote stays."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The RESULT struct of each text without the listed (start, length) spans."""
    out = []
    for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
        data, kept, done, runs, gone = text or b"", hashlib.sha256(), 0, 0, 0
        for s in sorted(removed or [], key=lambda s: s["start"]):
            a, b = s["start"], s["start"] + s["length"]
            if a > done or not runs:
                kept.update(data[done:a])
                runs += 1
                done = a
            gone += max(b - done, 0)
            done = max(done, b)
        kept.update(data[done:])
        out.append((len(data), gone, runs, kept.hexdigest()))
    columns = zip(*out) if out else [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Repeated byte ranges of documents (id, tag, text) as (id, tag, spans); spans are (start, length) and may overlap."""
    path = work_folder(spark, "repeats")
    anchors = docs.mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    segments = docs.mapInArrow(_segments, "anchor long, content long, id long, tag long, place long")
    segments = segments.join(anchors.select("anchor"), "anchor", "left_semi")
    segments.select("anchor", "content", *_ROW, F.shiftright("place", 12).cast("int").alias("start"),
                    (F.shiftright("place", 1) % 2048).cast("int").alias("windows"),
                    (F.col("place") % 2 == 1).alias("twice")).write.parquet(f"{path}/segments")
    segments = spark.read.parquet(f"{path}/segments")
    kinds = segments.groupBy("anchor", "content").agg(F.min(F.struct("id", "tag", "start", "windows", "twice")).alias("first"), F.count("*").alias("n"))
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    copies = (segments.join(kinds.filter("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
              .filter(F.struct("id", "tag", "start") > F.struct("first.id", "first.tag", "first.start")))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor", F.lit(True).alias("several"))
    unclear = (kinds.join(several, "anchor", "left").filter("several or first.twice").select("anchor", "first.*")
               .groupBy(*_ROW).agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("segments")))
    (docs.join(unclear, _ROW).select("id", "tag", "text", "segments")
     .mapInArrow(_cut, "anchor long, id long, tag long, start int, text binary").write.parquet(f"{path}/edges"))
    order = ["anchor", *_ROW, "start"]
    (spark.read.parquet(f"{path}/edges").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_compare, "high long, low long, id long, tag long, start int, length int").write.parquet(f"{path}/windows"))
    windows = spark.read.parquet(f"{path}/windows")
    place = F.struct("id", "tag", "start")
    firsts = windows.filter("length = 0").groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = windows.filter("length = 0").join(firsts.select("high", "low", "first"), ["high", "low"]).filter(place > F.col("first"))
    (copies.select(*_ROW, "start", (F.col("windows") + SPAN - 1).alias("length"))
     .union(later.select(*_ROW, "start", F.lit(SPAN).alias("length")))
     .union(windows.filter("length > 0").select(*_ROW, "start", "length"))
     .groupBy(*_ROW).agg(F.collect_list(F.struct("start", "length")).alias("spans")).write.parquet(f"{path}/spans"))
    return spark.read.parquet(f"{path}/spans")


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """What remains of each document (doc_id, text) once repeated bytes are removed.

    Adds n_bytes, n_removed, n_spans (removed runs) and kept_sha256. Order is that of
    doc_id, then of a hash of the text where ids repeat; documents without an id come last. Rows that
    repeat both id and text count as one document. Null texts are empty.
    """
    docs = documents.select("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("tag", F.xxhash64("text"))
    with brief_shuffles(spark):
        spans = repeated_spans(spark, docs.select("id", "tag", "text"))
    keep = F.arrow_udf(_keep, RESULT).asNondeterministic()
    return docs.join(spans, _ROW, "left").select("doc_id", keep("text", "spans").alias("r")).select("doc_id", "r.*")
