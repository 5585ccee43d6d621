"""Write web pages as WARC archives compressed with a Zstandard dictionary, and read them.

Every archive starts with a skippable frame that holds a dictionary built from
its own first records; each record follows as a frame of its own. Spark's text
writer puts the frames into files, with an empty skippable frame as the "line" separator,
so archives can go to any store that Spark writes to, and any WARC reader
that knows Zstandard dictionaries can read them.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame: a magic number and the length zero.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = b"]*M\x18"

#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100

#: Records of up to this many bytes in all teach an archive's dictionary.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

#: All records carry this time, so that the same pages give the same archives.
DATE = "2024-01-01T00:00:00Z"

INDEX = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages as page_id, url, payload and digest, with the id of the page to revisit or null.

    Of pages with equal payloads of 100 bytes or more, the smallest page_id is stored
    and the others refer to it. A null html is an empty payload. A row that repeats the
    smallest page_id is stored again; pages without an id always are.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    stored = (rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    return (rows.join(stored, "digest", "left")
            .withColumn("original", F.when(F.col("page_id") != F.col("original"), F.col("original"))))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name(page_id)[1:-1]}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}"]
    if original is not None:
        head += [f"WARC-Refers-To: {name(original)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or None if they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of one archive: its dictionary and a frame for each record."""
    records = (record(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    samples, size = [], 0
    for r in records:
        samples.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not samples:
        return
    dictionary, frames, size = build_dictionary(samples), [], 0
    if dictionary:
        data = dictionary.as_bytes()
        frames.append(DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data)
    press = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for r in chain(samples, records):
        frames.append(press.compress(r))
        size += len(frames[-1])
        if size > 4 << 20:
            yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])
            frames, size = [], 0
    yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one archive for each partition that holds pages."""
    rows = with_originals(pages).select("page_id", "url", "payload", "digest", "original")
    frames = rows.mapInArrow(_frames, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", SEPARATOR).option("compression", "none").text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an archive."""
    dictionary = None
    if archive[:4] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(archive[8:8 + int.from_bytes(archive[4:8], "little")])
    tool = zstandard.ZstdDecompressor(dict_data=dictionary)
    with io.BufferedReader(tool.stream_reader(archive, read_across_frames=True), 1 << 18) as stream:
        while stream.readline():
            head = {}
            while line := stream.readline().rstrip(b"\r\n"):
                key, _, value = line.decode().partition(": ")
                head[key] = value
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            yield head, block


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for head, block in read_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(http.rpartition(b" ")[2]), head["WARC-Payload-Digest"].removeprefix("sha256:")
                if head["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                rows.append((number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"],
                             number(head.get("WARC-Refers-To"))))
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """An INDEX row for every record of the archives under a path, each payload checked against its digest."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_entries, INDEX)
