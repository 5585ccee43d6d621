"""Pack tokenized documents into sequences of one length with little padding.

A document longer than a sequence is cut into full sequences and a rest. Only the histogram
of the pieces' lengths decides where they go: from the longest to the shortest, all
pieces of one length are put into the sequences that have the most room left. Sequences filled alike
are handled as one range of numbers, so the work depends on the number of lengths, not of
documents. Pieces then find their place by their rank among those of their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from theftstar.llm.tokens import Encoder
from theftstar.session import work_folder


def pack_lengths(histogram: dict[int, int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: length, first rank, number, first sequence, offset.

    The pieces with these ranks go to as many consecutive sequences, each at the offset.
    """
    open_ranges: list[tuple[int, int, int]] = []  # tokens used, first sequence, number of sequences
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_ranges and open_ranges[0][0] + length <= size:
                used, first, number = heapq.heappop(open_ranges)
            else:
                used, first, number = 0, n_sequences, left
                n_sequences += left
            placed = min(left, number)
            yield length, rank, placed, first, used
            if number > placed:
                heapq.heappush(open_ranges, (used, first + placed, number - placed))
            if used + length < size:
                heapq.heappush(open_ranges, (used + length, first, placed))
            rank, left = rank + placed, left - placed


_PIECES = "start long, length long, ids binary, doc_tokens long, part int, place long"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document, with their places among those of equal length in this task."""
    encoder, part = Encoder(path), TaskContext.get().partitionId()
    seen = np.zeros(size + 1, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        tokens = counts + 1
        n_pieces = -(-tokens // size)
        row = np.repeat(np.arange(len(tokens)), n_pieces)
        start = size * (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces))
        length = np.minimum(tokens[row] - start, size)
        order = np.argsort(length, kind="stable")
        found, first, number = np.unique(length[order], return_index=True, return_counts=True)
        place = np.empty(len(row), np.int64)
        place[order] = np.arange(len(row)) - np.repeat(first, number) + seen[length[order]]
        seen[found] += number
        bounds = 4 * np.r_[0, np.cumsum(length)]
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        table = pa.table({"doc_id": batch["doc_id"].take(pa.array(row)), "start": start, "length": length, "ids": data.cast(pa.binary()),
                          "doc_tokens": tokens[row], "part": pa.array(np.full(len(row), part, np.int32)), "place": place})
        yield from table.to_batches()


def tokenized_pieces(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Cut each document (doc_id, text) into pieces of at most ``size`` tokens; one row per piece.

    ``tokenizer`` is a tokenizer's file; each document's ids are followed by ``end_id``. ``ids`` holds a piece's
    ids as little-endian 32-bit numbers. Null and empty texts make a piece of one token. Each row
    of ``docs`` stands for itself, also with an equal or null doc_id; other columns are ignored.
    """
    path = work_folder(spark, "pieces")
    schema = StructType(docs.select("doc_id").schema.fields + StructType.fromDDL(_PIECES).fields)
    (docs.select("doc_id", F.col("text").cast("string").alias("text"))
     .mapInArrow(lambda batches: _pieces(batches, tokenizer, end_id, size), schema)
     .write.option("compression", "zstd").parquet(path))
    return spark.read.schema(schema).parquet(path)


def pack_pieces(spark: SparkSession, pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    Needs the columns part, place and length of tokenized_pieces. All others are kept and
    shuffled along, so leave out the ids where they are not wanted.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = spark.createDataFrame(list(pack_lengths(histogram, size)),
                                   "length long, first_rank long, n long, sequence long, used long")
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    inside = (ranked["length"] == placed["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n"))
    return ranked.join(placed, inside).select(
        *(ranked[c] for c in pieces.columns if c not in ("part", "place")),
        (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), F.col("used").alias("offset"))


def sequences(pieces: DataFrame, pad_id: int, size: int = 4096) -> DataFrame:
    """The packed sequences for training: ``ids`` and, for each document in it, where its piece starts.

    A sequence is filled up with ``pad_id``, unless its number of tokens is a power of two.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    whole = pieces.groupBy("sequence_id").agg(ordered.alias("pieces"), F.sum("length").alias("tokens"))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    missing = F.when(F.bit_count("tokens") == 1, 0).otherwise(size - F.col("tokens")).cast("int")
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing))
    return whole.select("sequence_id", "tokens", F.concat(joined, pad).alias("ids"),
                        F.transform("pieces", lambda p: F.struct(p["doc_id"], p["offset"])).alias("documents"))
