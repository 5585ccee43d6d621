"""Exact search for the vectors with the highest inner products.

Queries and candidates are packed into blocks, and each block of queries meets each
block of candidates once. Inside such a pair, segment means and deviations bound the
distance of two vectors from below, and with their lengths the inner product from above:

    |q - x|^2 >= sum of n * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)
    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2 <= sum of n * (mean_q * mean_x + dev_q * dev_x)

The bounds are taken from coarse to fine segments. Only candidates that can still reach
a query's k-th best score are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
RESOLUTIONS = (2, 8)

#: Whole numbers up to this are exact as doubles.
EXACT = 2.0 ** 53

_PACKED = "width int, ids binary, rows binary"


def _pack(batches: Iterator[pa.RecordBatch], scale: float, size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` vectors of one width, each component as floor(scale * x)."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(width: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(width)))
        return pa.record_batch([pa.array([width], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                pa.array([rows.tobytes()], pa.binary())], ["width", "ids", "rows"])

    for batch in batches:
        ids, vectors = batch.columns
        known = ids.is_valid().to_numpy(zero_copy_only=False) & vectors.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = vectors.offsets.to_numpy()
        values = np.floor(scale * vectors.values.to_numpy(zero_copy_only=False).astype(np.float64))
        widths = np.diff(starts)
        for width in np.unique(widths[known]).tolist():
            own = np.flatnonzero(known & (widths == width))
            rows = values[starts[own][:, None] + np.arange(width)]
            fit = np.isfinite(rows).all(axis=1)
            own, rows = own[fit], rows[fit]
            for first in range(0, len(own), size):
                part = slice(first, first + size)
                waiting.setdefault(width, []).append((ids[own[part]], rows[part]))
                if sum(len(x) for x, _ in waiting[width]) >= size:
                    yield block(width)
    for width in list(waiting):
        yield block(width)


def packed(vectors: DataFrame, id_col: str, vector_col: str, scale: float, size: int) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    return rows.mapInArrow(lambda batches: _pack(batches, scale, size), _PACKED)


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment times the root of its length; their products bound q.x."""
    parts = [p for p in np.array_split(rows, segments, axis=1) if p.shape[1]]
    scaled = [np.sqrt(p.shape[1]) * f(p, axis=1) for p in parts for f in (np.mean, np.std)]
    return np.stack(scaled, axis=1) if scaled else np.zeros((len(rows), 0))


def products(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors as 64-bit integers; larger ones end at the limits."""
    if len(rows) and np.linalg.norm(query) * np.linalg.norm(rows, axis=1).max() >= EXACT:
        exact = (sum(int(a) * int(b) for a, b in zip(query, row)) for row in rows)
        return np.array([min(max(x, -2 ** 63), 2 ** 63 - 1) for x in exact], np.int64)
    return (rows @ query).astype(np.int64)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its k best candidates, ties to the smaller id."""
    lengths = np.linalg.norm(rows, axis=1)
    levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in RESOLUTIONS]
    coarse = levels[0][0] @ levels[0][1].T
    for i, query in enumerate(queries):
        slack = 1e-9 * (1 + np.linalg.norm(query) * lengths)
        alive = np.flatnonzero(ids != query_ids[i])
        if len(alive) > k:
            likely = alive[np.argpartition(coarse[i, alive], -k)[-k:]]
            least = products(query, rows[likely]).min()
            alive = alive[coarse[i, alive] + slack[alive] >= least]
            for of_queries, of_rows in levels[1:]:
                alive = alive[of_rows[alive] @ of_queries[i] + slack[alive] >= least]
        scores = products(query, rows[alive])
        order = np.lexsort((ids[alive], -scores))[:k]
        yield i, alive[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            width = pair["width"]
            if width != pair["q_width"]:
                continue
            query_ids, ids = np.frombuffer(pair["q_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
            queries = np.frombuffer(pair["q_rows"], np.float64).reshape(len(query_ids), width)
            rows = np.frombuffer(pair["rows"], np.float64).reshape(len(ids), width)
            found = list(best_in_block(query_ids, queries, ids, rows, k))
            sizes = [len(at) for _, at, _ in found]
            yield pa.record_batch(
                [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([ids[at] for _, at, _ in found])),
                 pa.array(np.concatenate([scores for _, _, scores in found]))], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256.0,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner products for each query.

    Returns query_id, rank from 1, vec_id and the integer score of floor(scale * x)
    vectors, ties to the smaller id, all candidates if there are fewer than k. Rows
    with the query's own id are no candidates. Ids and vectors that are null, and
    vectors with null or non-finite components, take no part; vectors only meet
    those of equal length. Repeated candidates each count; a repeated query is
    answered once, by the best of its rows' candidates. Tables may be empty.
    """
    asked = packed(queries, id_col, vector_col, scale, QUERY_BLOCK)
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns))
    pairs = packed(vectors, id_col, vector_col, scale, CANDIDATE_BLOCK).crossJoin(asked)
    found = pairs.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
