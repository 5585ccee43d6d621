"""Link fingerprints that differ in a few bits, by a hierarchical index in Gray order.

Fingerprints that differ in at most d of 64 bits agree in one of any d + 1 groups of
bits. Each fingerprint therefore goes to one bucket per group, and buckets with very
many members are divided again by other groups. Inside a bucket, the fingerprints are
sorted by their rank in the Gray code, where neighbours share long bit patterns. Runs of
neighbours get a node that holds the bits they all share; nodes get parents in the same
way, and hold only the bits that their parent lacks. A search goes down from the root,
adds up the differences, and leaves out every group whose sum exceeds d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 8

#: Buckets with more fingerprints are divided by further groups of bits.
BUCKET_ROWS = 4096

#: Comparisons held in memory at a time.
CHUNK = 1 << 20


def gray_rank(fingerprint: Column) -> Column:
    """Position of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


def bit_groups(groups: int) -> list[list[int]]:
    """Three ways to deal 64 bits into groups, as signed masks; each cuts across the others."""
    fine = max(1, 64 // groups ** 2)
    ways = [lambda i: i * groups // 64, lambda i: i // fine % groups, lambda i: i % groups]
    masks = [[sum(1 << i for i in range(64) if way(i) == g) for g in range(groups)] for way in ways]
    return [[m - (1 << 64) if m >> 63 else m for m in way] for way in masks]


def bucketed(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Rows of prints (fp, node) once per bucket, with the bucket's key."""
    def dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
        keys = [F.xxhash64("key", F.lit(g), F.col("fp").bitwiseAND(F.lit(mask))) for g, mask in enumerate(masks)]
        return rows.withColumn("key", F.explode(F.array(*keys)))

    done, rows = None, prints.withColumn("key", F.lit(0).cast("long"))
    ways = bit_groups(max_bits + 1)
    for level, masks in enumerate(ways, 1):
        rows = dealt(rows, masks)
        large = rows.groupBy("key").count().filter(F.col("count") > bucket_rows).select("key")
        if level == len(ways) or large.isEmpty():
            break
        small = rows.join(large, "key", "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, "key", "left_semi")
    return rows if done is None else done.unionByName(rows)


def _nodes(prints: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the index from the leaves up: pattern, shared bits, first child and number of children."""
    every = np.full(len(prints), ~np.uint64(0))
    levels = [(prints, every, np.arange(len(prints)), np.ones(len(prints), np.int64))]
    low = high = prints
    while True:
        places = np.arange(sizes.sum()) - np.repeat(starts, sizes)
        heads = np.flatnonzero(places % FAN_OUT == 0)
        low, high = np.bitwise_and.reduceat(low, heads), np.bitwise_or.reduceat(high, heads)
        levels.append((low, ~(low ^ high), heads, np.diff(np.r_[heads, len(places)])))
        sizes = -(-sizes // FAN_OUT)
        starts = np.cumsum(sizes) - sizes
        if (sizes == 1).all():
            return levels


def _close_pairs(prints: np.ndarray, levels: list[tuple[np.ndarray, ...]], queries: np.ndarray,
                 roots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, leaf) within max_bits, the leaf after the query."""
    nodes, known = roots, np.zeros(len(roots), np.uint64)
    sums = np.zeros(len(roots), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        patterns, shared, firsts, counts = levels[depth]
        own = shared[nodes] & ~known
        sums = sums + np.bitwise_count((prints[queries] ^ patterns[nodes]) & own)
        near = sums <= max_bits
        queries, nodes, sums = queries[near], nodes[near], sums[near]
        if depth:
            fan = counts[nodes]
            known = np.repeat(shared[nodes], fan)
            steps = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
            queries, sums, nodes = np.repeat(queries, fan), np.repeat(sums, fan), np.repeat(firsts[nodes], fan) + steps
    after = nodes > queries
    return queries[after], nodes[after]


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a and b; a label is the first member of its set."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints in order of key and Gray rank, the first that each is linked to in its bucket."""
    labels = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    levels = _nodes(prints, starts, sizes)
    roots = np.repeat(np.arange(len(starts)), sizes)
    work = np.cumsum(np.repeat(sizes, sizes))
    first = 0
    while first < len(prints):
        last = max(first + 1, int(np.searchsorted(work, (work[first - 1] if first else 0) + CHUNK, "right")))
        labels = _join(labels, *_close_pairs(prints, levels, np.arange(first, last), roots[first:last], max_bits))
        first = last
    return labels


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of each bucket; buckets arrive one after another."""
    held: list[tuple[np.ndarray, ...]] = []

    def found(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        labels = linked(keys, prints, max_bits)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.record_batch([pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(tuple(c.to_numpy() for c in batch.columns))
        if held[0][0][0] != held[-1][0][-1]:
            keys, prints, nodes = (np.concatenate(c) for c in zip(*held))
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield found(keys[:cut], prints[:cut].view(np.uint64), nodes[:cut])
            held = [(keys[cut:], prints[cut:], nodes[cut:])]
    if held:
        keys, prints, nodes = (np.concatenate(c) for c in zip(*held))
        yield found(keys, prints.view(np.uint64), nodes)


def links(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between the nodes of fingerprints that differ in at most max_bits bits.

    ``prints`` has a row (fp, node) for each distinct fingerprint, both numbers of 64
    bits and not null. Of a group of close fingerprints a bucket gives a tree of links,
    not all pairs; what is connected stays connected.
    """
    rows = bucketed(prints.select("fp", "node"), max_bits, bucket_rows).select("key", "fp", "node")
    rows = rows.repartition("key").sortWithinPartitions("key", gray_rank(F.col("fp")))
    return rows.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct()
