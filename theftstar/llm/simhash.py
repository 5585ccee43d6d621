"""64-bit SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from theftstar.llm.textbytes import LOWER, text_runs, word_spans

SEED = 42

#: Words are runs of anything but ASCII white space.
IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of all word shingles of a run of texts, and the row of each.

    Words are joined by single spaces. A row with fewer words has one shingle of all of them.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IS_WORD)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    kept = np.r_[IS_WORD[data], False]
    kept[ends] = True
    places = np.cumsum(kept) - kept
    joined = np.where(IS_WORD[data], data, 32).astype(np.uint8)[kept[:-1]]
    first = np.arange(len(starts))
    counts = np.bincount(rows)
    row_ends = np.cumsum(counts)[rows]
    last = np.minimum(first + length, row_ends) - 1
    full = (first + length <= row_ends) | (first == row_ends - counts[rows])
    a, b = starts[first[full]], ends[last[full]]
    text = joined.tobytes()
    slices = map(text.__getitem__, map(slice, places[a].tolist(), places[b].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, slices, repeat(SEED)), np.uint64, len(a)), rows[full]


def _fingerprints(texts: pa.Array, length: int) -> pa.Array:
    out = []
    for data, offsets in text_runs(texts):
        hashes, rows = shingle_hashes(data, offsets, length)
        size = len(offsets) - 1
        prints = np.zeros(size, np.uint64)
        if len(hashes):
            own, firsts, counts = np.unique(rows, return_index=True, return_counts=True)
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            most = 2 * np.add.reduceat(bits, firsts, axis=0, dtype=np.int64) > counts[:, None]
            prints[own] = np.packbits(most, axis=1).view(">u8").ravel()
        out.append(prints.view(np.int64))
    return pa.array(np.concatenate([*out, np.zeros(0, np.int64)]))


def fingerprint(length: int = 3):
    """A function of a text column that gives its fingerprint as a signed 64-bit number.

    Words are lower-cased in A-Z. A bit is set if it is set in more than half the
    hashes of the text's word shingles, repeats included. A null or empty text, or one of
    white space, has fingerprint zero.
    """
    return F.arrow_udf(lambda texts: _fingerprints(texts, length), "long").asNondeterministic()
