"""Work on the UTF-8 bytes of Arrow string columns with numpy.

Texts are handled in runs of about a megabyte, so the temporary arrays stay
small however many rows a batch holds; a longer text makes a run of its own.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: Bytes with A-Z turned into a-z; all others stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for consecutive rows; row i of a run is bytes[offsets[i]:offsets[i+1]]."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that equal digits do not gather."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any byte spans of a run, from running sums.

    The hash of a span is the sum of its bytes' random codes, each times a power
    of an odd number; powers wrap at 64 bits and can be divided out again, so
    equal spans get equal hashes wherever they stand.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _codes = scramble(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(SpanHasher._powers) < size:
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
            room = max(size, RUN_BYTES + 1)
            SpanHasher._powers = np.cumprod(np.r_[np.uint64(1), np.full(room, _MULTIPLIER)])
            SpanHasher._inverses = np.cumprod(np.r_[np.uint64(1), np.full(room, inverse)])
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(self._codes[data] * self._powers[:size - 1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of all maximal runs of bytes of one class; none crosses a row.

    ``classes`` gives the class of each byte; bytes of class zero (or False) belong to no run.
    """
    own = np.zeros(len(data) + 2, classes.dtype)
    own[1:-1] = classes[data]
    cut = own[1:] != own[:-1]
    cut[offsets[:-1]] = cut[offsets[1:]] = True
    edges = np.flatnonzero(cut)
    inside = own[edges + 1] > 0
    starts = edges[inside]
    ends = edges[1:][inside[:-1]]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each run of n consecutive word hashes, rows disregarded."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _MULTIPLIER + words[k:k + count]
    return scramble(out)
