"""Minimal perfect hashing of stored terms with numpy.

A key owns a bit of the first level where no other key hits the same bit; keys that share
a bit go down a level with new bits. The slot of a key is the number of owned bits before
its own, so n keys fill the slots 0 to n - 1. Keys left after the last level (equal 64-bit
hashes, in practice none) take the last slots and are found by comparison. Every find is checked
against the stored term in its slot, so a term that was never stored is never taken for another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from theftstar.llm.textbytes import SpanHasher, scramble

#: Bits of a level for each key that reaches it.
SPARSENESS = 2
LEVELS = 40


def term_hashes(terms: pa.Array) -> np.ndarray:
    """64-bit hashes of the bytes of each term; none may be null."""
    terms = terms.cast(pa.large_binary())
    if not len(terms):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset:terms.offset + len(terms) + 1]
    data = terms.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    return SpanHasher(data).spans(offsets[:-1], offsets[1:])


def _places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    return (scramble(hashes + np.uint64(level)) % np.uint64(width)).astype(np.int64)


@dataclass
class PerfectHash:
    """``terms`` in the order of their slots and the owned bits of each level."""

    terms: pa.Array
    levels: list[np.ndarray]

    def __post_init__(self):
        counts = np.cumsum([0] + [int(bits.sum()) for bits in self.levels])
        self.owned = int(counts[-1])
        self.slots = [np.cumsum(bits, dtype=np.int32) + np.int32(before - 1) for bits, before in zip(self.levels, counts)]

    @classmethod
    def build(cls, terms: pa.Array) -> "PerfectHash":
        """Hash distinct terms."""
        hashes, left = term_hashes(terms), np.arange(len(terms))
        levels, order = [], []
        while len(left) and len(levels) < LEVELS:
            width = SPARSENESS * len(left)
            places = _places(hashes[left], len(levels), width)
            bits = np.bincount(places, minlength=width) == 1
            own = bits[places]
            order.append(left[own][np.argsort(places[own])])
            levels.append(bits)
            left = left[~own]
        return cls(terms.take(pa.array(np.concatenate(order + [left]))), levels)

    def find(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for terms that are not stored."""
        found, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (bits, slots) in enumerate(zip(self.levels, self.slots)):
            places = _places(hashes[left], level, len(bits))
            own = bits[places]
            found[left[own]] = slots[places[own]]
            left = left[~own]
        if self.owned < len(self.terms):
            rest = pc.index_in(terms.take(pa.array(left)), self.terms.slice(self.owned))
            found[left] = pc.fill_null(pc.add(rest, self.owned), -1).to_numpy(zero_copy_only=False)
        hit = np.flatnonzero(found >= 0)
        same = pc.equal(self.terms.take(pa.array(found[hit])), terms.take(pa.array(hit)))
        found[hit[~same.to_numpy(zero_copy_only=False)]] = -1
        return found
