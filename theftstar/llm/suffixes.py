"""Suffix arrays by linear grouping, and the repeats they show in a block of strings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain


def next_smaller(text: bytes) -> list[int]:
    """For each suffix the start of the next smaller one to its right, or the end of the text."""
    end = len(text)
    out = [end] * end
    for i in range(end - 2, -1, -1):
        j, own = i + 1, text[i:]
        while j < end and text[j:] > own:
            j = out[j]
        out[i] = j
    return out


def suffix_order(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """All suffixes of all texts in ascending order, as (text, start); equal ones in no fixed order.

    A suffix starts with a Lyndon word that ends at the next smaller suffix. Suffixes with the
    same Lyndon word form a group, and the groups stand in the order of their words. Inside
    a group the order is that of the next smaller suffixes. These come earlier, so one walk over
    the array puts each suffix in place; nothing is renamed or sorted again.
    """
    groups: dict[bytes, int] = {}
    own, places, ends = [], [], []
    last, link = [], []  # of each suffix, the last one that has it as next smaller one, and the one before that
    for n, text in enumerate(texts):
        base = len(places)
        last += [-1] * (len(text) + 1)
        for i, j in enumerate(next_smaller(text)):
            own.append(groups.setdefault(text[i:j], len(groups)))
            link.append(last[base + j])
            last[base + j] = base + i
        own.append(-1)
        link.append(-1)
        places += [(n, i) for i in range(len(text) + 1)]
        ends.append(len(places) - 1)
    sizes, heads, size = Counter(own), [0] * len(groups), 0
    for word in sorted(groups):
        heads[groups[word]] = size
        size += sizes[groups[word]]
    order = [0] * size
    for at in chain(ends, order):
        i = last[at]
        while i >= 0:
            order[heads[own[i]]] = i
            heads[own[i]] += 1
            i = link[i]
    return map(places.__getitem__, order)


def equal_windows(texts: list[bytes], length: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each distinct string of the given length in the texts, with all places (text, start) where it stands."""
    last, places = None, []
    final = [len(text) - length for text in texts]
    for n, i in suffix_order(texts):
        if i <= final[n]:
            window = texts[n][i:i + length]
            if window != last:
                if places:
                    yield last, places
                last, places = window, []
            places.append((n, i))
    if places:
        yield last, places
