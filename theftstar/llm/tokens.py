"""Token ids of whole texts, with each distinct word encoded once.

Some tokenizers drop white space and never join letters with ASCII punctuation. Their ids
for a text are those of its words, one after another, so a word that stands a million
times needs encoding once. Other tokenizers get the texts whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from theftstar.llm.textbytes import text_runs

#: Distinct words remembered between batches; beyond them the memory starts anew.
REMEMBERED = 1 << 20
RUN_BYTES = 8 << 20

# Kinds of bytes. A word ends at white space and between a letter and other visible ASCII
# characters; the apostrophe and characters beyond ASCII stay with their neighbours.
_JOINED, _LETTER, _VISIBLE, _SPACE = 0, 1, 2, 4
_KINDS = np.full(256, _JOINED, np.uint8)
_KINDS[33:127] = _VISIBLE
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[ord("'")] = _JOINED
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE

def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a run of texts, and the row of each."""
    kinds = _KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    both = kinds[1:] | kinds[:-1]
    cut[1:-1] = (both == _LETTER | _VISIBLE) | ((both >= _SPACE) & (kinds[1:] != kinds[:-1]))
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    kept = kinds[edges[:-1]] != _SPACE
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pieces.filter(pa.array(kept)).cast(pa.large_string()), np.searchsorted(offsets, edges[:-1][kept], "right") - 1


class Encoder:
    """Encode texts with a tokenizer's file, without the special tokens it would add."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        alone = [i for ids in self._encode(["It's", "12", "b", "-", "to", ",", "be", "."]) for i in ids]
        self.by_word = self._encode(["It's 12b -to,  be.\n"])[0] == alone
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        found = self._encode(words.to_pylist())
        self.known = pa.concat_arrays([self.known, words])
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.uint32) for ids in found)])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)]

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, rows = _words(data, offsets)
        words = words.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self._forget()
        new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, self.known)))
        if len(new):
            self._learn(new)
        places = pc.index_in(words.dictionary, self.known).to_numpy()[words.indices.to_numpy()]
        counts = self.ends[places + 1] - self.ends[places]
        first = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(self.ends[places] - first, counts) + np.arange(counts.sum())]
        return ids, np.bincount(rows, counts, len(offsets) - 1).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has; null has none."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        whole = pa.array([not self.by_word] * len(texts), pa.bool_())
        for token in self.special:
            whole = pc.or_(whole, pc.fill_null(pc.match_substring(texts, token), False))
        whole = whole.to_numpy(zero_copy_only=False)
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(whole[1:] != whole[:-1]) + 1) if len(texts) else []:
            part = texts.slice(int(rows[0]), len(rows))
            if whole[rows[0]]:
                found = self._encode(pc.fill_null(part, "").to_pylist())
                ids += [np.array(i, np.uint32) for i in found]
                counts.append(np.array([len(i) for i in found]))
            else:
                for data, offsets in text_runs(part, RUN_BYTES):
                    found, n = self._run(data, offsets)
                    ids.append(found)
                    counts.append(n)
        return np.concatenate(ids), np.concatenate(counts)
