import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rows import documents
from theftstar.llm import packing, tokens

TEXTS = [None, "", " \n\t ", "It's the cat's 12 mice, isn't it?", "a<|endoftext|>b <|startoftext|>", "ΑΣ.b é́, é x ' 's'S", "don't" * 30,
         "one two three " * 400, "x" * 3000, "snow ☃ man　\x85\x1f end.", "don't" * 30]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    encoder, plain = tokens.Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    assert encoder.by_word == name.startswith("word")
    for texts in (TEXTS, TEXTS[::-1], [], [None]):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == want or not texts and not len(ids)


def packed(spark, texts, size):
    docs = documents(spark, texts).withColumnRenamed("n_chars", "length").repartition(3)
    pieces = packing.tokenized_pieces(spark, docs, tokenizer_file("word_bpe_49k.json"), 2, size)
    return packing.pack_pieces(spark, pieces, size)


@pytest.mark.parametrize("size", [16, 4096])
def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, size):
    pieces = packed(spark, TEXTS, size)
    plain, docs, places = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), defaultdict(dict), defaultdict(list)
    for p in pieces.collect():
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length
        docs[p.doc_id][p.start] = ids
        places[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(plain.encode(TEXTS[p.doc_id] or "", add_special_tokens=False).ids) + 1
    for i, text in enumerate(TEXTS):
        found = [docs[i][start] for start in sorted(docs[i])]
        assert list(np.concatenate(found)) == plain.encode(text or "", add_special_tokens=False).ids + [2]
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= size
    assert sorted(places) == list(range(len(places)))


def test_little_padding():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6, 1, 20000).astype(int) + 1, 4096), return_counts=True)
    placed = list(packing.pack_lengths(dict(zip(lengths.tolist(), counts.tolist())), 4096))
    fill = np.zeros(max(first + n for _, _, n, first, _ in placed), int)
    for length, _, n, first, offset in placed:
        assert np.all(fill[first:first + n] == offset)
        fill[first:first + n] += length
    assert fill.max() <= 4096 and fill.sum() > 0.99 * 4096 * len(fill)


def test_sequences_are_padded(spark):
    pieces = packed(spark, ["a b c", "d", "e f g h i j k", None], 8)
    found = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(pieces, 9, 8).collect()}
    used = {r.sequence_id: r.tokens for r in packing.sequences(pieces, 9, 8).collect()}
    for number, ids in found.items():
        assert len(ids) == (used[number] if used[number] in (1, 2, 4, 8) else 8)
        assert list(ids[used[number]:]) == [9] * (len(ids) - used[number])
    assert sum(used.values()) == 15


def test_no_documents(spark):
    assert packed(spark, [], 8).count() == 0
