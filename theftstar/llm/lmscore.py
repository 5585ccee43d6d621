"""Score documents by how much more a target model likes them than a background model.

Both models are bigram models over every token of the corpus, with the same smoothing;
the background's counts are scaled to the target's number of tokens, so that size alone
makes no difference. A document's score is the mean loss per token under the target model
minus that under the background model. Its own tokens count in neither model, so that
documents of the target are judged like all others.

The counts stay in tables that grow with the corpus. Documents are dealt into parts; each part
sends its distinct tokens and pairs to buckets by their hashes, gets back how often they
stand in the whole corpus and in the target, and scores its documents with these counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm.repeats import brief_shuffles
from theftstar.llm.textbytes import LOWER, SpanHasher, ngram_hashes, scramble, text_runs, word_spans
from theftstar.session import work_folder

#: Bytes of text in a part, on average; as many buckets as parts share the counts.
PART_BYTES = 4 << 20

#: Weight of the single-token model, in observations of the token before.
SMOOTHING = 50.0

#: Tokens are runs of letters and digits, and runs of other visible characters.
CLASSES = np.full(256, 2, np.uint8)
CLASSES[48:58] = CLASSES[65:91] = CLASSES[97:123] = CLASSES[128:] = 1
CLASSES[:33] = CLASSES[127] = 0


def hashed_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, CLASSES)
    return SpanHasher(data).spans(starts, ends).view(np.int64), rows


class Bigrams:
    """The distinct tokens and pairs of some texts, and where they stand.

    ``keys`` has a hash for each distinct token, then one for each token as the first of a pair
    (the last of these for the start of a text), then one for each pair. Only keys of single tokens are odd.
    """

    def __init__(self, texts: pa.Array):
        tokens, rows, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
        for data, offsets in text_runs(texts):
            found, places = hashed_tokens(data, offsets)
            tokens.append(found)
            rows.append((places + done).astype(np.int32))
            done += len(offsets) - 1
        self.rows = np.concatenate(rows)
        distinct, own = np.unique(np.concatenate(tokens).view(np.uint64), return_inverse=True)
        del tokens, rows
        self.own, self.size = own.astype(np.int32), len(distinct)
        self.before = np.r_[np.int32(self.size), self.own[:-1]][:len(own)]
        self.before[np.r_[True, self.rows[1:] != self.rows[:-1]][:len(own)]] = self.size
        pairs, pair = np.unique(self.before * np.int64(self.size + 1) + self.own, return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.first, self.second = np.divmod(pairs, self.size + 1)
        firsts = scramble(np.r_[distinct, np.uint64(1)])  # zero would give the pairs at a start the keys of firsts
        both = ngram_hashes(np.stack([firsts[self.first], distinct[self.second]], axis=1).ravel(), 2)[::2]
        one = np.uint64(1)
        self.keys = np.concatenate([distinct | one, firsts & ~one, both & ~one])
        self.order = np.argsort(self.keys)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen rows."""
        at = chosen[self.rows]
        return np.concatenate([np.bincount(self.own[at], minlength=self.size), np.bincount(self.before[at], minlength=self.size + 1),
                               np.bincount(self.pair[at], minlength=len(self.first))])

    def _within_rows(self, ids: np.ndarray) -> np.ndarray:
        """For each token, how often its id stands in the same row."""
        _, places, counts = np.unique(self.rows * np.int64(len(self.keys)) + ids, return_inverse=True, return_counts=True)
        return counts[places]

    def scores(self, every: np.ndarray, target: np.ndarray, totals: tuple[int, int, int],
               chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens and score of each text, from the counts of the keys in all documents and in the target.

        ``chosen`` tells which texts belong to the target. Each text is scored without its own counts.
        """
        n_every, n_target, n_distinct = totals
        n = np.bincount(self.rows, minlength=len(chosen))
        own = [self._within_rows(ids) for ids in (self.own, self.before, self.pair)]
        places = (self.own, self.before + self.size, self.pair + (2 * self.size + 1))
        left = n_target - n * chosen
        scale = left / np.maximum(n_every - n, 1)

        def log_probabilities(counts: np.ndarray, less: np.ndarray, times: np.ndarray) -> np.ndarray:
            single, before, both = ((counts[at] - less * x) * times for at, x in zip(places, own))
            likely = (single + 1) / (left[self.rows] + n_distinct + 2)
            return np.log((both + SMOOTHING * likely) / (before + SMOOTHING))

        differences = log_probabilities(every, 1, scale[self.rows]) - log_probabilities(target, chosen[self.rows], 1)
        return n, np.bincount(self.rows, differences, minlength=len(chosen)) / np.maximum(n, 1)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then their second bytes and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(parts: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each packed row."""
    return [np.frombuffer(zstandard.decompress(p.as_py()), np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for p in parts]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _compressed(texts: pa.Array) -> pa.Array:
    tool = zstandard.ZstdCompressor()
    return pa.array([tool.compress(t) if t else None for t in texts.cast(pa.large_binary()).to_pylist()], pa.binary())


def _texts(packed: pa.ChunkedArray) -> pa.Array:
    tool = zstandard.ZstdDecompressor()
    return pa.array([tool.decompress(t) if t else None for t in packed.to_pylist()], pa.large_binary())


_COUNTS = "part long, bucket long, keys binary, every binary, target binary"
_TOTALS = "part long, bucket long, every binary, target binary, n_every long, n_target long, n_distinct long"


def _chosen(docs: pa.Table, wanted: pa.Table) -> np.ndarray:
    """Which documents belong to the target; those without an id do not."""
    return pc.and_(pc.is_valid(docs["doc_id"]), pc.is_in(docs["doc_id"], wanted["doc_id"])).to_numpy()


def _count(docs: pa.Table, wanted: pa.Table, buckets: int) -> pa.Table:
    """The keys of a part and their counts, one row for each bucket."""
    found = Bigrams(_texts(docs["packed"]))
    chosen = _chosen(docs, wanted)
    keys = found.keys[found.order]
    every, target = (found.counts(x)[found.order] for x in (np.ones(len(chosen), bool), chosen))
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    spans = [(b, slice(*cuts[b:b + 2])) for b in range(buckets) if len(docs) and cuts[b] < cuts[b + 1]]
    return pa.table({"part": pa.array(docs["part"].to_pylist()[:1] * len(spans), pa.int64()), "bucket": pa.array([b for b, _ in spans], pa.int64())}
                    | {name: pa.array([_pack(x[s]) for _, s in spans], pa.binary())
                       for name, x in (("keys", keys), ("every", every), ("target", target))})


def _total(counts: pa.Table) -> pa.Table:
    """Each part's keys of one bucket, in their order, with the counts of all parts together."""
    parts = _unpack(counts["keys"], np.uint64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    keys, places = np.unique(_joined(parts, np.uint64), return_inverse=True)
    single = keys % np.uint64(2) == 1
    columns, sums = {}, {"n_distinct": single.sum()}
    for name in ("every", "target"):
        total = np.bincount(places, _joined(_unpack(counts[name], np.int64), np.int64)).astype(np.int64)
        columns[name] = pa.array([_pack(x) for x in np.split(total[places], cuts)], pa.binary())
        sums[f"n_{name}"] = total[single].sum()
    once = lambda n: pa.array([int(n)] + [0] * (len(counts) - 1), pa.int64())
    return pa.table({"part": counts["part"], "bucket": counts["bucket"]} | columns
                    | {name: once(sums[name]) for name in ("n_every", "n_target", "n_distinct")})


def _score(docs: pa.Table, counts: pa.Table, totals: tuple[int, int, int]) -> pa.Table:
    """Scores of a part's documents from its keys' counts; rows without a bucket name the documents of the target."""
    n, scores = np.zeros(0, np.int64), np.zeros(0)
    if len(docs):
        chosen = _chosen(docs, counts.filter(pc.is_null(counts["bucket"])))
        found, counts = Bigrams(_texts(docs["packed"])), counts.filter(pc.is_valid(counts["bucket"])).sort_by("bucket")
        every, target = np.zeros((2, len(found.keys)), np.int64)
        every[found.order], target[found.order] = (_joined(_unpack(counts[x], np.int64), np.int64) for x in ("every", "target"))
        n, scores = found.scores(every, target, totals, chosen)
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(n, pa.int64()), "score": pa.array(scores, pa.float64())})


def cross_entropy_difference(spark: SparkSession, docs: DataFrame, target: DataFrame) -> DataFrame:
    """Number of tokens and score of each document (doc_id, text): doc_id, n_tokens and score.

    All documents are the background; those whose doc_id stands in ``target`` are of the
    wanted kind. Scores below zero mean closer to the target. A text without tokens (null, empty,
    white space) scores zero, and so does every text if the target holds no other text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    pack = F.arrow_udf(_compressed, "binary")
    part = lambda key: F.pmod(key, F.lit(parts)).alias("part")
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    packed = docs.select("doc_id", part(own), pack("text").alias("packed"))
    wanted = target.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).select("doc_id", part(F.xxhash64("doc_id")))
    path = work_folder(spark, "bigrams")
    with brief_shuffles(spark):
        counts = (packed.groupBy("part").cogroup(wanted.groupBy("part"))
                  .applyInArrow(lambda part, ids: _count(part, ids, parts), _COUNTS))
        counts.groupBy("bucket").applyInArrow(_total, _TOTALS).write.parquet(path)
    found = spark.read.schema(_TOTALS).parquet(path)
    totals = tuple(x or 0 for x in found.agg(F.sum("n_every"), F.sum("n_target"), F.sum("n_distinct")).first())
    known = found.select("part", "bucket", "every", "target").unionByName(wanted, allowMissingColumns=True)
    return (packed.groupBy("part").cogroup(known.groupBy("part"))
            .applyInArrow(lambda part, own: _score(part, own, totals), docs.select("doc_id").schema.add("n_tokens", "long").add("score", "double")))
