"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides keep the smallest hash of every ``SPAN - GRAM + 1`` consecutive word
GRAM-grams, together with the words around it. Two texts that share a run of SPAN words
therefore keep at least one common hash inside it. Documents and benchmark are joined by
these hashes, each common hash is extended word by word, and only shared runs of SPAN
words or more count as hits. Benchmark items with fewer words are looked up whole.

Most fingerprints of documents stand in no benchmark: a bitmap of fixed size, sent to all
tasks, keeps them out of the join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm.textbytes import LOWER, SpanHasher, ngram_hashes, scramble, text_runs, word_spans
from theftstar.session import work_folder

SPAN = 13
GRAM = 5
REACH = SPAN - GRAM

#: Words kept with a fingerprint: its own and those within reach on both sides.
AROUND = np.arange(-REACH, GRAM + REACH)

#: The bitmap has 64 bits for each of these slots: 8 MB.
SLOT_BITS = 20

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

PRINTS = "array<struct<hash: long, size: int, near: binary, at: array<int>>>"
SPANS = "array<struct<first: int, last: int>>"


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the row number of every word of a run of texts."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IS_WORD)
    return SpanHasher(data).spans(starts, ends), rows


def winnow(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the GRAM-grams that are smallest in some SPAN-word window."""
    grams = ngram_hashes(words, GRAM)
    size = len(words) - SPAN + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = grams[:size].copy()
    for k in range(1, REACH + 1):
        np.minimum(least, grams[k:k + size], out=least)
    least[rows[:size] != rows[SPAN - 1:]] = 0
    kept = np.zeros(len(grams), bool)
    for k in range(REACH + 1):
        kept[k:k + size] |= (grams[k:k + size] == least)
    at = np.flatnonzero(kept)
    return at, grams[at]


def short_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of runs of n words that no other length shares."""
    return scramble(ngram_hashes(words, n) + np.uint64(n))


def surroundings(words: np.ndarray, rows: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """The words around each position, with a number in place of those beyond the text."""
    places = at[:, None] + AROUND
    inside = (places >= 0) & (places < len(words))
    places = np.where(inside, places, 0)
    return np.where(inside & (rows[places] == rows[at][:, None]), words[places], np.uint64(outside))


def _as_prints(size: int, rows: np.ndarray, at: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, near: np.ndarray) -> pa.Array:
    """The PRINTS of each text; equal fingerprints with equal words around them become one with all their places."""
    if not len(rows):
        return pa.array([[]] * size, _PRINTS)
    # Big-endian bytes sort like the numbers, so the rows stay in order.
    whole = np.ascontiguousarray(np.c_[rows.astype(np.uint64), hashes, near].astype(">u8"))
    keys = whole.view(f"V{whole.shape[1] * 8}").ravel()
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    places = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(at[order], pa.int32()))
    blocks = pa.array([x.tobytes() for x in near[first]], pa.binary())
    prints = pa.StructArray.from_arrays(
        [pa.array(hashes[first].view(np.int64)), pa.array(sizes[first], pa.int32()), blocks, places], fields=list(_PRINTS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[first], np.arange(size + 1)), pa.int32()), prints)


_PRINTS = pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int32()), ("near", pa.binary()), ("at", pa.list_(pa.int32()))]))


def _fingerprints(texts: pa.Array, sizes: list[int], known: Callable[[np.ndarray], np.ndarray], whole: bool) -> pa.Array:
    """The number of words and the fingerprints of each text.

    Runs of ``sizes`` words are looked up too, or only whole texts of such a size.
    """
    n_words, prints = [pa.array([], pa.int64())], [pa.array([], _PRINTS)]
    for data, offsets in text_runs(texts):
        words, rows = hashed_words(data, offsets)
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        firsts = np.cumsum(counts) - counts
        at, hashes = winnow(words, rows)
        kept = known(hashes)
        at, hashes = at[kept], hashes[kept]
        found = [(rows[at], at, hashes, np.zeros(len(at), int), surroundings(words, rows, at, int(whole)))]
        for n in sizes:
            hashes = short_hashes(words, n)
            at = firsts[counts == n] if whole else np.flatnonzero(known(hashes))
            at = at[rows[at] == rows[at + n - 1]]
            found.append((rows[at], at, hashes[at], np.full(len(at), n), np.zeros((len(at), len(AROUND)), np.uint64)))
        own, at, *rest = (np.concatenate(part) for part in zip(*found))
        n_words.append(pa.array(counts, pa.int64()))
        prints.append(_as_prints(len(counts), own, at - firsts[own], *rest))
    return pa.StructArray.from_arrays([pa.concat_arrays(n_words), pa.concat_arrays(prints)], ["n_words", "prints"])


def _reach(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many words before and from the start of a common hash are equal too."""
    words = [np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, len(AROUND)) for x in (left, right)]
    same = words[0] == words[1]
    before = np.logical_and.accumulate(same[:, :REACH][:, ::-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate(same[:, REACH:], axis=1).sum(axis=1)
    return pa.StructArray.from_arrays([pa.array(before, pa.int32()), pa.array(after, pa.int32())], ["before", "after"])


def _merge(found: pa.Array) -> pa.Array:
    """The union of each row's shared runs as word ranges, in order, and the words inside; none for a null."""
    n_hit, spans = [], []
    for runs in found:
        if runs.values is None:
            n_hit.append(0)
            spans.append([])
            continue
        at, before, after = (runs.values.field(k) for k in range(3))
        own = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy())
        at = at.flatten().to_numpy()
        first, last = at - before.to_numpy()[own], at + after.to_numpy()[own]
        order = np.argsort(first, kind="stable")
        first, last = first[order], np.maximum.accumulate(last[order])
        new = np.r_[True, first[1:] > last[:-1]]
        first, last = first[new], last[np.r_[new[1:], True]]
        n_hit.append(int((last - first).sum()))
        spans.append([{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())])
    return pa.StructArray.from_arrays([pa.array(n_hit, pa.int64()), pa.array(
        spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], ["n_hit", "spans"])


def benchmark_prints(spark: SparkSession, benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """The fingerprints of all items, stored: hash, size (of a short item, else zero), near, item."""
    path = work_folder(spark, "benchmark")
    everything = lambda hashes: np.ones(len(hashes), bool)
    scan = F.arrow_udf(lambda texts: _fingerprints(texts, list(range(1, SPAN)), everything, True), f"n_words long, prints {PRINTS}")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).na.drop()
    (items.select("item", F.explode(scan("text")["prints"]).alias("p"))
     .select("p.hash", "p.size", "p.near", "item").distinct().write.parquet(path))
    return spark.read.schema("hash long, size int, near binary, item string").parquet(path)


def bitmap(prints: DataFrame) -> np.ndarray:
    """A bit for each hash: its first SLOT_BITS bits choose the slot, its last six the bit."""
    slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    slots = prints.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << SLOT_BITS, np.uint64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return bits


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                   item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """How much of each document's ``text`` stands in the benchmark: (row, hits).

    ``row`` holds the document's columns, or those to ``keep``. In ``hits``, ``n_words``
    counts its words and ``n_hit`` those inside any occurrence of 13 consecutive words of
    an item, or of a whole shorter item. ``items`` lists the items found, sorted as text,
    and ``spans`` the word ranges hit, the end exclusive. Case of A-Z is ignored. A null or
    empty text has no words and no hits; an empty benchmark hits nothing; items without an
    id or text are left out, and repeated items count once. Repeated documents each get a row.
    """
    prints = benchmark_prints(spark, benchmark, item_col, text_col)
    sizes = [r["size"] for r in prints.filter("size > 0").select("size").distinct().collect()]
    bits = spark.sparkContext.broadcast(bitmap(prints))
    known = lambda h: (bits.value[h >> np.uint64(64 - SLOT_BITS)] >> (h & np.uint64(63))) & np.uint64(1) > 0
    scan = F.arrow_udf(lambda texts: _fingerprints(texts, sizes, known, False), f"n_words long, prints {PRINTS}").asNondeterministic()

    path = work_folder(spark, "scanned")
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), scan("text").alias("found"))
    rows.select("row", "found", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    scanned = spark.read.schema(rows.schema.add("id", "long")).parquet(path)

    reach = F.arrow_udf(_reach, "before int, after int")
    pairs = (scanned.select("id", F.explode("found.prints").alias("p")).select("id", "p.hash", F.col("p.near").alias("own"), "p.at")
             .join(prints, "hash").withColumn("reach", reach("own", "near")))
    whole = F.col("size") > 0
    before, after = F.when(whole, 0).otherwise(F.col("reach.before")), F.when(whole, F.col("size")).otherwise(F.col("reach.after"))
    shared = pairs.filter(whole | (F.col("reach.before") + F.col("reach.after") >= SPAN))
    found = shared.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                     F.collect_set(F.struct("at", before.alias("before"), after.alias("after"))).alias("runs"))
    merged = F.arrow_udf(_merge, f"n_hit long, spans {SPANS}")
    joined = scanned.select("id", "row", "found.n_words").join(found, "id", "left").withColumn("merged", merged("runs"))
    items = F.coalesce("items", F.array().cast("array<string>")).alias("items")
    return joined.select("row", F.struct("n_words", "merged.n_hit", items, "merged.spans").alias("hits"))


def is_contaminated(hits: Column) -> Column:
    """True where a text has hits that make up a twentieth of its words or more."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])
