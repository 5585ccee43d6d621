"""Compare the word use of a corpus's sources within each language.

Two passes over the documents. The first counts in how many documents of a language each
term stands and keeps the frequent ones. These become minimal perfect hashes, in shards
of bounded size. The second pass has as many shards broadcast at a time as a fixed number of
bytes allows, and counts every occurrence of a kept term in a dense array of slots for each group, a
group being the documents of one language and source.

A term's share of a group is one billion times its smoothed part of the group's kept
terms, in whole numbers. Two sources differ by the sum of the differences of their shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.llm.perfecthash import PerfectHash, term_hashes
from theftstar.llm.textbytes import LOWER, text_runs, word_spans
from theftstar.session import work_folder

#: Terms are runs of letters; every character beyond ASCII counts as one.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Bytes of text whose terms are gathered at a time.
RUN_BYTES = 8 << 20
#: Rows of partial counts, and bytes of slots, that a task holds before it hands them on.
HELD_ROWS, HELD_BYTES = 1 << 20, 128 << 20
#: Terms of a shard, on average.
SHARD_TERMS = 1 << 16
#: Bytes of the terms broadcast at a time; more terms take further passes over the texts.
BROADCAST_BYTES = 64 << 20
#: Terms whose shares are compared at a time, for all sources of a language.
BLOCK_TERMS = 2048

PSEUDO_COUNT = 5
_GROUP = ["lang", "source"]


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact for totals below 9 * 10^15."""
    rest, whole = counts + PSEUDO_COUNT, totals + PSEUDO_COUNT * n_terms
    share = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For runs of texts: the row and number of each term occurrence, and the distinct terms."""
    done = 0
    for data, offsets in text_runs(texts, RUN_BYTES):
        starts, ends, rows = word_spans(data, offsets, LETTERS)
        letters = LOWER[data[LETTERS[data]]]
        bounds = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
        terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        yield rows + done, terms.indices.to_numpy().astype(np.int64), terms.dictionary
        done += len(offsets) - 1


def _batch(columns: dict[str, pa.Array], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    yield from pa.table({f.name: columns[f.name] for f in schema}).cast(schema).to_batches()


_FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("n_docs", pa.int64())])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language a term stands, for parts of the documents."""
    held, n_held = [], 0

    def merged() -> pa.Table:
        return pa.concat_tables(held).group_by(["lang", "term"]).aggregate([("n_docs", "sum")]).rename_columns(["lang", "term", "n_docs"])

    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        lang_of_row = langs.indices.to_numpy()
        for rows, codes, terms in _terms(batch["text"]):
            once = np.unique(rows * len(terms) + codes)
            rows, codes = np.divmod(once, max(len(terms), 1))
            found, counts = np.unique(lang_of_row[rows] * len(terms) + codes, return_counts=True)
            lang, code = np.divmod(found, max(len(terms), 1))
            held.append(pa.table({"lang": langs.dictionary.take(pa.array(lang)).cast(pa.string()), "term": terms.take(pa.array(code)),
                                  "n_docs": counts}))
            n_held += len(found)
            if n_held > HELD_ROWS:
                held = [merged()]
                n_held = len(held[0])
                if n_held > HELD_ROWS // 2:
                    yield from _batch(dict(zip(held[0].column_names, held[0].columns)), _FREQUENCIES)
                    held, n_held = [], 0
    if held:
        last = merged()
        yield from _batch(dict(zip(last.column_names, last.columns)), _FREQUENCIES)


def _hash_shard(terms: pa.Table) -> pa.Table:
    """One row: the terms of a shard in the order of their slots, and the bits of their hash."""
    built = PerfectHash.build(terms["term"].combine_chunks().cast(pa.large_string()))
    return pa.table({"lang": terms["lang"][:1], "shard": terms["shard"][:1],
                     "terms": pa.array([built.terms.to_pylist()], pa.list_(pa.string())),
                     "widths": pa.array([[len(bits) for bits in built.levels]], pa.list_(pa.int64())),
                     "levels": pa.array([[np.packbits(bits).tobytes() for bits in built.levels]], pa.list_(pa.binary()))})


_SHARDS = "lang string, shard long, terms array<string>, widths array<long>, levels array<binary>"


class Vocabulary:
    """The broadcast shards of one language; a term's slot is its shard's first slot and its place there."""

    def __init__(self, n_shards: int):
        self.n_shards, self.shards = n_shards, {}

    def add(self, shard: int, first: int, terms: pa.Array, levels: list[bytes], widths: list[int]) -> None:
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=width).astype(bool) for b, width in zip(levels, widths)]
        self.shards[shard] = first, PerfectHash(terms.cast(pa.large_string()), bits)

    def find(self, terms: pa.Array) -> np.ndarray:
        hashes = term_hashes(terms)
        shard, found = hashes % np.uint64(self.n_shards), np.full(len(terms), -1)
        for number, (first, stored) in self.shards.items():
            own = np.flatnonzero(shard == number)
            slots = stored.find(terms.take(pa.array(own)), hashes[own])
            found[own] = np.where(slots < 0, -1, slots + first)
        return found


_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("slot", pa.int64()), ("n", pa.int64())])


def _recount(batches: Iterator[pa.RecordBatch], shards: pa.Table) -> Iterator[pa.RecordBatch]:
    """Occurrences of the stored terms in each group, for parts of the documents."""
    vocabularies, spans = {}, {}
    for i, row in enumerate(shards.drop_columns("terms").to_pylist()):
        lang, first, terms = row["lang"], row["first"], shards["terms"][i].values
        vocabularies.setdefault(lang, Vocabulary(row["n_shards"])).add(row["shard"], first, terms, row["levels"], row["widths"])
        low, high = spans.get(lang, (first, first))
        spans[lang] = min(low, first), max(high, first + len(terms))
    slots: dict[tuple[str, str], np.ndarray] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in slots.items():
            used = np.flatnonzero(counts)
            yield from _batch({"lang": pa.repeat(lang, len(used)), "source": pa.repeat(source, len(used)),
                               "slot": pa.array(used + spans[lang][0]), "n": pa.array(counts[used])}, _COUNTS)
        slots.clear()

    for batch in batches:
        langs, sources = (batch[c].dictionary_encode() for c in _GROUP)
        group_of_row = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for rows, codes, terms in _terms(batch["text"]):
            order = np.argsort(group_of_row[rows], kind="stable")
            groups, starts = np.unique(group_of_row[rows][order], return_index=True)
            known = {}
            for group, own in zip(groups, np.split(codes[order], starts[1:])):
                lang, source = (names.dictionary[int(i)].as_py() for names, i in zip((langs, sources), divmod(group, len(sources.dictionary))))
                if lang not in vocabularies:
                    continue
                if lang not in known:
                    known[lang] = vocabularies[lang].find(terms)
                low, high = spans[lang]
                if (lang, source) not in slots:
                    if (len(slots) + 1) * 8 * (high - low) > HELD_BYTES:
                        yield from hand_on()
                    slots[lang, source] = np.zeros(high - low, np.int64)
                places = known[lang][own]
                np.add.at(slots[lang, source], places[places >= 0] - low, 1)
    yield from hand_on()


def _compare(groups: pa.Table, counts: pa.Table, top: int) -> pa.Table:
    """Differences of a block of one language's terms, between each two sources and between each source and the language.

    ``groups`` has each source and its total; the row without a source stands for the language,
    and so do the rows without a source in ``counts``, which name the terms.
    """
    sources = groups["source"].to_pylist()
    totals = groups["total"].to_numpy()
    whole = sources.index(None)
    named = counts.filter(counts["source"].is_null())
    first = named["slot"].to_numpy().min() if len(named) else 0
    terms = np.full(len(named), None, object)
    terms[named["slot"].to_numpy() - first] = named["term"].to_pylist()
    table = np.zeros((len(sources), len(terms)), np.int64)
    numbers = {s: i for i, s in enumerate(sources)}
    table[[numbers[s] for s in counts["source"].to_pylist()], counts["slot"].to_numpy() - first] = counts["n"].to_numpy()
    share = shares(table, totals[:, None], groups["n_terms"][0].as_py()) if len(terms) else table
    out = {name: [] for name in ("source", "part", "item", "value")}

    def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
        out["source"] += [source] * len(items)
        out["part"] += [part] * len(items)
        out["item"] += items
        out["value"] += values.tolist()

    for i, source in enumerate(sources):
        if i == whole:
            continue
        others = [k for k in range(len(sources)) if k not in (i, whole)]
        add(source, "pair", [sources[k] for k in others], np.abs(share - share[i]).sum(axis=1)[others])
        more = np.where(table[i] > 0, share[i] - share[whole], 0)
        least = np.partition(more, -top)[-top] if len(more) > top else 1
        chosen = np.flatnonzero(more >= max(least, 1))
        add(source, "term", terms[chosen].tolist(), more[chosen])
    types = {"value": pa.int64()}
    return pa.table({"lang": pa.array(groups["lang"].to_pylist()[:1] * len(out["item"]), pa.string())}
                    | {name: pa.array(values, types.get(name, pa.string())) for name, values in out.items()})


def _kept_terms(spark: SparkSession, docs: DataFrame, min_docs: int, path: str) -> DataFrame:
    """Write the terms in at least ``min_docs`` documents of a language as perfect hashes; the shards written."""
    docs.select("lang", "text").mapInArrow(_document_frequencies, "lang string, term string, n_docs long") \
        .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= min_docs) \
        .select("lang", "term").write.parquet(f"{path}/kept")
    kept = spark.read.schema("lang string, term string").parquet(f"{path}/kept")
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("n_shards"))
    shard = F.arrow_udf(lambda terms, n: pa.array((term_hashes(terms) % n.to_numpy().astype(np.uint64)).astype(np.int64)), "long")
    (kept.join(sizes, "lang").select("lang", shard("term", "n_shards").alias("shard"), "term")
     .groupBy("lang", "shard").applyInArrow(_hash_shard, _SHARDS).write.parquet(f"{path}/shards"))
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    in_order = Window.partitionBy("lang").orderBy("shard")
    sized = shards.select("lang", "shard", F.size("terms").cast("long").alias("size"),
                          F.aggregate("terms", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t) + 8).alias("bytes"))
    firsts = sized.select("*", (F.sum("size").over(in_order) - F.col("size")).alias("first"),
                          F.count("*").over(Window.partitionBy("lang")).alias("_"))
    return shards.join(firsts.drop("_", "size").join(sizes, "lang"), ["lang", "shard"])


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How much the sources of each language (columns lang, source, text) differ, and by which terms.

    Rows of part ``pair`` give the difference (``value``) between a source and each other source (``item``) of its
    language; those of part ``term`` the up to ``top`` terms by which a source exceeds its language most.
    ``rank`` counts from 1 for each source and part. Null counts as ''; texts without terms, and
    languages without frequent terms, still take part, with differences of zero. Other columns are ignored.
    """
    path = work_folder(spark, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")))
    shards = _kept_terms(spark, docs, min_docs, path)

    rounds, room = [], 0
    for row in shards.select("lang", "shard", "bytes").orderBy("lang", "shard").toLocalIterator():
        if not rounds or row["bytes"] > room:
            rounds.append([])
            room = BROADCAST_BYTES
        rounds[-1].append((row["lang"], row["shard"]))
        room -= row["bytes"]
    counts = spark.createDataFrame([], "lang string, source string, slot long, n long")
    for number, chosen in enumerate(rounds):
        own = shards.join(spark.createDataFrame(chosen, "lang string, shard long"), ["lang", "shard"])
        stored = spark.sparkContext.broadcast(own.toArrow())
        (docs.mapInArrow(lambda batches, stored=stored: _recount(batches, stored.value), counts.schema)
         .groupBy(*_GROUP, "slot").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts/round={number}"))
        stored.destroy()
    if rounds:
        counts = spark.read.schema(counts.schema).parquet(f"{path}/counts").select(*counts.columns)

    in_lang = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    terms = shards.select("lang", "first", F.posexplode("terms").alias("place", "term")).select("lang", (F.col("first") + F.col("place")).alias("slot"), "term")
    counts = counts.withColumn("term", F.lit(None).cast("string")).unionByName(
        terms.join(in_lang, ["lang", "slot"], "left").select("lang", F.lit(None).cast("string").alias("source"), "slot",
                                                             F.coalesce("n", F.lit(0)).alias("n"), "term"))
    block = F.floor(F.col("slot") / BLOCK_TERMS).alias("block")
    totals = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*_GROUP).distinct()
    groups = groups.unionByName(groups.select("lang", F.lit(None).cast("string").alias("source")).distinct())
    match = (groups["lang"] == totals["lang"]) & groups["source"].eqNullSafe(totals["source"])
    groups = groups.join(totals, match, "left").select(groups["lang"], groups["source"], F.coalesce("total", F.lit(0)).alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = groups.join(sizes, "lang", "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0)))
    last = F.floor(F.greatest(F.col("n_terms") - 1, F.lit(0)) / BLOCK_TERMS)
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))

    compared = (groups.groupBy("lang", "block").cogroup(counts.select("*", block).groupBy("lang", "block"))
                .applyInArrow(lambda g, c: _compare(g, c, top), "lang string, source string, part string, item string, value long"))
    compared.write.parquet(f"{path}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{path}/compared")
    ranked = Window.partitionBy(*_GROUP, "part").orderBy(F.desc("value"), "item")
    pairs = compared.filter("part = 'pair'").groupBy(*_GROUP, "part", "item").agg(F.sum("value").alias("value"))
    best = compared.filter("part = 'term'").withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(best)
