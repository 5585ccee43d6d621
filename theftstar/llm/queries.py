"""The operators applied to whole tables of an input folder.

Each function takes (spark, folder) and returns one row per document, page,
vector or search result, with digests in place of long lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm import decontaminate, divergence, filteraudit, lmscore, mixing, packing, repeats, secrets, topk, toxicity, warc
from theftstar.llm.neardup import fingerprint_groups
from theftstar.llm.simhash import fingerprint
from theftstar.session import work_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which items."""
    found = decontaminate.benchmark_hits(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("hits")).alias("contaminated"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of each document by kind, with the digest of the spans that stand in it as they are."""
    found = read(spark, folder, "documents").select("doc_id", secrets.secret_spans()("text").alias("found"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
                        F.sha2(joined("found.base"), 256).alias("base_sha256"), joined("found.all").alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as compressed WARC archives and list the records read back from them."""
    path = work_folder(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    path = work_folder(spark, "fingerprints")
    read(spark, folder, "documents").select("doc_id", fingerprint(3)("text").alias("fp")).write.parquet(path)
    prints = spark.read.parquet(path)
    return (prints.join(fingerprint_groups(spark, prints, 3), "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of a toxic label for each document; a third of the labels is held out."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(spark, docs, labels.filter(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to good ones than to the whole corpus, in loss per token."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").filter("quality = 1 and toxic = 0").select("doc_id")
    return lmscore.cross_entropy_difference(spark, docs, good)


def domains_of_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of labelled documents of good quality; the others form the domain ``low``."""
    domain = F.when(F.col("quality") == 0, "low").when(F.col("quality") == 1, F.col("lang"))
    return docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id").select("doc_id", domain.alias("domain"))


#: Shares of the tokens that each domain should have in a training mix.
MIX = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15, "low": 0.01}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Domain posteriors of each document and the rate at which to draw it for the target mix."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    mixture = mixing.fit(spark, docs, domains_of_labels(docs, read(spark, folder, "labels")), MIX)
    domains = F.array(*map(F.lit, mixture.classifier.domains))
    return mixture.apply(docs).select("doc_id", "mixture.tokens", F.map_from_arrays(domains, "mixture.p").alias("domains"), "mixture.rate")


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of each document without the 100-byte strings that stand earlier in the corpus."""
    return repeats.without_repeats(spark, read(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words set each apart."""
    return divergence.source_divergence(spark, read(spark, folder, "documents"))


#: The id that ends each document.
END_ID = 2


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens, with a checksum of its ids.

    ``tokenizers`` is the folder of the tokenizer's file, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized_pieces(spark, read(spark, folder, "documents"), path, END_ID)
    return packing.pack_pieces(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of applying them."""
    return filteraudit.filter_interactions(spark, read(spark, folder, "documents"), read(spark, folder, "labels"),
                                           filteraudit.text_failures("text"))
