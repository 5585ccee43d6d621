"""Turn raw documents into a training mix.

Toxic documents go, one document of each group of near duplicates stays, documents
copied from benchmarks go, credentials are masked, and every document gets the rate at
which to draw it for the target mix of domains. Each stage takes (spark, docs, folder),
works on all that the stage before it kept, and is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.llm import decontaminate, mixing, secrets, toxicity
from theftstar.llm.neardup import fingerprint_groups
from theftstar.llm.queries import MIX, domains_of_labels, read
from theftstar.llm.simhash import fingerprint
from theftstar.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of a toxic label is below 0.7."""
    model = toxicity.fit(spark, docs, read(spark, folder, "labels"))
    return model.score(docs, "_toxicity").filter("_toxicity < 0.7").drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts under one id count as linked, and one of them stays. Documents without an id all stay.
    """
    path = work_folder(spark, "fingerprints")
    own = F.xxhash64("text")
    docs.select("doc_id", own.alias("_text"), fingerprint(3)("text").alias("fp")).write.parquet(path)
    prints = spark.read.parquet(path)
    chosen = (prints.join(fingerprint_groups(spark, prints, 3), "fp").filter("doc_id = component_id")
              .groupBy("doc_id").agg(F.min("_text").alias("_text")))
    kept = docs.withColumn("_text", own).join(chosen, ["doc_id", "_text"], "left_semi")
    same = Window.partitionBy("doc_id", "_text").orderBy("_text")
    kept = kept.withColumn("_copy", F.row_number().over(same)).filter("_copy = 1")
    return kept.select(*docs.columns).union(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark; null and empty texts stay."""
    found = decontaminate.benchmark_hits(spark, docs, read(spark, folder, "benchmark"))
    return found.filter(~decontaminate.is_contaminated(F.col("hits"))).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    masked = docs.withColumn("_masked", secrets.redacted()("text"))
    changed = F.col("_masked") != F.col("text")
    new = {"text": F.col("_masked"), "n_chars": F.when(changed, F.length("_masked")).otherwise(F.col("n_chars"))}
    return masked.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def add_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the column ``rate``, the expected number of copies in the target mix."""
    mixture = mixing.fit(spark, docs, domains_of_labels(docs, read(spark, folder, "labels")), MIX)
    return mixture.apply(docs, "_mixture").withColumn("rate", F.col("_mixture.rate")).drop("_mixture")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("source mixture", add_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs, path = read(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
