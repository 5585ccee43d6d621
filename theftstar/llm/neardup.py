"""Group documents whose SimHash fingerprints are close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.llm.components import connected_components
from theftstar.llm.gray_index import links
from theftstar.session import work_folder


def fingerprint_groups(spark: SparkSession, prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """The group of each fingerprint: (fp, component_id).

    ``prints`` holds (doc_id, fp) and should be stored, as it is read several times.
    Fingerprints that differ in at most max_bits bits are linked, and component_id is the
    smallest doc_id that can be reached over links. Documents without an id link nothing.
    The groups are stored, so that a join with them can split a fingerprint that very many
    documents share.
    """
    nodes = prints.filter("fp is not null and doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(spark, links(nodes, max_bits))
    path = work_folder(spark, "fingerprint-groups")
    (nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
     .write.parquet(path))
    return spark.read.schema("fp long, component_id long").parquet(path)
