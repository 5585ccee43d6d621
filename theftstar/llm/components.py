"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.session import work_folder


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; links come with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    near = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a or b, numbers) can reach: (node, component).

    Only nodes that can reach a smaller one are returned. The links turn into stars in
    a number of passes that grows with the logarithm of the longest path. Each pass is
    written to the shared work folder, so that a lost executor costs one pass at most.
    """
    folder, state = work_folder(spark, "components"), None
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(1000):
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _small_star(_large_star(links))
    return links.toDF("node", "component")
