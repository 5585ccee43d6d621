"""A current bike-detail table, upserted as detail responses stream in."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.schemas import BIKE_DETAILS
from theftstar.sources.details import latest_fetch
from theftstar.sources.warehouse import Warehouse, path_missing

# Hash buckets of the detail table; a batch rewrites only the buckets it touches.
DETAIL_BUCKETS = 64
SCHEMA = "api_url string, fetched_at timestamp, body string, bucket int"


def _bucket(url) -> F.Column:
    return F.pmod(F.xxhash64(url), F.lit(DETAIL_BUCKETS)).cast("int")


def upsert_details(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge one batch of detail rows into the table under ``root``.

    Per URL the row with the greatest ``fetched_at`` is kept, so an older
    fetch arriving later never replaces a newer one and repeats change
    nothing. The merged rows of the touched buckets are written to a work
    table first and then replace just those bucket partitions.
    """
    target = f"{root}/details"
    fresh = latest_fetch(batch).withColumn("bucket", _bucket(F.col("api_url")))
    wh = Warehouse(spark, root)
    fresh = wh.materialize(fresh, "detail-batch")
    try:
        current = spark.read.schema(SCHEMA).parquet(target)
        touched = fresh.select("bucket").distinct()
        current = current.join(touched, "bucket", "left_semi")
        merged = latest_fetch(current.unionByName(fresh).drop("bucket"))
    except AnalysisException as error:
        if not path_missing(error):
            raise
        merged = fresh.drop("bucket")
    merged = wh.materialize(merged.withColumn("bucket", _bucket(F.col("api_url"))), "detail-merge")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))
    wh.release()


def detail_upsert_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         files_per_batch: int = 16) -> DataFrame:
    """Stream detail files from ``landing`` into the current detail table."""
    stream = (spark.readStream.schema(BIKE_DETAILS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_details(spark, batch, root)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{root}/details").select(
        "api_url", "fetched_at", "body")
