"""Surrogate keys that are unique, stable, and computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets used to number rows. Fixed, so ids do not depend on
# cluster settings; rows of one bucket are numbered by one task.
ID_BUCKETS = 4096


def assign_ids(frame: DataFrame, key_columns: list[str], base: int, id_column: str = "id",
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row ``base + bucket + buckets * (rank - 1)``.

    The bucket is a hash of the row's natural key and the rank orders the
    bucket's rows by that key, so two runs over the same rows give the same
    ids however the input is split, and the rows are numbered by many tasks
    at once. Keys must be unique; their hash spreads them evenly, so no
    bucket is hot. Ids of distinct rows differ; gaps are allowed.
    """
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(buckets))
    ordered = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first()
                                                      for c in key_columns])
    return (frame.withColumn("_bucket", bucket)
            .withColumn(id_column, F.lit(base) + F.col("_bucket")
                        + F.lit(buckets) * (F.row_number().over(ordered) - 1))
            .drop("_bucket"))


def next_free_id(frame: DataFrame, id_column: str = "id", floor: int = 1) -> int:
    """One more than the largest id in ``frame``, and at least ``floor``."""
    row = frame.agg(F.max(id_column).alias("m")).first()
    return max(floor, (row["m"] or 0) + 1)
