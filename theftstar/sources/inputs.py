"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from theftstar.schemas import INPUT_SCHEMAS


# Raw tables whose rows are parsed from JSON text, which is CPU-heavy.
PARSED_TABLES = {"incident_feed", "bike_details"}


def spread(frame: DataFrame) -> DataFrame:
    """Spread a table over every core when its scan yields fewer partitions.

    A small file is read as one or two splits, which would leave JSON parsing
    to one or two tasks; large inputs already have more splits than cores
    and pass through unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores)
    return frame


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, read with its declared schema."""
    frame = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(frame) if name in PARSED_TABLES else frame


@dataclass
class Inputs:
    """The raw tables one load works from."""

    incident_feed: DataFrame
    bike_details: DataFrame
    manufacturer_catalog: DataFrame
    postal_codes: DataFrame
    load_runs: DataFrame | None = None
    load_ledger: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(**{name: read_input(spark, folder, name) for name in INPUT_SCHEMAS})
