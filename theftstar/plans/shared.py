"""Warehouses built from an input folder, shared by the reports of one session.

Reports over accepted reports read the source layer that ingesting the whole
feed writes; reports over loaded thefts read the star that the backfill of
every scheduled window writes. Each is built once per Spark application and
input folder, in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from theftstar.plans import jobs
from theftstar.session import work_folder
from theftstar.sources.inputs import Inputs
from theftstar.sources.warehouse import Warehouse

# Stamp of rows added by the shared builds, so results are repeatable.
BUILD_TIME = dt.datetime(2022, 8, 1)

_BUILT: dict[tuple[str, str, str], Warehouse] = {}


def _key(spark: SparkSession, folder: str, what: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, folder.rstrip("/"), what


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.from_folder(spark, folder)


def ingested_feed(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose source layer holds the whole feed, ingested in one job."""
    key = _key(spark, folder, "ingested")
    if key not in _BUILT:
        wh = Warehouse(spark, work_folder(spark, "ingested"))
        jobs.ingest(spark, inputs(spark, folder), wh, time_added=BUILD_TIME)
        wh.release()
        _BUILT[key] = wh
    return _BUILT[key]


def parsed_feed(spark: SparkSession, folder: str):
    """Every landed record of the folder, parsed once by the whole-feed ingest."""
    return ingested_feed(spark, folder).read("parsed_feed").drop("event_month")


def loaded_star(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse loaded with every scheduled window since 2018-01-01."""
    key = _key(spark, folder, "star")
    if key not in _BUILT:
        wh = Warehouse(spark, work_folder(spark, "star"))
        jobs.backfill(spark, inputs(spark, folder), wh, time_added=BUILD_TIME)
        wh.release()
        _BUILT[key] = wh
    return _BUILT[key]
