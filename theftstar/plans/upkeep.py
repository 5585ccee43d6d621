"""Keep a loaded warehouse complete and up to date: raw responses, late reports, edits and rejects.

Each function takes a session and the folder holding the input tables. It brings a new
warehouse into the state the job finds, runs the job, and returns what the job changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.functions.times import WINDOW_ANCHOR, WINDOW_SECONDS, landed_window, window_start
from theftstar.operators import audits
from theftstar.operators.validate import REPORT_KEY, ROW_KEY
from theftstar.plans import jobs, shared
from theftstar.schemas import FEED_RESPONSES
from theftstar.session import work_folder
from theftstar.sources import responses as raw
from theftstar.sources.feed import parse_incident_feed
from theftstar.sources.runs import ledger_coverage_gaps
from theftstar.sources.warehouse import Warehouse


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_RESPONSES).parquet(f"{folder.rstrip('/')}/feed_responses.parquet")


def _warehouse(spark: SparkSession, label: str, start: Warehouse | None = None) -> Warehouse:
    wh = Warehouse(spark, work_folder(spark, label))
    if start is not None:
        wh.start_from(start)
    return wh


def land_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw responses as single records; unusable ones are logged with their fault."""
    wh = _warehouse(spark, "land-responses")
    jobs.land_responses(wh, _responses(spark, folder))
    landed = wh.read("landed_records")
    wh.release()
    return (parse_incident_feed(landed).join(landed.select(*ROW_KEY, "record"), ROW_KEY)
            .select(raw.response_of("landed_file").alias("response_id"), "position", "record", "id", "title", "occurred_at"))


def feed_requests_to_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that never got a usable response, so their reports are still missing."""
    return raw.requests_to_repeat(raw.read_responses(_responses(spark, folder)))


def load_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw responses into a warehouse that holds the whole feed; the facts published."""
    wh = _warehouse(spark, "load-responses", shared.ingested_feed(spark, folder))
    jobs.publish_missing(spark, wh)
    facts = jobs.load_responses(spark, shared.inputs(spark, folder), wh, _responses(spark, folder), shared.BUILD_TIME)
    return facts.select(raw.response_of("landed_file").alias("response_id"), "position", "title", "occurred_at",
                        "manufacturer_name", "postal", "date_key", "model")


def late_report_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports that landed after their window's load, below the watermark.

    The warehouse holds every report as a source row, but only those that landed in time as facts.
    """
    wh = _warehouse(spark, "catch-up", shared.ingested_feed(spark, folder))
    in_time = landed_window("landed_file") <= window_start("occurred_at")
    jobs.publish_missing(spark, wh, wh.read("source_bikes").where(in_time))
    published = jobs.publish_missing(spark, wh)
    return audits.late_report_catchup(wh.read("source_bikes").join(published.select(*REPORT_KEY), REPORT_KEY, "left_semi"))


def refresh_edited_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored reports up to date with edits the feed sent later; the reports changed."""
    return jobs.refresh_edits(_warehouse(spark, "refresh", shared.ingested_feed(spark, folder)))


def retry_rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Judge quarantined reports again with details fetched since; the reports recovered.

    Each report is first judged at the start of the window after it landed, with the
    details fetched until then.
    """
    wh, inputs = _warehouse(spark, "retry"), shared.inputs(spark, folder)
    landed = F.ceil((F.unix_micros("landed_at") - F.lit(WINDOW_ANCHOR * 1_000_000)) / F.lit(WINDOW_SECONDS * 1_000_000))
    times = inputs.incident_feed.select(*ROW_KEY, (WINDOW_ANCHOR + WINDOW_SECONDS * landed).cast("long").alias("known_at"))
    jobs.ingest(spark, inputs, wh, time_added=shared.BUILD_TIME, judged_at=times)
    jobs.publish_missing(spark, wh)
    recovered = jobs.retry_rejects(spark, inputs, wh, shared.BUILD_TIME)
    return recovered.join(times, ROW_KEY).select(*REPORT_KEY, "manufacturer_name", *ROW_KEY, F.col("known_at").alias("first_judged_at"))


def recover_unknown_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Load thefts whose detail names no catalogue entry but whose title does; the facts published.

    The warehouse holds the whole feed, with every accepted report as a fact.
    """
    wh = _warehouse(spark, "by-title", shared.ingested_feed(spark, folder))
    jobs.publish_missing(spark, wh)
    recovered = jobs.retry_rejects(spark, shared.inputs(spark, folder), wh, shared.BUILD_TIME, by_title=True)
    return jobs.current_facts(wh).join(recovered.select(*REPORT_KEY, *ROW_KEY), REPORT_KEY).select(
        *ROW_KEY, "title", "occurred_at", "manufacturer_name", "postal", "date_key", "model")


def fill_ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scheduled windows that earlier runs skipped; the facts published, with their window.

    The warehouse holds what the successful loads of the ledger brought in.
    """
    wh, inputs = _warehouse(spark, "gaps"), shared.inputs(spark, folder)
    jobs.seed_ledger(wh, inputs.load_ledger)
    loaded = inputs.load_ledger.where("success").select(F.col("id").alias("rank"), "loaded_from", "loaded_until")
    jobs.load_windows_in_one_job(spark, inputs, wh, loaded, shared.BUILD_TIME)
    gaps = ledger_coverage_gaps(spark, wh.read("transactions")).select(
        F.col("window_from").alias("rank"), F.col("window_from").alias("loaded_from"), F.col("window_until").alias("loaded_until"))
    published = jobs.load_windows_in_one_job(spark, inputs, wh, gaps, shared.BUILD_TIME)
    return published.select(window_start("occurred_at").alias("window_from"), "title", "occurred_at", "manufacturer_name", "postal", "date_key", "model")
