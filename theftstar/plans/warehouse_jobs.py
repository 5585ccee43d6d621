"""The warehouse jobs run on an input folder, each in a fresh warehouse.

Each function takes a session and the folder holding the input tables,
creates a new warehouse under the session's checkpoint directory, runs the
job and returns what it published, read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.functions.times import window_start
from theftstar.operators import star
from theftstar.operators.validate import REPORT_KEY
from theftstar.plans import jobs, shared
from theftstar.plans.intake import accepted_report_columns
from theftstar.session import work_folder
from theftstar.sources.warehouse import Warehouse


def _fresh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, work_folder(spark, label))


def ingest_window(spark: SparkSession, folder: str, run_time: str = jobs.DEFAULT_RUN_TIME,
                  days_back: int = 5, time_delta: int = 5) -> DataFrame:
    """Ingest one run's window into an empty source layer; the rows appended."""
    wh = _fresh(spark, "ingest-window")
    window = jobs.window_of_run(spark, run_time, days_back, time_delta)
    jobs.ingest_window(spark, shared.inputs(spark, folder), wh, window, shared.BUILD_TIME)
    wh.release()
    return accepted_report_columns(wh.read("source_bikes"))


def _warehouse_with_source(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse whose source table holds every accepted report and whose
    ledger starts as the given ledger; dimensions and facts start empty."""
    wh = _fresh(spark, label)
    source = shared.ingested_feed(spark, folder).read("source_bikes")
    wh.append("source_bikes", source)
    wh.reserve_ids("source_bikes", jobs.next_free_id(source))
    jobs.seed_ledger(wh, shared.inputs(spark, folder).load_ledger)
    return wh


def load_warehouse(spark: SparkSession, folder: str,
                   run_time: str = jobs.DEFAULT_RUN_TIME) -> DataFrame:
    """Load the star from the source layer above the watermark, then record the window."""
    wh = _warehouse_with_source(spark, folder, "load-warehouse")
    window = jobs.window_of_run(spark, run_time)
    threshold = jobs.watermark_value(wh.read("transactions"))
    jobs.load_star(spark, wh, threshold, window)
    wh.release()
    return jobs.current_facts(wh)


def rerun_after_stop(spark: SparkSession, folder: str, stop_after: str = "facts",
                     run_time: str = jobs.DEFAULT_RUN_TIME) -> DataFrame:
    """Stop the warehouse load after one of its writes, run it again, and return the facts."""
    wh = _warehouse_with_source(spark, folder, "rerun-after-stop")
    window = jobs.window_of_run(spark, run_time)
    for stop in (stop_after, None):
        threshold = jobs.watermark_value(wh.read("transactions"))
        try:
            jobs.load_star(spark, wh, threshold, window, stop_after=stop)
        except jobs.StopRequested:
            pass
    wh.release()
    return jobs.current_facts(wh)


def run_scheduled_load(spark: SparkSession, folder: str, run_time: str = jobs.DEFAULT_RUN_TIME,
                       days_back: int = 5, time_delta: int = 5) -> DataFrame:
    """One scheduled run end to end on a warehouse with the given ledger; facts published."""
    wh = _fresh(spark, "scheduled-load")
    inputs = shared.inputs(spark, folder)
    jobs.seed_ledger(wh, inputs.load_ledger)
    window = jobs.window_of_run(spark, run_time, days_back, time_delta)
    jobs.run_scheduled_load(spark, inputs, wh, window, shared.BUILD_TIME)
    wh.release()
    return jobs.current_facts(wh)


def replay_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the scheduler's run log in order from an empty warehouse; facts published."""
    wh = _fresh(spark, "replay")
    inputs = shared.inputs(spark, folder)
    jobs.replay_runs(spark, inputs, wh, shared.BUILD_TIME)
    wh.release()
    return jobs.current_facts(wh)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every accepted report whose key is missing from its dimension.

    Dimensions hold every name and prefix the reports use; the calendar is
    the default one, not extended, so only days outside 2008-2021 fail.
    """
    from theftstar.functions.calendar import build_calendar
    from theftstar.operators.keys import assign_ids
    reports = shared.ingested_feed(spark, folder).read("source_bikes")
    empty_m = spark.createDataFrame([], "manufacturer_name string")
    empty_l = spark.createDataFrame([], "postal string")
    manufacturers = star.new_manufacturers(reports, empty_m, 1)
    locations = star.new_locations(reports, empty_l, 1)
    staged = star.resolve_fact_keys(reports, manufacturers, locations)
    staged = assign_ids(staged, REPORT_KEY, 1)
    return star.check_foreign_keys(staged, manufacturers, locations, build_calendar(spark))


def window_load_history(spark: SparkSession, folder: str,
                        end: int = jobs.BACKFILL_END) -> DataFrame:
    """What each scheduled window's load added: facts and first-claimed members.

    Equal to loading the windows one after another; computed from the
    backfill's tables, where every report and member is tagged by the first
    window that loaded it.
    """
    wh = shared.loaded_star(spark, folder)
    ledger = wh.read("transactions").select(F.col("loaded_from").alias("window_from"),
                                            "loaded_until")
    reports = wh.read("source_bikes").join(wh.read("fact_bike").select(*REPORT_KEY),
                                           REPORT_KEY, "left_semi")
    tagged = reports.withColumn("window_from", window_start(F.col("occurred_at")))
    facts = tagged.groupBy("window_from").agg(F.count(F.lit(1)).alias("new_facts"))
    order = [F.col("window_from"), F.col("landed_file"), F.col("position")]
    first_m = star.first_by(tagged, "manufacturer_name", order, [F.col("window_from").alias("w")])
    first_l = star.first_by(tagged, "address_postal", order, [F.col("window_from").alias("w")])
    new_m = first_m.groupBy(F.col("w").alias("window_from")).agg(
        F.count(F.lit(1)).alias("new_manufacturers"))
    new_l = first_l.groupBy(F.col("w").alias("window_from")).agg(
        F.count(F.lit(1)).alias("new_locations"))
    previous_end = F.lag("loaded_until").over(Window.orderBy("window_from"))
    out = (ledger.withColumn("watermark_before", F.coalesce(previous_end, F.lit(1)).cast("long"))
           .join(facts, "window_from", "left").join(new_m, "window_from", "left")
           .join(new_l, "window_from", "left"))
    return out.select("window_from", "watermark_before",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("new_facts", "new_manufacturers", "new_locations")])
