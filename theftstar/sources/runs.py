"""The scheduler's run log and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftstar.functions.times import WINDOW_ANCHOR, WINDOW_SECONDS, load_window, parse_run_time

# The watermark when nothing has been loaded yet.
EMPTY_WATERMARK = 1


def parse_run_times(runs: DataFrame) -> DataFrame:
    """Each run's epoch and the window [loaded_from, loaded_until) it covers."""
    epoch = parse_run_time(F.col("run_time"))
    window = load_window(epoch, F.col("days_back"), F.col("time_delta"))
    return runs.select(
        "run_id", epoch.isNotNull().alias("parsed"), epoch.alias("run_epoch"),
        window["loaded_from"].alias("loaded_from"), window["loaded_until"].alias("loaded_until"),
    )


def high_watermark(ledger: DataFrame) -> DataFrame:
    """One row: the latest successful ``loaded_until``, or 1 with none."""
    return ledger.where(F.col("success")).agg(
        F.coalesce(F.max("loaded_until"), F.lit(EMPTY_WATERMARK)).cast("long").alias("watermark"))


def watermark_value(ledger: DataFrame) -> int:
    """The watermark as a Python int, for use as a literal in later filters."""
    return int(high_watermark(ledger).first()["watermark"])


def run_log_anomalies(runs: DataFrame) -> DataFrame:
    """Runs that cannot be loaded as they stand, with the first issue found.

    'unparseable' time, 'repeat' of an earlier parsed run's window, or
    'nonstandard_lookback' (days_back or time_delta other than five).
    """
    parsed = parse_run_times(runs).join(runs.select("run_id", "run_time", "days_back",
                                                    "time_delta"), "run_id")
    first_run = (parsed.where("parsed").groupBy("loaded_from", "loaded_until")
                 .agg(F.min("run_id").alias("first_run_id")))
    flagged = parsed.join(first_run, ["loaded_from", "loaded_until"], "left")
    issue = (F.when(~F.col("parsed"), F.lit("unparseable"))
             .when(F.col("run_id") > F.col("first_run_id"), F.lit("repeat"))
             .when((F.col("days_back") != 5) | (F.col("time_delta") != 5),
                   F.lit("nonstandard_lookback")))
    return (flagged.select("run_id", "run_time", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def scheduled_windows(spark, first_start: int, end: int) -> DataFrame:
    """Scheduled windows [from, until) whose start lies in [first_start, end)."""
    count = max(0, -(-(end - first_start) // WINDOW_SECONDS))
    return spark.range(count).select(
        (F.lit(first_start) + F.col("id") * WINDOW_SECONDS).alias("window_from"),
        (F.lit(first_start) + (F.col("id") + 1) * WINDOW_SECONDS).alias("window_until"))


def ledger_coverage_gaps(spark, ledger: DataFrame) -> DataFrame:
    """Scheduled windows ending at or below the watermark with no success row.

    Only a successful ledger row with exactly the window's bounds fills it.
    The window list is generated from the watermark, which is one collected
    value; the ledger is then anti-joined on both bounds.
    """
    watermark = watermark_value(ledger)
    last = (watermark - WINDOW_ANCHOR) // WINDOW_SECONDS if watermark >= WINDOW_ANCHOR else 0
    windows = scheduled_windows(spark, WINDOW_ANCHOR, WINDOW_ANCHOR + last * WINDOW_SECONDS)
    windows = windows.where(F.col("window_until") <= watermark)
    loaded = ledger.where(F.col("success")).select(
        F.col("loaded_from").alias("window_from"), F.col("loaded_until").alias("window_until"))
    return windows.join(loaded, ["window_from", "window_until"], "left_anti")
