"""Reports on the raw feed, details, catalogue and run log of an input folder.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; reports over accepted or rejected reports read the
source layer that ingesting the whole feed writes (``shared.ingested_feed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.functions.times import date_key_local, date_key_utc
from theftstar.operators import audits, detail_audits
from theftstar.operators.validate import ROW_KEY
from theftstar.plans import jobs, shared
from theftstar.plans.intake import Intake, accepted_report_columns
from theftstar.schemas import DETAIL_KEYS
from theftstar.sources import catalog, runs
from theftstar.sources.feed import parse_incident_feed as parse_feed


def _intake(spark: SparkSession, folder: str) -> Intake:
    """The folder's intake, reading records from the parsed-feed table
    instead of parsing the raw JSON again."""
    intake = Intake(shared.inputs(spark, folder))
    intake.parsed = shared.parsed_feed(spark, folder)
    return intake


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return shared.ingested_feed(spark, folder).read("source_bikes")


def _quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return shared.ingested_feed(spark, folder).read("quarantine")


def parse_incident_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record as typed fields, with where it arrived and its missing keys."""
    return parse_feed(shared.inputs(spark, folder).incident_feed)


def resolve_bike_details(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed bike detail per URL, the latest fetch winning."""
    return _intake(spark, folder).details.select(
        "api_url", "fetched_at", "ok", *DETAIL_KEYS, "absent_keys")


def manufacturer_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The normalised-string lookup into the catalogue: name, then short name, then slug."""
    return _intake(spark, folder).aliases


def quarantine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected candidate with its first reason, as written to the quarantine."""
    return _quarantine(spark, folder).select(*ROW_KEY, "id", "reason")


def accepted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched, validated, deduplicated reports, as written to the source layer."""
    return accepted_report_columns(_accepted(spark, folder))


def parse_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each scheduler run's epoch and the load window it covers."""
    return runs.parse_run_times(shared.inputs(spark, folder).load_runs)


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successfully loaded window end, or 1."""
    return runs.high_watermark(shared.inputs(spark, folder).load_ledger)


def run_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with an unparseable time, a repeated window or a nonstandard lookback."""
    return runs.run_log_anomalies(shared.inputs(spark, folder).load_runs)


def ledger_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled windows below the watermark never recorded as loaded."""
    return runs.ledger_coverage_gaps(spark, shared.inputs(spark, folder).load_ledger)


def catalog_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue values wider than the manufacturer dimension's columns."""
    return catalog.catalog_width_check(shared.inputs(spark, folder).manufacturer_catalog)


def filter_window(spark: SparkSession, folder: str, window_from: int = 1_577_836_800,
                  window_until: int = 1_578_268_800) -> DataFrame:
    """Feed records whose event time lies in [window_from, window_until)."""
    return audits.filter_window(_intake(spark, folder).parsed, window_from, window_until)


def filter_since(spark: SparkSession, folder: str, run_time: str = "2022-07-25T00:00:00+00:00",
                 lookback_days: int = 10) -> DataFrame:
    """Feed records from ``lookback_days`` before the run time onward."""
    since = jobs.window_of_run(spark, run_time, lookback_days, 0).loaded_from
    return audits.filter_since(_intake(spark, folder).parsed, since)


def filter_thefts(spark: SparkSession, folder: str, kind: str = "theft") -> DataFrame:
    """Feed records of one incident kind, ignoring case and surrounding white space."""
    return audits.filter_kind(_intake(spark, folder).parsed, kind)


def filter_proximity(spark: SparkSession, folder: str, centre_lat: float = 43.70,
                     centre_lon: float = -79.40, half_width: float = 0.50) -> DataFrame:
    """Accepted reports whose position lies in a square box around a centre."""
    return audits.filter_proximity(_accepted(spark, folder), centre_lat, centre_lon, half_width)


def parse_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each address split into city, postal prefix and country."""
    return audits.addresses(_intake(spark, folder).parsed)


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's words, a leading model year dropped."""
    return audits.tokens_of_titles(_intake(spark, folder).parsed)


def join_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's colour list as one comma-joined text."""
    return audits.colour_texts(_intake(spark, folder).details)


def manufacturer_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each manufacturer string of the details names a catalogue entry."""
    intake = _intake(spark, folder)
    return audits.manufacturer_exists(intake.details, intake.aliases)


def manufacturer_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's manufacturer, guessed from its shortest matching word prefix."""
    intake = _intake(spark, folder)
    return audits.manufacturer_from_title(intake.parsed, intake.aliases)


def detail_fetch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bike URLs whose detail responses changed between fetches."""
    return audits.detail_fetch_conflicts(shared.inputs(spark, folder).bike_details)


def resend_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream incident ids sent more than once, and whether the copies differ."""
    intake = _intake(spark, folder)
    return audits.resend_edits(intake.inputs.incident_feed, intake.parsed)


def late_arrivals_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing window, how many records arrived after their event's window."""
    intake = _intake(spark, folder)
    return audits.late_arrivals_by_window(intake.inputs.incident_feed, intake.parsed)


def window_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row per event window: filtered, rejected by reason, or accepted."""
    return audits.window_reconciliation(_intake(spark, folder).parsed,
                                        _quarantine(spark, folder), _accepted(spark, folder))


def duplicate_report_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Thefts reported more than once, their copies, and the copy kept."""
    valid = _intake(spark, folder).classified.where(F.col("reason").isNull())
    return audits.duplicate_report_clusters(valid)


def unknown_manufacturer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturer strings that matched no catalogue entry, and the reports they cost."""
    intake = _intake(spark, folder)
    return audits.unknown_manufacturer_names(_quarantine(spark, folder), intake.parsed,
                                             intake.details)


def geocode_postal(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for every postal prefix the accepted reports use."""
    return audits.geocode_postal(_accepted(spark, folder), shared.inputs(spark, folder).postal_codes)


def unmatched_postal_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted postal prefixes unknown to the gazetteer."""
    return audits.unmatched_postal_prefixes(_accepted(spark, folder),
                                            shared.inputs(spark, folder).postal_codes)


def location_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Postal prefixes whose reports name different cities."""
    return audits.location_attribute_conflicts(_accepted(spark, folder))


def date_key(spark: SparkSession, folder: str, zone: str = "America/Toronto") -> DataFrame:
    """Each accepted report's day key yyyymmdd in UTC and in a local zone."""
    t = F.col("occurred_at")
    return _accepted(spark, folder).select(
        "title", "occurred_at", date_key_utc(t).cast("int").alias("date_key_utc"),
        date_key_local(t, zone).cast("int").alias("date_key_local"))


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Append the days accepted reports need beyond 2008-2021 to a calendar table.

    The calendar starts as the default range in a new warehouse; the days
    appended keep it contiguous and are returned.
    """
    from theftstar.functions.times import utc_date
    from theftstar.session import work_folder
    from theftstar.sources.warehouse import Warehouse
    span = _accepted(spark, folder).agg(F.min(utc_date(F.col("occurred_at"))).alias("lo"),
                                        F.max(utc_date(F.col("occurred_at"))).alias("hi")).first()
    wh = Warehouse(spark, work_folder(spark, "calendar"))
    return jobs.extend_calendar_to(spark, wh, span["lo"], span["hi"])


def predict_manufacturer_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted manufacturers for reports rejected as 'unknown_manufacturer'.

    The title-prefix model is learned from every accepted report; each
    rejected report gets the manufacturer of its longest known prefix, with
    the support and confidence behind it (null when no prefix is known).
    """
    from theftstar.operators import predict
    wh = shared.ingested_feed(spark, folder)
    rejects = (wh.read("quarantine").where(F.col("reason") == "unknown_manufacturer")
               .select(*ROW_KEY).join(_intake(spark, folder).parsed.select(*ROW_KEY, "title"),
                                      ROW_KEY).where(F.col("title").isNotNull()))
    model = predict.learn_title_model(wh.read("source_bikes"))
    return predict.predict_manufacturer(rejects, model, ROW_KEY)


def title_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the title model predicts manufacturers of reports it has not seen.

    One row: held-out accepted reports (a fifth, chosen by a hash of the
    report key), how many got a prediction, and how many were right.
    """
    from theftstar.operators import predict
    return predict.holdout_accuracy(_accepted(spark, folder))


def stale_detail_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports whose bike detail was fetched before their last update."""
    return detail_audits.stale_detail_fetches(_accepted(spark, folder), shared.inputs(spark, folder).bike_details)


def model_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports whose title names another model year than the bike detail."""
    return detail_audits.model_year_mismatch(_accepted(spark, folder))


def details_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """The bike details to request next, each with the reason."""
    intake = _intake(spark, folder)
    return detail_audits.details_to_fetch(intake.parsed, intake.details)


def bike_detail_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bike's details and when it was valid."""
    return detail_audits.bike_detail_history(shared.inputs(spark, folder).bike_details)
