"""The warehouse jobs: ingest a window, load the star, and their schedules.

Every write can be repeated: rows already stored are recognised by their
natural or arrival key and skipped, and the ledger row that advances the
watermark is written last. A load stopped after any write reaches the state
of one clean run when it is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftstar.functions.calendar import build_calendar
from theftstar.functions.times import (
    DAY_SECONDS, WINDOW_ANCHOR, WINDOW_SECONDS, event_month, parse_run_time, utc_date,
    window_start)
from theftstar.operators import star
from theftstar.operators.audits import manufacturer_from_title
from theftstar.operators.joins import HASHED_ROWS_FROM, hashed, lookup_join
from theftstar.operators.keys import ID_BUCKETS, assign_ids, next_free_id
from theftstar.operators.validate import (
    REPORT_KEY, ROW_KEY, accepted_rows, aliases_by_id, classify_as_of, classify_by_title, first_valid, mark_duplicates,
    rejected_rows, with_lookups)
from theftstar.plans.intake import Intake, window_filter
from theftstar.sources.details import resolve_bike_details
from theftstar.sources.feed import parse_incident_feed
from theftstar.sources.inputs import Inputs
from theftstar.sources.responses import landed_name, read_responses, unwrap
from theftstar.sources.runs import parse_run_times, watermark_value
from theftstar.sources.warehouse import Warehouse

# Default schedule: five-day windows from 2018-01-01 until 2022-08-01.
BACKFILL_END = 1_659_312_000
DEFAULT_RUN_TIME = "2020-06-09T00:00:00+00:00"

# Columns of a stored report that facts and locations are made of. The long texts of its manufacturer are
# left out: they are looked up only for the reports that add a manufacturer.
STAR_COLUMNS = [*ROW_KEY, *REPORT_KEY, "manufacturer_name", "model", "address_postal", "address_city",
                "address_country", "address_lat", "address_lon"]

WRITE_STEPS = ["dimensions", "calendar", "staging", "facts", "staging_emptied", "ledger"]


class LoadFailed(RuntimeError):
    """A load found facts whose keys have no dimension member."""


class StopRequested(RuntimeError):
    """Raised on purpose after a named write, to exercise recovery."""


@dataclass(frozen=True)
class LoadWindow:
    loaded_from: int
    loaded_until: int


def window_of_run(spark: SparkSession, run_time: str, days_back: int = 5,
                  time_delta: int = 5) -> LoadWindow:
    """The window a run covers, parsed exactly as the run log is parsed."""
    row = spark.range(1).select(parse_run_time(F.lit(run_time)).alias("t")).first()
    if row["t"] is None:
        raise ValueError(f"run time does not parse: {run_time!r}")
    start = int(row["t"]) - days_back * DAY_SECONDS
    return LoadWindow(start, start + time_delta * DAY_SECONDS)


def months_between(start: int, end: int) -> list[str]:
    """'yyyy-MM' of every UTC month that [start, end) touches."""
    first = dt.datetime.fromtimestamp(start, dt.timezone.utc).date().replace(day=1)
    last = dt.datetime.fromtimestamp(max(start, end - 1), dt.timezone.utc).date()
    months, day = [], first
    while day <= last:
        months.append(day.strftime("%Y-%m"))
        day = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def _month_filter(months: list[str] | None, keep_null: bool = False) -> Column | None:
    if months is None:
        return None
    cond = F.col("event_month").isin(months)
    return cond | F.col("event_month").isNull() if keep_null else cond


# --------------------------------------------------------------------- ingest

def refresh_parsed_feed(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> None:
    """Parse the records of new files, and of files that grew, into the parsed-feed table.

    The number of rows parsed of each file is kept, so a whole file is read once in its
    life, also if it lands late under an earlier name. The smallest new name is a
    filter that Parquet can push down. Rows already in the table are skipped.
    """
    wh.ensure("parsed_feed", "feed_cursor")
    wh.expect(feed.count())
    parsed_rows = wh.read("feed_cursor").groupBy("landed_file").agg(F.max("n_rows").alias("before"))
    names = (feed.groupBy("landed_file").agg(F.count("*").alias("n_rows")).join(parsed_rows, "landed_file", "left")
             .where(F.col("before").isNull() | (F.col("n_rows") > F.col("before"))).drop("before"))
    names = wh.materialize(names, "new-files")
    first = names.agg(F.min("landed_file").alias("m")).first()["m"]
    if first is None:
        return
    since = F.col("landed_file") >= F.lit(first)
    fresh = feed.where(since).join(names, "landed_file", "left_semi")
    parsed = parse_incident_feed(fresh).withColumn("event_month", event_month(F.col("occurred_at")))
    seen = wh.read("parsed_feed").where(since).select(*ROW_KEY)
    wh.append("parsed_feed", parsed.join(seen, ROW_KEY, "left_anti"))
    wh.append("feed_cursor", names)


def _details_of(wh: Warehouse, bike_details: DataFrame, candidates: DataFrame) -> DataFrame:
    """The resolved details of the URLs that some candidates name."""
    urls = candidates.select("api_url").where(F.col("api_url").isNotNull()).distinct()
    details = resolve_bike_details(bike_details.join(urls, "api_url", "left_semi"))
    count = bike_details.count()
    return hashed(details, count, wh.expect(count))


def _without(rows: DataFrame, done: DataFrame) -> DataFrame:
    """The rows whose row key is not among those of ``done``, mostly few or none; then ``rows`` stay where they are."""
    return lookup_join(rows, done, ROW_KEY, "left_anti", HASHED_ROWS_FROM)


def _store_accepted(wh: Warehouse, inputs: Inputs, intake: Intake, time_added: dt.datetime | None) -> DataFrame:
    """Judge an intake's candidates and append the accepted ones to the source table under new ids.

    Duplicates are settled and ids given on keys alone, so whole reports are moved once, and
    never sorted. Returns the row keys of the accepted rows.
    """
    # Classified rows feed both the dedupe winners and the rows themselves;
    # writing them once keeps the parse and the detail join from running twice.
    intake.classified = wh.materialize(intake.classified, "classified")
    base = wh.next_id("source_bikes")
    winners = wh.materialize(assign_ids(first_valid(intake.classified, intake.stored_keys), REPORT_KEY, base, "report_id")
                             .select(*ROW_KEY, "report_id"), "accepted")
    count = winners.count()
    if count:
        accepted = accepted_rows(intake.classified.join(hashed(winners, count, wh.expect(count)), ROW_KEY))
        stamp = (F.lit(time_added).cast("timestamp_ntz") if time_added is not None
                 else F.localtimestamp())
        wh.reserve_ids("source_bikes", base + ID_BUCKETS * count)
        wh.append("source_bikes", accepted.withColumnRenamed("report_id", "id").withColumn("time_added", stamp),
                  lambda rows: with_lookups(rows, inputs.postal_codes, intake.aliases))
    return winners


def _ingest_rows(inputs: Inputs, wh: Warehouse, parsed: DataFrame,
                 row_filter: Column | Callable[[DataFrame], DataFrame] | None,
                 months: list[str] | None, time_added: dt.datetime | None, kind: str,
                 judged_at: DataFrame | None = None, files: Column | None = None) -> DataFrame:
    """Judge parsed rows, store the accepted ones and quarantine the others; see ``ingest``.

    ``files`` is a condition on ``landed_file`` that all the rows meet, so only such rows can have been judged before.
    """
    stored = wh.read("source_bikes")
    quarantined = wh.read("quarantine")
    if months is not None:
        stored = stored.where(_month_filter(months))
        quarantined = quarantined.where(_month_filter(months, keep_null=True))
    done = stored.select(*ROW_KEY).unionByName(quarantined.select(*ROW_KEY))
    if files is not None:
        done = done.where(files)

    intake = Intake(inputs, kind=kind, stored_keys=stored.select(*REPORT_KEY))
    intake.parsed = parsed.drop("event_month")
    candidates = intake.candidates
    if isinstance(row_filter, Column):
        candidates = candidates.where(row_filter)
    elif row_filter is not None:
        candidates = row_filter(candidates)
    intake.candidates = _without(candidates, done)
    if judged_at is not None:
        intake.classified = classify_as_of(intake.candidates, judged_at, inputs.bike_details, intake.aliases)
    elif months is not None:
        intake.details = _details_of(wh, inputs.bike_details, intake.candidates)
    else:
        count = inputs.bike_details.count()
        intake.details = hashed(intake.details, count, wh.expect(count))
    winners = _store_accepted(wh, inputs, intake, time_added)
    judged = intake.classified.select(*ROW_KEY, "id", "reason", "occurred_at")
    wh.append("quarantine", rejected_rows(mark_duplicates(judged, winners)))
    added = wh.read("source_bikes")
    if months is not None:
        added = added.where(_month_filter(months))
    return added.join(winners, ROW_KEY, "left_semi")


def ingest(spark: SparkSession, inputs: Inputs, wh: Warehouse,
           row_filter: Column | Callable[[DataFrame], DataFrame] | None = None,
           months: list[str] | None = None, time_added: dt.datetime | None = None,
           kind: str = "theft", judged_at: DataFrame | None = None) -> DataFrame:
    """Append the accepted reports among the feed rows to the source table.

    The feed is first brought into the parsed-feed table. ``row_filter``
    selects the rows to ingest (a condition or a function of the parsed
    rows; all rows when None); ``months``, when given, are the only event
    months those rows can fall in, so parsed rows and stored keys are read
    from those partitions (and rows without an event time) only, and only
    the detail responses of their URLs are resolved. Rejects go to the
    quarantine with their reason. Rows stored or quarantined before are
    skipped, and stored report keys count as earlier arrivals.
    ``judged_at`` (landed_file, position, known_at) judges each row with the
    details fetched until then, as at that time. Returns the appended rows.
    """
    wh.ensure("source_bikes", "quarantine")
    refresh_parsed_feed(spark, inputs.incident_feed, wh)
    parsed = wh.read("parsed_feed")
    if months is not None:
        parsed = parsed.where(_month_filter(months, keep_null=True))
    return _ingest_rows(inputs, wh, parsed, row_filter, months, time_added, kind, judged_at)


def ingest_batch(inputs: Inputs, wh: Warehouse, rows: DataFrame,
                 time_added: dt.datetime | None = None, kind: str = "theft") -> DataFrame:
    """Ingest just these feed rows, which need not be whole files.

    Stored reports, rejects and parsed rows are read only for the event months of the batch,
    and details only for its URLs. Returns the ``STAR_COLUMNS`` of the batch's stored reports, also of
    those that an earlier, stopped run of it stored. They are looked for among the files of the batch only.
    """
    wh.ensure("source_bikes", "quarantine", "parsed_feed")
    parsed = wh.materialize(parse_incident_feed(rows).withColumn("event_month", event_month(F.col("occurred_at"))), "batch")
    wh.expect(parsed.count())
    span = parsed.agg(F.min("landed_file").alias("first"), F.max("landed_file").alias("last"),
                      F.collect_set("event_month").alias("months")).first()
    months, files = span["months"], F.col("landed_file").between(span["first"], span["last"])
    seen = wh.read("parsed_feed").where(_month_filter(months, keep_null=True) & files).select(*ROW_KEY)
    wh.append("parsed_feed", _without(parsed, seen))
    _ingest_rows(inputs, wh, parsed, None, months, time_added, kind, files=files)
    stored = wh.read("source_bikes").where(_month_filter(months) & files).select(*STAR_COLUMNS)
    return stored.join(parsed.select(*ROW_KEY), ROW_KEY, "left_semi")


def open_rejects(wh: Warehouse) -> DataFrame:
    """Quarantined rows that no later judgement accepted."""
    return wh.read("quarantine").join(wh.read("recovered"), ROW_KEY, "left_anti")


def retry_rejects(spark: SparkSession, inputs: Inputs, wh: Warehouse, time_added: dt.datetime | None = None,
                  kind: str = "theft", by_title: bool = False) -> DataFrame:
    """Judge the open rejects again with the details known now; store and publish those that pass.

    With ``by_title``, only reports of unknown manufacturers are judged, with the manufacturer that their
    title names. A key that is stored stays as it is. Accepted rows leave the quarantine last, so a stopped
    retry can run again. Returns the recovered source rows.
    """
    wh.ensure("recovered")
    retried = F.col("reason") == "unknown_manufacturer" if by_title else F.col("reason") != "duplicate"
    rejects = wh.materialize(open_rejects(wh).where(retried).select(*ROW_KEY), "rejects")
    stored = wh.read("source_bikes")
    again = rejects.join(stored.select(*ROW_KEY), ROW_KEY, "left_anti")
    intake = Intake(inputs, kind=kind, stored_keys=stored.select(*REPORT_KEY))
    intake.candidates = wh.read("parsed_feed").drop("event_month").join(again, ROW_KEY, "left_semi")
    intake.details = _details_of(wh, inputs.bike_details, intake.candidates)
    if by_title:
        guesses = manufacturer_from_title(intake.candidates, intake.aliases)
        intake.aliases = aliases_by_id(intake.aliases)
        intake.classified = classify_by_title(intake.candidates, intake.details, intake.aliases, guesses)
    _store_accepted(wh, inputs, intake, time_added)
    publish_missing(spark, wh)
    recovered = wh.materialize(wh.read("source_bikes").join(rejects, ROW_KEY, "left_semi"), "recovered")
    wh.append("recovered", recovered)
    return recovered


def refresh_edits(wh: Warehouse) -> DataFrame:
    """Take over later edits of stored reports: the newest ``updated_at`` and its description.

    The versions of a report are the parsed records with its id, an update time and a description key;
    of those with the greatest ``updated_at`` the last to arrive counts. Reports without id stay. Only
    months with a newer version are rewritten; ids, titles and all other values stay.
    Returns title, occurred_at, id, old_updated_at, updated_at and description of the changed reports.
    """
    wh.finish_replacements()
    parsed = wh.read("parsed_feed").where(F.col("id").isNotNull())
    versions = parsed.where(F.col("updated_at").isNotNull() & ~F.array_contains("absent_keys", "description"))
    newest = versions.groupBy("id").agg(F.max(F.struct("updated_at", *ROW_KEY)).alias("newest")).select("id", "newest.*")
    source = wh.read("source_bikes")
    reports = source.select(*ROW_KEY, *REPORT_KEY, "event_month", F.col("updated_at").alias("old_updated_at"))
    stale = (reports.join(parsed.select(*ROW_KEY, F.col("id").alias("report_id")), ROW_KEY)
             .join(newest.select(F.col("id").alias("report_id"), "updated_at", F.struct(*ROW_KEY).alias("edit")), "report_id")
             .where(F.col("updated_at") > F.col("old_updated_at")))
    texts = versions.select(F.struct(*ROW_KEY).alias("edit"), F.col("description").alias("new_description"))
    changes = wh.materialize(stale.join(texts, "edit").select(
        *ROW_KEY, *REPORT_KEY, "event_month", "report_id", "old_updated_at", F.col("updated_at").alias("new_updated_at"), "new_description"), "edits")
    months = [r[0] for r in changes.select("event_month").distinct().collect()]
    if months:
        edits = changes.select(*ROW_KEY, "new_updated_at", "new_description")
        rows = source.where(_month_filter(months)).join(edits, ROW_KEY, "left")
        edited = F.col("new_updated_at").isNotNull()
        wh.replace_partitions("source_bikes", rows
                              .withColumn("description", F.when(edited, F.col("new_description")).otherwise(F.col("description")))
                              .withColumn("updated_at", F.coalesce("new_updated_at", "updated_at")))
    return changes.select(*REPORT_KEY, F.col("report_id").alias("id"), "old_updated_at",
                          F.col("new_updated_at").alias("updated_at"), F.col("new_description").alias("description"))


# ------------------------------------------------------------- raw responses

def land_responses(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Unwrap responses not landed before into the landed records; returns the rows added.

    Every response is logged, an unusable one with its fault. The log comes last, so a
    stopped landing runs again without repeating a record.
    """
    wh.ensure("landed_records", "responses")
    fresh = responses.join(wh.read("responses").select("response_id"), "response_id", "left_anti")
    read = wh.materialize(read_responses(fresh), "responses")
    rows = unwrap(read).join(wh.read("landed_records").select(*ROW_KEY), ROW_KEY, "left_anti")
    rows = wh.materialize(rows, "records")
    wh.append("landed_records", rows)
    wh.append("responses", read)
    return rows


def load_responses(spark: SparkSession, inputs: Inputs, wh: Warehouse, responses: DataFrame,
                   time_added: dt.datetime | None = None) -> DataFrame:
    """Land raw responses, ingest their records and publish the new reports, whatever the watermark.

    Returns the facts with landed_file and position of the record behind each.
    """
    land_responses(wh, responses)
    names = responses.select(landed_name("response_id").alias("landed_file"))
    added = ingest_batch(inputs, wh, lookup_join(wh.read("landed_records"), names, "landed_file", "left_semi"), time_added)
    added = wh.materialize(added, "response-reports")
    published = publish_missing(spark, wh, added)
    return published.join(added.select(*REPORT_KEY, *ROW_KEY), REPORT_KEY)


def ingest_window(spark: SparkSession, inputs: Inputs, wh: Warehouse, window: LoadWindow,
                  time_added: dt.datetime | None = None) -> DataFrame:
    """Ingest the feed rows of one window [from, until) into the source layer.

    Rows with no event time are validated too, so they are quarantined
    instead of dropped unseen.
    """
    months = months_between(window.loaded_from, window.loaded_until)
    return ingest(spark, inputs, wh, window_filter(window.loaded_from, window.loaded_until),
                  months, time_added)


# ----------------------------------------------------------------- star load

def ensure_calendar(spark: SparkSession, wh: Warehouse) -> None:
    """Write the default calendar when the calendar table is empty."""
    wh.ensure("dim_date")
    if wh.is_empty("dim_date"):
        wh.append("dim_date", build_calendar(spark))


def _key_to_date(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def extend_calendar_to(spark: SparkSession, wh: Warehouse, lo: dt.date | None,
                       hi: dt.date | None) -> DataFrame:
    """Append the days needed to cover [lo, hi], keeping the calendar contiguous.

    Returns the appended days (possibly none).
    """
    ensure_calendar(spark, wh)
    bounds = wh.read("dim_date").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    cal_lo, cal_hi = _key_to_date(bounds["lo"]), _key_to_date(bounds["hi"])
    added = None
    if lo is not None and lo < cal_lo:
        added = build_calendar(spark, lo, cal_lo - dt.timedelta(days=1))
    if hi is not None and hi > cal_hi:
        later = build_calendar(spark, cal_hi + dt.timedelta(days=1), hi)
        added = later if added is None else added.unionByName(later)
    if added is None:
        return wh.empty("dim_date")
    added = wh.materialize(added, "calendar-days")
    wh.append("dim_date", added)
    return added


def _check_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise StopRequested(step)


def load_star(spark: SparkSession, wh: Warehouse, threshold: int,
              window: LoadWindow | None = None, claim_order: list[Column] | None = None,
              stop_after: str | None = None, reports: DataFrame | None = None) -> DataFrame:
    """Load dimensions and facts from source rows at or above ``threshold``.

    Order of writes: new dimension members, calendar days, the staging table,
    the key check, new facts, the emptied staging table, then the ledger row
    for ``window`` (if given). ``reports`` are rows of the source table, to load instead
    of those at or above ``threshold``; their ``STAR_COLUMNS`` are enough. Returns the facts this load published, with
    their natural keys.
    """
    for name in ("dim_manufacturer", "dim_location", "staging_fact", "fact_bike",
                 "transactions"):
        wh.ensure(name)
    if reports is None:
        source = wh.read("source_bikes")
        reports = source.where((F.col("event_month") >= event_month(F.lit(threshold)))
                               & (F.col("occurred_at") >= F.lit(threshold)))
    reports = wh.materialize(reports.select(*STAR_COLUMNS, *[c for c in reports.columns if c.startswith("claim_")]), "slice")
    order = claim_order or star.default_claim_order()

    manufacturers = wh.read("dim_manufacturer")
    locations = wh.read("dim_location")
    claims = wh.materialize(star.manufacturer_claims(reports, manufacturers, order), "claims")
    claiming = lookup_join(wh.read("source_bikes"), claims, ROW_KEY, "left_semi")
    new_m = wh.materialize(star.new_manufacturers(
        claiming, manufacturers, next_free_id(manufacturers)), "new-manufacturers")
    new_l = wh.materialize(star.new_locations(
        reports, locations, next_free_id(locations), order), "new-locations")
    wh.append("dim_manufacturer", new_m)
    wh.append("dim_location", new_l)
    _check_stop(stop_after, "dimensions")

    span = reports.agg(F.min(utc_date(F.col("occurred_at"))).alias("lo"), F.max(utc_date(F.col("occurred_at"))).alias("hi"),
                       F.collect_set(event_month(F.col("occurred_at"))).alias("months")).first()
    extend_calendar_to(spark, wh, span["lo"], span["hi"])
    _check_stop(stop_after, "calendar")

    manufacturers = wh.read("dim_manufacturer")
    locations = wh.read("dim_location")
    staged = star.resolve_fact_keys(reports, manufacturers, locations)
    wh.overwrite("staging_fact", staged.withColumn("id", F.lit(None).cast("long")))
    _check_stop(stop_after, "staging")

    staged = wh.read("staging_fact")
    missing = star.check_foreign_keys(staged, manufacturers, locations, wh.read("dim_date"))
    if not missing.isEmpty():
        raise LoadFailed("staged facts reference missing dimension members")

    published = wh.read("fact_bike").where(_month_filter(span["months"]))
    fresh = staged.join(published.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    numbered = wh.materialize(assign_ids(fresh.drop("id"), REPORT_KEY, wh.next_id("fact_bike")),
                              "new-facts")
    top = numbered.agg(F.max("id").alias("m")).first()["m"]
    if top is not None:
        wh.reserve_ids("fact_bike", int(top) + 1)
    wh.append("fact_bike", numbered)
    _check_stop(stop_after, "facts")

    wh.overwrite("staging_fact", wh.empty("staging_fact"))
    _check_stop(stop_after, "staging_emptied")

    if window is not None:
        record_windows(spark, wh, [window])
    _check_stop(stop_after, "ledger")
    return facts_with_natural_keys(numbered, manufacturers, locations)


def facts_with_natural_keys(facts: DataFrame, manufacturers: DataFrame,
                            locations: DataFrame) -> DataFrame:
    """Facts with the natural keys of the members they refer to."""
    m = manufacturers.select(F.col("id").alias("manufacturer_key"), "manufacturer_name")
    loc = locations.select(F.col("id").alias("location_key"), "postal")
    out = lookup_join(facts.select("title", "occurred_at", "manufacturer_key", "location_key",
                                   "date_key", "model"), m, "manufacturer_key", "left")
    out = lookup_join(out, loc, "location_key", "left")
    return out.select("title", "occurred_at", "manufacturer_name", "postal", "date_key", "model")


def record_windows(spark: SparkSession, wh: Warehouse, windows: list[LoadWindow] | DataFrame
                   ) -> None:
    """Append successful ledger rows for windows not yet recorded, last."""
    wh.ensure("transactions")
    ledger = wh.read("transactions")
    if isinstance(windows, list):
        frame = spark.createDataFrame([(w.loaded_from, w.loaded_until) for w in windows],
                                      "loaded_from long, loaded_until long")
    else:
        frame = windows
    fresh = frame.dropDuplicates(["loaded_from", "loaded_until"]).join(
        ledger.where(F.col("success")).select("loaded_from", "loaded_until"),
        ["loaded_from", "loaded_until"], "left_anti")
    base = next_free_id(ledger)
    rows = wh.materialize(assign_ids(fresh, ["loaded_from", "loaded_until"], base)
                          .withColumn("success", F.lit(True)), "ledger-rows")
    wh.append("transactions", rows)


def current_facts(wh: Warehouse) -> DataFrame:
    """Every published fact with the natural keys of its members."""
    return facts_with_natural_keys(wh.read("fact_bike"), wh.read("dim_manufacturer"),
                                   wh.read("dim_location"))


def publish_missing(spark: SparkSession, wh: Warehouse, reports: DataFrame | None = None) -> DataFrame:
    """Publish stored reports that are no facts yet, wherever the watermark stands.

    What is missing is found by key, month by month, not by time. ``reports`` limits the
    search to some source rows. Returns the new facts with their natural keys.
    """
    if reports is None:
        wh.ensure("fact_bike")
        key = ["event_month", *REPORT_KEY]
        facts = wh.read("fact_bike").select(*key)
        count = facts.count()
        reports = wh.read("source_bikes").join(hashed(facts, count, wh.expect(count)), key, "left_anti")
    return load_star(spark, wh, 0, claim_order=[F.col("landed_file"), F.col("position")], reports=reports)


# ------------------------------------------------------------ scheduled runs

def seed_ledger(wh: Warehouse, ledger: DataFrame | None) -> None:
    """Start the warehouse's ledger from an existing ledger table."""
    wh.ensure("transactions")
    if ledger is not None and wh.is_empty("transactions"):
        wh.append("transactions", ledger)


def run_scheduled_load(spark: SparkSession, inputs: Inputs, wh: Warehouse, window: LoadWindow,
                       time_added: dt.datetime | None = None,
                       stop_after: str | None = None) -> DataFrame:
    """One scheduled run: ingest its window, load the star, record the window.

    The load threshold is the lower of the watermark and the window start,
    so reports that landed late, below the watermark, are still published.
    """
    ingest_window(spark, inputs, wh, window, time_added)
    threshold = min(watermark_value(wh.read("transactions")), window.loaded_from)
    return load_star(spark, wh, threshold, window, stop_after=stop_after)


def load_windows_one_by_one(spark: SparkSession, inputs: Inputs, wh: Warehouse,
                            windows: list[LoadWindow],
                            time_added: dt.datetime | None = None) -> list[DataFrame]:
    """Run the scheduled load for each window in turn (the sequential schedule)."""
    return [run_scheduled_load(spark, inputs, wh, w, time_added) for w in windows]


# -------------------------------------------------------- many windows at once

def first_covering_window(reports: DataFrame, windows: DataFrame) -> DataFrame:
    """Tag each report with the first window (by ``rank``) whose range holds it.

    ``windows`` has ``rank``, ``loaded_from`` and ``loaded_until``. The windows that touch
    a five-day bucket become one list, so each report meets one row of a small
    table and picks its window there; reports themselves are not shuffled.
    Reports in no window are dropped.
    """
    bucket_of = lambda t: F.floor((t - F.lit(WINDOW_ANCHOR)) / WINDOW_SECONDS).cast("long")
    buckets = F.explode(F.sequence(bucket_of(F.col("loaded_from")), bucket_of(F.col("loaded_until") - 1)))
    lists = (windows.where("loaded_from < loaded_until").withColumn("_bucket", buckets).groupBy("_bucket")
             .agg(F.collect_list(F.struct("rank", "loaded_from", "loaded_until")).alias("_windows")))
    met = lookup_join(reports.withColumn("_bucket", bucket_of(F.col("occurred_at"))), lists, "_bucket", "inner")
    holding = F.filter("_windows", lambda w: (w["loaded_from"] <= F.col("occurred_at")) & (F.col("occurred_at") < w["loaded_until"]))
    return (met.withColumn("claim_rank", F.array_min(F.transform(holding, lambda w: w["rank"])))
            .where(F.col("claim_rank").isNotNull()).drop("_bucket", "_windows"))


def load_windows_in_one_job(spark: SparkSession, inputs: Inputs, wh: Warehouse,
                            windows: DataFrame, time_added: dt.datetime | None = None
                            ) -> DataFrame:
    """Load many windows in one pass, with the result of loading them in order.

    ``windows`` holds ``rank`` (the order runs are taken in), ``loaded_from``
    and ``loaded_until``. A report is loaded when some window holds it; the
    first such window decides which load claims its dimension members, then
    the scheduled window of the event and arrival order, as in sequential
    loading. Every distinct window gets one ledger row, empty ones included.
    """
    windows = wh.materialize(windows, "windows")
    bounds = windows.agg(F.min("loaded_from").alias("lo"),
                         F.max("loaded_until").alias("hi")).first()
    if bounds["lo"] is None:
        record_windows(spark, wh, windows.select("loaded_from", "loaded_until"))
        return wh.empty("fact_bike").select("title", "occurred_at").limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])

    def in_some_window(rows: DataFrame) -> DataFrame:
        timed = first_covering_window(rows.where(F.col("occurred_at").isNotNull()), windows)
        return timed.drop("claim_rank").unionByName(rows.where(F.col("occurred_at").isNull()))

    ingest(spark, inputs, wh, in_some_window, months_between(lo, hi), time_added)

    source = wh.read("source_bikes").where(F.col("event_month").isin(months_between(lo, hi)))
    tagged = first_covering_window(source.where((F.col("occurred_at") >= lo)
                                                & (F.col("occurred_at") < hi)), windows)
    order = [F.col("claim_rank"), window_start(F.col("occurred_at")), F.col("landed_file"),
             F.col("position")]
    published = load_star(spark, wh, lo, None, order, reports=tagged)
    record_windows(spark, wh, windows.select("loaded_from", "loaded_until"))
    return published


def backfill(spark: SparkSession, inputs: Inputs, wh: Warehouse, first_start: int = WINDOW_ANCHOR,
             end: int = BACKFILL_END, time_added: dt.datetime | None = None) -> DataFrame:
    """Load every scheduled five-day window from ``first_start`` while before ``end``."""
    count = max(0, -(-(end - first_start) // WINDOW_SECONDS))
    windows = spark.range(count).select(
        F.col("id").alias("rank"),
        (F.lit(first_start) + F.col("id") * WINDOW_SECONDS).alias("loaded_from"),
        (F.lit(first_start) + (F.col("id") + 1) * WINDOW_SECONDS).alias("loaded_until"))
    return load_windows_in_one_job(spark, inputs, wh, windows, time_added)


def replay_runs(spark: SparkSession, inputs: Inputs, wh: Warehouse,
                time_added: dt.datetime | None = None) -> DataFrame:
    """Replay the run log in order of run time, then run id, in one job.

    Runs whose time does not parse are noted as skipped. Each parsed run's window
    is loaded on the state the earlier runs left; since every load's
    threshold is the lower of the watermark and its window start, this is
    loading the union of the windows with members claimed in run order.
    """
    parsed_runs = parse_run_times(inputs.load_runs)
    skipped = parsed_runs.where(~F.col("parsed")).join(wh.read("skipped_runs"), "run_id", "left_anti")
    wh.append("skipped_runs", wh.materialize(skipped.select("run_id").join(inputs.load_runs, "run_id"), "skipped"))
    ordered = parsed_runs.where(F.col("parsed")).withColumn(
        "rank", F.row_number().over(Window.orderBy("run_epoch", "run_id")))
    return load_windows_in_one_job(spark, inputs, wh,
                                   ordered.select("rank", "loaded_from", "loaded_until"),
                                   time_added)
