"""Validation of candidate reports: enrichment, reject reasons and dedupe.

A feed row is a candidate when it did not parse, has no ``type`` key, or its
type is the wanted kind. Each candidate is enriched with its bike detail and
catalogue entry and gets the first reject reason that applies, in this order:

1. ``malformed``: unparsed, a key absent, no detail URL or row, a broken
   detail, a detail key absent, or no manufacturer name or colour list;
2. ``missing_required``: no title, ``occurred_at`` or ``updated_at``;
3. ``unknown_manufacturer``: the detail's name is not a catalogue alias;
4. ``missing_postal``: no address of exactly three comma-separated parts;
5. ``too_long``: a catalogue value or address part wider than its column;
6. ``duplicate``: an earlier valid candidate (in arrival order) or a stored
   report has the same ``(title, occurred_at)``.

Rejected rows keep no key: only valid rows compete in the dedupe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftstar.functions.text import join_colors, normalise_name, parse_address
from theftstar.functions.times import event_month
from theftstar.operators.joins import lookup_join
from theftstar.sources.catalog import ENTRY_FIELDS, FIELD_WIDTHS
from theftstar.sources.details import details_known_at

REASONS = ["malformed", "missing_required", "unknown_manufacturer", "missing_postal",
           "too_long", "duplicate"]
# Widest city or country the location dimension stores.
ADDRESS_PART_WIDTH = 255
REPORT_KEY = ["title", "occurred_at"]
ROW_KEY = ["landed_file", "position"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_kind(type_column, kind: str = "theft") -> Column:
    """True when the incident type, stripped and lower-cased, is ``kind``."""
    return _true(normalise_name(type_column) == F.lower(F.lit(kind)))


def is_candidate(kind: str = "theft") -> Column:
    """Unparsed rows, rows without a ``type`` key, and rows of the kind."""
    return (~F.col("parsed") | _true(F.array_contains("absent_keys", "type"))
            | is_kind(F.col("type"), kind))


def _with_details(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Left join on the detail URL.

    Rows without a URL get keys of their own that no URL equals, so that they
    spread over all tasks instead of meeting in one.
    """
    nowhere = F.concat(F.lit("\0"), F.col("landed_file"), F.lit(":"), F.col("position"))
    return (candidates.withColumn("_url", F.coalesce("api_url", nowhere))
            .join(details, F.col("_url") == F.col("_detail_url"), "left").drop("_url", "_detail_url"))


def classify(candidates: DataFrame, details: DataFrame, aliases: DataFrame) -> DataFrame:
    """Enrich candidates and give each the first reason among 1-5 (or null).

    ``details`` is the per-URL resolved detail table and ``aliases`` the
    catalogue lookup. The detail join shuffles both sides on the URL; the
    alias lookup is small and broadcast after a size check. Of the catalogue
    entry only its ``alias`` is kept, as its long texts would go through every later step.
    """
    d = details.select(
        F.col("api_url").alias("_detail_url"), F.lit(True).alias("has_detail"),
        F.col("ok").alias("detail_ok"), F.col("manufacturer_name").alias("detail_manufacturer"),
        "frame_model", "year", "frame_colors", F.col("absent_keys").alias("detail_absent"))
    joined = _with_details(candidates, d)

    entry_columns = ["catalog_id", "name", "company_url", "frame_maker", "description",
                     "short_name", "slug"]
    a = aliases.select(F.col("alias").alias("_alias"),
                       F.struct(*entry_columns).alias("entry"))
    joined = joined.withColumn("_alias", normalise_name(F.col("detail_manufacturer")))
    joined = lookup_join(joined, a, "_alias", "left").withColumnRenamed("_alias", "alias")
    joined = joined.withColumn("addr", parse_address(F.col("address")))

    entry, addr = F.col("entry"), F.col("addr")
    malformed = (~F.col("parsed") | _true(F.size("absent_keys") > 0) | F.col("api_url").isNull()
                 | F.col("has_detail").isNull() | ~_true(F.col("detail_ok"))
                 | _true(F.size("detail_absent") > 0)
                 | F.col("detail_manufacturer").isNull() | F.col("frame_colors").isNull())
    missing_required = (F.col("title").isNull() | F.col("occurred_at").isNull()
                        | F.col("updated_at").isNull())
    unknown = entry.isNull()
    missing_postal = ~_true(addr["three_parts"])
    too_long = F.lit(False)
    for field, width in FIELD_WIDTHS.items():
        too_long = too_long | _true(F.length(entry[field]) > width)
    for part in ("city", "country"):
        too_long = too_long | _true(F.length(addr[part]) > ADDRESS_PART_WIDTH)
    reason = (F.when(malformed, F.lit("malformed"))
              .when(missing_required, F.lit("missing_required"))
              .when(unknown, F.lit("unknown_manufacturer"))
              .when(missing_postal, F.lit("missing_postal"))
              .when(too_long, F.lit("too_long")))
    return joined.withColumn("reason", reason).drop("entry")


def classify_as_of(candidates: DataFrame, judged_at: DataFrame, fetches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Classify each candidate with the details that were known when it was judged.

    ``judged_at`` gives the time of each row as ``known_at`` in epoch seconds and ``fetches`` is the
    log of detail responses. The time becomes a part of the detail URL for the join.
    """
    at = lambda: F.concat_ws(" ", "known_at", "url")
    timed = candidates.withColumnRenamed("api_url", "url").join(judged_at, ROW_KEY)
    wanted = timed.select(F.col("url").alias("api_url"), "known_at")
    known = details_known_at(fetches, wanted).withColumnRenamed("api_url", "url").withColumn("api_url", at())
    keyed = timed.withColumn("api_url", F.when(F.col("url").isNotNull(), at()))
    return classify(keyed, known, aliases).drop("api_url", "known_at").withColumnRenamed("url", "api_url")


def aliases_by_id(aliases: DataFrame) -> DataFrame:
    """The catalogue lookup with each entry once, under its id as the alias."""
    return aliases.dropDuplicates(["catalog_id"]).withColumn("alias", F.concat(F.lit("#"), "catalog_id"))


def classify_by_title(candidates: DataFrame, details: DataFrame, entries: DataFrame, guesses: DataFrame) -> DataFrame:
    """Classify candidates with the catalogue entry that their title names, whatever their detail says.

    ``entries`` are the ``aliases_by_id`` and ``guesses`` gives the ``catalog_id`` of each title. The title becomes a part of the detail URL for
    the join, so each pair of them has a detail that names the entry by its id.
    """
    pair = lambda: F.concat_ws("\0", "url", "title")
    titled = candidates.withColumnRenamed("api_url", "url")
    named = (titled.where(F.col("url").isNotNull()).select("url", "title").distinct()
             .join(details.withColumnRenamed("api_url", "url"), "url")
             .join(guesses.select("title", "catalog_id"), "title", "left")
             .withColumn("manufacturer_name", F.concat(F.lit("#"), F.coalesce(F.col("catalog_id").cast("string"), F.lit(""))))
             .withColumn("api_url", pair()))
    keyed = titled.withColumn("api_url", F.when(F.col("url").isNotNull(), pair()))
    return classify(keyed, named, entries).drop("api_url").withColumnRenamed("url", "api_url")


def first_valid(classified: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """The row and report key of each report to accept: its valid row first in arrival order.

    Keys already stored have none. A grouped minimum combines rows inside each task
    before the shuffle, so a key sent many times does not pile up in one task.
    """
    valid = classified.where(F.col("reason").isNull()).select(*ROW_KEY, *REPORT_KEY)
    if stored_keys is not None:
        valid = valid.join(stored_keys.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    return (valid.groupBy(*REPORT_KEY).agg(F.min(F.struct(*ROW_KEY)).alias("w"))
            .select("w.landed_file", "w.position", *REPORT_KEY))


def mark_duplicates(classified: DataFrame, winners: DataFrame) -> DataFrame:
    """Give valid rows that are not among the ``first_valid`` ones the reason ``duplicate``."""
    settled = classified.join(winners.select(*ROW_KEY, F.lit(True).alias("_winner")), ROW_KEY, "left")
    return (settled.withColumn("reason", F.when(F.col("reason").isNull()
                                                & F.col("_winner").isNull(), F.lit("duplicate"))
                               .otherwise(F.col("reason")))
            .drop("_winner"))


def settle_duplicates(classified: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """Mark valid rows that lose the dedupe as ``duplicate``."""
    return mark_duplicates(classified, first_valid(classified, stored_keys))


def rejected_rows(settled: DataFrame) -> DataFrame:
    """Quarantine rows: where a rejected candidate arrived, its id and reason."""
    return settled.where(F.col("reason").isNotNull()).select(
        *ROW_KEY, "id", "reason", "occurred_at", event_month(F.col("occurred_at")).alias("event_month"))


def accepted_rows(settled: DataFrame) -> DataFrame:
    """The stored form of each accepted report, still without the columns that ``with_lookups`` adds."""
    addr = F.col("addr")
    return settled.where(F.col("reason").isNull()).select(
        *ROW_KEY, *[c for c in settled.columns if c == "report_id"], "api_url", "title", "alias",
        F.col("frame_model").alias("model"), F.col("year").alias("model_year"),
        join_colors(F.col("frame_colors")).alias("model_color"),
        "description",
        addr["city"].alias("address_city"), addr["postal"].alias("address_postal"),
        addr["country"].alias("address_country"),
        "occurred_at", "updated_at", event_month(F.col("occurred_at")).alias("event_month"))


def with_lookups(accepted: DataFrame, gazetteer: DataFrame, aliases: DataFrame) -> DataFrame:
    """Give ``accepted_rows`` their catalogue entry and the coordinates of their postal prefix.

    ``aliases`` is the catalogue lookup the rows were classified with.
    """
    entries = aliases.select("alias", *[F.col(c).alias(f"manufacturer_{c}") for c in ENTRY_FIELDS])
    coordinates = gazetteer.select(F.col("postal").alias("address_postal"),
                                   F.col("latitude").alias("address_lat"),
                                   F.col("longitude").alias("address_lon"))
    return lookup_join(lookup_join(accepted, entries, "alias", "left").drop("alias"), coordinates, "address_postal", "left")
