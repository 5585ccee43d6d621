"""Star-schema operators: new dimension members, fact keys and key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftstar.functions.times import date_key_utc, event_month, window_start
from theftstar.operators.joins import lookup_join
from theftstar.operators.keys import assign_ids

MANUFACTURER_ATTRIBUTES = ["manufacturer_company_url", "manufacturer_frame_maker",
                           "manufacturer_description", "manufacturer_short_name",
                           "manufacturer_slug"]


def default_claim_order() -> list[Column]:
    """Which report claims a new member: earliest scheduled window, then arrival."""
    return [window_start(F.col("occurred_at")), F.col("landed_file"), F.col("position")]


def first_by(frame: DataFrame, key: str, order: list[Column], values: list[Column]) -> DataFrame:
    """For each ``key``, the ``values`` of the row first in ``order``.

    A grouped minimum over a struct that leads with the order, so whole rows
    win (attributes are never mixed between rows) and each task reduces its
    rows before the shuffle, which keeps a hot key cheap.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[v for v in values])
    best = frame.groupBy(key).agg(F.min(packed).alias("_best"))
    names = [frame.select(v).columns[0] for v in values]
    return best.select(key, *[F.col("_best")[n].alias(n) for n in names])


def manufacturer_claims(reports: DataFrame, existing: DataFrame, order: list[Column]) -> DataFrame:
    """Where the reports arrived that each add a manufacturer the dimension lacks, as the first to name it."""
    first = first_by(reports, "manufacturer_name", order, [F.col("landed_file"), F.col("position")])
    return first.join(existing.select("manufacturer_name"), "manufacturer_name", "left_anti").select("landed_file", "position")


def new_manufacturers(reports: DataFrame, existing: DataFrame, base: int,
                      order: list[Column] | None = None) -> DataFrame:
    """Manufacturers the dimension lacks, with attributes and new ids."""
    members = first_by(reports, "manufacturer_name", order or default_claim_order(),
                       [F.col(c) for c in MANUFACTURER_ATTRIBUTES])
    fresh = members.join(existing.select("manufacturer_name"), "manufacturer_name", "left_anti")
    return assign_ids(fresh, ["manufacturer_name"], base)


def new_locations(reports: DataFrame, existing: DataFrame, base: int,
                  order: list[Column] | None = None) -> DataFrame:
    """Postal prefixes the dimension lacks; the first report fixes the attributes."""
    members = first_by(reports.withColumnRenamed("address_postal", "postal"), "postal",
                       order or default_claim_order(),
                       [F.col("address_city").alias("city"),
                        F.col("address_country").alias("country"),
                        F.col("address_lat").alias("lat"), F.col("address_lon").alias("long")])
    fresh = members.join(existing.select("postal"), "postal", "left_anti")
    return assign_ids(fresh, ["postal"], base)


def resolve_fact_keys(reports: DataFrame, manufacturers: DataFrame,
                      locations: DataFrame) -> DataFrame:
    """Facts of the reports: dimension keys by natural key, day key computed.

    Keeps the natural keys beside the surrogate ones. Both dimensions are
    broadcast when they pass the size check.
    """
    m = manufacturers.select(F.col("manufacturer_name"), F.col("id").alias("manufacturer_key"))
    loc = locations.select(F.col("postal").alias("address_postal"),
                           F.col("id").alias("location_key"))
    facts = lookup_join(reports, m, "manufacturer_name", "left")
    facts = lookup_join(facts, loc, "address_postal", "left")
    return facts.select(
        "title", "manufacturer_key", "location_key",
        date_key_utc(F.col("occurred_at")).cast("int").alias("date_key"),
        "model", "occurred_at", event_month(F.col("occurred_at")).alias("event_month"),
        "manufacturer_name", F.col("address_postal").alias("postal"))


def check_foreign_keys(facts: DataFrame, manufacturers: DataFrame, locations: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Facts whose non-null key has no member in its dimension.

    One row per fact and missing key: ``key_name`` and ``key_value``. Null keys
    pass. Each key is checked with an anti-join against its dimension.
    """
    checks = [
        ("manufacturer_key", manufacturers.select(F.col("id").alias("_k"))),
        ("location_key", locations.select(F.col("id").alias("_k"))),
        ("date_key", calendar.select(F.col("id").cast("long").alias("_k"))),
    ]
    found = None
    for key_name, members in checks:
        keyed = facts.where(F.col(key_name).isNotNull()).select(
            "title", "occurred_at", F.lit(key_name).alias("key_name"),
            F.col(key_name).cast("long").alias("_k"))
        missing = lookup_join(keyed, members, "_k", "left_anti").select(
            "title", "occurred_at", "key_name", F.col("_k").alias("key_value"))
        found = missing if found is None else found.unionByName(missing)
    return found
