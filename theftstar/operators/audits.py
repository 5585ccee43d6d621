"""Reports on the raw inputs and the validation outcome, for data curation.

Each takes DataFrames and returns a DataFrame; all are grouped aggregates or
joins on keys, so each task pre-aggregates its rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftstar.functions.text import normalise_name, parse_address, title_prefixes, title_tokens
from theftstar.functions.times import WINDOW_SECONDS, landed_window, window_start
from theftstar.operators.joins import lookup_join
from theftstar.operators.validate import REASONS, ROW_KEY, is_kind


def filter_window(parsed: DataFrame, window_from: int, window_until: int) -> DataFrame:
    """Feed rows with window_from <= occurred_at < window_until."""
    t = F.col("occurred_at")
    return parsed.where((t >= F.lit(window_from)) & (t < F.lit(window_until))).select(
        *ROW_KEY, "id", "occurred_at")


def filter_since(parsed: DataFrame, since: int) -> DataFrame:
    """Feed rows with occurred_at >= since, with no upper bound."""
    return parsed.where(F.col("occurred_at") >= F.lit(since)).select(*ROW_KEY, "id", "occurred_at")


def filter_kind(parsed: DataFrame, kind: str = "theft") -> DataFrame:
    """Feed rows whose type, stripped and lower-cased, is ``kind``."""
    return parsed.where(is_kind(F.col("type"), kind)).select(*ROW_KEY, "id", "type")


def filter_proximity(accepted: DataFrame, centre_lat: float, centre_lon: float,
                     half_width: float) -> DataFrame:
    """Accepted reports inside a square box of degrees around a centre, bounds included."""
    lat, lon = F.col("address_lat"), F.col("address_lon")
    inside = (lat.between(centre_lat - half_width, centre_lat + half_width)
              & lon.between(centre_lon - half_width, centre_lon + half_width))
    return accepted.where(inside).select("title", "occurred_at", "address_postal",
                                         "address_lat", "address_lon")


def addresses(parsed: DataFrame) -> DataFrame:
    """Each non-null address split as the source layer stores it."""
    a = parse_address(F.col("address"))
    return parsed.where(F.col("address").isNotNull()).select(
        *ROW_KEY, "address", a["three_parts"].alias("three_parts"), a["city"].alias("city"),
        a["postal"].alias("postal"), a["country"].alias("country"))


def tokens_of_titles(parsed: DataFrame) -> DataFrame:
    """Each non-null title split into words, a leading model year dropped."""
    t = title_tokens(F.col("title"))
    return parsed.where(F.col("title").isNotNull()).select(
        *ROW_KEY, t["tokens"].alias("tokens"), t["year_dropped"].alias("year_dropped"))


def colour_texts(details: DataFrame) -> DataFrame:
    """Each resolved detail's colour list joined by commas."""
    return details.where(F.col("frame_colors").isNotNull()).select(
        "api_url", F.array_join("frame_colors", ",").alias("model_color"))


def manufacturer_exists(details: DataFrame, aliases: DataFrame) -> DataFrame:
    """Whether each distinct manufacturer string of the details is a catalogue alias."""
    names = (details.where(F.col("manufacturer_name").isNotNull())
             .groupBy("manufacturer_name").agg(F.count(F.lit(1)).alias("bikes")))
    a = aliases.select(F.col("alias").alias("_alias"), "catalog_id")
    out = lookup_join(names.withColumn("_alias", normalise_name(F.col("manufacturer_name"))),
                      a, "_alias", "left")
    return out.select("manufacturer_name", "bikes",
                      F.col("catalog_id").isNotNull().alias("exists"), "catalog_id")


def manufacturer_from_title(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """The catalogue entry named by each title's shortest matching word prefix.

    Titles are made distinct first. Every prefix up to the longest alias's
    length is tried at once: prefixes are exploded and matched by an
    equi-join against the (broadcast) alias table, and the smallest matching
    prefix wins per title. Only its length goes through the aggregate, which
    therefore needs no sort; the entry is looked up again afterwards. Titles
    with no match get nulls.
    """
    longest = aliases.agg(F.max(F.length("alias")).alias("m")).first()["m"] or 0
    titles = parsed.where(F.col("title").isNotNull()).select("title").distinct()
    tokens = title_tokens(F.col("title"))["tokens"]
    tried = titles.select("title", F.explode_outer(title_prefixes(tokens, longest)).alias("p")).select(
        "title", F.col("p.n").alias("n"), F.col("p.text").alias("_alias"))
    a = aliases.select(F.col("alias").alias("_alias"), "catalog_id",
                       F.col("name").alias("manufacturer_name"))
    matched = lookup_join(tried, a.select("_alias", F.lit(True).alias("known")), "_alias", "left")
    best = matched.groupBy("title").agg(F.min(F.when(F.col("known"), F.col("n"))).alias("n"))
    named = best.withColumn("_alias", normalise_name(F.array_join(F.slice(tokens, 1, F.col("n")), " ")))
    return lookup_join(named, a, "_alias", "left").select(
        "title", "catalog_id", "manufacturer_name", F.col("n").cast("int").alias("prefix_tokens"))


def detail_fetch_conflicts(details: DataFrame) -> DataFrame:
    """URLs whose fetched bodies differ between fetches."""
    return (details.groupBy("api_url").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("body").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
        .where(F.col("versions") >= 2))


def resend_edits(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upstream ids sent more than once, and whether the copies differ."""
    rows = parsed.where(F.col("id").isNotNull()).select(*ROW_KEY, "id").join(
        feed.select(*ROW_KEY, "record"), ROW_KEY)
    return (rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("record").alias("versions"),
        F.min("landed_file").alias("first_file"), F.max("landed_file").alias("last_file"))
        .where(F.col("copies") >= 2)
        .select("id", "copies", "versions", (F.col("versions") > 1).alias("edited"),
                "first_file", "last_file"))


def late_arrivals_by_window(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per landing window: rows landed, rows late for their event window, and the worst lag."""
    landed = feed.groupBy(landed_window(F.col("landed_file")).alias("landed_window_from")).agg(
        F.count(F.lit(1)).alias("landed_rows"))
    timed = parsed.where(F.col("occurred_at").isNotNull()).select(
        landed_window(F.col("landed_file")).alias("landed_window_from"),
        window_start(F.col("occurred_at")).alias("event_window"))
    late = (timed.where(F.col("event_window") < F.col("landed_window_from"))
            .groupBy("landed_window_from").agg(
                F.count(F.lit(1)).alias("late_rows"),
                F.max(F.floor((F.col("landed_window_from") - F.col("event_window"))
                              / WINDOW_SECONDS)).cast("long").alias("max_windows_late")))
    return landed.join(late, "landed_window_from", "left").select(
        "landed_window_from", "landed_rows",
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce("max_windows_late", F.lit(0)).cast("long").alias("max_windows_late"))


def late_report_catchup(accepted: DataFrame) -> DataFrame:
    """Accepted reports that landed in a later window than their event's."""
    out = accepted.select(
        "title", "occurred_at", window_start(F.col("occurred_at")).alias("event_window_from"),
        landed_window(F.col("landed_file")).alias("landed_window_from"))
    return out.where(F.col("landed_window_from") > F.col("event_window_from")).withColumn(
        "windows_late", F.floor((F.col("landed_window_from") - F.col("event_window_from"))
                                / WINDOW_SECONDS).cast("long"))


def window_reconciliation(parsed: DataFrame, quarantine: DataFrame, accepted: DataFrame,
                          kind: str = "theft") -> DataFrame:
    """Per event window: every feed row counted once as filtered, rejected or accepted."""
    from theftstar.operators.validate import is_candidate
    outcome = (quarantine.select(*ROW_KEY, "reason")
               .unionByName(accepted.select(*ROW_KEY, F.lit("accepted").alias("reason"))))
    rows = parsed.select(*ROW_KEY, "occurred_at", is_candidate(kind).alias("_cand")).join(
        outcome, ROW_KEY, "left")
    label = F.when(~F.col("_cand"), F.lit("filtered")).otherwise(F.col("reason"))
    counted = rows.select(window_start(F.col("occurred_at")).alias("window_from"),
                          label.alias("label"))
    columns = ["filtered", *REASONS, "accepted"]
    agg = [F.count(F.lit(1)).alias("feed_rows")] + [
        F.count(F.when(F.col("label") == c, 1)).alias(c) for c in columns]
    return counted.groupBy("window_from").agg(*agg)


def duplicate_report_clusters(valid: DataFrame) -> DataFrame:
    """Keys offered by at least two valid candidates, and the copy kept."""
    return (valid.groupBy("title", "occurred_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("id").alias("distinct_ids"),
        F.min(F.struct(*ROW_KEY)).alias("w"))
        .where(F.col("copies") >= 2)
        .select("title", "occurred_at", "copies", "distinct_ids",
                F.col("w.landed_file").alias("winner_file"),
                F.col("w.position").alias("winner_position")))


def unknown_manufacturer_names(quarantine: DataFrame, parsed: DataFrame,
                               details: DataFrame) -> DataFrame:
    """Detail manufacturer strings behind 'unknown_manufacturer' rejects."""
    rejects = quarantine.where(F.col("reason") == "unknown_manufacturer").select(*ROW_KEY)
    named = (rejects.join(parsed.select(*ROW_KEY, "api_url"), ROW_KEY)
             .join(details.select("api_url", "manufacturer_name"), "api_url"))
    return named.groupBy(normalise_name(F.col("manufacturer_name")).alias("name")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("manufacturer_name").alias("spellings"))


def geocode_postal(accepted: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of every postal prefix the accepted reports use."""
    used = accepted.groupBy(F.col("address_postal").alias("postal")).agg(
        F.count(F.lit(1)).alias("reports"))
    g = gazetteer.select("postal", "latitude", "longitude", F.lit(True).alias("_found"))
    out = lookup_join(used, g, "postal", "left")
    return out.select("postal", "reports", F.coalesce("_found", F.lit(False)).alias("found"),
                      "latitude", "longitude")


def unmatched_postal_prefixes(accepted: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Accepted postal prefixes the gazetteer lacks."""
    used = accepted.groupBy(F.col("address_postal").alias("postal")).agg(
        F.count(F.lit(1)).alias("reports"), F.min("address_city").alias("example_city"))
    return lookup_join(used, gazetteer.select("postal"), "postal", "left_anti")


def location_attribute_conflicts(accepted: DataFrame) -> DataFrame:
    """Postal prefixes whose accepted reports name more than one city.

    Cities are made distinct per prefix before collecting them, so the
    collected list is bounded by the number of distinct spellings.
    """
    per_city = accepted.groupBy("address_postal", "address_city").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_city.groupBy(F.col("address_postal").alias("postal")).agg(
        F.sort_array(F.collect_list("address_city")).alias("cities"),
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") >= 2).drop("_k"))
