"""Bike detail responses: the fetch log reduced to one parsed detail per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftstar.schemas import DETAIL_BODY, DETAIL_KEYS
from theftstar.sources.feed import INTEGER_TYPES, json_object, json_string, variant_type


def latest_fetch(details: DataFrame) -> DataFrame:
    """The latest fetch per URL: ``api_url``, ``fetched_at``, ``body``.

    A plain grouped aggregate, so each task combines its own rows before the
    shuffle; a URL fetched very often costs one row per task, not one task.
    """
    return details.groupBy("api_url").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )


def parse_detail_body(frame: DataFrame) -> DataFrame:
    """Parse ``body`` into the bike fields; keeps the other columns."""
    others = [c for c in frame.columns if c != "body"]
    step = frame.select(
        *others, "body",
        json_object("body", DETAIL_BODY)["bikes"].alias("_bikes"),
    )
    bikes = F.col("_bikes")
    ok = F.coalesce(variant_type(bikes).startswith("OBJECT"), F.lit(False))
    values = {key: F.variant_get(bikes, f"$.{key}", "variant") for key in DETAIL_KEYS}

    year_v = values["year"]
    year_text = json_string(year_v)
    year = (F.when(variant_type(year_v).isin(INTEGER_TYPES), F.try_variant_get(year_v, "$", "int"))
            .when(year_text.rlike(r"\A[0-9]+\z"), year_text.try_cast("int")))
    colors_v = values["frame_colors"]
    colors = F.when(variant_type(colors_v).startswith("ARRAY"),
                    F.try_variant_get(colors_v, "$", "array<string>"))
    absent = F.filter(F.array(*[F.when(values[k].isNull(), F.lit(k)) for k in DETAIL_KEYS]),
                      lambda k: k.isNotNull())
    return step.select(
        *others, "body",
        ok.alias("ok"),
        F.when(ok, json_string(values["manufacturer_name"])).alias("manufacturer_name"),
        F.when(ok, json_string(values["frame_model"])).alias("frame_model"),
        F.when(ok, year).alias("year"),
        F.when(ok, colors).alias("frame_colors"),
        F.when(ok, absent).alias("absent_keys"),
    )


def resolve_bike_details(details: DataFrame, keep_body: bool = False) -> DataFrame:
    """One parsed bike detail per URL, the latest fetch winning.

    The latest row wins even when its body is broken; ``ok`` tells whether the
    body holds a ``bikes`` object. ``year`` accepts a JSON integer or a string
    of ASCII digits.
    """
    parsed = parse_detail_body(latest_fetch(details))
    return parsed if keep_body else parsed.drop("body")


def details_known_at(details: DataFrame, wanted: DataFrame) -> DataFrame:
    """What was known of each bike at given times: one parsed detail per (api_url, known_at) of ``wanted``.

    Times are epoch seconds at which reports are judged, so few; a fetch counts from the first wanted time of
    its URL that is not before it. Fetches are first reduced to one per URL and such time, which
    keeps a URL fetched very often small before they are gathered. All steps after the join need the rows
    of a URL together, so the bodies are moved once. Times without any earlier fetch give no row.
    """
    times = wanted.where(F.col("api_url").isNotNull()).groupBy("api_url").agg(F.array_sort(F.collect_set("known_at")).alias("times"))
    later = F.filter("times", lambda t: t * 1_000_000 >= F.unix_micros("fetched_at"))
    first_known = (details.join(times, "api_url").withColumn("known_at", F.get(later, 0)).where(F.col("known_at").isNotNull())
                   .groupBy("api_url", "times", "known_at").agg(F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body")))
    gathered = first_known.groupBy("api_url", "times").agg(F.collect_list(F.struct("fetched_at", "body", "known_at")).alias("fetches"))
    every = gathered.select("api_url", "fetches", F.explode("times").alias("known_at"))
    latest = F.array_max(F.filter("fetches", lambda f: f["known_at"] <= F.col("known_at")))
    known = every.select("api_url", "known_at", latest.alias("latest")).where(F.col("latest").isNotNull())
    return parse_detail_body(known.select("api_url", "known_at", "latest.fetched_at", "latest.body")).drop("body")
