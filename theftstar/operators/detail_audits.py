"""Reports on bike details over time: their versions, outdated ones, and ones still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theftstar.operators.validate import REPORT_KEY, ROW_KEY, is_candidate
from theftstar.schemas import DETAIL_KEYS
from theftstar.sources.details import parse_detail_body


def stale_detail_fetches(accepted: DataFrame, fetches: DataFrame) -> DataFrame:
    """Accepted reports whose latest detail was fetched before the report's last update."""
    latest = fetches.groupBy("api_url").agg(F.max("fetched_at").alias("fetched_at"))
    # unix_seconds rounds down, so half a second before the update still counts as earlier.
    return (accepted.join(latest, "api_url").where(F.unix_seconds("fetched_at") < F.col("updated_at"))
            .select(*REPORT_KEY, "api_url", "fetched_at", "updated_at"))


def model_year_mismatch(accepted: DataFrame) -> DataFrame:
    """Accepted reports whose title starts with a model year (1900 to 2099) other than the detail's."""
    year = F.regexp_extract("title", r"\A((?:19|20)[0-9]{2})(?: |\z)", 1).try_cast("int")
    return (accepted.withColumn("title_year", year).where(F.col("title_year") != F.col("model_year"))
            .select(*REPORT_KEY, "title_year", "model_year", "api_url"))


def double_counted_thefts(loaded: DataFrame) -> DataFrame:
    """Thefts held as several facts: loaded reports of one bike at one time under different titles."""
    in_order = F.array_sort(F.collect_list(F.struct(*ROW_KEY, "title")))
    return (loaded.groupBy("api_url", "occurred_at").agg(F.count("*").alias("facts"), in_order.alias("reports"))
            .where("facts > 1").select("api_url", "occurred_at", "facts", F.col("reports.title").alias("titles")))


def details_to_fetch(parsed: DataFrame, details: DataFrame, kind: str = "theft") -> DataFrame:
    """Detail URLs of candidate reports that were never fetched, are unusable, or are older than a report.

    Candidates are first reduced to one row per URL, so a URL named very often costs one row per task.
    """
    wanted = (parsed.where(is_candidate(kind) & F.col("api_url").isNotNull()).groupBy("api_url")
              .agg(F.count("*").alias("records"), F.max("updated_at").alias("last_updated_at")))
    usable = F.col("ok") & (F.size("absent_keys") == 0) & F.col("manufacturer_name").isNotNull() & F.col("frame_colors").isNotNull()
    reason = (F.when(F.col("fetched_at").isNull(), "missing").when(~F.coalesce(usable, F.lit(False)), "unusable")
              .when(F.unix_seconds("fetched_at") < F.col("last_updated_at"), "outdated"))
    return (wanted.join(details, "api_url", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("api_url", "reason", "records", "last_updated_at", "fetched_at"))


def bike_detail_history(fetches: DataFrame) -> DataFrame:
    """Every version of each bike's details, with the time from which until which it was the last known.

    Fetches without a ``bikes`` object are passed over. A version is a run of fetches with equal
    values; values that return later start a new one.
    """
    parsed = parse_detail_body(fetches.dropDuplicates(["api_url", "fetched_at"])).where("ok")
    in_time = Window.partitionBy("api_url").orderBy("fetched_at")
    values = F.struct(*DETAIL_KEYS)
    before = F.lag(values).over(in_time)
    starts = F.when(before.isNull() | ~values.eqNullSafe(before), 1).otherwise(0)
    numbered = parsed.withColumn("_starts", starts).withColumn("_version", F.sum("_starts").over(in_time))
    versions = numbered.groupBy("api_url", "_version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"), F.min_by(values, "fetched_at").alias("v"))
    until = F.lead("valid_from").over(Window.partitionBy("api_url").orderBy("valid_from"))
    return versions.select("api_url", "valid_from", until.alias("valid_until"), "fetches", "v.*")
