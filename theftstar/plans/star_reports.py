"""Reports over loaded thefts: the star that backfilling every window writes.

Each function takes a session and the input folder, builds (once per
session) the warehouse loaded with every scheduled window since 2018-01-01,
and reads its fact, dimension, calendar and source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.functions.times import event_month
from theftstar.operators import analytics, detail_audits, outlook
from theftstar.operators.validate import REPORT_KEY
from theftstar.plans import jobs, shared
from theftstar.plans.intake import Intake
from theftstar.session import work_folder


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.current_facts(shared.loaded_star(spark, folder))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows behind the loaded facts, with the facts' natural keys."""
    wh = shared.loaded_star(spark, folder)
    facts = wh.read("fact_bike").select(*REPORT_KEY, "event_month")
    source = wh.read("source_bikes")
    return source.join(facts, [*REPORT_KEY, "event_month"], "left_semi")


def _total(spark: SparkSession, folder: str) -> int:
    return shared.loaded_star(spark, folder).read("fact_bike").count()


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return shared.loaded_star(spark, folder).read("dim_date")


def thefts_by_manufacturer_location_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts per manufacturer, postal area and month."""
    return analytics.thefts_by_manufacturer_location_month(_facts(spark, folder))


def thefts_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts per ISO weekday, with the calendar's day names and shares."""
    return analytics.thefts_by_weekday(_facts(spark, folder), _calendar(spark, folder),
                                       _total(spark, folder))


def top_manufacturers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten manufacturers with the most loaded thefts in each year."""
    return analytics.top_manufacturers_per_year(_facts(spark, folder))


def postal_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Postal areas ranked by loaded thefts, with their share of all thefts."""
    return analytics.postal_hotspots(_facts(spark, folder), _total(spark, folder))


def theft_rollup_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts per month, per year and in total."""
    return analytics.theft_rollup_year_month(_facts(spark, folder))


def manufacturer_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each manufacturer's share of the year's loaded thefts."""
    return analytics.manufacturer_share_by_year(_facts(spark, folder))


def color_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts per frame colour of the bikes' resolved details."""
    details = Intake(shared.inputs(spark, folder)).details
    return analytics.color_frequency(_reports(spark, folder), details)


def model_age_at_theft(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts by the bike's age in years at the time of theft."""
    return analytics.model_age_at_theft(_reports(spark, folder))


def reporting_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the spread of reporting delays with exact quantiles."""
    return analytics.reporting_delay_stats(_reports(spark, folder))


def rolling_30_day_thefts(spark: SparkSession, folder: str) -> DataFrame:
    """Per postal area and day with thefts, the day's and the trailing 30 days' counts."""
    return analytics.rolling_30_day_thefts(_facts(spark, folder))


def theft_rank_within_city(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturers ranked by loaded thefts within each city."""
    return analytics.theft_rank_within_city(_reports(spark, folder))


def first_theft_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest loaded theft in each postal area."""
    return analytics.first_theft_per_location(_facts(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each manufacturer's loaded thefts against the previous year's."""
    return analytics.year_over_year_change(_facts(spark, folder))


def theft_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of at least three thefts in one postal area, each within a day of the last."""
    return analytics.theft_bursts(_facts(spark, folder))


def thefts_by_local_hour(spark: SparkSession, folder: str,
                         zone: str = "America/Toronto") -> DataFrame:
    """Loaded thefts by local weekday and hour."""
    return analytics.thefts_by_local_hour(_facts(spark, folder), zone)


def theft_grid_density(spark: SparkSession, folder: str, cell: float = 0.01) -> DataFrame:
    """Loaded thefts per cell of a square coordinate grid."""
    return analytics.theft_grid_density(_reports(spark, folder), cell)


def thefts_by_week_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded thefts by the calendar's year, month and week in month."""
    return analytics.thefts_by_week_in_month(_facts(spark, folder), _calendar(spark, folder))


def star_export_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact joined with its manufacturer, location and calendar members."""
    wh = shared.loaded_star(spark, folder)
    return analytics.star_export_wide(wh.read("fact_bike"), wh.read("dim_manufacturer"),
                                      wh.read("dim_location"), wh.read("dim_date"))


def approx_distinct_titles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per month of loaded thefts."""
    return analytics.approx_distinct_titles_per_month(_facts(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile reporting delay per month."""
    return analytics.approx_delay_quantiles(_reports(spark, folder))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """The most stolen frame models among loaded thefts."""
    return analytics.approx_top_models(_facts(spark, folder))


def sample_reports_per_manufacturer(spark: SparkSession, folder: str, per_group: int = 5,
                                    seed: int = 42) -> DataFrame:
    """A repeatable random sample of up to five loaded thefts per manufacturer."""
    return analytics.sample_per_group(_facts(spark, folder), "manufacturer_name", per_group, seed)


def manufacturer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The manufacturer dimension after loading every window."""
    return shared.loaded_star(spark, folder).read("dim_manufacturer")


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension after loading every window."""
    return shared.loaded_star(spark, folder).read("dim_location")


def assign_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded fact's surrogate id."""
    return shared.loaded_star(spark, folder).read("fact_bike").select("title", "occurred_at", "id")


def backfill_all_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The facts published by loading every scheduled window since 2018-01-01."""
    return _facts(spark, folder)


def export_by_month(facts: DataFrame, target: str) -> DataFrame:
    """Write facts below ``target``, one partition per UTC month; the number of rows in each month written.

    Months that ``facts`` has no rows in stay as earlier exports left them.
    """
    dated = facts.withColumn("month", event_month("occurred_at"))
    (dated.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(target))
    written = facts.sparkSession.read.schema(dated.schema).parquet(target)
    return written.join(dated.select("month").distinct(), "month", "left_semi").groupBy("month").agg(F.count("*").alias("facts"))


def monthly_partitioned_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the loaded facts by month to ``target``, or to a new folder; rows per written partition."""
    return export_by_month(_facts(spark, folder), target or work_folder(spark, "monthly-export"))


def double_counted_thefts(spark: SparkSession, folder: str) -> DataFrame:
    """Thefts that the loaded facts hold more than once, under different titles."""
    return detail_audits.double_counted_thefts(_reports(spark, folder))


def forecast_area_thefts(spark: SparkSession, folder: str, first_month: str = "2021-08", months: int = 12) -> DataFrame:
    """Expected thefts per postal area and month from the history before, beside what then happened."""
    return outlook.forecast_area_thefts(_facts(spark, folder), first_month, months)


def near_repeat_thefts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of thefts by distance and days apart, beside the number that chance would give."""
    path = work_folder(spark, "thefts-by-day")
    outlook.thefts_by_place_and_day(_reports(spark, folder)).write.parquet(path)
    return outlook.near_repeat_thefts(spark.read.parquet(path))
