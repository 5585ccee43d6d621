"""The calendar dimension: one row per day with formats, parts and names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.functions.times import day_key

# Default range of the calendar, both ends included.
DEFAULT_FIRST_DAY = dt.date(2008, 1, 1)
DEFAULT_LAST_DAY = dt.date(2021, 12, 31)

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# English day names, Monday first (ISO weekday 1 to 7).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_weekday(d) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def week_in_month(d) -> Column:
    """ISO week of the day minus ISO week of the month's first day, plus one.

    Kept as the warehouse defines it: around New Year the ISO week wraps, so
    the value can be negative (late December) or large (early January).
    """
    return F.weekofyear(d) - F.weekofyear(F.trunc(d, "month")) + 1


def calendar_columns(day: Column) -> list[Column]:
    """The sixteen calendar columns for a ``date`` column."""
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(day))
    day_name = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), iso_weekday(day))
    return [
        day_key(day).cast("int").alias("id"),
        day.cast("timestamp_ntz").alias("date"),
        F.date_format(day, "MM/dd/yyyy").alias("date_us_format"),
        F.date_format(day, "M/d/yyyy").alias("date_us_short_format"),
        F.date_format(day, "yyyy-MM-dd").alias("date_iso_format"),
        F.year(day).alias("num_year"),
        F.month(day).alias("num_month_in_year"),
        F.weekofyear(day).alias("num_week_in_year"),
        week_in_month(day).alias("num_week_in_month"),
        F.dayofyear(day).alias("num_day_in_year"),
        F.dayofmonth(day).alias("num_day_in_month"),
        iso_weekday(day).alias("num_day_in_week"),
        month_name.alias("name_month_en"),
        F.substring(month_name, 1, 3).alias("name_month_abbreviated_en"),
        day_name.alias("name_day_en"),
        F.substring(day_name, 1, 2).alias("name_day_abbreviated_en"),
    ]


def days_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One ``day`` row per date from ``first`` to ``last`` inclusive.

    Days are generated by ``range`` over unix-day numbers, so a long range is
    spread over partitions instead of exploding one array in one task.
    """
    epoch = dt.date(1970, 1, 1)
    frame = spark.range((first - epoch).days, (last - epoch).days + 1)
    return frame.select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))


def build_calendar(spark: SparkSession, first: dt.date = DEFAULT_FIRST_DAY,
                   last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """The calendar dimension for every day from ``first`` to ``last``."""
    return days_between(spark, first, last).select(*calendar_columns(F.col("day")))
