"""What loaded thefts say about the thefts to come: forecasts per area, and thefts that follow others nearby."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theftstar.functions.times import event_month
from theftstar.operators.validate import ROW_KEY

EARTH_KM = 6371.0

#: Thefts per calendar month added to the seasonal counts, so that a short history gives no strong season.
SEASON_PRIOR = 50


def _month_number(month: Column) -> Column:
    """Months since year 0 of a text like 2021-08."""
    return (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1).cast("int")


def forecast_area_thefts(facts: DataFrame, first_month: str = "2021-08", months: int = 12) -> DataFrame:
    """Expected and actual thefts per postal area and month, for areas with thefts before ``first_month``.

    The forecast is the monthly mean of all areas over the last twelve months before ``first_month``, times the
    area's share and the month's season in the last 36: a single area has too few thefts to show its own trend.
    Some thefts will happen in areas that had none so far, about as many as areas had just one. Each
    area's count is lowered for them by the same number below one, which matters only where thefts are few.
    """
    year, month = map(int, first_month.split("-"))
    first = year * 12 + month - 1
    monthly = (facts.groupBy("postal", _month_number(event_month("occurred_at")).alias("number"))
               .agg(F.count("*").alias("thefts")))
    before = monthly.where(F.col("number") < first)
    since = lambda n: F.sum(F.when(F.col("number") >= first - n, F.col("thefts")).otherwise(0))
    areas = before.groupBy("postal").agg(since(12).alias("lately"), since(36).alias("count"))
    lately, every, once, some = areas.agg(F.sum("lately"), F.sum("count"), F.count_if(F.col("count") == 1),
                                          F.count_if(F.col("count") > 0)).first()
    share = F.greatest(F.col("count") - (once / some if some else 0.0), F.lit(0.0)) / (every or 1)
    areas = areas.select("postal", (share * ((lately or 0) / 12)).alias("level"))
    # At most twelve rows.
    season = (before.where(F.col("number") >= first - 36).groupBy((F.col("number") % 12).alias("of_year"))
              .agg(F.sum("thefts").alias("thefts")))
    total = season.agg(F.sum("thefts").alias("total"))
    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))).alias("number")
    season = (total.select("total", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("of_year")).join(season, "of_year", "left")
              .select("of_year", ((F.coalesce("thefts", F.lit(0)) + SEASON_PRIOR) / (F.coalesce("total", F.lit(0)) / 12 + SEASON_PRIOR)).alias("factor")))
    rows = (areas.select("postal", "level", ahead).withColumn("of_year", F.col("number") % 12)
            .join(F.broadcast(season), "of_year").join(monthly, ["postal", "number"], "left"))
    label = F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1)
    return rows.select("postal", label.alias("month"), F.coalesce("thefts", F.lit(0)).alias("thefts"),
                       (F.col("level") * F.col("factor")).alias("forecast"))


def thefts_by_place_and_day(loaded: DataFrame) -> DataFrame:
    """Number of thefts (n) per place and UTC day; a theft under several titles counts once, as first reported."""
    place = F.struct(F.col("address_lat").alias("lat"), F.col("address_lon").alias("lon"))
    thefts = loaded.groupBy("api_url", "occurred_at").agg(F.min_by(place, F.struct(*ROW_KEY)).alias("place"))
    finite = (F.abs("place.lat") < float("inf")) & (F.abs("place.lon") < float("inf"))
    return (thefts.where(finite).groupBy("place", F.floor(F.col("occurred_at") / 86400).alias("day"))
            .agg(F.count("*").alias("n")))


def _places_within(places: DataFrame, km: float) -> DataFrame:
    """Pairs of places (place <= other) at most ``km`` apart, with their distance; each place is also its own partner.

    Places meet in cubes of a grid through the globe, so neither poles nor the date line need care.
    """
    lat, lon = F.radians("place.lat"), F.radians("place.lon")
    side = max(km, 1.0) * 1.001
    axes = [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]
    own = places.select("place", "n", *(F.floor(a / side).alias(c) for a, c in zip(axes, "xyz")))
    near = own
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    pairs = near.join(own.select("x", "y", "z", F.col("place").alias("other"), F.col("n").alias("other_n")), ["x", "y", "z"])
    half = lambda part: F.pow(F.sin((F.radians(f"other.{part}") - F.radians(f"place.{part}")) / 2), 2)
    arc = half("lat") + F.cos(lat) * F.cos(F.radians("other.lat")) * half("lon")
    distance = F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(arc, F.lit(1.0)))), 6)  # to the millimetre
    return (pairs.where("place <= other").withColumn("km", distance).where(F.col("km") <= km)
            .select("place", "other", "n", "other_n", "km"))


def _days_within(left: DataFrame, right: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Join rows with equal keys whose ``day`` and ``other_day`` are at most ``days`` apart."""
    block = lambda day: F.floor(F.col(day) / (days + 1))
    left = left.withColumn("block", F.explode(F.sequence(block("day") - 1, block("day") + 1)))
    return (left.join(right.withColumn("block", block("other_day")), [*keys, "block"])
            .withColumn("apart", F.abs(F.col("day") - F.col("other_day"))).where(F.col("apart") <= days))


def _thefts_around(near: DataFrame, by_day: DataFrame) -> DataFrame:
    """Thefts (other_n) per place, distance band and ``other_day``, the place's own apart (``same``).

    However many places lie around one, they give it one row per band and day.
    """
    others = by_day.select(F.col("place").alias("other"), F.col("day").alias("other_day"), F.col("n").alias("other_n"))
    return (near.select("place", "other", "km_to").join(others, "other")
            .groupBy("place", "km_to", F.expr("place = other").alias("same"), "other_day").agg(F.sum("other_n").alias("other_n")))


def _band(value: str, bounds: Sequence[int]) -> Column:
    return F.coalesce(*(F.when(F.col(value) <= b, b) for b in sorted(bounds))).cast("int")


def near_repeat_thefts(by_day: DataFrame, km_bounds: Sequence[int] = (0, 1, 2, 5),
                       day_bounds: Sequence[int] = (7, 14, 21, 28)) -> DataFrame:
    """Pairs of thefts by distance and days apart, beside the number if places and days had nothing to do with each other.

    ``by_day`` counts thefts per place and day. Pairs are counted from these numbers, never listed, so a
    place with very many thefts costs one row per day.
    """
    within = F.expr("n * (n - 1) div 2")
    across = F.col("n") * F.col("other_n")
    total = lambda pairs: F.sum(pairs).alias("pairs")

    places = by_day.groupBy("place").agg(F.sum("n").alias("n"))
    near = _places_within(places, max(km_bounds)).withColumn("km_to", _band("km", km_bounds))
    by_km = near.groupBy("km_to").agg(total(F.when(F.expr("place = other"), within).otherwise(across)))

    days = by_day.groupBy("day").agg(F.sum("n").alias("n"))
    later = days.select(F.col("day").alias("other_day"), F.col("n").alias("other_n"))
    close = _days_within(days, later, [], max(day_bounds)).where("day <= other_day")
    by_days = close.groupBy(_band("apart", day_bounds).alias("days_to")).agg(total(F.when(F.expr("apart = 0"), within).otherwise(across)))

    both = _days_within(by_day, _thefts_around(near, by_day), ["place"], max(day_bounds))
    both = (both.where("not same or day <= other_day").groupBy("km_to", _band("apart", day_bounds).alias("days_to"))
            .agg(total(F.when(F.expr("same and apart = 0"), within).otherwise(across))))

    bands = (by_day.agg(F.sum("n").alias("n")).select(within.alias("all"), F.explode(F.lit(list(km_bounds))).alias("km_to"))
             .select("*", F.explode(F.lit(list(day_bounds))).alias("days_to")))
    found = (bands.join(both, ["km_to", "days_to"], "left")
             .join(by_km.withColumnRenamed("pairs", "km_pairs"), "km_to", "left")
             .join(by_days.withColumnRenamed("pairs", "day_pairs"), "days_to", "left"))
    expected = F.col("km_pairs").cast("double") * F.col("day_pairs") / F.nullif("all", F.lit(0))
    return found.select("km_to", "days_to", F.coalesce("pairs", F.lit(0)).alias("pairs"),
                        F.coalesce(expected, F.lit(0.0)).alias("expected"))
