"""Analytics over loaded thefts.

Inputs are the published facts with their natural keys (``facts``: title,
occurred_at, manufacturer_name, postal, date_key, model) and, where a report
attribute is needed, the source rows behind them (``reports``). Counting is
done by grouped aggregates, which combine rows inside each task before the
shuffle; windows only run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theftstar.functions.calendar import iso_weekday
from theftstar.functions.times import DAY_SECONDS, local_wall_clock, utc_date
from theftstar.operators.joins import lookup_join


def _year(t="occurred_at"):
    return F.year(utc_date(F.col(t)))


def _month_text(t="occurred_at"):
    return F.date_format(utc_date(F.col(t)), "yyyy-MM")


def dense_rank_desc(frame: DataFrame, value: str, partition: list[str] | None = None,
                    name: str = "rank") -> DataFrame:
    """Dense rank of ``value``, largest first, within ``partition``.

    Ranked over the distinct values only, which are few, and joined back;
    a rank over the whole table would need every row in one task.
    """
    partition = partition or []
    distinct = frame.select(*partition, value).distinct()
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    ranked = distinct.withColumn(name, F.dense_rank().over(w).cast("int"))
    return lookup_join(frame, ranked, [*partition, value], "left")


def thefts_by_manufacturer_location_month(facts: DataFrame) -> DataFrame:
    d = utc_date(F.col("occurred_at"))
    return facts.groupBy("manufacturer_name", "postal", F.year(d).alias("year"),
                         F.month(d).alias("month")).agg(F.count(F.lit(1)).alias("thefts"))


def thefts_by_weekday(facts: DataFrame, calendar: DataFrame, total: int) -> DataFrame:
    days = calendar.select(F.col("id").alias("date_key"), "num_day_in_week", "name_day_en")
    counted = lookup_join(facts.select("date_key"), days, "date_key", "left").groupBy(
        "num_day_in_week", "name_day_en").agg(F.count(F.lit(1)).alias("thefts"))
    return counted.withColumn("share", F.col("thefts") / F.lit(total))


def top_manufacturers_per_year(facts: DataFrame, top: int = 10) -> DataFrame:
    counts = facts.groupBy(_year().alias("year"), "manufacturer_name").agg(
        F.count(F.lit(1)).alias("thefts"))
    w = Window.partitionBy("year").orderBy(F.col("thefts").desc(), F.col("manufacturer_name"))
    return (counts.withColumn("theft_rank", F.row_number().over(w).cast("int"))
            .where(F.col("theft_rank") <= top)
            .select("year", "theft_rank", "manufacturer_name", "thefts"))


def postal_hotspots(facts: DataFrame, total: int) -> DataFrame:
    counts = facts.groupBy("postal").agg(F.count(F.lit(1)).alias("thefts"))
    ranked = dense_rank_desc(counts, "thefts", name="theft_rank")
    return ranked.select("postal", "thefts", (F.col("thefts") / F.lit(total)).alias("share"),
                         "theft_rank")


def theft_rollup_year_month(facts: DataFrame) -> DataFrame:
    d = utc_date(F.col("occurred_at"))
    rolled = facts.select(F.year(d).alias("year"), F.month(d).alias("month")).rollup(
        "year", "month").agg(F.count(F.lit(1)).alias("thefts"), F.grouping_id().alias("_g"))
    grain = (F.when(F.col("_g") == 0, F.lit("month")).when(F.col("_g") == 1, F.lit("year"))
             .otherwise(F.lit("all")))
    return rolled.select(grain.alias("grain"), "year", "month", "thefts")


def manufacturer_share_by_year(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy(_year().alias("year"), "manufacturer_name").agg(
        F.count(F.lit(1)).alias("thefts"))
    totals = counts.groupBy("year").agg(F.sum("thefts").alias("_total"))
    return lookup_join(counts, totals, "year", "left").select(
        "year", "manufacturer_name", "thefts", (F.col("thefts") / F.col("_total")).alias("share"))


def color_frequency(reports: DataFrame, details: DataFrame) -> DataFrame:
    """Facts per colour of the bike's resolved detail; a colour counts once per bike."""
    colours = details.select("api_url", "frame_colors")
    joined = reports.select("api_url").join(colours, "api_url")
    return (joined.select(F.explode(F.array_distinct("frame_colors")).alias("color"))
            .where(F.col("color").isNotNull())
            .groupBy("color").agg(F.count(F.lit(1)).alias("thefts")))


def model_age_at_theft(reports: DataFrame) -> DataFrame:
    return (reports.where(F.col("model_year").isNotNull())
            .groupBy((_year() - F.col("model_year")).cast("int").alias("age"))
            .agg(F.count(F.lit(1)).alias("thefts")))


def exact_quantiles(frame: DataFrame, group: str, value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles per group: the smallest v with ceil(q n) values <= v.

    Values are first counted per (group, value), so the running count runs
    over distinct values, not rows; each group's quantile is then the first
    distinct value whose running count reaches its rank.
    """
    hist = frame.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group)))
    aggs = [F.sum("_c").alias("reports"), F.min(value).alias(f"min_{value}"),
            F.max(value).alias(f"max_{value}")]
    for name, q in quantiles.items():
        aggs.append(F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)),
                                 F.col(value))).alias(name))
    return running.groupBy(group).agg(*aggs)


def reporting_delay_stats(reports: DataFrame) -> DataFrame:
    delays = reports.select(_month_text().alias("month"),
                            (F.col("updated_at") - F.col("occurred_at")).alias("delay"))
    stats = exact_quantiles(delays, "month", "delay", {"median_delay": 0.5, "p90_delay": 0.9})
    return stats.select("month", F.col("reports").cast("long"), F.col("min_delay"),
                        "median_delay", "p90_delay", F.col("max_delay"))


def rolling_30_day_thefts(facts: DataFrame) -> DataFrame:
    days = facts.groupBy("postal", F.unix_date(utc_date(F.col("occurred_at"))).alias("_d")).agg(
        F.count(F.lit(1)).alias("thefts"))
    w = Window.partitionBy("postal").orderBy("_d").rangeBetween(-29, 0)
    return days.select("postal", F.date_format(F.date_from_unix_date("_d"), "yyyy-MM-dd").alias("day"),
                       "thefts", F.sum("thefts").over(w).alias("thefts_30d"))


def theft_rank_within_city(reports: DataFrame) -> DataFrame:
    counts = reports.groupBy(F.col("address_city").alias("city"), "manufacturer_name").agg(
        F.count(F.lit(1)).alias("thefts"))
    w = Window.partitionBy("city").orderBy(F.col("thefts").desc())
    return counts.withColumn("city_rank", F.dense_rank().over(w).cast("int"))


def first_theft_per_location(facts: DataFrame) -> DataFrame:
    best = facts.groupBy("postal").agg(
        F.min(F.struct("occurred_at", "title", "manufacturer_name")).alias("b"))
    return best.select("postal", "b.title", "b.occurred_at", "b.manufacturer_name")


def year_over_year_change(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("manufacturer_name", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("thefts"))
    prior = counts.select("manufacturer_name", (F.col("year") + 1).alias("year"),
                          F.col("thefts").alias("prior_thefts"))
    out = counts.join(prior, ["manufacturer_name", "year"], "left")
    return out.select("manufacturer_name", "year", "thefts",
                      F.coalesce("prior_thefts", F.lit(0)).alias("prior_thefts"),
                      (F.col("thefts") - F.coalesce("prior_thefts", F.lit(0))).alias("yoy_change"))


def sessions_by_gap(frame: DataFrame, key: str, t: str, gap: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs per ``key`` in which each time is at most ``gap`` after the last.

    Times are first grouped into buckets ``gap`` wide: consecutive times in
    one bucket are less than ``gap`` apart, so a bucket never splits a run
    and is reduced to (first, last, count) by a grouped aggregate. Runs are
    then found by ordering the buckets of each key, which are bounded by the
    time span, not by the number of rows. Returns key, start, end, size.
    """
    pieces = frame.groupBy(key, F.floor(F.col(t) / gap).alias("_b")).agg(
        F.min(t).alias("_s"), F.max(t).alias("_e"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_s")
    marked = pieces.withColumn("_new", F.when(
        F.col("_s") - F.lag("_e").over(w) <= gap, 0).otherwise(1))
    marked = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(key, "_run").agg(
        F.min("_s").alias("start"), F.max("_e").alias("end"), F.sum("_n").alias("size")).drop("_run")


def theft_bursts(facts: DataFrame, min_size: int = 3) -> DataFrame:
    runs = sessions_by_gap(facts, "postal", "occurred_at")
    return runs.where(F.col("size") >= min_size).select(
        "postal", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"),
        F.col("size").cast("long").alias("thefts"))


def thefts_by_local_hour(facts: DataFrame, zone: str = "America/Toronto") -> DataFrame:
    local = local_wall_clock(F.col("occurred_at"), zone)
    return facts.groupBy(iso_weekday(F.to_date(local)).cast("int").alias("weekday"),
                         F.hour(local).alias("hour")).agg(F.count(F.lit(1)).alias("thefts"))


def theft_grid_density(reports: DataFrame, cell: float = 0.01) -> DataFrame:
    located = reports.where(F.col("address_lat").isNotNull() & F.col("address_lon").isNotNull())
    return located.groupBy(F.floor(F.col("address_lat") / cell).cast("long").alias("cell_lat"),
                           F.floor(F.col("address_lon") / cell).cast("long").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("thefts"), F.count_distinct("address_postal").alias("postal_areas"))


def thefts_by_week_in_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    days = calendar.select(F.col("id").alias("date_key"), "num_year", "num_month_in_year",
                           "num_week_in_month")
    return lookup_join(facts.select("date_key"), days, "date_key", "left").groupBy(
        "num_year", "num_month_in_year", "num_week_in_month").agg(
        F.count(F.lit(1)).alias("thefts"))


def star_export_wide(facts: DataFrame, manufacturers: DataFrame, locations: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Each fact with its manufacturer, location and calendar members."""
    m = manufacturers.select(F.col("id").alias("manufacturer_key"), "manufacturer_name",
                             F.col("manufacturer_frame_maker").alias("frame_maker"))
    loc = locations.select(F.col("id").alias("location_key"), "postal", "city", "country",
                           "lat", "long")
    cal = calendar.select(F.col("id").alias("date_key"), "date_iso_format", "num_year",
                          "num_month_in_year", "name_day_en")
    out = lookup_join(facts, m, "manufacturer_key", "left")
    out = lookup_join(out, loc, "location_key", "left")
    out = lookup_join(out, cal, "date_key", "left")
    return out.select("title", "occurred_at", "model", "manufacturer_name", "frame_maker",
                      "postal", "city", "country", "lat", "long", "date_key", "date_iso_format",
                      "num_year", "num_month_in_year", "name_day_en")


def approx_distinct_titles_per_month(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per month (about 1% standard error)."""
    return facts.groupBy(_month_text().alias("month")).agg(
        F.approx_count_distinct("title", rsd).cast("double").alias("distinct_titles"))


def approx_delay_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of reporting delay per month, rank error about 1/accuracy."""
    delays = reports.select(_month_text().alias("month"),
                            (F.col("updated_at") - F.col("occurred_at")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return delays.groupBy("month").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q")).select(
        "month", "reports", F.col("_q")[0].cast("long").alias("p50_delay"),
        F.col("_q")[1].cast("long").alias("p90_delay"))


def approx_top_models(facts: DataFrame, top: int = 20, least: float = 0.005) -> DataFrame:
    """The most stolen frame models that hold at least ``least`` of the thefts with a known model.

    Counts are exact, so within any stated error.
    """
    known = facts.where(F.col("model").isNotNull())
    counts = known.groupBy("model").agg(F.count(F.lit(1)).alias("est_thefts"))
    total = known.agg(F.count(F.lit(1)).alias("_total"))
    counts = counts.join(F.broadcast(total), F.col("est_thefts") >= least * F.col("_total")).drop("_total")
    return counts.orderBy(F.col("est_thefts").desc(), F.col("model")).limit(top)


def sample_per_group(facts: DataFrame, group: str, per_group: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` facts per group, chosen uniformly by a seeded hash.

    Rows are ordered by a hash of the seed and the fact's key, which is a
    repeatable random permutation; the first ``per_group`` are kept. Spark
    limits each group to ``per_group`` rows inside every task before the
    shuffle, so a large group costs little.
    """
    score = F.xxhash64(F.lit(seed), F.col("title"), F.col("occurred_at"))
    w = Window.partitionBy(group).orderBy(score, F.col("title"), F.col("occurred_at"))
    return (facts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_group)
            .select("title", "occurred_at", group))
