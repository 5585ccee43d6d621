import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import make_inputs
from theftstar.plans import jobs
from theftstar.session import work_folder
from theftstar.sources.warehouse import Warehouse

STAMP = dt.datetime(2018, 1, 20)
WINDOWS = [jobs.LoadWindow(1514764800, 1515196800), jobs.LoadWindow(1515196800, 1515628800)]


def fresh(spark, label):
    return Warehouse(spark, work_folder(spark, label))


def facts(wh):
    return sorted((r["title"], r["occurred_at"], r["manufacturer_name"], r["postal"], r["date_key"])
                  for r in jobs.current_facts(wh).collect())


def members(wh):
    m = sorted(tuple(r)[1:] for r in wh.read("dim_manufacturer").collect())
    loc = sorted(tuple(r)[1:] for r in wh.read("dim_location").collect())
    return m, loc


def ledger(wh):
    return sorted((r["loaded_from"], r["loaded_until"]) for r in wh.read("transactions").collect())


def test_window_by_window_matches_expected(spark):
    inputs = make_inputs(spark)
    wh = fresh(spark, "sequential")
    first = jobs.run_scheduled_load(spark, inputs, wh, WINDOWS[0], STAMP)
    assert sorted(r["title"] for r in first.collect()) == [
        "2017 Norco Storm", "All City Nature", "Norco Indie", "Norco Search", "Norco Sight"]
    second = jobs.run_scheduled_load(spark, inputs, wh, WINDOWS[1], STAMP)
    assert sorted(r["title"] for r in second.collect()) == [
        "2019 Norco Bigfoot", "Rocky Mountain Fusion"]
    again = jobs.run_scheduled_load(spark, inputs, wh, WINDOWS[1], STAMP)
    assert again.count() == 0
    assert ledger(wh) == [(w.loaded_from, w.loaded_until) for w in WINDOWS]
    m, loc = members(wh)
    assert [x[0] for x in m] == ["All City", "Norco", "Rocky Mountain"]
    cities = {x[0]: x[1] for x in loc}
    assert cities == {"": "Toronto", "M4C": "Toronto", "M5V": "Toronto", "ON": "Toronto",
                      "ONM": "Toronto"}


def test_backfill_equals_sequential_loading(spark):
    inputs = make_inputs(spark)
    seq = fresh(spark, "sequential")
    jobs.load_windows_one_by_one(spark, inputs, seq, WINDOWS, STAMP)
    one = fresh(spark, "backfill")
    jobs.backfill(spark, inputs, one, WINDOWS[0].loaded_from, WINDOWS[-1].loaded_from + 1, STAMP)
    assert facts(one) == facts(seq)
    assert members(one) == members(seq)
    assert ledger(one) == ledger(seq)
    source_cols = ["title", "occurred_at", "landed_file", "position", "address_postal"]
    assert sorted(seq.read("source_bikes").select(source_cols).collect()) == sorted(
        one.read("source_bikes").select(source_cols).collect())


def test_backfill_extends_calendar_and_keeps_ids_unique(spark):
    inputs = make_inputs(spark)
    wh = fresh(spark, "backfill-all")
    jobs.backfill(spark, inputs, wh, 1514764800, 1641038400 + 432000, STAMP)
    cal = wh.read("dim_date")
    assert cal.where(F.col("id") == 20220101).count() == 1
    lo, hi, n = cal.agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert (hi - lo).days + 1 == n
    ids = wh.read("fact_bike").select("id")
    assert ids.distinct().count() == ids.count() == 8


def test_fact_ids_do_not_depend_on_input_split(spark):
    inputs = make_inputs(spark)
    a, b = fresh(spark, "ids-a"), fresh(spark, "ids-b")
    jobs.backfill(spark, inputs, a, 1514764800, 1515628800, STAMP)
    inputs.incident_feed = inputs.incident_feed.repartition(5)
    jobs.backfill(spark, inputs, b, 1514764800, 1515628800, STAMP)
    ids = lambda wh: sorted(tuple(r) for r in wh.read("fact_bike").select("title", "occurred_at", "id").collect())
    assert ids(a) == ids(b)


@pytest.mark.parametrize("stop", jobs.WRITE_STEPS)
def test_rerun_after_stop_reaches_clean_state(spark, stop):
    inputs = make_inputs(spark)
    clean = fresh(spark, "clean")
    jobs.ingest(spark, inputs, clean, time_added=STAMP)
    jobs.load_star(spark, clean, 1, WINDOWS[0])
    stopped = fresh(spark, "stopped")
    jobs.ingest(spark, inputs, stopped, time_added=STAMP)
    with pytest.raises(jobs.StopRequested):
        jobs.load_star(spark, stopped, 1, WINDOWS[0], stop_after=stop)
    ids_before = sorted(tuple(r) for r in stopped.read("fact_bike").select("title", "id").collect())
    threshold = jobs.watermark_value(stopped.read("transactions"))
    jobs.load_star(spark, stopped, min(threshold, 1), WINDOWS[0])
    assert facts(stopped) == facts(clean)
    assert members(stopped) == members(clean)
    assert ledger(stopped) == ledger(clean)
    ids_after = sorted(tuple(r) for r in stopped.read("fact_bike").select("title", "id").collect())
    assert set(ids_before) <= set(ids_after)
    assert stopped.read("staging_fact").count() == 0


def test_missing_calendar_day_fails_the_load(spark):
    inputs = make_inputs(spark)
    wh = fresh(spark, "fk")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    reports = wh.read("source_bikes")
    from theftstar.operators import star
    from theftstar.functions.calendar import build_calendar
    m = star.new_manufacturers(reports, spark.createDataFrame([], "manufacturer_name string"), 1)
    loc = star.new_locations(reports, spark.createDataFrame([], "postal string"), 1)
    staged = star.resolve_fact_keys(reports, m, loc)
    missing = star.check_foreign_keys(staged, m, loc, build_calendar(spark)).collect()
    assert [(r["key_name"], r["key_value"]) for r in missing] == [("date_key", 20220101)]
