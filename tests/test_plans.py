"""Physical plans: no Python UDFs, no cartesian products, filters pushed to the scan."""

import contextlib
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from fixtures import make_inputs
from theftstar.operators import analytics, audits, validate
from theftstar.operators.joins import HASHED_ROWS_PER_TASK, hashed
from theftstar.plans import jobs
from theftstar.plans.intake import Intake
from theftstar.schemas import BIKE_DETAILS
from theftstar.session import work_folder
from theftstar.sources.details import details_known_at
from theftstar.sources.warehouse import Warehouse, small_tasks

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return out.getvalue()


def assert_clean(frame):
    plan = plan_of(frame)
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan"
    return plan


def test_validation_plan_is_native(spark):
    intake = Intake(make_inputs(spark))
    plan = assert_clean(intake.accepted)
    assert "BroadcastHashJoin" in plan
    assert_clean(intake.rejected)
    assert_clean(audits.manufacturer_from_title(intake.parsed, intake.aliases))


def test_classified_rows_carry_no_catalogue_texts_and_are_not_sorted(spark):
    inputs = make_inputs(spark)
    intake = Intake(inputs)
    intake.details = hashed(intake.details, 200_000)
    assert not {"entry", "manufacturer_description"} & set(intake.classified.columns)
    assert "ShuffledHashJoin" in plan_of(intake.classified)
    too_many = HASHED_ROWS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    ids = spark.range(9)
    assert "ShuffledHashJoin" not in plan_of(ids.join(hashed(spark.range(9), too_many), "id"))


def test_star_plans_are_native_and_pushed(spark):
    inputs = make_inputs(spark)
    wh = Warehouse(spark, work_folder(spark, "plans"))
    jobs.backfill(spark, inputs, wh, 1514764800, 1515628800)
    facts = jobs.current_facts(wh)
    for frame in (analytics.theft_bursts(facts), analytics.reporting_delay_stats(
            wh.read("source_bikes")), analytics.postal_hotspots(facts, 1),
            analytics.rolling_30_day_thefts(facts)):
        assert_clean(frame)
    threshold = 1515196800
    sliced = wh.read("source_bikes").where(
        (F.col("event_month") >= "2018-01") & (F.col("occurred_at") >= threshold))
    plan = plan_of(sliced)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(occurred_at,1515196800)" in plan
    assert "PartitionFilters" in plan and "event_month" in plan.split("PartitionFilters")[1][:200]


def test_release_removes_only_own_work_tables(spark):
    import os
    root = work_folder(spark, "release")
    wh = Warehouse(spark, root)
    wh.append("transactions", spark.createDataFrame([(1, 2, 1, True)], wh.schema("transactions")))
    kept = wh.materialize(spark.range(3), "kept")
    assert kept.count() == 3
    other = Warehouse(spark, root)
    theirs = other.materialize(spark.range(2), "theirs")
    wh.release()
    local = root[len("file:"):] if root.startswith("file:") else root
    left = os.listdir(os.path.join(local, "_work"))
    assert [name for name in left if name.startswith("kept")] == []
    assert theirs.count() == 2 and wh.read("transactions").count() == 1


def test_a_warehouse_started_from_another_reads_it_in_place(spark):
    first = Warehouse(spark, work_folder(spark, "first"))
    row = lambda n, month: (f"file-{n}", n, n, "malformed", None, month)
    add = lambda wh, *rows: wh.append("quarantine", spark.createDataFrame(rows, wh.schema("quarantine")))
    add(first, row(1, "2018-01"), row(2, "2018-02"))
    second = Warehouse(spark, work_folder(spark, "second"))
    second.start_from(first)
    ids = lambda wh: sorted(r["id"] for r in wh.read("quarantine").select("id").collect())
    assert ids(second) == [1, 2] and second._stored("quarantine") is None
    add(second, row(3, "2018-02"))
    assert ids(second) == [1, 2, 3] and ids(first) == [1, 2]
    second.replace_partitions("quarantine", spark.createDataFrame([row(4, "2018-02")], first.schema("quarantine")))
    assert ids(second) == [1, 4] and ids(first) == [1, 2]


def test_writes_run_in_small_tasks(spark):
    counts = lambda: plan_of(spark.range(9).groupBy((F.col("id") % 3).alias("k")).count())
    with small_tasks(spark, 1_000):
        assert ", 8)" in counts()
    with small_tasks(spark, 31_000_000):
        assert ", 200)" in counts()
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert ", 8)" in counts()
    inputs = make_inputs(spark)
    rows = validate.accepted_rows(Intake(inputs).settled)
    assert not [c for c in rows.columns if c.startswith("manufacturer_")]


def test_titles_are_matched_without_sorting(spark):
    titles = spark.createDataFrame([("2017 All City Nature",), ("Acme",), ("2017",), (None,)], "title string")
    aliases = spark.createDataFrame([("all city", 2, "All City")], "alias string, catalog_id long, name string")
    found = audits.manufacturer_from_title(titles, aliases)
    assert sorted(map(tuple, found.collect())) == [
        ("2017", None, None, None), ("2017 All City Nature", 2, "All City", 2), ("Acme", None, None, None)]
    assert "SortAggregate" not in plan_of(found)


def test_details_known_at_a_time_move_the_bodies_once(spark):
    hour = lambda h: dt.datetime(2018, 1, 1, h, tzinfo=dt.timezone.utc)
    second = lambda h: int(hour(h).timestamp())
    body = lambda maker: json.dumps({"bikes": {"manufacturer_name": maker}})
    fetches = spark.createDataFrame([("bike/1", hour(1), body("A")), ("bike/1", hour(2), body("B")), ("bike/1", hour(5), body("C")),
                                     ("bike/2", hour(9), body("D"))], BIKE_DETAILS)
    wanted = spark.createDataFrame([("bike/1", second(h)) for h in (0, 3, 4, 6)] + [("bike/2", second(8))], "api_url string, known_at long")
    known = details_known_at(fetches, wanted)
    tree = plan_of(known).split("\n\n")[0]
    assert tree.count(" Exchange (") == 2
    assert sorted((r["known_at"], r["manufacturer_name"]) for r in known.collect()) == [(second(3), "B"), (second(4), "B"), (second(6), "C")]
