"""Batches that were stopped half way, and files that land late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import make_inputs
from theftstar.operators.analytics import approx_top_models
from theftstar.plans import jobs
from theftstar.session import work_folder
from theftstar.sources.warehouse import Warehouse
from theftstar.streaming import feed_stream

STAMP = dt.datetime(2018, 1, 20)


def fresh(spark, label):
    return Warehouse(spark, work_folder(spark, label))


def facts(wh):
    return sorted((r["title"], r["occurred_at"], r["postal"]) for r in jobs.current_facts(wh).collect())


def test_stopped_batch_publishes_its_facts_when_run_again(spark, monkeypatch):
    inputs = make_inputs(spark)
    clean = fresh(spark, "clean")
    feed_stream.load_batch(spark, inputs.incident_feed, inputs, clean, STAMP)
    assert facts(clean)
    load = jobs.load_star
    for stop in (None, "dimensions", "staging", "facts"):
        wh = fresh(spark, "stopped")

        def stopped(*args, **named):
            if stop is None:
                raise jobs.StopRequested("before the star load")
            return load(*args, **named, stop_after=stop)

        monkeypatch.setattr(jobs, "load_star", stopped)
        with pytest.raises(jobs.StopRequested):
            feed_stream.load_batch(spark, inputs.incident_feed, inputs, wh, STAMP)
        monkeypatch.setattr(jobs, "load_star", load)
        feed_stream.load_batch(spark, inputs.incident_feed, inputs, wh, STAMP)
        assert facts(wh) == facts(clean)


def test_file_landing_late_under_an_earlier_name_is_read(spark):
    feed = make_inputs(spark).incident_feed
    earlier = feed.withColumn("landed_file", F.lit("incidents/window=1514764800/fetch-000-0000.json"))
    wh = fresh(spark, "late-file")
    jobs.refresh_parsed_feed(spark, feed, wh)
    for _ in range(2):
        jobs.refresh_parsed_feed(spark, feed.unionByName(earlier), wh)
        assert wh.read("parsed_feed").count() == 2 * feed.count()


def test_top_models_hold_their_share(spark):
    counts = {"a": 500, "b": 480, "c": 11, "d": 5, "e": 4}
    rows = [(m,) for m, n in counts.items() for _ in range(n)] + [(None,)] * 900
    found = approx_top_models(spark.createDataFrame(rows, "model string")).collect()
    assert [tuple(r) for r in found] == [("a", 500), ("b", 480), ("c", 11), ("d", 5)]
