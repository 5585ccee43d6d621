"""Approximate and sampled reports against exact answers on a real input folder."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from theftstar.plans import star_reports, shared


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_titles_within_five_percent(spark, folder):
    facts = star_reports.backfill_all_windows(spark, folder)
    exact = {r["month"]: r["n"] for r in facts.groupBy(F.date_format(
        F.date_from_unix_date(F.floor(F.col("occurred_at") / 86400).cast("int")), "yyyy-MM")
        .alias("month")).agg(F.count_distinct("title").alias("n")).collect()}
    approx = {r["month"]: r["distinct_titles"]
              for r in star_reports.approx_distinct_titles_per_month(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_delay_quantiles_within_rank_error(spark, folder):
    reports = star_reports._reports(spark, folder)
    delays = {}
    for r in reports.select("occurred_at", (F.col("updated_at") - F.col("occurred_at")).alias("d")).collect():
        month = dt.datetime.fromtimestamp(r["occurred_at"], dt.timezone.utc).strftime("%Y-%m")
        delays.setdefault(month, []).append(r["d"])
    for r in star_reports.approx_delay_quantiles(spark, folder).collect():
        values = sorted(delays[r["month"]])
        n = len(values)
        assert r["reports"] == n
        for q, got in ((0.5, r["p50_delay"]), (0.9, r["p90_delay"])):
            lo = values[max(0, math.ceil(max(q - 0.01, 0) * n) - 1)]
            hi = values[min(n - 1, max(0, math.ceil(min(q + 0.01, 1) * n) - 1))]
            assert got in values and lo <= got <= hi, (r["month"], q)


def test_sample_laws(spark, folder):
    facts = star_reports.backfill_all_windows(spark, folder)
    sizes = {r["manufacturer_name"]: r["n"] for r in
             facts.groupBy("manufacturer_name").agg(F.count("*").alias("n")).collect()}
    first = star_reports.sample_reports_per_manufacturer(spark, folder).collect()
    again = star_reports.sample_reports_per_manufacturer(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = {}
    for r in first:
        got[r["manufacturer_name"]] = got.get(r["manufacturer_name"], 0) + 1
    assert got == {m: min(5, n) for m, n in sizes.items()}
    keys = {(r["title"], r["occurred_at"], r["manufacturer_name"]) for r in facts.collect()}
    assert all((r["title"], r["occurred_at"], r["manufacturer_name"]) in keys for r in first)
    other = star_reports.sample_reports_per_manufacturer(spark, folder, seed=7).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, first))
