import datetime as dt

from compare import assert_same_rows, duckdb_frame
from theftstar import sqlcheck
from theftstar.operators import outlook
from theftstar.plans import star_reports

at = lambda *day: int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())


def test_forecasts_use_only_the_history(spark):
    facts = [("M5V", at(2020, 8, 1))] * 12 + [("M5V", at(2021, 7, 31))] * 12 + [("M5V", at(2021, 8, 1))] * 5 + [("", at(2019, 1, 1)), ("one", at(2021, 7, 1)), ("new", at(2021, 9, 1))]
    make = lambda rows: outlook.forecast_area_thefts(spark.createDataFrame(rows, "postal string, occurred_at long"), "2021-08", 2)
    found = {(r.postal, r.month): (r.thefts, r.forecast) for r in make(facts).collect()}
    season = lambda n: (n + 50) / (26 / 12 + 50)
    level = (24 - 2 / 3) / 26 * 25 / 12  # two of three areas had one theft
    want = {("M5V", "2021-08"): (5, level * season(12)), ("M5V", "2021-09"): (0, level * season(0))}
    want |= {(postal, f"2021-{8 + i:02}"): (0, 1 / 3 / 26 * 25 / 12 * season(12 - 12 * i)) for postal in ("", "one") for i in (0, 1)}
    assert found.keys() == want.keys()
    assert all(found[k][0] == want[k][0] and abs(found[k][1] - want[k][1]) < 1e-9 for k in want)
    assert make(facts[-1:]).count() == 0


def test_forecasts_beat_the_year_before(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        rows = star_reports.forecast_area_thefts(spark, f"{data_dir}/{scale}").collect()
        facts = star_reports.backfill_all_windows(spark, f"{data_dir}/{scale}").select("postal", "occurred_at").collect()
        counts = {}
        for f in facts:
            key = f.postal, dt.datetime.fromtimestamp(f.occurred_at, dt.timezone.utc).strftime("%Y-%m")
            counts[key] = counts.get(key, 0) + 1
        naive = sum((counts.get((p, f"{int(m[:4]) - 1}{m[4:]}"), 0) - r.thefts) ** 2 for r in rows for p, m in [(r.postal, r.month)])
        assert sum((r.forecast - r.thefts) ** 2 for r in rows) <= naive
        assert 0.5 <= sum(r.forecast for r in rows) / sum(r.thefts for r in rows) <= 2


def test_near_repeats(spark, data_dir):
    day, degree = 86400, 1 / 111.195  # a kilometre in degrees of latitude
    rows = [("a", 0, 0.0, 180.0), ("b", 7 * day, 0.0, -180.0), ("c", 8 * day, 0.9 * degree, 180.0), ("d", 90 * day, 4.9 * degree, 180.0),
            ("e", 0, None, 1.0), ("f", 0, float("nan"), 1.0), ("a", 0, 50.0, 50.0)]
    loaded = spark.createDataFrame([(*r, "file", i) for i, r in enumerate(rows)],
                                   "api_url string, occurred_at long, address_lat double, address_lon double, landed_file string, position int")
    find = lambda loaded: {(r.km_to, r.days_to): (r.pairs, round(r.expected, 6)) for r in outlook.near_repeat_thefts(outlook.thefts_by_place_and_day(loaded)).collect()}
    found = find(loaded)
    assert len(found) == 16
    assert {k: v[0] for k, v in found.items() if v[0]} == {(0, 7): 1, (1, 7): 1, (1, 14): 1}
    assert found[5, 7] == (0, 1.0) and found[1, 14] == (1, round(2 / 6, 6)) and found[2, 7] == (0, 0)
    assert set(find(loaded.limit(0)).values()) == {(0, 0.0)}
    for scale in ("sf0.001", "odd"):
        expected = duckdb_frame(f"{data_dir}/{scale}", sqlcheck.statement("near_repeat_thefts"))
        assert_same_rows(star_reports.near_repeat_thefts(spark, f"{data_dir}/{scale}"), expected, list(expected.columns))


def test_many_places_around_one_give_it_one_row_per_band_and_day(spark):
    near = spark.createDataFrame([("a", "a", 0), *(("a", f"b{i}", 1) for i in range(50))], "place string, other string, km_to int")
    by_day = spark.createDataFrame([("a", 7, 2), *((f"b{i}", 7, 3) for i in range(50))], "place string, day long, n long")
    rows = outlook._thefts_around(near, by_day).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, True, 7, 2), ("a", 1, False, 7, 150)]
