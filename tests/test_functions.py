import datetime as dt

from pyspark.sql import functions as F

from theftstar.functions import calendar, text, times


def one(spark, column, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(column(F.col("v")).alias("r")).first()["r"]


def test_run_time_parsing(spark):
    cases = {
        "2021-06-28T20:23:06.631210+00:00": 1624911786,
        "2018-01-01T00:00:00+00:00": 1514764800,
        "2018-01-01T00:00:00Z": 1514764800,
        "2018-01-01T00:00:00-05:00": 1514782800,
        "2018-01-01T00:00:00+0000": 1514764800,
        "2017-12-31T23:59:59.999999-00:30": 1514766599,
        "2018-01-01 00:00:00+00:00": None,
        "2021-02-30T00:00:00+00:00": None,
        "junk": None,
        "": None,
    }
    for text_value, expected in cases.items():
        assert one(spark, times.parse_run_time, text_value, "string") == expected, text_value


def test_date_keys(spark):
    assert one(spark, times.date_key_utc, 1622937600, "long") == 20210606
    assert one(spark, lambda c: times.date_key_local(c, "America/Toronto"), 1622937600, "long") == 20210605
    assert one(spark, lambda c: times.date_key_local(c, "America/Toronto"), 1514764800, "long") == 20171231


def test_window_start_is_floor(spark):
    assert one(spark, times.window_start, 1514764800 + 432000, "long") == 1514764800 + 432000
    assert one(spark, times.window_start, 1514764799, "long") == 1514764800 - 432000


def test_join_colors(spark):
    assert one(spark, text.join_colors, ["Black", "Red"], "array<string>") == "Black,Red"
    assert one(spark, text.join_colors, [], "array<string>") == ""
    assert one(spark, text.join_colors, ["a,b", None, "c"], "array<string>") == "a,b,c"


def test_title_tokens(spark):
    def tokens(value):
        return one(spark, lambda c: text.title_tokens(c)["tokens"], value, "string")
    assert tokens("2017 Norco Storm") == ["Norco", "Storm"]
    assert tokens("Norco  Storm ") == ["Norco", "", "Storm", ""]
    assert tokens(" x") == ["", "x"]
    assert tokens("") == [""]
    assert tokens("２０１７ Norco") == ["２０１７", "Norco"]
    assert tokens("2017") == []


def test_parse_address(spark):
    def parts(value):
        r = one(spark, text.parse_address, value, "string")
        return (r["three_parts"], r["city"], r["postal"], r["country"])
    assert parts("North Vale , m4c 1b5, CA") == (True, "North Vale", "M4C", "CA")
    assert parts("\tToronto\t, ON M5V 2T6,\tCA ") == (True, "Toronto", "ONM", "CA")
    assert parts("Toronto, , CA") == (True, "Toronto", "", "CA")
    assert parts("Toronto, CA") == (False, None, None, None)
    assert parts("") == (False, None, None, None)
    assert parts("a, b, c, d") == (False, None, None, None)


def test_normalise_strips_unicode_space(spark):
    assert one(spark, text.normalise_name, "　 Norco\t ", "string") == "norco"


def test_default_calendar(spark):
    cal = calendar.build_calendar(spark)
    assert cal.count() == 5114
    assert cal.where("num_week_in_month < 0").count() == 185
    rows = {r["id"]: r for r in cal.where(F.col("id").isin(
        20080101, 20080229, 20081229, 20170801, 20210101, 20210104, 20210531, 20211231)).collect()}
    expected = {
        20080101: ("1/1/2008", 1, 1, 1, 2, "Jan", "Tu"),
        20080229: ("2/29/2008", 9, 5, 60, 5, "Feb", "Fr"),
        20081229: ("12/29/2008", 1, -47, 364, 1, "Dec", "Mo"),
        20170801: ("8/1/2017", 31, 1, 213, 2, "Aug", "Tu"),
        20210101: ("1/1/2021", 53, 1, 1, 5, "Jan", "Fr"),
        20210104: ("1/4/2021", 1, -51, 4, 1, "Jan", "Mo"),
        20210531: ("5/31/2021", 22, 6, 151, 1, "May", "Mo"),
        20211231: ("12/31/2021", 52, 5, 365, 5, "Dec", "Fr"),
    }
    for key, want in expected.items():
        r = rows[key]
        got = (r["date_us_short_format"], r["num_week_in_year"], r["num_week_in_month"],
               r["num_day_in_year"], r["num_day_in_week"], r["name_month_abbreviated_en"],
               r["name_day_abbreviated_en"])
        assert got == want, key
    first = rows[20080101]
    assert first["date"] == dt.datetime(2008, 1, 1)
    assert first["date_us_format"] == "01/01/2008" and first["date_iso_format"] == "2008-01-01"
    assert first["name_month_en"] == "January" and first["name_day_en"] == "Tuesday"
