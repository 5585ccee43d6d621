"""Raw responses, late reports, edits and rejects on small hand-made tables.

All records, responses and details are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fixtures import LANDED, detail_rows, feed_rows, make_inputs, record
from theftstar import schemas
from theftstar.operators import detail_audits
from theftstar.plans import jobs
from theftstar.plans.star_reports import export_by_month
from theftstar.session import work_folder
from theftstar.sources.feed import parse_incident_feed
from theftstar.sources.responses import read_responses, requests_to_repeat
from theftstar.sources.warehouse import Warehouse
from theftstar.streaming import detail_stream, feed_stream

STAMP = dt.datetime(2018, 1, 20)
FILE = "incidents/window=1515196800/fetch-000-0000.json"


def fresh(spark, label):
    return Warehouse(spark, work_folder(spark, label))


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def test_only_a_whole_object_counts_as_parsed(spark):
    texts = {'{"id":1}': True, ' {"id":1}\n': True, '{"id":1} x': False, '{"id":1}{"id":2}': False, '{"id":1},{"id":2}': False,
             '{"id":1},"a":2': False, '{"id":1}]': False, '{"id":1}}': False, "{'id':1}": False, '{"id":1': False, "[1]": False, "null": False, "": False}
    feed = spark.createDataFrame([(FILE, i, LANDED, t) for i, t in enumerate(texts)], schemas.INCIDENT_FEED)
    found = parse_incident_feed(feed).orderBy("position").collect()
    assert [r.parsed for r in found] == list(texts.values())
    assert [r.id for r in found] == [1 if ok else None for ok in texts.values()]


def test_a_file_in_two_batches_gives_the_tables_of_one_run(spark):
    inputs = make_inputs(spark)
    whole, root = fresh(spark, "whole"), work_folder(spark, "halves")
    jobs.ingest(spark, inputs, whole, time_added=STAMP)
    jobs.publish_missing(spark, whole)
    wh = Warehouse(spark, f"{root}/warehouse")
    for half in ("position < 6", "position >= 6"):
        inputs.incident_feed.where(half).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        feed_stream.stream_load(spark, inputs, f"{root}/landing", wh, f"{root}/checkpoint", time_added=STAMP)
    for name, columns in [("source_bikes", ["title", "occurred_at", "position"]), ("quarantine", ["position", "reason"]),
                          ("parsed_feed", ["position"]), ("fact_bike", ["title", "occurred_at", "date_key"]), ("dim_location", ["postal", "city"])]:
        assert rows(wh.read(name), *columns) == rows(whole.read(name), *columns)


def test_a_file_that_grew_is_read_again(spark):
    inputs, wh = make_inputs(spark), fresh(spark, "grown")
    feed = inputs.incident_feed
    for part in (feed.where("position < 6"), feed, feed):
        inputs.incident_feed = part
        jobs.ingest(spark, inputs, wh, time_added=STAMP)
    assert wh.read("parsed_feed").count() == feed.count()
    assert wh.read("source_bikes").count() == 8


def responses(spark):
    good = {"page": 0, "incidents": [json.loads(record(90, "Norco New", 1515000000, "Toronto, M5V 1A1, CA")), None, 7, "{}",
                                     json.loads(record(91, "2017 Norco Storm", 1514800000, "Toronto, M5V 1A1, CA"))]}
    good["incidents"][0]["source"]["api_url"] = good["incidents"][4]["source"]["api_url"] = "bike/1"
    bodies = [("a", json.dumps(good, indent=2)), ("b", ""), ("b", '{"incidents": null}'), ("c", "<html>"), ("c", '{"incidents": []}'),
              ("d", '{"incidents": {"id": 1}}'), ("e", json.dumps(good) + " x"), ("b", '{"error": "incidents: []"}')]
    return spark.createDataFrame([(i + 1, url, LANDED + dt.timedelta(minutes=i), b) for i, (url, b) in enumerate(bodies)], schemas.FEED_RESPONSES)


def test_responses_land_once_and_their_new_reports_are_published(spark):
    inputs, wh = make_inputs(spark), fresh(spark, "responses")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    jobs.publish_missing(spark, wh)
    before = wh.read("fact_bike").count()
    published = jobs.load_responses(spark, inputs, wh, responses(spark), STAMP)
    assert rows(published, "title", "position", "postal") == [("Norco New", 0, "M5V")]
    assert jobs.load_responses(spark, inputs, wh, responses(spark), STAMP).count() == 0
    assert wh.read("fact_bike").count() == before + 1
    assert [r.record and json.loads(r.record) for r in wh.read("landed_records").orderBy("position").collect()][1:4] == [None, 7, "{}"]
    assert rows(wh.read("responses"), "response_id", "fault") == [
        (1, None), (2, "empty"), (3, "no_incidents"), (4, "not_an_object"), (5, None), (6, "no_incidents"), (7, "not_an_object"), (8, "no_incidents")]
    assert rows(wh.read("quarantine").where("landed_file like 'responses/%'"), "position", "reason") == [
        (1, "malformed"), (2, "malformed"), (3, "malformed"), (4, "duplicate")]


def test_requests_without_a_usable_response(spark):
    found = requests_to_repeat(read_responses(responses(spark)))
    assert rows(found, "request_url", "attempts") == [("b", 3), ("d", 1), ("e", 1)]


def test_late_reports_are_published_below_the_watermark_once(spark):
    inputs, wh = make_inputs(spark), fresh(spark, "late")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    jobs.load_star(spark, wh, 1515196800, jobs.LoadWindow(1515196800, 1641470400))
    late = jobs.publish_missing(spark, wh)
    assert rows(late, "title") == [("2017 Norco Storm",), ("All City Nature",), ("Norco Indie",), ("Norco Search",), ("Norco Sight",)]
    assert jobs.publish_missing(spark, wh).count() == 0
    assert wh.read("fact_bike").select("id").distinct().count() == wh.read("fact_bike").count() == 8


def edited(rid, title, updated_at, description, **more):
    body = json.loads(record(rid, title, 1514900000, "Toronto, CA", kind="found")) | {"updated_at": updated_at, "description": description}
    return json.dumps({k: v for k, v in (body | more).items() if v != "absent"})


@pytest.mark.parametrize("stop", [False, True])
def test_edits_change_stored_reports_once(spark, monkeypatch, stop):
    later = "incidents/window=1515628800/fetch-000-0000.json"
    extra = [(later, 0, LANDED, edited(3, "other title", 1515000001, "older edit")), (later, 1, LANDED, edited(3, "x", 1515000002, "first of two")),
             (later, 2, LANDED, edited(3, "x", 1515000002, None)), (later, 3, LANDED, edited(3, "x", 1515000009, "absent")),
             (later, 4, LANDED, edited(12, "x", 1515300000, "not newer")), (later, 5, LANDED, edited(13, "x", 1700000000, "edited"))]
    inputs, wh = make_inputs(spark, feed=feed_rows(extra)), fresh(spark, "edits")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    before = rows(wh.read("source_bikes"), "id", "title", "occurred_at")
    if stop:
        with monkeypatch.context() as patched:
            patched.setattr(Warehouse, "finish_replacements", lambda self: None)
            jobs.refresh_edits(wh)
        assert wh.read("source_bikes").where("description = 'edited'").count() == 0
        jobs.refresh_edits(wh)
    else:
        changed = jobs.refresh_edits(wh)
        assert rows(changed, "title", "id", "old_updated_at", "updated_at", "description") == [
            ("All City Nature", 3, 1514900000, 1515000002, None), ("Norco Aurum", 13, 1641038400, 1700000000, "edited")]
    assert jobs.refresh_edits(wh).count() == 0
    assert rows(wh.read("source_bikes"), "id", "title", "occurred_at") == before
    assert rows(wh.read("source_bikes").where("updated_at != occurred_at"), "title", "description") == [("All City Nature", None), ("Norco Aurum", "edited")]


def test_rejects_are_judged_again_with_later_details(spark):
    late = LANDED + dt.timedelta(days=30)
    first = detail_rows()
    found = json.dumps({"bikes": {"manufacturer_name": "Norco", "frame_model": "Fluid", "year": None, "frame_colors": []}})
    broken = ("bike/3", late, '{"error": "gone"}')
    wh, inputs = fresh(spark, "retry"), make_inputs(spark, details=first + [("bike/7", late, found), broken])
    times = inputs.incident_feed.select("landed_file", "position", F.unix_seconds("landed_at").alias("known_at"))
    jobs.ingest(spark, inputs, wh, time_added=STAMP, judged_at=times)
    assert ("All City Nature",) in rows(wh.read("source_bikes"), "title")
    jobs.publish_missing(spark, wh)
    recovered = jobs.retry_rejects(spark, inputs, wh, STAMP)
    assert rows(recovered, "title", "model") == [("Norco Fluid", "Fluid")]
    assert jobs.retry_rejects(spark, inputs, wh, STAMP).count() == 0
    assert rows(jobs.open_rejects(wh), "id", "reason") == [(11, "missing_postal"), (2, "duplicate"), (4, "missing_postal"), (6, "unknown_manufacturer")]
    assert wh.read("fact_bike").count() == wh.read("source_bikes").count() == 9


def test_unknown_manufacturers_are_found_by_title(spark):
    extra = [(FILE, 20 + i, LANDED, record(40 + i, title, 1515000000, address)) for i, (title, address) in enumerate([
        ("Norco Lost", "Toronto, M5V 1A1, CA"), ("Norco Lost", "Toronto, M4C 1A1, CA"), ("2017 all city Nature", "nowhere"), ("Norco Search", "Toronto, M5V 1A1, CA")])]
    unknown = json.dumps({"bikes": {"manufacturer_name": "Acme", "frame_model": "Lost", "year": 2017, "frame_colors": []}})
    inputs = make_inputs(spark, feed=feed_rows(extra), details=detail_rows() + [(f"bike/{40 + i}", LANDED, unknown) for i in range(4)])
    wh = fresh(spark, "by-title")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    recovered = jobs.retry_rejects(spark, inputs, wh, STAMP, by_title=True)
    assert rows(recovered, "title", "position", "manufacturer_name", "model") == [("Norco Lost", 20, "Norco", "Lost")]
    assert jobs.retry_rejects(spark, inputs, wh, STAMP, by_title=True).count() == 0
    assert rows(jobs.open_rejects(wh).where("id = 40"), "id") == []


def test_an_export_replaces_only_its_own_months(spark):
    target = work_folder(spark, "export")
    facts = spark.createDataFrame([("a", 1514764800), ("b", 1514764801), ("c", 1517443200)], "title string, occurred_at long")
    assert rows(export_by_month(facts, target), "month", "facts") == [("2018-01", 2), ("2018-02", 1)]
    assert rows(export_by_month(facts.where("title = 'b'"), target), "month", "facts") == [("2018-01", 1)]
    assert rows(spark.read.parquet(target), "title") == [("b",), ("c",)]


def test_detail_versions(spark):
    at = lambda day: dt.datetime(2020, 1, day)
    body = lambda year, *colors: json.dumps({"bikes": {"manufacturer_name": "Norco", "frame_model": None, "year": year, "frame_colors": list(colors)}})
    log = [("u", at(1), '{"error": "down"}'), ("u", at(2), body(2017, "Red")), ("u", at(3), body("2017", "Red")), ("u", at(3), body("2017", "Red")),
           ("u", at(4), body(2017, "Red", "Blue")), ("u", at(5), '{"bikes": null}'), ("u", at(6), body(2017, "Red")), ("v", at(1), "{")]
    fetches = spark.createDataFrame(log, schemas.BIKE_DETAILS)
    found = detail_audits.bike_detail_history(fetches)
    assert [(r.valid_from, r.valid_until, r.fetches, r.frame_colors) for r in found.orderBy("valid_from").collect()] == [
        (at(2), at(4), 2, ["Red"]), (at(4), at(6), 1, ["Red", "Blue"]), (at(6), None, 1, ["Red"])]
    root = work_folder(spark, "detail-stream")
    for part in (log[4:], log[:4]):
        spark.createDataFrame(part, schemas.BIKE_DETAILS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        current = detail_stream.detail_upsert_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    assert rows(current, "api_url", "fetched_at") == [("u", at(6)), ("v", at(1))]


def test_records_pass_once_by_id(spark):
    root, feed = work_folder(spark, "ids"), make_inputs(spark, feed=feed_rows([("incidents/window=1515628800/a.json", 0, LANDED, record(3, "again", 1, "x"))])).incident_feed
    for part in ("landed_file not like '%/a.json'", "landed_file like '%/a.json'"):
        feed.where(part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        passed = feed_stream.stream_dedupe_records(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    assert rows(passed.where("id = 3"), "landed_file", "position") == [(FILE, 2)]
    assert passed.count() == 13


def test_a_batch_gives_its_stored_reports_without_their_long_texts(spark):
    inputs, wh = make_inputs(spark), fresh(spark, "batches")
    first, second = inputs.incident_feed.where("position < 6"), inputs.incident_feed.where("position >= 6")
    jobs.ingest_batch(inputs, wh, first, STAMP)
    for _ in range(2):  # a batch that runs again finds what it stored before
        added = jobs.ingest_batch(inputs, wh, second, STAMP)
        assert sorted(added.columns) == sorted(jobs.STAR_COLUMNS)
        assert rows(added, "position") == rows(wh.read("source_bikes").where("position >= 6"), "position") != []


def test_a_new_manufacturer_gets_its_texts_from_the_report_that_names_it_first(spark):
    inputs, wh = make_inputs(spark), fresh(spark, "claims")
    jobs.ingest(spark, inputs, wh, time_added=STAMP)
    jobs.publish_missing(spark, wh, wh.read("source_bikes").select(*jobs.STAR_COLUMNS))
    assert rows(wh.read("dim_manufacturer"), "manufacturer_name", "manufacturer_description", "manufacturer_slug") == [
        ("All City", "steel", "all-city"), ("Norco", None, "norco"), ("Rocky Mountain", None, "rocky-mountain")]
