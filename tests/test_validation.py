import json

from pyspark.sql import functions as F

from fixtures import EXPECTED_POSTAL, EXPECTED_REASONS, LANDED, make_inputs, feed_rows
from theftstar.operators import audits
from theftstar.plans.intake import Intake
from theftstar.sources.details import resolve_bike_details
from theftstar.sources.feed import parse_incident_feed
from theftstar import schemas


def outcomes(intake):
    parsed = intake.parsed.select("position", "id")
    rows = intake.settled.select("position", "reason").join(parsed, "position").collect()
    return {r["id"]: r["reason"] for r in rows}


def test_reasons_and_accepted_values(spark):
    intake = Intake(make_inputs(spark))
    got = outcomes(intake)
    assert {k: v for k, v in got.items() if v} == EXPECTED_REASONS
    accepted = {r["title"] + "|" + str(r["occurred_at"]): r for r in intake.accepted.collect()}
    postal = {int(r["description"].split()[-1]): r["address_postal"] for r in accepted.values()}
    assert postal == EXPECTED_POSTAL
    first = accepted["2017 Norco Storm|1514800000"]
    assert first["manufacturer_name"] == "Norco" and first["model_color"] == "Black,Red"
    assert (first["address_lat"], first["address_lon"]) == (43.64, -79.40)
    assert accepted["Norco Search|1515000000"]["address_lat"] is None
    assert accepted["Norco Indie|1514910000"]["manufacturer_name"] == "Norco"


def test_candidates_plus_accepted_law(spark):
    # Made-up odd records: a hazard, a truncated record, a record without "type",
    # one with a null source and one whose type has padding and capitals.
    extra = [
        ("incidents/window=1515196800/fetch-001-0000.json", 0, LANDED,
         json.dumps({"id": 50, "title": "x", "type": "hazard"})),
        ("incidents/window=1515196800/fetch-001-0000.json", 1, LANDED, '{"id": 51, "title": "tr'),
        ("incidents/window=1515196800/fetch-001-0000.json", 2, LANDED,
         json.dumps({"id": 52, "title": "y", "description": None, "address": "a, M5V, CA",
                     "occurred_at": 1, "updated_at": 1, "source": {"api_url": "bike/1"}})),
        ("incidents/window=1515196800/fetch-001-0000.json", 3, LANDED,
         json.dumps({"id": 53, "title": "z", "description": None, "address": "a, M5V, CA",
                     "occurred_at": 1, "updated_at": 1, "type": "theft", "source": None})),
        ("incidents/window=1515196800/fetch-001-0000.json", 4, LANDED,
         json.dumps({"id": 54, "title": "w", "description": None, "address": "a, M5V, CA",
                     "occurred_at": 2, "updated_at": 2, "type": " THEFT\t",
                     "source": {"api_url": "bike/1"}})),
    ]
    intake = Intake(make_inputs(spark, feed=feed_rows(extra)))
    reasons = {r["position"]: r["reason"] for r in intake.settled.where(
        F.col("landed_file").contains("fetch-001")).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "malformed", 4: None}
    candidates = intake.candidates.count()
    assert candidates == intake.accepted.count() + intake.rejected.count()
    assert intake.parsed.count() == candidates + 1


def test_absent_and_null_differ(spark):
    rows = [("f", 0, LANDED, json.dumps({"id": 1, "title": "t", "address": "a",
                                          "occurred_at": 1, "updated_at": 1, "type": "theft",
                                          "source": {"api_url": "u"}})),
            ("f", 1, LANDED, json.dumps({"id": 1, "title": "t", "description": None,
                                          "address": "a", "occurred_at": "1", "updated_at": 1.5,
                                          "type": "theft", "source": {}})),
            ("f", 2, LANDED, "[1, 2]")]
    parsed = parse_incident_feed(spark.createDataFrame(rows, schemas.INCIDENT_FEED))
    got = {r["position"]: r for r in parsed.collect()}
    assert got[0]["absent_keys"] == ["description"]
    assert got[1]["absent_keys"] == ["source.api_url"]
    assert got[1]["occurred_at"] is None and got[1]["updated_at"] is None
    assert got[2]["parsed"] is False and got[2]["absent_keys"] is None


def test_detail_resolution(spark):
    rows = [("u", LANDED, json.dumps({"bikes": {"manufacturer_name": "A", "frame_model": None,
                                                "year": "2015", "frame_colors": ["x"]}})),
            ("v", LANDED, json.dumps({"bikes": {"manufacturer_name": "B", "year": " 2015",
                                                "frame_colors": None}})),
            ("w", LANDED, json.dumps({"bikes": {"manufacturer_name": "C", "year": 1}})),
            ("w", LANDED.replace(year=2019), '{"error": "not found"}')]
    details = {r["api_url"]: r for r in resolve_bike_details(
        spark.createDataFrame(rows, schemas.BIKE_DETAILS)).collect()}
    assert details["u"]["year"] == 2015 and details["u"]["absent_keys"] == []
    assert details["v"]["year"] is None and details["v"]["absent_keys"] == ["frame_model"]
    assert details["w"]["ok"] is False and details["w"]["manufacturer_name"] is None


def test_manufacturer_from_title_shortest_prefix_wins(spark):
    intake = Intake(make_inputs(spark))
    got = {r["title"]: r["manufacturer_name"]
           for r in audits.manufacturer_from_title(intake.parsed, intake.aliases).collect()}
    assert got["2017 Norco Storm"] == "Norco"
    assert got["All City Nature"] == "All City"
    assert got["Acme Roadster"] is None
    assert got["Rocky Mountain Fusion"] == "Rocky"


def test_title_guess_matches_brute_force(spark):
    # Made-up catalogue names and titles with padding, tabs, long tails,
    # full-width digits and a letter whose lower case is longer.
    catalog = [(1, ("Big Wheel Co", None, None, None, "BWC", "big-wheel")),
               (2, ("İnce", None, None, None, None, None)),
               (3, ("Norco", None, None, None, None, None)),
               (4, ("Norco Bicycles International Limited Partnership", None, None, None,
                    None, None))]
    titles = ["  Norco x", "\tNorco", "2019 Big Wheel Co Racer", "２０１９ Norco",
              "İnce Road", "bwc " + "tail " * 60,
              "Norco Bicycles International Limited Partnership " + "long " * 40,
              "Unknown " * 30, "", " ", "2017"]
    from theftstar import schemas
    from theftstar.sources.catalog import manufacturer_aliases
    cat = spark.createDataFrame([(cid, m, LANDED) for cid, m in catalog], schemas.MANUFACTURER_CATALOG)
    aliases = manufacturer_aliases(cat)
    alias_map = {r["alias"]: (r["catalog_id"], r["name"]) for r in aliases.collect()}
    parsed = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r["title"]: (r["catalog_id"], r["manufacturer_name"], r["prefix_tokens"])
           for r in audits.manufacturer_from_title(parsed, aliases).collect()}

    def brute(title):
        tokens = title.split(" ")
        if tokens and tokens[0] and all("0" <= c <= "9" for c in tokens[0]):
            tokens = tokens[1:]
        for n in range(1, len(tokens) + 1):
            key = " ".join(tokens[:n]).strip().lower()
            if key in alias_map:
                return (*alias_map[key], n)
        return (None, None, None)

    assert got == {t: brute(t) for t in titles}
