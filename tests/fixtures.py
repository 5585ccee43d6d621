"""Small hand-built inputs with the edge cases the jobs must handle.

All rows are made up for the tests: the manufacturers, places and reports
are invented.
"""

from __future__ import annotations

import datetime as dt
import json

from theftstar import schemas
from theftstar.sources.inputs import Inputs

CATALOG = [
    (1, "Norco", "https://norco.example/", True, None, "Norco", "norco"),
    (2, "All City", "https://allcity.example/", False, "steel", "All City", "all-city"),
    (3, "Rocky", "https://rocky.example/", True, None, None, "rocky"),
    (4, "Rocky Mountain", "https://rockymountain.example/", True, None, "RM", "rocky-mountain"),
]

POSTAL = [("M5V", "Toronto", "ON", 43.64, -79.40), ("M4C", "Toronto", "ON", 43.69, -79.31)]

# id, title, occurred_at, address, detail manufacturer (None: no detail row)
REPORTS = [
    (1, "2017 Norco Storm", 1514800000, "Toronto, m5v 2t6, CA", "Norco"),
    (2, "2017 Norco Storm", 1514800000, "Toronto, M4C 1B5, CA", "Norco"),
    (3, "All City Nature", 1514900000, "Etobicoke , M5V 1A1, CA", "All City"),
    (4, "Norco Indie", 1514910000, "Toronto, CA", "Norco"),
    (5, "Norco Indie", 1514910000, "Toronto, M4C 1B5, CA", "norco "),
    (6, "Acme Roadster", 1514920000, "Toronto, M5V 2T6, CA", "Acme"),
    (7, "Norco Fluid", 1514930000, "Toronto, M5V 2T6, CA", None),
    (8, "Norco Search", 1515000000, "Toronto, ON, CA", "Norco"),
    (9, "Norco Sight", 1515100000, "Toronto, , CA", "Norco"),
    (10, "Rocky Mountain Fusion", 1515196800, "Toronto, M4C 1B5, CA", "Rocky Mountain"),
    (11, "Norco Range", 1515200000, None, "Norco"),
    (12, "2019 Norco Bigfoot", 1515300000, "Toronto, ON M5V 2T6, CA", "NORCO"),
    (13, "Norco Aurum", 1641038400, "Toronto, M5V 2T6, CA", "Norco"),
]

EXPECTED_REASONS = {2: "duplicate", 4: "missing_postal", 6: "unknown_manufacturer",
                    7: "malformed", 11: "missing_postal"}
EXPECTED_POSTAL = {1: "M5V", 3: "M5V", 5: "M4C", 8: "ON", 9: "", 10: "M4C", 12: "ONM", 13: "M5V"}

LANDED = dt.datetime(2018, 1, 20)


def record(rid, title, occurred_at, address, kind="theft"):
    return json.dumps({"id": rid, "title": title, "description": f"report {rid}",
                       "address": address, "occurred_at": occurred_at,
                       "updated_at": occurred_at, "type": kind,
                       "source": {"name": "registry", "api_url": f"bike/{rid}"}})


def feed_rows(extra=()):
    rows = [("incidents/window=1515196800/fetch-000-0000.json", i, LANDED,
             record(rid, title, t, address))
            for i, (rid, title, t, address, _) in enumerate(REPORTS)]
    return rows + list(extra)


def detail_rows():
    return [(f"bike/{rid}", LANDED, json.dumps({"bikes": {
        "manufacturer_name": maker, "frame_model": title.split(" ")[-1], "year": 2017,
        "frame_colors": ["Black", "Red"]}}))
            for rid, title, _, _, maker in REPORTS if maker is not None]


def make_inputs(spark, feed=None, details=None, ledger=None):
    catalog = [(cid, (name, url, maker, desc, short, slug), LANDED)
               for cid, name, url, maker, desc, short, slug in CATALOG]
    return Inputs(
        incident_feed=spark.createDataFrame(feed or feed_rows(), schemas.INCIDENT_FEED),
        bike_details=spark.createDataFrame(details or detail_rows(), schemas.BIKE_DETAILS),
        manufacturer_catalog=spark.createDataFrame(catalog, schemas.MANUFACTURER_CATALOG),
        postal_codes=spark.createDataFrame(POSTAL, schemas.POSTAL_CODES),
        load_runs=spark.createDataFrame([], schemas.LOAD_RUNS),
        load_ledger=spark.createDataFrame(ledger or [], schemas.LOAD_LEDGER),
    )
