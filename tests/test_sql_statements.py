"""The Spark queries against their plain DuckDB statements, on real input folders."""

import pytest

from compare import assert_same_rows, duckdb_frame
from theftstar import sqlcheck
from theftstar.plans import feed_reports, star_reports, upkeep, warehouse_jobs

MODULES = (feed_reports, star_reports, upkeep, warehouse_jobs)
NAMES = [n for n in sqlcheck.STATEMENTS if n not in sqlcheck.BUILDING_BLOCKS
         and any(hasattr(m, n) for m in MODULES)]


def query(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queries_match_statements(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    failures = []
    for name in NAMES:
        expected = duckdb_frame(folder, sqlcheck.statement(name))
        try:
            assert_same_rows(query(name)(spark, folder), expected, list(expected.columns))
        except AssertionError as error:
            failures.append(f"{name}: {error}")
    assert not failures, failures
