"""Each query with reference SQL equals that SQL run by DuckDB on the same extracts."""

from __future__ import annotations

import duckdb
import pytest

from onboardkit.config import RAW_TABLES
from onboardkit.plans import queries as q
from onboardkit.plans.metrics_sql import oracle_queries
from onboardkit.testing.compare import frames_equal, register_duckdb_views

# Queries whose library function carries another name.
FUNCTION_NAMES = {"segment_votes": "segment_votes_query"}


def library_query(name):
    return getattr(q, FUNCTION_NAMES.get(name, name))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = library_query(name)(spark, base).toPandas()
    con = duckdb.connect()
    register_duckdb_views(con, base, RAW_TABLES)
    want = con.execute(oracle_queries()[name]).df()
    ok, why = frames_equal(got, want)
    assert ok, f"{name} over {folder}: {why}"
    assert list(got.columns) == list(want.columns)
