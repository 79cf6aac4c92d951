"""Cross-check each query against its DuckDB reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

import re

import pytest

from carbonloom.catalog import get_crosscheck_statements, get_named_queries
from carbonloom.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_inputs

QUERIES = get_named_queries()
CROSSCHECK_SQL = get_crosscheck_statements()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module", autouse=True)
def zone_with_daylight_saving(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.mark.parametrize("name", CROSSCHECK_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    sql = CROSSCHECK_SQL[name]
    ends_with_order_by = bool(re.search(r"ORDER BY [^()]*\Z", sql))
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql, data_dir, ordered=ends_with_order_by
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in CROSSCHECK_SQL]
)
def test_query_without_reference_sql_returns_no_nan(spark, data_dir, name):
    for row in QUERIES[name](spark, data_dir).collect():
        assert all(value == value for value in row)
