"""Tests for JDBC reads and writes against an embedded in-memory database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from carbonloom.model.tables import STAGED_COUNTRIES, STAGED_REGIONS
from carbonloom.session import temporary_settings
from carbonloom.sources import jdbc
from tests.support import assert_rows_equal, make_df, recorded_plans


@pytest.fixture
def database(spark):
    with jdbc.open_database(spark) as db:
        yield db


def test_replace_tables_is_atomic(spark, database):
    def load(*countries):
        dfs = {
            "stg_regiao": make_df(spark, "stg_regiao", [("R1", "North")]),
            "stg_paises": make_df(spark, "stg_paises", countries),
        }
        return database.replace_tables((STAGED_REGIONS, STAGED_COUNTRIES), dfs)

    load(("OLD", "R1", "Old"))
    task_retry_duplicates = [("BRA", "R1", "Bra")] * 2
    assert load(*task_retry_duplicates) == {"stg_regiao": 1, "stg_paises": 1}
    with pytest.raises(Py4JJavaError, match="foreign key"):
        load(("USA", "R9", "Usa"))

    assert_rows_equal(
        database.read_query("SELECT iso_code, 1 AS n FROM stg_paises", "n"),
        [("BRA", 1)],
    )
    table_count_sql = "SELECT COUNT(*) AS n FROM sys.systables WHERE tabletype = 'T'"
    assert_rows_equal(database.read_query(table_count_sql, "n"), [(2,)])


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_append = jdbc.Database._append
    repeat_counts = [2, 1]

    def append_repeatedly(*args):
        for _ in range(repeat_counts.pop(0)):
            original_append(*args)

    monkeypatch.setattr(jdbc.Database, "_append", append_repeatedly)
    dfs = {"stg_regiao": make_df(spark, "stg_regiao", [("R1", "North")])}
    database.replace_tables([STAGED_REGIONS], dfs)
    assert_rows_equal(
        database.read_query("SELECT * FROM stg_regiao"), [("R1", "North")]
    )


def test_filter_is_pushed_down_to_database(spark, database):
    dfs = {
        "stg_regiao": make_df(spark, "stg_regiao", [("R1", "North"), ("R2", "South")])
    }
    database.replace_tables([STAGED_REGIONS], dfs)
    south_df = database.tables([STAGED_REGIONS])["stg_regiao"].filter(
        "regiao_code = 'R2'"
    )
    with recorded_plans(spark) as plans:
        assert_rows_equal(south_df, [("R2", "South")])
    assert "JDBCRelation" in plans[0] and "*EqualTo(REGIAO_CODE,R2)" in plans[0]


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_single_process", lambda _: False)
    with pytest.raises(RuntimeError, match=jdbc.URL_SETTING), jdbc.open_database(spark):
        pass
    conf = {jdbc.URL_SETTING: "jdbc:any"}
    with temporary_settings(spark, conf), jdbc.open_database(spark) as db:
        assert db.url == "jdbc:any"
