from __future__ import annotations

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from carbonloom.catalog import get_named_queries
from carbonloom.cli import REFUSED, UNUSABLE_INPUT, main
from carbonloom.model.tables import WAREHOUSE
from carbonloom.sources.inputs import RAW_LAYOUTS
from carbonloom.sources.jdbc import open_database
from carbonloom.sources.store import Store
from tests.support import assert_rows_equal


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def csv_dir(tiny_dir, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in RAW_LAYOUTS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet").sort_by("line_no")
        pyarrow.csv.write_csv(table.drop_columns("line_no"), raw_dir / f"{name}.csv")
    return raw_dir


def test_warehouse_round_trips_through_database(spark, tiny_dir, tmp_path):
    warehouse_dir = tmp_path / "tables"
    assert (
        run("refresh", tiny_dir, warehouse_dir, "--quarantine", "--with-temperature")
        == 0
    )
    warehouse_tables = Store(spark, warehouse_dir).latest()
    with open_database(spark) as database:
        assert run("to-database", warehouse_dir, database.url) == 0
        for name, jdbc_df in database.tables(WAREHOUSE).items():
            assert jdbc_df.dtypes == warehouse_tables[name].dtypes
            assert_rows_equal(jdbc_df, warehouse_tables[name])
        assert run("migrate", database.url, tmp_path / "nested") == 0

        (tmp_path / "names.sql").write_text("SELECT nome FROM paises")
        assert (
            run(
                "extract",
                database.url,
                tmp_path / "out",
                "--sql",
                tmp_path / "names.sql",
            )
            == 0
        )
        assert run("report", database.url, tmp_path / "out") == 0
    output_tables = Store(spark, tmp_path / "out").latest()
    assert output_tables["names"].count() == warehouse_tables["paises"].count()

    assert (
        run("report-files", warehouse_dir, tmp_path / "nested", tmp_path / "shared")
        == 0
    )
    regional_columns = (
        pyarrow.csv.read_csv(tmp_path / "shared" / "query4.csv").to_pydict().values()
    )
    assert_rows_equal(output_tables["regional_emissions"], zip(*regional_columns))
    assert len(list((tmp_path / "shared").iterdir())) == 10


def test_exit_code_distinguishes_rejected_load_from_missing_input(
    spark, tiny_dir, tmp_path
):
    assert run("refresh", tiny_dir, tmp_path) == REFUSED
    assert run("load", tiny_dir, tmp_path) == REFUSED
    assert run("inspect", tmp_path) == UNUSABLE_INPUT
    assert run("refresh", tmp_path, tmp_path) == UNUSABLE_INPUT
    assert run("query", "csv_typed_load", tmp_path) == UNUSABLE_INPUT


def test_report_runs_on_loaded_staging_tables(spark, tiny_dir, tmp_path, capsys):
    assert run("load", tiny_dir, tmp_path / "loaded", "--skip-invalid") == 0
    assert run("report", tmp_path / "loaded", tmp_path / "reports") == 0
    assert run("query", "doc_energy_mix", tmp_path / "loaded") == UNUSABLE_INPUT
    assert "no table country_docs" in capsys.readouterr().err


def test_query_accepts_options_and_saves_full_result(spark, tiny_dir, store):
    option = 'ids=["USA", "?"]'
    assert (
        run("query", "profile_documents", tiny_dir, option, "--save", store.root) == 0
    )
    saved_df = store.latest()["profile_documents"]
    assert_rows_equal(saved_df.select("_id", "found"), [("USA", True), ("?", False)])


def test_every_query_is_listed_with_description_and_documented_in_readme(
    capsys, request
):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
    readme = (request.config.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in descriptions if f"| `{name}` |" not in readme] == []
