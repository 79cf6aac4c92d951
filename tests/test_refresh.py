from __future__ import annotations

import json
import math
import random
import re

import pytest

from carbonloom.documents.lists import COLLECTION
from carbonloom.model.layouts import WIDE_EMISSIONS, WIDE_ENERGY
from carbonloom.model.tables import WAREHOUSE
from carbonloom.plans import migration, queries, rebuild, refresh
from carbonloom.sources.inputs import read_release
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.sources.store import Store
from carbonloom.warehouse.facts import build_fact_tables
from carbonloom.warehouse.loading import QUARANTINE_TABLE
from tests.support import assert_rows_equal, recorded_plans, rows, write_inputs


def make_co2_row(iso_code, year, coal_co2, **columns):
    measures = {
        "coal_co2": coal_co2,
        "cumulative_coal_co2": coal_co2,
        "temperature_change_from_ch4": 0.5,
    }
    return {
        "iso_code": iso_code,
        "country": iso_code.title(),
        "year": year,
        **measures,
        **columns,
    }


CLEAN_INPUTS = {
    "raw_co2": [
        make_co2_row("BRA", 2010, 9.0, gdp=5.0),
        make_co2_row("BRA", 2020, 4.0, population=7.0),
    ],
    "raw_energy": [
        {"iso_code": "BRA", "year": 2010, "gdp": 5.0, "wind_consumption": 2.0}
    ],
    "raw_regions": [(1, "BRA", "Bra", "R1", "North"), (2, "LOST", "Lost", "R9", None)],
}
DIRTY_INPUTS = {
    **CLEAN_INPUTS,
    "raw_co2": [
        make_co2_row("BRA", 2020, 8.0, line_no=30),
        make_co2_row("BRA", 2020, 3.0, line_no=20),
        make_co2_row("BRA", 2010, 9.0, line_no=10, gdp=6.0),
        make_co2_row("LOST", 2020, 1.0, line_no=40),
        make_co2_row("TOO_LONG", 2020, 2.0, line_no=50),
    ],
}


@pytest.fixture(scope="module")
def clean_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("clean"), **CLEAN_INPUTS)


@pytest.fixture(scope="module")
def dirty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("dirty"), **DIRTY_INPUTS)


def test_strict_refresh_publishes_clean_release_and_rejects_dirty(
    spark, store, clean_dir, dirty_dir
):
    summary_df = refresh.refresh_strict(
        read_release(spark, clean_dir), store, with_temperature=True
    )
    assert {row.published for row in summary_df.collect()} == {True}
    snapshot = store.latest()
    for table in WAREHOUSE:
        assert snapshot[table.name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    assert_rows_equal(
        snapshot["mudanca_temperatura"], [("BRA", 2, 2010, 0.5), ("BRA", 2, 2020, 0.5)]
    )
    assert_rows_equal(
        snapshot["gases"], [(1, 1, "CO2"), (2, 1, "Methane"), (3, 1, "Nitrous Oxide")]
    )

    summary_df = refresh.refresh_strict(read_release(spark, dirty_dir), store)
    assert_rows_equal(
        summary_df.filter("bad_rows > 0"),
        [
            ("paises", 3, 1, False),
            ("emissao_poluentes", 5, 3, False),
            ("indicadores_economicos", 2, 2, False),
        ],
    )
    assert store.latest().datasets == snapshot.datasets


def test_is_certain_partition_is_rescanned_only_on_publish(
    spark, store, clean_dir, dirty_dir
):
    def count_partition_scans(input_dir):
        with recorded_plans(spark) as plans:
            refresh.refresh_strict(read_release(spark, input_dir), store)
        return len(re.findall(r"PartitionFilters: .*, is_certain#", "".join(plans)))

    # Four fact tables each read one source file, and two read both.
    assert count_partition_scans(clean_dir) == 8
    assert count_partition_scans(dirty_dir) == 0


def test_reported_row_counts_match_built_tables(spark, store, tmp_path):
    # Synthetic rows with null keys, duplicates, invalid countries and every kind of missing value.
    rng = random.Random(1)

    def generate_rows(schema):
        measures = [name for name, sql_type in schema.items() if sql_type == "double"]
        return [
            {
                "iso_code": code,
                "country": code and rng.choice([code, None]),
                "year": year,
            }
            | {name: rng.choice([None, math.nan, 0.0, -0.0, 2.0]) for name in measures}
            for code in ("BRA", "USA", "", "LOST", "TOO_LONG", "TOO_", None)
            for year in (*range(1990, 2020), None)
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]

    raw_inputs = {
        "raw_co2": generate_rows(WIDE_EMISSIONS),
        "raw_energy": generate_rows(WIDE_ENERGY),
    }
    release = read_release(
        spark, write_inputs(tmp_path / "odd", **{**CLEAN_INPUTS, **raw_inputs})
    )
    summary_df = refresh.refresh_strict(release, store, with_temperature=True)
    reported_counts = dict(rows(summary_df.select("table_name", "built_rows")))
    for name, fact_df in build_fact_tables(
        release.co2, release.energy, with_temperature=True
    ).items():
        assert reported_counts[name] == fact_df.count() > 0, name


def test_rebuild_resumes_from_failed_stage(spark, dirty_dir, tmp_path, monkeypatch):
    def write_then_fail(draft, tables):
        migration.write_collections(draft, tables)
        raise KeyboardInterrupt

    def run_rebuild(run_id, **options):
        return rebuild.rebuild(spark, dirty_dir, str(tmp_path), run_id, **options)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rebuild, "write_collections", write_then_fail)
        run_rebuild("monday")

    for _ in range(2):
        stages = run_rebuild("monday")
        assert [stage.version for stage in stages.values()] == [1, 1, 1]
    assert sorted(rows(stages["documents"][COLLECTION].select("_id"))) == [
        ("BRA",),
        ("TOO_",),
    ]
    assert_rows_equal(
        stages["report"][rebuild.REGIONAL_TOTALS],
        [("North", 2010, 1, 9.0, 9.0), ("North", 2020, 1, 3.0, 3.0)],
    )
    assert run_rebuild("tuesday", stop_after="warehouse")["warehouse"].version == 2


def test_rebuild_does_not_publish_report_on_model_mismatch(
    spark, clean_dir, tmp_path, monkeypatch
):
    def write_with_missing_year(draft, tables):
        emissions_df = tables["emissao_poluentes"].filter("ano != 2010")
        migration.write_collections(
            draft, {**tables, "emissao_poluentes": emissions_df}
        )

    monkeypatch.setattr(rebuild, "write_collections", write_with_missing_year)
    with pytest.raises(rebuild.ModelMismatchError, match="ano=2010"):
        rebuild.rebuild(spark, clean_dir, str(tmp_path), "monday")
    assert not (tmp_path / "report" / "_versions").exists()


def test_rebuild_query_resumes_failed_run(spark, clean_dir, tmp_path, monkeypatch):
    def raise_disk_full(draft, tables):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(rebuild, "write_collections", raise_disk_full)
        queries.full_rebuild_resume(spark, clean_dir, str(tmp_path))

    assert queries.full_rebuild_resume(spark, clean_dir, str(tmp_path)).count() == 2
    assert Store(spark, tmp_path / "warehouse").latest().version == 1
    assert rebuild.find_unfinished_run(spark, str(tmp_path)) is None


def test_catalog_is_updated_only_for_accepted_releases(
    spark, store, clean_dir, dirty_dir
):
    def query_2020_emissions():
        return rows(
            reader_session.sql(
                "SELECT emissao FROM climate.emissao_poluentes WHERE ano = 2020"
            )
        )

    reader_session = spark.newSession()
    spark.sql("CREATE NAMESPACE climate")
    spark.sql("CREATE VIEW climate.unrelated AS SELECT 1 AS n")
    for input_dir in (clean_dir, dirty_dir):
        refresh.refresh_strict(
            read_release(spark, input_dir), store, namespace="climate"
        )
        assert query_2020_emissions() == [(4.0,)]
    for table in WAREHOUSE:
        expected_dtypes = [(field.name, field.type) for field in table.fields]
        assert reader_session.table(f"climate.{table.name}").dtypes == expected_dtypes

    refresh.refresh_with_quarantine(
        read_release(spark, dirty_dir), store, namespace="climate"
    )
    assert query_2020_emissions() == [(3.0,)]
    assert rows(reader_session.table("climate.unrelated")) == [(1,)]
