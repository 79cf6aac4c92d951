"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carbonloom.catalog import get_named_queries
from carbonloom.model.tables import FACTS
from carbonloom.operators.joins import broadcast_if_few, join_lookup
from carbonloom.session import temporary_settings
from carbonloom.sources.inputs import read_table
from carbonloom.streaming.batches import filter_to_batch_periods
from tests.support import NO_AUTO_BROADCAST_CONF, recorded_plans

QUERIES = get_named_queries()


def get_executed_plan(df) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, tiny_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("emission_trend", "EqualTo(iso_code,BRA)"),
        ("country_ranking", "EqualTo(ano,2020)"),
        ("emission_reduction", "In(ano, [2010,2020])"),
        ("growth_decoupling", "In(ano, [2010,2020])"),
        ("raw_to_regional_emissions", "EqualTo(year,2020)"),
        ("doc_emission_trend", "EqualTo(_id,BRA)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_document_report_prunes_unused_nested_fields(plan):
    fields = "regiao:struct<nome:string>,emissoes:array<struct<ano:int,emissao:double>>"
    assert f"ReadSchema: struct<{fields}>" in plan("doc_regional_emissions")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("build_source_emissions", 0),
        ("build_energy_activity", 0),
        ("table_preview", 0),
        ("build_demography", 1),
        ("doc_top_emitters", 1),
        ("emission_intensities", 1),
        ("release_diff", 1),
        ("revision_history", 1),
        ("source_disagreements", 1),
        ("totals_as_published", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name", ["regional_emissions", "export_wide_emissions", "csv_wide_scan"]
)
def test_no_broadcast_when_auto_broadcast_is_disabled(spark, plan, name):
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "Broadcast" not in plan(name)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(9, False), (10, True)])
def test_broadcast_if_few_respects_max_rows(spark, max_rows, is_broadcast):
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = spark.range(100).join(
            broadcast_if_few(spark.range(10), max_rows), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_top_emitters_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan("yearly_top_emitters"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("approx_revised_facts", "emission_revisions"),
        ("country_code_collisions", "raw_co2"),
        ("yearly_top_emitters", "stg_emissao_poluentes"),
    ],
)
def test_reused_result_does_not_rescan_input(spark, sample_dir, name, table):
    result_df = QUERIES[name](spark, sample_dir)
    assert result_df.collect()
    final_plan, _ = get_executed_plan(result_df).split("== Initial Plan ==")
    assert final_plan.count(f"{table}.parquet") <= 1


@pytest.mark.parametrize("aggregate", ["before", "after"])
def test_join_lookup_enables_skew_join_with_aggregation_on_join_key(spark, aggregate):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def get_final_plan(join_fn):
        if aggregate == "before":
            result_df = join_fn(
                skewed_df,
                skewed_df.groupBy("key").agg(F.min("id").alias("n")),
                "key",
                "left",
            )
        else:
            lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS n")
            result_df = (
                join_fn(skewed_df, lookup_df, "key", "left")
                .groupBy("key")
                .sum("id", "n")
            )
        result_df.toArrow()
        return get_executed_plan(result_df)

    with temporary_settings(spark, {**NO_AUTO_BROADCAST_CONF, **skew_join_conf}):
        assert "skew=true" in get_final_plan(join_lookup)
        assert "skew=true" not in get_final_plan(type(skewed_df).join)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("warehouse_refresh", {"raw_co2": 3, "raw_energy": 3, "raw_regions": 2}),
        ("build_documents", {"stg_emissao_poluentes": 1}),
        ("export_wide_emissions", {"stg_emissao_poluentes": 1}),
    ],
)
def test_multi_step_jobs_have_expected_scan_counts(spark, tiny_dir, name, scans):
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, tiny_dir).collect()
    # Ignore scans with an empty read schema: they only read row counts from the Parquet footers.
    column_scan_pattern = (
        r"(\w+)\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<\w"
    )
    scanned_tables = re.findall(column_scan_pattern, "".join(plans))
    assert {table: scanned_tables.count(table) for table in scans} == scans


def test_primary_key_check_reshuffles_only_candidate_key_rows(spark, plan):
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan_text = plan("check_primary_keys")
    assert (
        len(re.findall("BroadcastHashJoin .* LeftSemi", plan_text)) == 3
        and "SortMerge" not in plan_text
    )


def test_fact_files_are_sorted_by_year_for_data_skipping(spark, tiny_dir, store):
    QUERIES["warehouse_refresh_quarantine"](spark, tiny_dir, store.root)
    warehouse = store.latest()
    for table in FACTS:
        for file in Path(*warehouse.locations(table.name)).glob("*.parquet"):
            years = pq.read_table(file, columns=["ano"])["ano"].to_pylist()
            assert years == sorted(years)
    assert "EqualTo(ano,2020)" in get_executed_plan(
        QUERIES["country_ranking"](spark, store.root)
    )


def test_batch_year_filter_is_pushed_down_to_stored_facts(spark, tiny_dir):
    stored_df = read_table(spark, tiny_dir, "stg_emissao_poluentes")
    batch_df = spark.range(3).selectExpr("2020 AS ano")
    assert "EqualTo(ano,2020)" in get_executed_plan(
        filter_to_batch_periods(stored_df, batch_df, "ano")
    )
