"""Report constraint violations in staged or warehouse tables.

Each check takes table definitions from `model.tables` and DataFrames keyed by table name. Rows are
pre-aggregated by value before any join, so hot keys are reduced map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, struct, when

from carbonloom.concurrency import run_concurrently
from carbonloom.functions.measures import all_equal, filled
from carbonloom.model.tables import Field, Table
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.joins import broadcast_if_few
from carbonloom.sources.scratch import materialise


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")


def find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Find duplicate non-null primary keys. `distinct_rows` is 1 for exact duplicates.

    A single aggregation resolves keys that have exactly two rows or only identical rows. Only the
    few remaining keys need a second aggregation.
    """
    df = df.filter(filled(*table.key))
    is_exact_duplicate = reduce(
        and_, (all_equal(field.name) for field in table.value_fields)
    )
    known_distinct_count = (
        when(is_exact_duplicate, 1).when(count("*") == 2, 2).cast("bigint")
    )
    duplicates_df = materialise(
        df.groupBy(*table.key)
        .agg(count("*").alias("row_count"), known_distinct_count.alias("distinct_rows"))
        .filter("row_count > 1")
    )
    unresolved_keys_df = broadcast_if_few(
        duplicates_df.filter("distinct_rows IS NULL").select(*table.key)
    )
    recounted_df = (
        df.join(unresolved_keys_df, table.key, "left_semi")
        .groupBy(*table.columns)
        .count()
        .groupBy(*table.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )
    return _with_table_name(
        table, duplicates_df.filter("distinct_rows IS NOT NULL").union(recounted_df)
    )


def check_primary_keys(
    schema: Sequence[Table], dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find duplicate keys in all tables. Both source ID columns are reported as `fonte_id`."""
    column_renames = {"fonte_poluente_id": "fonte_id", "fonte_energia_id": "fonte_id"}
    spark = dfs[schema[0].name].sparkSession
    violation_dfs = run_concurrently(
        spark, lambda t: find_duplicate_keys(t, dfs[t.name]), schema
    )
    return union_by_name(df.withColumnsRenamed(column_renames) for df in violation_dfs)


def _count_violations(
    df: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count rows per invalid value in one scan, given a condition for each (column, problem)."""
    violation_structs = [
        when(
            condition,
            struct(
                lit(column).alias("column_name"),
                col(column).cast("string").alias("bad_value"),
                lit(problem).alias("problem"),
            ),
        )
        for (column, problem), condition in conditions.items()
    ]
    return (
        df.select(inline(array(*violation_structs)))
        .filter(filled("column_name"))
        .groupBy("column_name", "bad_value", "problem")
        .agg(count("*").alias("row_count"))
    )


def _find_unknown_codes(table: Table, df: DataFrame) -> DataFrame:
    conditions = {
        (field.name, "not_listed"): ~col(field.name).isin(field.parent.codes)
        for field in table.code_fields
    }
    return _count_violations(df, conditions).selectExpr(
        "column_name", "bad_value AS missing_value", "row_count"
    )


def _find_orphan_keys(
    foreign_key: Field, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    key_counts_df = (
        child_df.filter(filled(foreign_key.name)).groupBy(foreign_key.name).count()
    )
    parent_keys_df = parent_df.select(*foreign_key.parent.key).toDF(foreign_key.name)
    return key_counts_df.join(parent_keys_df, foreign_key.name, "left_anti").select(
        lit(foreign_key.name).alias("column_name"),
        col(foreign_key.name).cast("string").alias("missing_value"),
        col("count").alias("row_count"),
    )


def check_foreign_keys(
    schema: Sequence[Table], dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return orphaned foreign key values with their row counts. Nulls are not violations."""
    violation_dfs = []
    for table in schema:
        df = dfs[table.name]
        for foreign_key in table.link_fields:
            orphans_df = _find_orphan_keys(
                foreign_key, df, dfs[foreign_key.parent.name]
            )
            violation_dfs.append(_with_table_name(table, orphans_df))
        if table.code_fields:
            violation_dfs.append(
                _with_table_name(table, _find_unknown_codes(table, df))
            )
    return union_by_name(violation_dfs)


def _count_nulls(table: Table, df: DataFrame) -> DataFrame:
    counts_df = df.selectExpr(
        "count(*) AS total_rows",
        *(f"count(*) - count({column}) AS {column}" for column in table.required),
    )
    return counts_df.unpivot("total_rows", table.required, "column_name", "null_rows")


def check_required_columns(
    schema: Sequence[Table], dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count nulls in every required column, including those that pass, in one scan per table."""
    counts_df = union_by_name(
        _with_table_name(table, _count_nulls(table, dfs[table.name]))
        for table in schema
    )
    return counts_df.selectExpr(
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        "null_rows = 0 AS passed",
    )


def _build_domain_checks(table: Table) -> dict[tuple[str, str], Column]:
    conditions = {}
    for field in table.fields:
        if field.max_length:
            conditions[field.name, "too_long"] = length(field.name) > field.max_length
        if field.advised_range:
            conditions[field.name, "out_of_range"] = ~col(field.name).between(
                *field.advised_range
            )
    return conditions


def check_domains(schema: Sequence[Table], dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return values that violate a length or range constraint, with their row counts."""
    return union_by_name(
        _with_table_name(table, _count_violations(dfs[table.name], conditions))
        for table in schema
        if (conditions := _build_domain_checks(table))
    )
