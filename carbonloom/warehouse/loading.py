"""Load tables with constraint checks, either rejecting the load or quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from carbonloom.concurrency import count_rows
from carbonloom.model.tables import COUNTRIES, FACTS, REGIONS, WAREHOUSE, Table
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.sources.store import Snapshot, Store
from carbonloom.warehouse.lines import ORIGIN, origin_file, origin_line
from carbonloom.warehouse.screening import ScreenedTables
from carbonloom.warehouse.validation import JudgedTables, TableCheck, check_tables

QUARANTINE_TABLE = "quarantine"
ORPHAN, REPEAT = "orphan", "repeat"


@dataclass(frozen=True)
class LoadResult:
    checks: list[TableCheck]

    @property
    def accepted(self) -> bool:
        return not any(check.invalid_rows for check in self.checks)


def _group_by_dependency_level(schema: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, so foreign keys reference earlier groups."""
    pending = list(schema)
    while pending:
        ready = [
            t
            for t in pending
            if not any(foreign_key.parent in pending for foreign_key in t.link_fields)
        ]
        pending = [table for table in pending if table not in ready]
        yield ready


def load_tables(store: Store, validated: JudgedTables) -> LoadResult:
    """Atomically overwrite the stored tables with prebuilt ones, only if all rows are valid."""
    result = LoadResult(validated.checks)
    if result.accepted:
        with store.update() as draft:
            for tables in _group_by_dependency_level(validated.schema):
                draft.write_all(
                    {
                        t.name: _sort_partitions_by_year(validated.valid[t.name])
                        for t in tables
                    }
                )
    return result


def _sort_partitions_by_year(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("ano") if "ano" in df.columns else df


def load_strict(store: Store, screened: ScreenedTables) -> LoadResult:
    """Atomically load a release if all rows are valid. Violations don't cascade to child tables."""
    uncounted_dfs = {
        name: screened.certain[name]
        for name in screened.certain.keys() - screened.certain_sizes
    }
    known_valid_counts = screened.certain_sizes | count_rows(store.spark, uncounted_dfs)
    result = LoadResult(
        [
            TableCheck(name, row_count + known_valid_counts.get(name, 0), invalid_rows)
            for name, row_count, invalid_rows in check_tables(
                WAREHOUSE, screened.doubtful
            )
        ]
    )
    if result.accepted:
        store.publish(
            {
                t.name: screened.with_certain(t, screened.doubtful[t.name])
                for t in WAREHOUSE
            }
        )
    return result


def _mark_orphans(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Set `reason` to ORPHAN for rows with no matching parent, overriding any existing reason."""
    joined_df = join_lookup(
        df, parent_df.select(join_key, lit(True).alias("has_parent")), join_key, "left"
    )
    reason = when(isnull("has_parent"), ORPHAN).otherwise(col("reason"))
    return joined_df.withColumn("reason", reason).drop("has_parent")


def _mark_duplicates(
    fact_dfs: Mapping[str, DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Union all fact tables and set `reason` to REPEAT on all but the earliest row per key."""
    # Each key has only one string column, so concatenating with a separator is unambiguous.
    facts_df = scratch.table(
        union_by_name(
            fact_dfs[table.name].selectExpr(
                "*",
                f"'{table.name}' AS table_name",
                f"concat_ws('|', {', '.join(table.key)}) AS key",
            )
            for table in FACTS
        )
    )
    # Aggregate and join back instead of using a window, so a skewed key stays spread across tasks.
    duplicate_keys_df = (
        facts_df.groupBy("table_name", "key")
        .agg(F.min(ORIGIN).alias("earliest"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_lookup(facts_df, duplicate_keys_df, ["table_name", "key"], "left")
        .withColumn("reason", when(col(ORIGIN) > col("earliest"), REPEAT))
        .drop("key", "earliest", "copies")
    )


def _build_quarantine_records(table: Table, validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        f"'{table.name}' AS table_name",
        "reason",
        f"to_json(struct({', '.join(table.columns)})) AS record",
        ORIGIN,
    )


def load_with_quarantine(
    store: Store, screened: ScreenedTables, scratch: ScratchSpace, **notes: object
) -> Snapshot:
    """Publish a release's valid rows and write the invalid ones to the `quarantine` table.

    Parent tables are validated first: a row is an orphan if its parent is not loaded. The remaining
    rows are deduplicated by key, keeping the earliest source line. Each quarantine record holds the
    table name, the reason, the row as JSON and, if it came from a single line, that file and line.
    """
    unvalidated_df = screened.doubtful[COUNTRIES.name].selectExpr(
        "*", "NULL AS reason", f"NULL AS {ORIGIN}"
    )
    countries_df = _mark_orphans(
        unvalidated_df, screened.doubtful[REGIONS.name], "regiao_code"
    )
    facts_df = _mark_duplicates(screened.doubtful, scratch)
    facts_df = scratch.table(
        _mark_orphans(facts_df, countries_df.filter("reason IS NULL"), "iso_code")
    )
    validated_dfs = {
        COUNTRIES: countries_df,
        **{table: facts_df.filter(col("table_name") == table.name) for table in FACTS},
    }

    accepted_dfs = {
        table.name: screened.with_certain(table, df.filter("reason IS NULL"))
        for table, df in validated_dfs.items()
    }
    quarantine_df = (
        union_by_name(
            _build_quarantine_records(table, df) for table, df in validated_dfs.items()
        )
        .withColumns({"source_file": origin_file(), "line_no": origin_line()})
        .drop(ORIGIN)
    )
    return store.publish(
        {QUARANTINE_TABLE: quarantine_df, **screened.doubtful, **accepted_dfs}, **notes
    )
