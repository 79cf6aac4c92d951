"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonloom.model.layouts import LINE_NUMBER, ddl
from carbonloom.session import temporary_settings
from carbonloom.sources.inputs import DECLARED_SCHEMAS, RAW_LAYOUTS

SCHEMAS = {
    **DECLARED_SCHEMAS,
    **{name: ddl({**LINE_NUMBER, **layout}) for name, layout in RAW_LAYOUTS.items()},
}

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_arrow_table(
    table_name: str, records: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an input table from tuples or dicts. Omitted columns are null, except `line_no`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    record_dicts = (
        r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in records
    )
    numbered_records = [
        {"line_no": line_no, **record} for line_no, record in enumerate(record_dicts, 1)
    ]
    return pa.Table.from_pylist(numbered_records, schema)


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted ones are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def _sort_key(row: Sequence) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    null_mask = [value is None for value in row]
    return [repr(non_floats), null_mask, [f"{value:.7g}" for value in floats], floats]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(
    actual_df: DataFrame,
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual_rows = rows(actual_df)
    expected_rows = (
        rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows and not {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result of `sql` on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_columns = [
            (column[0], str(column[1])) for column in cursor.description
        ]
        expected_rows = cursor.fetchall()
    actual_columns = [
        (name, _DUCKDB_TYPES[sql_type]) for name, sql_type in actual_df.dtypes
    ]
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} is not {expected_columns}"
    assert_rows_equal(actual_df, expected_rows, ordered)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of actions run in the block, with auto-broadcast and AQE off.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).count()
    last_execution_id = get_executions().last().executionId()
    plans = []
    with temporary_settings(
        spark, {**NO_AUTO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        yield plans
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > last_execution_id:
        plans.append(execution.physicalPlanDescription())
