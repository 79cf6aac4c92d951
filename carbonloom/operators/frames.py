"""DataFrame helpers for unions, caching, literal tables, column validation and previews."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, expr, inline, struct
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(rows: DataFrame, columns: Iterable[str], input_name: str) -> None:
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive, frequently referenced columns while preventing predicate pushdown on them.

    With `withColumns`, Spark pushes downstream filters below the projection and duplicates the
    expression for each reference, even inside a lambda. Filters on generator output are not
    pushed down.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(record)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), schema.names), schema
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def get_passthrough_columns(
    rows: DataFrame, keep_columns: Sequence[str] | None, added_columns: Iterable[str]
) -> list[str]:
    """Return the `keep_columns` (default: all) that are not overwritten by `added_columns`."""
    replaced = {name.lower() for name in added_columns}
    selected = rows.columns if keep_columns is None else keep_columns
    return [name for name in dict.fromkeys(selected) if name.lower() not in replaced]


def get_double_columns(rows: DataFrame) -> list[str]:
    return [name for name, sql_type in rows.dtypes if sql_type == "double"]


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return rows.withColumns(
        {
            name: expr(f"nanvl({quoted(name)}, NULL)")
            for name in get_double_columns(rows)
        }
    )


def preview(rows: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows of a flat table, ordered by all columns from left to right.

    Nulls sort last. Each task keeps only its own top rows, which avoids a full sort.
    """
    return rows.orderBy(*(asc_nulls_last(quoted(name)) for name in rows.columns)).limit(
        limit
    )
