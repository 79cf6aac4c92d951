"""Load staging files into a relational table, mapping columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, size, when

from carbonloom.ingest.records import (
    HEADER_LINE,
    LINE_KEY,
    OK,
    REJECTED_LINES_TABLE,
    is_ok,
    rejected_lines,
    parse_typed_records,
    with_fields,
)
from carbonloom.model.tables import Table
from carbonloom.operators.frames import cached, union_by_name
from carbonloom.sources.store import Snapshot, Store

FIELD_COUNT = "field_count"


class RejectedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def parse_staging_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each data line into a typed record with a status, ignoring the header's contents.

    Only empty fields become null. Primary and foreign key constraints are not checked here.
    """
    layout = {field.name: field.type for field in table.fields}
    raw_values = array(
        *(expr(f"nullif(get(fields, {i}), '')") for i in range(len(layout)))
    )
    error_code = when(size("fields") != len(layout), FIELD_COUNT)
    data_lines = lines.filter(col("file_line") != HEADER_LINE)
    return parse_typed_records(with_fields(data_lines), layout, raw_values, error_code)


def load_staging_lines(
    lines: DataFrame, table: Table, store: Store, strict: bool = False
) -> Snapshot:
    """Publish valid lines as a typed table and malformed lines as `rejected_lines`.

    Each loaded row keeps its file name and line number. With `strict`, any rejected line raises
    RejectedLineError and nothing is published.
    """
    with cached(
        parse_staging_lines(lines, table)
    ) as records, store.update() as transaction:
        transaction.write(REJECTED_LINES_TABLE, rejected_lines(records))
        if strict and (
            rejected := transaction[REJECTED_LINES_TABLE].orderBy(*LINE_KEY).first()
        ):
            raise RejectedLineError(
                f"{rejected.file_name}, line {rejected.file_line}: {rejected.reason}"
            )
        valid_records = records.filter(is_ok()).select(*table.columns, *LINE_KEY)
        transaction.write(table.name, valid_records)
    return store.latest()


def get_line_statuses(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return every data line of a completed load with its status and, if loaded, its values."""
    all_lines = union_by_name(
        [
            snapshot[table.name].withColumn("status", lit(OK)),
            snapshot[REJECTED_LINES_TABLE].withColumnRenamed("reason", "status"),
        ]
    )
    return all_lines.select(*LINE_KEY, "status", *table.columns)
