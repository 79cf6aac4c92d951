"""Parse lines of CSV text into typed rows with a status.

Input rows have the columns `file_name`, `file_line` and `line_text`. They come from a table, or
from a directory via `sources.csv_files.read_text_lines`.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from carbonloom.functions.csv_text import parse_as, split_fields
from carbonloom.functions.measures import filled
from carbonloom.model.layouts import Layout
from carbonloom.operators.frames import with_columns_no_pushdown

OK, BAD_NUMBER = "ok", "bad_number"
REJECTED_LINES_TABLE = "rejected_lines"
LINE_KEY = ["file_name", "file_line"]
HEADER_LINE = 1


def with_fields(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(lines, {"fields": split_fields(col("line_text"))})


def parse_typed_records(
    lines: DataFrame, layout: Layout, raw_values: Column, error_code: Column
) -> DataFrame:
    """Parse `raw_values`, an array with one nullable string per `layout` column, into typed columns.

    The status is `error_code` if that is non-null, otherwise `bad_number` or `ok`. Rejected lines
    have null data columns and keep their original text in `rejected_text`.

    Adjacent columns of the same type are parsed together as an array. With one expression per
    column, the generated code for a wide file would be too large for the JVM to compile.
    """
    arrays, columns = {}, []
    for sql_type, group in groupby(layout, layout.get):
        names, array_name = list(group), f"values_{len(arrays)}"
        arrays[array_name] = parse_as(
            F.slice("cells", len(columns) + 1, len(names)), sql_type
        )
        columns += [
            f"if(status = '{OK}', {array_name}[{i}], NULL) AS {name}"
            for i, name in enumerate(names)
        ]
    status = coalesce("fault", when(filled(*arrays), OK).otherwise(BAD_NUMBER))
    return (
        with_columns_no_pushdown(lines, {"cells": raw_values, "fault": error_code})
        .withColumns(arrays)
        .withColumn("status", status)
        .selectExpr(
            *LINE_KEY,
            "status",
            *columns,
            f"if(status = '{OK}', NULL, line_text) AS rejected_text",
        )
    )


def is_ok() -> Column:
    return col("status") == OK


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number, reason and original text."""
    return records.filter(~is_ok()).selectExpr(
        *LINE_KEY, "status AS reason", "rejected_text AS line_text"
    )
