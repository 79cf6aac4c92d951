"""Read external CSV files, preserving the position of each line in its file."""

from __future__ import annotations

import csv
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    from_csv,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    substring,
    when,
)

from carbonloom.functions.csv_text import null_if_in
from carbonloom.model.codes import MISSING_VALUE_TOKENS
from carbonloom.model.layouts import LINE_NUMBER, Layout
from carbonloom.operators.frames import with_columns_no_pushdown
from carbonloom.operators.joins import join_lookup
from carbonloom.session import temporary_settings
from carbonloom.sources.csv_records import has_odd_quotes_sql, whole_records
from carbonloom.sources.filesystem import FileSystem
from carbonloom.sources.formats import CSV_DIALECT
from carbonloom.sources.scratch import ScratchSpace, materialise

log = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.deflate,.lz4,.snappy,.zst}"

_RAW_PARSING_SETTINGS = {
    # With column pruning enabled, the parser doesn't detect lines with too many fields.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # The JVM won't JIT-compile larger methods, and codegen for a wide file exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def file_position_columns() -> list[Column]:
    """Return the columns `number_in_file_order` needs. Select them directly from a file scan."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_tick"),
    ]


def number_in_file_order(
    df: DataFrame, name: str, partition_col: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Replace the `file_position_columns` with a 1-based row number per `partition_col`.

    Each task counts the rows in its file blocks, so only one count per block needs sorting.
    The input is materialised first, because a second scan might split the files differently.
    """
    df = scratch.table(df) if scratch else materialise(df)
    block_key = [partition_col, "_file", "_block"]
    # Sort by path length first, so that part-99999 comes before part-100000.
    running_window = Window.partitionBy(partition_col).orderBy(
        length("_file"), "_file", "_block"
    )
    preceding_rows = F.sum("_rows").over(running_window) - col("_rows")
    offsets_df = (
        df.groupBy(*block_key)
        .agg(count("*").alias("_rows"), F.min("_tick").alias("_first_tick"))
        .select(*block_key, (preceding_rows + 1 - col("_first_tick")).alias("_shift"))
    )
    return (
        join_lookup(df, offsets_df, block_key)
        .withColumn(name, col("_tick") + col("_shift"))
        .drop("_file", "_block", "_tick", "_shift")
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the .csv files in a directory, ignoring case and including compressed files.

    Logs a warning for skipped files, except the hidden marker files written by Spark and Hadoop.
    """
    filesystem = FileSystem(spark, folder)
    csv_names = set(filesystem.names(f"{folder}/{CSV_GLOB}"))
    visible_names = set(filesystem.names(f"{folder}/[!_.]*"))
    if skipped := sorted(csv_names ^ visible_names):
        log.warning(
            "Skipped in %s, as not CSV or hidden: %s", folder, ", ".join(skipped)
        )
    return sorted(csv_names & visible_names)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a directory as rows of `file_name`, `file_line` and `line_text`."""
    # Spark URI-encodes the file name. Escape plus signs so they aren't decoded as spaces.
    file_name = expr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )
    lines_df = spark.read.text(folder, pathGlobFilter=CSV_GLOB)
    lines_df = lines_df.select(
        file_name, col("value").alias("line_text"), *file_position_columns()
    )
    with ScratchSpace(spark) as scratch:
        numbered_df = number_in_file_order(lines_df, "file_line", "file_name", scratch)
        return materialise(
            numbered_df.selectExpr("file_name", "int(file_line)", "line_text")
        )


def _read_single_line_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line, taking column names from the header."""
    return spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST").csv(
        path
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, scratch: ScratchSpace
) -> DataFrame:
    """Read CSV files with line breaks in quoted fields, adding `line_no` if it is missing."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", *file_position_columns()
    )
    records_df = scratch.table(whole_records(lines_df, scratch))
    header_rows = (
        records_df.filter("record_no = 1").select("record").distinct().collect()
    )
    headers = {tuple(next(csv.reader([text]))) for [text] in header_rows}
    if len(headers) != 1:
        raise ValueError(f"The files of {path} don't all have the same header")
    [col_names] = headers

    counts_df = records_df.groupBy("_file").agg((F.max("record_no") - 1).alias("_rows"))
    running_window = Window.partitionBy(lit(path)).orderBy(length("_file"), "_file")
    offsets_df = counts_df.select(
        "_file", (F.sum("_rows").over(running_window) - col("_rows")).alias("_shift")
    )
    schema_ddl = ", ".join(f"_{i} string" for i in range(len(col_names)))
    options = {
        key: str(value) for key, value in {**CSV_DIALECT, "mode": "FAILFAST"}.items()
    }
    parsed_df = with_columns_no_pushdown(
        join_lookup(records_df.filter("record_no > 1"), offsets_df, "_file"),
        {"fields": from_csv("record", schema_ddl, options)},
    )
    if "line_no" in col_names:
        return parsed_df.select("fields.*").toDF(*col_names)
    return parsed_df.selectExpr("fields.*", "string(_shift + record_no - 1)").toDF(
        *col_names, "line_no"
    )


def _cast_column(name: str, sql_type: str) -> Column:
    raw_text = numeric_text = col(name)
    if sql_type == "string":
        return null_if_in(raw_text, MISSING_VALUE_TOKENS).alias(name)
    if sql_type != "double":
        # DataFrame libraries write 2020 as 2020.0 when an integer column has a missing value.
        numeric_text = regexp_replace(raw_text, r"\.0*\z", "")
    # A plain cast would also accept strings that end in a letter, such as 5d or Infinity.
    cast_value = when(substring(raw_text, -1, 1) < "A", numeric_text.try_cast(sql_type))
    cast_error = raise_error(
        concat(lit(f"Column {name} holds no {sql_type}: "), raw_text)
    )
    return when(
        ~raw_text.isin(*MISSING_VALUE_TOKENS), coalesce(cast_value, cast_error)
    ).alias(name)


def read_raw_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a raw CSV file, or a directory of files with the same header, as typed columns.

    The result includes `line_no`. Columns are matched by name, and only those in both `layout` and
    the file are selected. Missing-value tokens become null; a malformed line or number raises an
    error. Uncompressed files are split across tasks, even if quoted fields contain line breaks.
    """

    def cast_columns(df: DataFrame, schema: Layout) -> list[Column]:
        return [
            _cast_column(name, sql_type)
            for name, sql_type in schema.items()
            if name in df.columns
        ]

    with temporary_settings(spark, _RAW_PARSING_SETTINGS), ScratchSpace(
        spark
    ) as scratch:
        if spark.read.text(path).filter(has_odd_quotes_sql("value")).isEmpty():
            raw_df = _read_single_line_csv(spark, path)
        else:
            raw_df = _read_multiline_csv(spark, path, scratch)
        if "line_no" in raw_df.columns:
            return materialise(
                raw_df.select(*cast_columns(raw_df, {**layout, **LINE_NUMBER}))
            )
        typed_df = raw_df.select(
            *cast_columns(raw_df, layout),
            lit(path).alias("input"),
            *file_position_columns(),
        )
        return materialise(
            number_in_file_order(typed_df, "line_no", "input", scratch).drop("input")
        )
