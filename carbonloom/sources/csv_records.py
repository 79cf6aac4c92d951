"""Find record boundaries in parallel in CSV files whose quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field. Each block therefore
counts its record starts for both cases, and the quote parity of the preceding blocks determines
which count applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import ScratchSpace

_BLOCK_KEY = ["_file", "_block"]
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def has_odd_quotes_sql(line_col: str) -> str:
    """Return a SQL predicate for an odd quote count, meaning the line opens or closes a field."""
    return (
        f"(octet_length({line_col}) - octet_length(replace({line_col}, '\"'))) % 2 = 1"
    )


def _count_record_starts(lines_df: DataFrame) -> DataFrame:
    """Add running counts of record starts, for a block starting `outside` or `inside` quotes."""
    running_window = Window.partitionBy(*_BLOCK_KEY).orderBy("_tick")
    has_odd_quotes = col("toggles")
    quote_state_flipped = (
        count_if(has_odd_quotes).over(running_window) % 2 == 1
    ) != has_odd_quotes
    return (
        lines_df.withColumn("toggles", expr(has_odd_quotes_sql("value")))
        .withColumns(
            {"flipped": quote_state_flipped, "filled": col("value").rlike(r"\S")}
        )
        .withColumns(
            {
                "outside": count_if(expr("filled AND NOT flipped")).over(
                    running_window
                ),
                "inside": count_if(expr("filled AND flipped")).over(running_window),
            }
        )
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each block `begins_inside` quotes, and its record offset within the file."""
    preceding_window = Window.partitionBy("_file").orderBy("_block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    record_offset = F.sum(expr("if(begins_inside, inside, outside)")).over(
        preceding_window
    )
    return (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(
            count_if("toggles").alias("toggles"),
            *(F.max(state).alias(state) for state in ("outside", "inside")),
        )
        .withColumn(
            "begins_inside",
            zeroifnull(F.sum("toggles").over(preceding_window)) % 2 == 1,
        )
        .select(*_BLOCK_KEY, "begins_inside", zeroifnull(record_offset).alias("before"))
    )


def whole_records(lines_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reassemble lines into rows of `_file`, `record_no` (1-based per file) and `record`.

    `lines_df` must have each line's `value` and the `csv_files.file_position_columns`. Blank lines
    between records are skipped. An unclosed quote, or a quote in an unquoted field, is an error.
    """
    lines_df = scratch.table(_count_record_starts(lines_df))
    numbered_df = join_lookup(
        lines_df, _compute_block_start_states(lines_df), _BLOCK_KEY
    ).selectExpr(
        "*",
        "before + if(begins_inside, inside, outside) AS record_no",
        "toggles OR flipped != begins_inside AS is_part",
    )
    sorted_lines = sort_array(collect_list(struct("_block", "_tick", "value")))
    error_message = format_string(
        "Record %d of %s has a stray quote", "record_no", "_file"
    )
    valid_record = when(col("record").rlike(_RECORD_PATTERN), col("record"))
    multiline_df = (
        numbered_df.filter("is_part")
        .groupBy("_file", "record_no")
        .agg(array_join(sorted_lines["value"], "\n").alias("record"))
        .withColumn("record", coalesce(valid_record, raise_error(error_message)))
    )
    single_line_df = numbered_df.filter("filled AND NOT is_part").select(
        "_file", "record_no", "value"
    )
    return multiline_df.union(single_line_df).withColumn(
        "record", expr(r"trim(TRAILING '\r' FROM record)")
    )
