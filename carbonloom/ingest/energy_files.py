"""Load wide-format energy CSV files whose columns and column order vary by file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    transform,
    when,
)

from carbonloom.functions.csv_text import null_if_in
from carbonloom.functions.measures import sum_or_zero
from carbonloom.ingest.records import (
    HEADER_LINE,
    REJECTED_LINES_TABLE,
    is_ok,
    rejected_lines,
    parse_typed_records,
    with_fields,
)
from carbonloom.model.codes import (
    CONSUMPTION_COLUMNS,
    ENERGY_COLUMNS,
    MISSING_VALUE_TOKENS,
)
from carbonloom.model.layouts import WIDE_ENERGY
from carbonloom.model.tables import ENERGY_ACTIVITY
from carbonloom.operators.frames import cached, union_by_name
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.store import Snapshot, Store
from carbonloom.warehouse.facts import unpivot_energy

log = logging.getLogger(__name__)

TOO_LONG = "too_long"
LOADED, REFUSED = "loaded", "refused"
DELIVERIES_TABLE = "deliveries"


def _parse_headers(lines: DataFrame) -> DataFrame:
    return with_fields(lines.filter(col("file_line") == HEADER_LINE))


def parse_energy_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed record with a status, mapping columns by its file's header.

    Header names are case-sensitive. Absent columns, missing-value tokens and missing trailing
    fields all become null. Headers are joined to the data lines, so any number of schemas can be
    parsed in a single pass.
    """
    positions = transform(
        lit(list(WIDE_ENERGY)),
        lambda name: (array_position("fields", name) - 1).cast("int"),
    )
    headers = _parse_headers(lines).select(
        "file_name", size("fields").alias("width"), positions.alias("positions")
    )
    data_lines = join_lookup(
        lines.filter(col("file_line") != HEADER_LINE), headers, "file_name"
    )
    raw_values = transform(
        "positions",
        lambda position: null_if_in(get("fields", position), MISSING_VALUE_TOKENS),
    )
    error_code = when(size("fields") > col("width"), TOO_LONG)
    return parse_typed_records(
        with_fields(data_lines), WIDE_ENERGY, raw_values, error_code
    )


def _build_delivery_report(
    lines: DataFrame, records: DataFrame, facts: DataFrame
) -> DataFrame:
    has_required_columns = (
        array_contains("fields", "iso_code")
        & array_contains("fields", "year")
        & arrays_overlap("fields", lit(list(CONSUMPTION_COLUMNS)))
    )
    missing_columns = array_join(
        array_except(lit(sorted(ENERGY_COLUMNS)), "fields"), ","
    )
    file_statuses = _parse_headers(lines).select(
        "file_name",
        when(has_required_columns, LOADED).otherwise(REFUSED).alias("status"),
        missing_columns.alias("missing_columns"),
    )
    measures = ["consumo", "producao", "geracao"]
    totals = (
        union_by_name(
            [
                records.select("file_name", "status"),
                facts.select("file_name", *measures),
            ]
        )
        .groupBy("file_name")
        .agg(
            count("status").alias("data_lines"),
            count_if(~is_ok()).alias("rejected_lines"),
            count("consumo").alias("fact_rows"),
            *(sum_or_zero(measure).alias(f"total_{measure}") for measure in measures),
        )
    )
    return file_statuses.join(totals, "file_name", "left").fillna(0)


def load_energy_lines(lines: DataFrame, store: Store) -> Snapshot:
    """Publish the energy facts from all files, plus the `rejected_lines` and `deliveries` tables.

    `deliveries` reports each file's missing energy columns, row counts and totals. A file with no
    country code, year or consumption column is marked as refused; the other files still load.
    """
    with cached(parse_energy_lines(lines)) as records:
        facts = unpivot_energy(records.withColumnRenamed("year", "ano"), "file_name")
        snapshot = store.publish(
            {
                ENERGY_ACTIVITY.name: facts.drop("file_name"),
                REJECTED_LINES_TABLE: rejected_lines(records),
                DELIVERIES_TABLE: _build_delivery_report(lines, records, facts),
            }
        )
    [(refused_count, incomplete_count)] = (
        snapshot[DELIVERIES_TABLE]
        .selectExpr(
            f"count_if(status = '{REFUSED}')", "count_if(missing_columns != '')"
        )
        .collect()
    )
    if refused_count or incomplete_count:
        log.warning(
            "%d files lack energy columns and %d were refused; see %s",
            incomplete_count,
            refused_count,
            *snapshot.locations(DELIVERIES_TABLE),
        )
    return snapshot
