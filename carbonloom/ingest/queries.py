"""Entry points that run the CSV loads on the input lines and raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.ingest.energy_files import (
    DELIVERIES_TABLE,
    load_energy_lines,
    parse_energy_lines,
)
from carbonloom.ingest.staging_files import get_line_statuses, load_staging_lines
from carbonloom.model.tables import SOURCE_EMISSIONS, TABLES_BY_NAME
from carbonloom.operators.frames import union_by_name
from carbonloom.sources.formats import CSV
from carbonloom.sources.inputs import read_lines, read_raw
from carbonloom.sources.store import open_store


def csv_wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wide energy files with varying schemas into one typed table, with a status per line."""
    return parse_energy_lines(read_lines(spark, data_dir, "energy_csv_lines")).drop(
        "rejected_text"
    )


def csv_energy_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load energy files into the fact table and report each file's missing columns and totals."""
    lines = read_lines(spark, data_dir, "energy_csv_lines")
    return load_energy_lines(lines, open_store(spark, output))[DELIVERIES_TABLE]


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = SOURCE_EMISSIONS.name,
    strict: bool = False,
) -> DataFrame:
    """Load staging files into a typed table by column position and return each line's status."""
    lines = read_lines(spark, data_dir, "emission_csv_lines")
    target = TABLES_BY_NAME[table]
    snapshot = load_staging_lines(lines, target, open_store(spark, output), strict)
    return get_line_statuses(snapshot, target)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw emissions and region lookup tables as CSV and read their main columns back."""
    tables = {
        name: read_raw(spark, data_dir, name) for name in ("raw_co2", "raw_regions")
    }
    snapshot = open_store(spark, output).publish(tables, CSV)
    columns = {
        "raw_co2": ["iso_code AS code", "country AS name", "year AS ano", "gdp"],
        "raw_regions": [
            "country_code AS code",
            "country_name AS name",
            "survey_year AS ano",
        ],
    }
    return union_by_name(
        snapshot[name].selectExpr(f"'{name}' AS table_name", "line_no", *columns[name])
        for name in tables
    )
