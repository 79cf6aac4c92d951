"""Select rows from the two raw wide-format files, tagged with their source file and line number.

When rows conflict, the earliest takes precedence: the emissions file before the energy file, then
the lower line number. The `origin` column sorts in that order. It is a single number rather than a
struct so that Spark can find the earliest row with a hash aggregate instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from carbonloom.functions.measures import filled
from carbonloom.operators.frames import require_columns

ORIGIN = "origin"
CO2_FILE, ENERGY_FILE = "raw_co2", "raw_energy"

# Offset added to each file's line numbers, whose magnitude must be below half the offset spacing.
_ORIGIN_OFFSETS = {CO2_FILE: 0, ENERGY_FILE: 2**62}


def is_from_energy_file() -> Column:
    return col(ORIGIN) >= _ORIGIN_OFFSETS[ENERGY_FILE] // 2


def origin_file() -> Column:
    return when(is_from_energy_file(), ENERGY_FILE).when(
        ~is_from_energy_file(), CO2_FILE
    )


def origin_line() -> Column:
    return col(ORIGIN) - when(
        is_from_energy_file(), _ORIGIN_OFFSETS[ENERGY_FILE]
    ).otherwise(0)


def _with_origin(raw_df: DataFrame, source_file: str, *columns: str) -> DataFrame:
    require_columns(raw_df, ["line_no", *columns], source_file)
    return raw_df.selectExpr(
        *columns, f"line_no + {_ORIGIN_OFFSETS[source_file]}L AS {ORIGIN}"
    )


def select_country_year_rows(
    raw_df: DataFrame, source_file: str, *measures: str
) -> DataFrame:
    """Select `iso_code`, `ano`, the measures and `origin` from rows with a country code and year."""
    df = _with_origin(raw_df, source_file, "iso_code", "year", *measures)
    return df.filter(filled("iso_code", "year")).withColumnRenamed("year", "ano")


def union_country_year_rows(
    co2_df: DataFrame, energy_df: DataFrame, *measures: str
) -> DataFrame:
    """Union the `select_country_year_rows` output of both files for the given shared measures."""
    return select_country_year_rows(co2_df, CO2_FILE, *measures).union(
        select_country_year_rows(energy_df, ENERGY_FILE, *measures)
    )


def union_country_name_rows(co2_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Union `iso_code`, `country` and `origin` from both files, for rows with a code and a name."""
    columns = ("iso_code", "country")
    df = _with_origin(co2_df, CO2_FILE, *columns).union(
        _with_origin(energy_df, ENERGY_FILE, *columns)
    )
    return df.filter(filled(*columns))
