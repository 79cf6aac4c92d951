"""Pivot the emission facts back to wide format for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carbonloom.model.codes import POLLUTANT_SOURCES
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.reshape import pivot_sums
from carbonloom.warehouse.views import filter_co2_facts


def wide_emissions(emissions_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Pivot the CO2 facts to one row per country and year, using the raw file's source columns.

    A source with no value is null, never 0. The name of an unknown country is also null.
    """
    pivot_cols = {source.id: source.annual_column for source in POLLUTANT_SOURCES}
    wide_df = pivot_sums(
        filter_co2_facts(emissions_df),
        COUNTRY_YEAR_KEY,
        "fonte_poluente_id",
        "emissao",
        pivot_cols,
    )
    return wide_df.join(countries_df, "iso_code", "left").selectExpr(
        "iso_code", "nome AS country", "ano AS year", *pivot_cols.values()
    )
