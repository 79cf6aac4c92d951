"""Build the fact tables from the raw wide-format files.

Country codes are left unchanged, NaN is treated as null, and zero and negative values are valid.
Builders that can produce duplicate keys add an `origin` column, which the load step uses to decide
which row to keep.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnan, lit, min_by

from carbonloom.functions.measures import filled, round_half_even
from carbonloom.model import tables
from carbonloom.model.codes import (
    CO2_ID,
    CONSUMPTION_COLUMNS,
    ENERGY_COLUMNS,
    ENERGY_SOURCES,
    GASES,
    POLLUTANT_SOURCES,
    PollutantSource,
)
from carbonloom.operators.frames import (
    MissingColumnsError,
    create_literal_df,
    nan_to_null,
)
from carbonloom.operators.reshape import unpivot_measures
from carbonloom.warehouse.lines import (
    CO2_FILE,
    ENERGY_FILE,
    ORIGIN,
    union_country_year_rows,
    select_country_year_rows,
)

# Fact tables present in every release; `with_fact_counts` adds a row count column for each.
COUNTED_BY_LINE = tuple(
    t.name for t in tables.FACTS if t is not tables.TEMPERATURE_CHANGE
)


class MissingColumnsWarning(UserWarning):
    """A release is missing optional measure columns, which are treated as null."""


def _with_co2_gas_id(facts_df: DataFrame, table: tables.Table) -> DataFrame:
    return facts_df.withColumn("gas_id", lit(CO2_ID).cast("bigint")).select(
        *table.columns, ORIGIN
    )


def _filter_lines_with_any_measure(co2_df: DataFrame, *measures: str) -> DataFrame:
    return nan_to_null(select_country_year_rows(co2_df, CO2_FILE, *measures)).dropna(
        how="all", subset=measures
    )


def readings(co2_df: DataFrame, energy_df: DataFrame, measure: str) -> DataFrame:
    """Return all non-null, non-NaN values of a measure shared by both files."""
    return union_country_year_rows(co2_df, energy_df, measure).filter(
        filled(measure) & ~isnan(measure)
    )


def economy(co2_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Return the distinct GDP values per country and year, without reconciling conflicts."""
    gdp_df = readings(co2_df, energy_df, "gdp").withColumnRenamed("gdp", "pib")
    return gdp_df.groupBy(*tables.ECONOMY.columns).agg(F.min(ORIGIN).alias(ORIGIN))


def demography(co2_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Return the mean population per country and year, rounded to an integer."""
    return (
        readings(co2_df, energy_df, "population")
        .groupBy(*tables.DEMOGRAPHY.key)
        .agg(round_half_even(avg("population")).alias("populacao"))
    )


def ghg_totals(co2_df: DataFrame) -> DataFrame:
    """Return greenhouse gas totals with and without land use, where at least one is non-null."""
    return _filter_lines_with_any_measure(
        co2_df, "total_ghg", "total_ghg_excluding_lucf"
    )


def trade_emissions(co2_df: DataFrame) -> DataFrame:
    """Return CO2 embodied in net imports and in consumption, where at least one is non-null."""
    column_mapping = {"trade_co2": "comercio_co2", "consumption_co2": "consumo_co2"}
    return _with_co2_gas_id(
        _filter_lines_with_any_measure(co2_df, *column_mapping).withColumnsRenamed(
            column_mapping
        ),
        tables.TRADE_EMISSIONS,
    )


def source_emissions(
    co2_df: DataFrame, sources: Sequence[PollutantSource] = POLLUTANT_SOURCES
) -> DataFrame:
    """Unpivot to one fact per row and pollutant source with both annual and cumulative values.

    Raises MissingColumnsError if a source's column is missing. Supports streaming DataFrames.
    """
    measure_groups = {
        source.id: {
            "emissao": source.annual_column,
            "emissao_cumulativa": source.cumulative_column,
        }
        for source in sources
    }
    measure_cols = [
        column for group in measure_groups.values() for column in group.values()
    ]
    wide_df = select_country_year_rows(co2_df, CO2_FILE, *measure_cols)
    facts_df = unpivot_measures(
        wide_df, ["iso_code", "ano", ORIGIN], "fonte_poluente_id", measure_groups
    )
    complete_df = facts_df.dropna(subset=["emissao", "emissao_cumulativa"])
    return _with_co2_gas_id(complete_df, tables.SOURCE_EMISSIONS)


def unpivot_energy(wide_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one fact per row and energy source, requiring `iso_code`, `ano` and consumption."""
    measure_groups = {source.id: source.measure_columns for source in ENERGY_SOURCES}
    facts_df = unpivot_measures(
        wide_df,
        ["iso_code", "ano", *passthrough_cols],
        "fonte_energia_id",
        measure_groups,
    )
    return (
        nan_to_null(facts_df)
        .filter(filled("iso_code", "ano", "consumo"))
        .select(*tables.ENERGY_ACTIVITY.columns, *passthrough_cols)
    )


def energy_activity(energy_df: DataFrame) -> DataFrame:
    """Return production, electricity and consumption per row and energy source with consumption.

    Missing measure columns trigger a MissingColumnsWarning and are treated as null. Raises
    MissingColumnsError if all consumption columns are missing.
    """
    present_cols = [column for column in ENERGY_COLUMNS if column in energy_df.columns]
    if set(present_cols).isdisjoint(CONSUMPTION_COLUMNS):
        expected = ", ".join(CONSUMPTION_COLUMNS)
        raise MissingColumnsError(
            f"{ENERGY_FILE} has none of the consumption columns: {expected}"
        )
    missing_cols = [column for column in ENERGY_COLUMNS if column not in present_cols]
    if missing_cols:
        message = f"{ENERGY_FILE} lacks these columns, taken as null: {', '.join(missing_cols)}"
        warnings.warn(message, MissingColumnsWarning, stacklevel=2)
    return unpivot_energy(
        select_country_year_rows(energy_df, ENERGY_FILE, *present_cols), ORIGIN
    )


def temperature_change(co2_df: DataFrame) -> DataFrame:
    """Return the first non-null warming contribution for each country, gas and year."""
    measure_groups = {gas.id: {"mudanca_temp": gas.warming_column} for gas in GASES}
    wide_df = select_country_year_rows(
        co2_df, CO2_FILE, *(gas.warming_column for gas in GASES)
    )
    warming_df = unpivot_measures(
        wide_df, ["iso_code", "ano", ORIGIN], "gas_id", measure_groups
    )
    return (
        warming_df.dropna(subset=["mudanca_temp"])
        .groupBy(*tables.TEMPERATURE_CHANGE.key)
        .agg(min_by("mudanca_temp", ORIGIN).alias("mudanca_temp"))
    )


def with_fact_counts(raw_df: DataFrame, source_file: str) -> DataFrame:
    """Add a column per `COUNTED_BY_LINE` table with the number of facts each row alone produces.

    The counts assume that the row has a country code and a year. The conditions mirror the filters
    in the builders above, which are responsible for reporting missing columns.
    """

    def has_value(column: str) -> Column:
        return (
            filled(column) & ~isnan(column) if column in raw_df.columns else lit(False)
        )

    conditions = {
        tables.ECONOMY.name: [has_value("gdp")],
        tables.DEMOGRAPHY.name: [has_value("population")],
    }
    if source_file == ENERGY_FILE:
        conditions[tables.ENERGY_ACTIVITY.name] = [
            has_value(column) for column in CONSUMPTION_COLUMNS
        ]
    else:
        conditions[tables.GHG_TOTALS.name] = [
            has_value("total_ghg") | has_value("total_ghg_excluding_lucf")
        ]
        conditions[tables.TRADE_EMISSIONS.name] = [
            has_value("trade_co2") | has_value("consumption_co2")
        ]
        conditions[tables.SOURCE_EMISSIONS.name] = [
            has_value(source.annual_column) & has_value(source.cumulative_column)
            for source in POLLUTANT_SOURCES
        ]
    return raw_df.withColumns(
        {
            name: sum(
                (condition.cast("int") for condition in conditions.get(name, [])),
                lit(0),
            )
            for name in COUNTED_BY_LINE
        }
    )


def build_fact_tables(
    co2_df: DataFrame, energy_df: DataFrame, with_temperature: bool = False
) -> dict[str, DataFrame]:
    """Build the seven fact tables, keyed by table name.

    The temperature change table is empty unless `with_temperature` is set, because not every
    release includes its source columns.
    """
    empty_temperature_df = create_literal_df(
        co2_df.sparkSession, [], tables.TEMPERATURE_CHANGE.ddl
    )
    return {
        tables.SOURCE_EMISSIONS.name: source_emissions(co2_df),
        tables.ENERGY_ACTIVITY.name: energy_activity(energy_df),
        tables.ECONOMY.name: economy(co2_df, energy_df),
        tables.DEMOGRAPHY.name: demography(co2_df, energy_df),
        tables.GHG_TOTALS.name: ghg_totals(co2_df),
        tables.TRADE_EMISSIONS.name: trade_emissions(co2_df),
        tables.TEMPERATURE_CHANGE.name: (
            temperature_change(co2_df) if with_temperature else empty_temperature_df
        ),
    }
