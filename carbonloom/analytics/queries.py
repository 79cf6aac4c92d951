"""Named queries that run the analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.analytics import economy, regions, series, sketches
from carbonloom.sources.inputs import read_raw, read_release, read_table, read_tables
from carbonloom.warehouse import dimensions, facts

_EMISSIONS_TABLE = "stg_emissao_poluentes"
_ENERGY_TABLE = "stg_atividades_energia"
_INDICATORS_TABLE = "stg_indicadores"
_COUNTRIES_TABLE = "stg_paises"
_REGIONS_TABLE = "stg_regiao"


def emission_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly emissions by country, with year-over-year change and five-year rolling mean."""
    return series.compute_yearly_change(read_table(spark, data_dir, _EMISSIONS_TABLE))


def emission_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's peak emissions, latest emissions and longest decline."""
    return series.find_emission_peaks(read_table(spark, data_dir, _EMISSIONS_TABLE))


def land_use_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country totals corrected for double counting from the land-use source."""
    return series.compute_land_use_corrected_totals(
        read_table(spark, data_dir, _EMISSIONS_TABLE)
    )


def fill_series_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each country's GDP series with missing years linearly interpolated."""
    return series.interpolate_missing_years(
        read_table(spark, data_dir, _INDICATORS_TABLE), **options
    )


def regional_energy_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable share of consumption and electricity generation by region and year."""
    return regions.compute_energy_transition(
        *read_tables(spark, data_dir, _ENERGY_TABLE, _COUNTRIES_TABLE, _REGIONS_TABLE)
    )


def yearly_top_emitters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top emitters by region and year."""
    inputs = read_tables(
        spark, data_dir, _EMISSIONS_TABLE, _COUNTRIES_TABLE, _REGIONS_TABLE
    )
    return regions.yearly_top_emitters(*inputs, **options)


def fossil_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production and consumption of coal, gas and oil by region and year."""
    inputs = read_tables(
        spark, data_dir, _ENERGY_TABLE, _COUNTRIES_TABLE, _REGIONS_TABLE
    )
    return regions.compute_fossil_self_sufficiency(*inputs)


def regional_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CO2 imported and exported through trade, by region and year."""
    co2, region_lookup = (
        read_raw(spark, data_dir, name) for name in ("raw_co2", "raw_regions")
    )
    return regions.compute_trade_balance(co2, region_lookup)


def regional_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's contribution to warming by year and gas from the raw files."""
    release = read_release(spark, data_dir)
    return regions.compute_warming_by_region(
        facts.temperature_change(release.co2),
        dimensions.countries(*release),
        dimensions.regions(release.regions),
    )


def emission_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emissions relative to population, GDP and energy use, by country and year."""
    inputs = read_tables(
        spark,
        data_dir,
        _EMISSIONS_TABLE,
        _ENERGY_TABLE,
        _INDICATORS_TABLE,
        _COUNTRIES_TABLE,
    )
    return economy.compute_emission_intensities(*inputs)


def growth_decoupling(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify countries by whether their emissions decoupled from GDP growth."""
    inputs = read_tables(
        spark, data_dir, _EMISSIONS_TABLE, _INDICATORS_TABLE, _COUNTRIES_TABLE
    )
    return economy.classify_decoupling(*inputs, **options)


def emission_change_decomposition(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Attribute each country's emission change to population, income, energy and fuel mix."""
    inputs = read_tables(
        spark,
        data_dir,
        _EMISSIONS_TABLE,
        _ENERGY_TABLE,
        _INDICATORS_TABLE,
        _COUNTRIES_TABLE,
    )
    return economy.decompose_emission_change(*inputs, **options)


def emission_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global inequality in per capita emissions by year."""
    return economy.compute_emission_inequality(
        *read_tables(spark, data_dir, _EMISSIONS_TABLE, _INDICATORS_TABLE)
    )


def approx_emission_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the median and upper percentiles of country emissions, by source and year."""
    return sketches.compute_emission_quantiles(
        read_table(spark, data_dir, _EMISSIONS_TABLE), **options
    )


def approx_revised_facts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the distinct counts of revised facts and countries, by month and overall."""
    return sketches.revised_facts(
        read_table(spark, data_dir, "emission_revisions"), **options
    )
