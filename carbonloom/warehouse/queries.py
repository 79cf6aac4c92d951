"""Entry points that build each warehouse table from the raw inputs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.sources.inputs import read_raw, read_release, read_wide_files
from carbonloom.warehouse import dimensions, facts
from carbonloom.warehouse.lines import ORIGIN


def build_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, including a fallback region for countries without one."""
    return dimensions.regions(read_raw(spark, data_dir, "raw_regions"))


def build_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from both wide files, assigning each country a region."""
    return dimensions.countries(*read_release(spark, data_dir))


def build_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct GDP values from both wide files."""
    return facts.economy(*read_wide_files(spark, data_dir)).drop(ORIGIN)


def build_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population by country and year, averaged across the two wide files."""
    return facts.demography(*read_wide_files(spark, data_dir))


def build_ghg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return greenhouse gas totals with and without land use."""
    return facts.ghg_totals(read_raw(spark, data_dir, "raw_co2")).drop(ORIGIN)


def build_trade_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2 embodied in trade and in consumption."""
    return facts.trade_emissions(read_raw(spark, data_dir, "raw_co2")).drop(ORIGIN)


def build_source_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual and cumulative emissions by country, year and pollutant source."""
    return facts.source_emissions(read_raw(spark, data_dir, "raw_co2")).drop(ORIGIN)


def build_energy_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production, electricity and consumption by country, year and energy source."""
    return facts.energy_activity(read_raw(spark, data_dir, "raw_energy")).drop(ORIGIN)


def build_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature change by country, gas and year."""
    return facts.temperature_change(read_raw(spark, data_dir, "raw_co2"))
