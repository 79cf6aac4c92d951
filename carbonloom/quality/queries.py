"""Run constraint checks and audits on the staged tables and raw files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.model.tables import STAGED_FACTS, STAGING
from carbonloom.quality import constraints, fuels, raw_files, series
from carbonloom.sources.inputs import (
    read_release,
    read_staged,
    read_table,
    read_tables,
    read_wide_files,
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the staged fact tables."""
    return constraints.check_primary_keys(
        STAGED_FACTS, read_staged(spark, data_dir, STAGED_FACTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned country, region, gas and source keys in the staged tables."""
    return constraints.check_foreign_keys(STAGING, read_staged(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required column of the staged tables."""
    return constraints.check_required_columns(STAGING, read_staged(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate their column's length or range constraint."""
    return constraints.check_domains(STAGING, read_staged(spark, data_dir))


def countries_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that have no region in the lookup table."""
    return raw_files.countries_without_region(*read_release(spark, data_dir))


def country_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes that collide when truncated to their stored length."""
    return raw_files.find_code_collisions(*read_wide_files(spark, data_dir))


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GDP and population mismatches between the two wide files."""
    return raw_files.source_disagreements(*read_wide_files(spark, data_dir))


def raw_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and coverage of each measure in the wide files."""
    co2_df, energy_df = read_wide_files(spark, data_dir)
    return raw_files.profile_coverage({"raw_co2": co2_df, "raw_energy": energy_df})


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that are linked by shared names and may refer to the same country."""
    return raw_files.group_codes_by_shared_name(*read_release(spark, data_dir))


def cumulative_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find reported cumulative emissions that don't reconcile with the annual values."""
    return series.audit_cumulative_emissions(
        read_table(spark, data_dir, "stg_emissao_poluentes"), **options
    )


def emission_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find annual emissions far above the median of the neighbouring years."""
    return series.find_outliers(
        read_table(spark, data_dir, "stg_emissao_poluentes"), **options
    )


def fuel_emission_factors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute CO2 per unit of coal, oil and gas, flagging implausible factors and missing data."""
    fact_dfs = read_tables(
        spark, data_dir, "stg_emissao_poluentes", "stg_atividades_energia"
    )
    return fuels.compute_emission_factors(*fact_dfs, **options)
