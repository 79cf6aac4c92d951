"""Shared views over the relational tables. Each accepts either staged or loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carbonloom.functions.labels import code_to_name
from carbonloom.functions.measures import filled
from carbonloom.model.codes import CO2_ID, ENERGY_NAMES, POLLUTANT_NAMES
from carbonloom.model.keys import COUNTRY_YEAR_KEY, FACT_KEY
from carbonloom.operators.frames import union_by_name

_UNIFIED_COLUMN_NAMES = {
    **dict.fromkeys(["fonte_poluente_id", "fonte_energia_id"], "fonte_id"),
    **dict.fromkeys(["fonte_poluente", "fonte_energia"], "nome"),
    **dict.fromkeys(["emissao", "consumo", "pib"], "valor"),
}


def union_with_common_schema(
    tables: Mapping[str, DataFrame], label_col: str, *extra_cols: str
) -> DataFrame:
    """Union dimensions and single-measure fact tables, with each table's name in `label_col`."""
    unioned_df = union_by_name(
        table.withColumnsRenamed(_UNIFIED_COLUMN_NAMES).withColumn(label_col, lit(name))
        for name, table in tables.items()
    )
    return unioned_df.select(
        label_col,
        "iso_code",
        "regiao_code",
        "nome",
        "fonte_id",
        "ano",
        "valor",
        *extra_cols,
    )


def join_country_regions(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join countries to regions, returning `iso_code`, `pais` and the region name `regiao`."""
    return (
        countries.withColumnRenamed("nome", "pais")
        .join(regions.withColumnRenamed("nome", "regiao"), "regiao_code")
        .select("iso_code", "pais", "regiao")
    )


def _label_facts(
    facts: DataFrame, measure_col: str, label_col: str, names: Mapping[int, str]
) -> DataFrame:
    source_id = col(f"{label_col}_id")
    return facts.filter(source_id.isin(*names)).select(
        *COUNTRY_YEAR_KEY,
        measure_col,
        source_id,
        code_to_name(source_id, names).alias(label_col),
    )


def label_emissions(emissions: DataFrame) -> DataFrame:
    """Filter emission facts to known sources and add the source name. No other rows are dropped."""
    return _label_facts(emissions, "emissao", "fonte_poluente", POLLUTANT_NAMES)


def label_energy(energy: DataFrame) -> DataFrame:
    """Filter consumption facts to known sources and add the source name."""
    return _label_facts(energy, "consumo", "fonte_energia", ENERGY_NAMES)


def filter_co2_facts(emissions: DataFrame) -> DataFrame:
    """Return the CO2 facts that have a known source, a country code and a year."""
    return emissions.filter(
        (col("gas_id") == CO2_ID)
        & col("fonte_poluente_id").isin(*POLLUTANT_NAMES)
        & filled(*COUNTRY_YEAR_KEY)
    )


def sum_yearly_emissions(emissions: DataFrame) -> DataFrame:
    """Sum non-null emissions over all gases and sources into `total_emissao` by country and year."""
    non_null_df = emissions.filter(filled(*COUNTRY_YEAR_KEY, "emissao"))
    return non_null_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.sum("emissao").alias("total_emissao")
    )


def deduplicate_yearly_emissions(emissions: DataFrame) -> DataFrame:
    """Deduplicate to one row per series and year, keeping the maximum `emissao`."""
    non_null_df = emissions.filter(filled(*FACT_KEY, "emissao"))
    return non_null_df.groupBy(*FACT_KEY).agg(F.max("emissao").alias("emissao"))
