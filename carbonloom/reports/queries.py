"""Run the standard reports and extracts on the staged tables in a data directory.

Keyword options are forwarded to the underlying function. Queries that write files take an `output`
path, which defaults to a new directory under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.operators.frames import preview
from carbonloom.reports import standard
from carbonloom.reports.wide import wide_emissions
from carbonloom.sources.formats import CSV
from carbonloom.sources.inputs import read_table, read_tables, read_staged_as_warehouse
from carbonloom.sources.scratch import materialise
from carbonloom.sources.sql import run_sql
from carbonloom.sources.store import open_store
from carbonloom.warehouse.views import label_emissions, label_energy

# A canary report that always fails. Its result row shows that report failures are isolated.
_CANARY_REPORT = ("broken", "SELECT * FROM table_that_does_not_exist")


def _query_staging(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    return run_sql(spark, query, read_staged_as_warehouse(spark, data_dir))


def _write_and_read_csv(df: DataFrame, name: str, output: str | None) -> DataFrame:
    return open_store(df.sparkSession, output).publish({name: df}, CSV)[name]


def emission_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one country's emissions by year and pollutant source."""
    return _query_staging(spark, data_dir, standard.emission_trend(**options))


def country_ranking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank all countries by their emissions in one year."""
    return _query_staging(spark, data_dir, standard.country_ranking(**options))


def energy_mix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each country's renewable and non-renewable consumption in one year."""
    return _query_staging(spark, data_dir, standard.energy_mix(**options))


def regional_emissions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each region's emissions in one year."""
    return _query_staging(spark, data_dir, standard.regional_emissions(**options))


def emission_reduction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the countries whose emissions decreased between two years."""
    return _query_staging(spark, data_dir, standard.emission_reduction(**options))


def extract_emissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the emission facts with their source names to CSV, and read them back."""
    extract_df = label_emissions(read_table(spark, data_dir, "stg_emissao_poluentes"))
    return _write_and_read_csv(extract_df, "emissao_poluentes", output)


def extract_energy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the consumption facts with their source names to CSV, and read them back."""
    extract_df = label_energy(read_table(spark, data_dir, "stg_atividades_energia"))
    return _write_and_read_csv(extract_df, "atividades_energia", output)


def export_wide_emissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot the CO2 facts to one column per source, write them to CSV and return them."""
    facts_df, countries_df = read_tables(
        spark, data_dir, "stg_emissao_poluentes", "stg_paises"
    )
    # CSV cannot distinguish an empty name from null, so the result is not read back from the file.
    wide_df = materialise(wide_emissions(facts_df, countries_df))
    open_store(spark, output).publish({"wide_emissions": wide_df}, CSV)
    return wide_df


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "stg_emissao_poluentes", **options
) -> DataFrame:
    """Return the first rows of a table, ordered by its first column."""
    return preview(read_table(spark, data_dir, table), **options)
