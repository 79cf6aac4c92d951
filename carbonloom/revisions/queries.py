"""Run the revision and reload jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.model.tables import SOURCE_EMISSIONS
from carbonloom.revisions import history, merge, releases
from carbonloom.sources.inputs import read_raw, read_table
from carbonloom.sources.store import open_store
from carbonloom.warehouse.facts import source_emissions

_EMISSIONS = "stg_emissao_poluentes"
_REVISIONS = "emission_revisions"


def merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the staged emission facts, upsert the revision feed, and read the result back."""
    store = open_store(spark, output)
    merge.create_target(store, read_table(spark, data_dir, _EMISSIONS))
    snapshot = merge.merge_feed(store, read_table(spark, data_dir, _REVISIONS))
    return merge.current_facts(snapshot).drop("published_at")


def revision_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return every published value with its version number and validity interval."""
    return history.revision_history(read_table(spark, data_dir, _REVISIONS), **options)


def totals_as_published(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each country's revised yearly totals as of each cutoff date."""
    return history.totals_as_published(
        read_table(spark, data_dir, _REVISIONS), **options
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later revisions changed the first published values, by source and year."""
    return history.revision_impact(read_table(spark, data_dir, _REVISIONS))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2 facts that the raw release adds, removes or changes versus the staged table."""
    release_df = source_emissions(read_raw(spark, data_dir, "raw_co2"))
    return releases.release_diff(read_table(spark, data_dir, _EMISSIONS), release_df)


def reload_recent_years(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the staged facts, reload recent years from the raw release, and return yearly totals."""
    store = open_store(spark, output)
    releases.write_partitioned_by_year(store, read_table(spark, data_dir, _EMISSIONS))
    release_df = source_emissions(read_raw(spark, data_dir, "raw_co2"))
    reloaded_years = releases.reload_recent_years(store, release_df, **options)
    return releases.summarise_years(
        store.latest()[SOURCE_EMISSIONS.name], reloaded_years
    )
