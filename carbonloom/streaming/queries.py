"""Run the streaming jobs over the files currently available in a data folder.

Each function returns the resulting stored table. Rerunning with the same `output` resumes from the
checkpoint and processes only new files. The `max_files_per_batch` option limits micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonloom.model.layouts import LINE_NUMBER, REVISIONS
from carbonloom.revisions.merge import current_facts
from carbonloom.sources.inputs import RAW_LAYOUTS, read_tables, table_path
from carbonloom.sources.store import open_store
from carbonloom.streaming import corrections, monitoring, raw_files
from carbonloom.streaming.batches import run_available_now, read_parquet_stream


def _read_raw_stream(
    spark: SparkSession, data_dir: str, name: str, **options
) -> DataFrame:
    layout = {**LINE_NUMBER, **RAW_LAYOUTS[name]}
    return read_parquet_stream(spark, table_path(data_dir, name), layout, **options)


def _read_revision_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "emission_revisions"), REVISIONS, **options
    )


def stream_source_emissions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Normalise incoming wide-format emission rows into facts, processing each exactly once."""
    store = open_store(spark, output)
    co2_df = _read_raw_stream(spark, data_dir, "raw_co2", **options)
    run_available_now(raw_files.append_source_emissions(co2_df, store))
    return raw_files.APPENDED_EMISSIONS.read(store.latest())


def stream_demography(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Incrementally update the reconciled population table from the CO2 and energy streams."""
    store = open_store(spark, output)
    co2_df = _read_raw_stream(spark, data_dir, "raw_co2", **options)
    energy_df = _read_raw_stream(spark, data_dir, "raw_energy", **options)
    run_available_now(raw_files.maintain_demography(co2_df, energy_df, store))
    return raw_files.read_demography(store.latest())


def stream_current_emissions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Upsert the latest value of each fact from the revision stream."""
    store = open_store(spark, output)
    run_available_now(
        corrections.maintain_current_facts(
            _read_revision_stream(spark, data_dir, **options), store
        )
    )
    return current_facts(store.latest())


def stream_regional_emissions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Incrementally update the regional totals, retracting superseded values."""
    store = open_store(spark, output)
    revisions_df = _read_revision_stream(spark, data_dir, **options)
    countries_df, regions_df = read_tables(spark, data_dir, "stg_paises", "stg_regiao")
    run_available_now(
        corrections.maintain_regional_totals(
            revisions_df, countries_df, regions_df, store
        )
    )
    return corrections.read_regional_totals(store.latest())


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Count deduplicated revisions by day and source, reporting late arrivals separately."""
    store = open_store(spark, output)
    run_available_now(
        monitoring.count_daily_revisions(
            _read_revision_stream(spark, data_dir, **options), store
        )
    )
    return monitoring.DAILY_REVISIONS.read(store.latest())


def stream_submission_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Sessionise each country's revisions so that a burst can be handled as one submission."""
    store = open_store(spark, output)
    run_available_now(
        monitoring.group_submissions(
            _read_revision_stream(spark, data_dir, **options), store
        )
    )
    return monitoring.SUBMISSIONS.read(store.latest())
