"""End-to-end jobs that run on a data directory. Each returns a summary of its output.

`output` is the destination path. It defaults to a new directory under the session's checkpoint
directory.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from carbonloom.documents.lists import (
    COLLECTION,
    EMISSIONS,
    ARRAY_FIELDS,
    array_size_or_zero,
    summarise_documents,
)
from carbonloom.documents.reports import build_document_reports
from carbonloom.model.tables import COUNTRIES, REGIONS, SOURCE_EMISSIONS, STAGING
from carbonloom.operators.frames import with_columns_no_pushdown, union_by_name
from carbonloom.plans import migration, rebuild, refresh, report_folder
from carbonloom.reports import standard
from carbonloom.sources.formats import CSV
from carbonloom.sources.inputs import (
    read_release,
    read_staged,
    read_table,
    read_staged_as_warehouse,
)
from carbonloom.sources.jdbc import open_database
from carbonloom.sources.scratch import ScratchSpace, new_scratch_path
from carbonloom.sources.sql import run_sql
from carbonloom.sources.store import Store, open_store
from carbonloom.warehouse import dimensions, facts


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Build the warehouse from the raw files, validate it and publish it atomically."""
    release = read_release(spark, data_dir)
    return refresh.refresh_strict(release, open_store(spark, output), **options)


def warehouse_refresh_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Build the warehouse from the raw files, load its valid rows and quarantine the rest."""
    release = read_release(spark, data_dir)
    warehouse = refresh.refresh_with_quarantine(
        release, open_store(spark, output), **options
    )
    return refresh.summarise_warehouse(warehouse)


def raw_to_regional_emissions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute emissions by region directly from the raw files, bypassing the warehouse."""
    co2, energy, lookup = read_release(spark, data_dir)
    tables = {
        REGIONS.name: dimensions.regions(lookup),
        COUNTRIES.name: dimensions.countries(co2, energy, lookup),
        SOURCE_EMISSIONS.name: facts.source_emissions(co2),
    }
    return run_sql(spark, standard.regional_emissions(**options), tables)


def document_migration(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Extract the staging tables, rebuild the document collection and return its summary."""
    tables = read_staged_as_warehouse(spark, data_dir)
    snapshot = migration.migrate(tables, open_store(spark, output), **options)
    return summarise_documents(snapshot[COLLECTION])


def oversized_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one unsplit document per country from site-level data; return the exploded emissions."""
    site_tables = {SOURCE_EMISSIONS.name: read_table(spark, data_dir, "site_emissions")}
    store = open_store(spark, output)
    with store.update() as draft:
        migration.write_collections(
            draft, ChainMap(site_tables, read_staged_as_warehouse(spark, data_dir))
        )
    array_sizes = {
        f"n_{field.name}": array_size_or_zero(field.name) for field in ARRAY_FIELDS
    }
    return (
        with_columns_no_pushdown(store.latest()[COLLECTION], array_sizes)
        .select("_id", posexplode_outer(EMISSIONS.name), *array_sizes)
        .selectExpr("_id", "coalesce(pos + 1, 0) AS element_no", "col.*", *array_sizes)
    )


def full_rebuild_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild through the warehouse stage, then resume and return both models' regional totals.

    If `run_id` is omitted, any unfinished run in `output` is resumed.
    """
    output = output or new_scratch_path(spark, "rebuild")
    rebuild.rebuild(spark, data_dir, output, run_id, stop_after=rebuild.WAREHOUSE_STAGE)
    snapshots = rebuild.rebuild(spark, data_dir, output, run_id)
    return snapshots[rebuild.REPORT_STAGE][rebuild.REGIONAL_TOTALS]
