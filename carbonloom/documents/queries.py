"""Entry points for document jobs and reports over a data directory's collection or staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, posexplode_outer

from carbonloom.documents import reports, restoring, upkeep
from carbonloom.documents.lists import (
    COLLECTION,
    GDP,
    explode_all_arrays,
    array_size_or_zero,
    read_with_raw_keys,
)
from carbonloom.documents.nesting import nest_documents
from carbonloom.sources.formats import JSON_LINES
from carbonloom.sources.inputs import (
    read_table,
    read_tables,
    read_documents_with_merged_schema,
    read_staged_as_warehouse,
)
from carbonloom.sources.store import open_store
from carbonloom.warehouse.views import union_with_common_schema


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLLECTION)


def build_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Nest the staged tables into documents, publish them, and return their exploded arrays."""
    documents = nest_documents(read_staged_as_warehouse(spark, data_dir), **options)
    snapshot = open_store(spark, output).publish({COLLECTION: documents})
    return explode_all_arrays(snapshot[COLLECTION], keep_empty=True)


def doc_json_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the collection as JSON Lines without null fields, then read it back and flatten it."""
    store = open_store(spark, output)
    snapshot = store.publish(
        {COLLECTION: read_documents_with_merged_schema(spark, data_dir)}, JSON_LINES
    )
    elements = explode_all_arrays(read_with_raw_keys(snapshot), with_keys=True)
    with_field_count = elements.withColumn(
        "field_count", array_size_or_zero("saved_keys")
    )
    return with_field_count.drop("regiao_code", "saved_keys")


def doc_embed_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents with all indicator columns as JSON Lines and return the saved GDP elements."""
    documents = nest_documents(
        read_staged_as_warehouse(spark, data_dir), all_indicators=True
    )
    stored = read_with_raw_keys(
        open_store(spark, output).publish({COLLECTION: documents}, JSON_LINES)
    )
    return stored.select("_id", "saved", posexplode_outer(GDP.name)).selectExpr(
        "_id",
        "coalesce(pos + 1, 0) AS element_no",
        "col.*",
        f"array_join(sort_array(map_keys(saved.{GDP.name}[pos])), ',') AS saved_fields",
    )


def doc_add_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add population to each GDP element, publish the collection, and return those elements."""
    indicators = read_table(spark, data_dir, "stg_indicadores")
    enriched = upkeep.add_indicator(
        read_documents_with_merged_schema(spark, data_dir), indicators, "populacao"
    )
    snapshot = open_store(spark, output).publish({COLLECTION: enriched})
    stored = upkeep.read_with_population(spark, *snapshot.locations(COLLECTION))
    elements = stored.select("_id", posexplode(GDP.name))
    return elements.selectExpr("_id", "pos + 1 AS element_no", "col.*")


def doc_apply_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the revision feed to the documents and return change counts per document."""
    documents = read_documents_with_merged_schema(spark, data_dir)
    revisions = read_table(spark, data_dir, "emission_revisions")
    return upkeep.apply_revisions(documents, revisions, open_store(spark, output))


def documents_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore keyed tables from the documents, quarantine invalid elements, and union the tables."""
    snapshot = restoring.restore_tables(
        _read_documents(spark, data_dir), open_store(spark, output)
    )
    return union_with_common_schema(
        {name: snapshot[name] for name in restoring.TABLES}, "table_name"
    )


def document_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure the drift between each country's document and its rows in the staged tables."""
    inputs = read_tables(
        spark, data_dir, COLLECTION, "stg_paises", "stg_emissao_poluentes"
    )
    return upkeep.compute_drift(*inputs, **options)


def profile_documents(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the total document count and a summary of each requested document."""
    return reports.spot_check_documents(_read_documents(spark, data_dir), **options)


def doc_emission_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one country's emissions by year and pollutant source, from its document."""
    return reports.emission_trend(_read_documents(spark, data_dir), **options)


def doc_top_emitters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top emitters in one year, from the documents."""
    return reports.top_emitters(_read_documents(spark, data_dir), **options)


def doc_energy_mix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top consumers of renewable energy in one year, from the documents."""
    return reports.energy_mix(_read_documents(spark, data_dir), **options)


def doc_regional_emissions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each region's emissions in one year, from the documents."""
    return reports.regional_emissions(_read_documents(spark, data_dir), **options)


def doc_emission_reduction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the largest emission reductions between two years, from the documents."""
    return reports.emission_reduction(_read_documents(spark, data_dir), **options)


def source_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each pollutant source's percentage of one country's emissions in one year."""
    return reports.source_share(_read_documents(spark, data_dir), **options)


def emission_growth(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the countries with the highest percentage growth in emissions between two years."""
    return reports.emission_growth(_read_documents(spark, data_dir), **options)


def renewable_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the countries with the highest renewable share of consumption in one year."""
    return reports.renewable_share(_read_documents(spark, data_dir), **options)


def regional_variability(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the variability of each region's yearly emissions over a period."""
    return reports.regional_variability(_read_documents(spark, data_dir), **options)


def emissions_vs_gdp(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top emitters in one year with their emissions per unit of GDP."""
    return reports.emissions_vs_gdp(_read_documents(spark, data_dir), **options)
