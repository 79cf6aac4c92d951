"""Update stored documents without rebuilding them, and reconcile them with the tables.

Data joined to a document is first aggregated to one entry per year, or per year and source, so its
size doesn't depend on how many rows or revisions a country has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import StructType

from carbonloom.documents.lists import (
    COLLECTION,
    EMISSIONS,
    GDP,
    array_size_or_zero,
    summarise_documents,
    explode_array,
)
from carbonloom.functions.labels import name_to_code, code_to_name
from carbonloom.functions.measures import filled, only_if
from carbonloom.model.codes import POLLUTANT_NAMES
from carbonloom.model.layouts import DOCUMENTS_WITH_POPULATION, ddl
from carbonloom.operators.frames import cached, union_by_name
from carbonloom.revisions.feed import winning_revisions
from carbonloom.sources.store import Store
from carbonloom.warehouse.views import filter_co2_facts, label_emissions

CHANGES_TABLE = "last_changes"


def add_indicator(documents: DataFrame, indicators: DataFrame, field: str) -> DataFrame:
    """Set `field` in each GDP element to the maximum of that column for its country and year.

    The field is null if there is no match. No document or element is added, dropped or reordered.
    The field is nullable and appended last, so older files stay readable with the evolved schema.
    """
    values_by_year = (
        indicators.filter(filled("iso_code", "ano", field))
        .groupBy(col("iso_code").alias("_id"), "ano")
        .agg(F.max(field).alias(field))
        .groupBy("_id")
        .agg(map_from_entries(collect_list(struct("ano", field))).alias("by_year"))
    )

    def add_field(element: Column) -> Column:
        return element.withField(field, try_element_at("by_year", element["ano"]))

    return (
        documents.join(values_by_year, "_id", "left")
        .withColumn(GDP.name, transform(GDP.name, add_field))
        .select(*documents.columns)
    )


def read_with_population(spark: SparkSession, *locations: str) -> DataFrame:
    """Read Parquet documents written with or without `populacao`, using the evolved schema."""
    return spark.read.schema(ddl(DOCUMENTS_WITH_POPULATION)).parquet(*locations)


def _encode_year_source_key(year: Column, source_id: Column) -> Column:
    """Encode a year and source as one integer key, which is much cheaper to look up than a struct."""
    return year.cast("bigint") * (max(POLLUTANT_NAMES) + 1) + source_id


def _align_to_stored_schema(element: Column, stored_schema: StructType) -> Column:
    """Cast a new emission element to the stored schema, filling any extra fields with null."""
    known_fields = {name: element[name] for name in ("ano", *EMISSIONS.fields)}
    return struct(
        *(known_fields.get(name, lit(None)) for name in stored_schema.names)
    ).cast(stored_schema)


def _build_patches(revisions: DataFrame) -> DataFrame:
    """Build one patch per document: `revised_slots` (keys to delete) and `new_elements` to insert."""
    source_id = col("fonte_poluente_id")
    source_name = code_to_name(source_id, POLLUTANT_NAMES).alias(EMISSIONS.source_field)
    element = only_if(~col("withdrawn"), struct("ano", source_name, "emissao"))
    return (
        winning_revisions(filter_co2_facts(revisions))
        .groupBy(col("iso_code").alias("_id"))
        .agg(
            collect_list(_encode_year_source_key(col("ano"), source_id)).alias(
                "revised_slots"
            ),
            sort_array(collect_list(element)).alias("new_elements"),
        )
    )


def apply_revisions(
    documents: DataFrame, revisions: DataFrame, store: Store
) -> DataFrame:
    """Merge the winning CO2 revisions into the documents' emission arrays and publish the result.

    Each revision deletes all elements for its year and source and, unless it is a withdrawal,
    inserts a new one. Reapplying the same feed is idempotent. Returns a change summary per document.
    """

    def is_unrevised(element: Column) -> Column:
        key = _encode_year_source_key(
            element["ano"],
            name_to_code(element[EMISSIONS.source_field], POLLUTANT_NAMES),
        )
        return ~array_contains("revised_slots", key).eqNullSafe(True)

    unchanged = coalesce(F.filter(EMISSIONS.name, is_unrevised), array())
    element_schema = documents.schema[EMISSIONS.name].dataType.elementType.toNullable()
    added = coalesce(
        transform("new_elements", lambda x: _align_to_stored_schema(x, element_schema)),
        array(),
    )
    patched = (
        documents.join(_build_patches(revisions), "_id", "left")
        .withColumns(
            {"n_before": array_size_or_zero(EMISSIONS.name), "n_added": size(added)}
        )
        .withColumn(EMISSIONS.name, concat(unchanged, added))
        .select(*documents.columns, "n_before", "n_added")
    )
    with cached(patched):
        changes = patched.select("_id", "n_before", "n_added")
        snapshot = store.publish(
            {COLLECTION: patched.select(*documents.columns), CHANGES_TABLE: changes}
        )
    return (
        summarise_documents(snapshot[COLLECTION])
        .join(snapshot[CHANGES_TABLE], "_id")
        .selectExpr(
            "_id",
            "n_before",
            "n_before + n_added - n_emissoes AS n_removed",
            "n_added",
            "n_emissoes AS n_after",
            "total_emissao",
        )
    )


def compute_drift(
    documents: DataFrame,
    countries: DataFrame,
    emissions: DataFrame,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare table and document emissions by year and source, and count the results by country.

    Facts whose code is missing from the country table are treated as absent from the tables.
    """
    combined_emissions = union_by_name(
        [
            label_emissions(emissions).withColumn("in_tables", zeroifnull("emissao")),
            explode_array(documents, EMISSIONS, "_id AS iso_code").withColumn(
                "in_document", zeroifnull("emissao")
            ),
        ]
    )
    cell_key = ["iso_code", "ano", "fonte_poluente"]
    abs_diff = F.abs(col("in_tables") - col("in_document"))
    cell_counts = (
        combined_emissions.filter(filled(*cell_key))
        .groupBy(*cell_key)
        .agg(*(F.sum(side).alias(side) for side in ("in_tables", "in_document")))
        .groupBy("iso_code")
        .agg(
            count("in_tables").alias("table_cells"),
            count("in_document").alias("document_cells"),
            count_if(abs_diff > tolerance).alias("different"),
            count_if(abs_diff <= tolerance).alias("equal"),
        )
    )
    presence_flags = [
        countries.selectExpr("iso_code", "1 AS listed"),
        documents.selectExpr("_id AS iso_code", "1 AS documented"),
    ]
    counts = union_by_name([cell_counts, *presence_flags]).fillna(0)
    return (
        counts.groupBy("iso_code")
        .agg(
            *(F.sum(name).alias(name) for name in counts.columns if name != "iso_code")
        )
        .filter("listed > 0 OR documented > 0")
        .selectExpr(
            "iso_code",
            """CASE WHEN documented = 0 THEN 'tables_only' WHEN listed = 0 THEN 'document_only'
               ELSE 'both' END AS presence""",
            "if(listed > 0, table_cells - different - equal, 0) AS cells_only_tables",
            "document_cells - if(listed > 0, different + equal, 0) AS cells_only_document",
            "if(listed > 0, different, 0) AS cells_different",
            "if(listed > 0, equal, 0) AS cells_equal",
        )
    )
