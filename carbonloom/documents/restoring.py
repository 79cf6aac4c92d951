"""Restore keyed relational tables from the country documents, reversing the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, row_number, when

from carbonloom.concurrency import count_rows
from carbonloom.documents.lists import (
    EMISSIONS,
    ENERGY,
    GDP,
    ARRAY_FIELDS,
    explode_all_arrays,
    array_size_or_zero,
)
from carbonloom.functions.labels import name_to_code
from carbonloom.functions.measures import sum_or_zero
from carbonloom.model.codes import (
    ENERGY_NAMES,
    FALLBACK_REGION_CODE,
    FALLBACK_REGION_NAME,
    POLLUTANT_NAMES,
)
from carbonloom.model.tables import (
    COUNTRIES,
    ECONOMY,
    ENERGY_ACTIVITY,
    REGIONS,
    SOURCE_EMISSIONS,
)
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.sources.store import Snapshot, Store

QUARANTINE = "quarantine"
FACT_TABLES = {
    SOURCE_EMISSIONS.name: EMISSIONS,
    ENERGY_ACTIVITY.name: ENERGY,
    ECONOMY.name: GDP,
}
TABLES = (COUNTRIES.name, REGIONS.name, *FACT_TABLES)


class RowCountMismatchError(RuntimeError):
    """Raised when restored plus quarantined rows don't match the collection's element count."""


def _extract_dimensions(documents: DataFrame) -> dict[str, DataFrame]:
    region_code = coalesce("regiao.regiao_code", lit(FALLBACK_REGION_CODE)).alias(
        "regiao_code"
    )
    region_name = coalesce(F.min("regiao.nome"), lit(FALLBACK_REGION_NAME)).alias(
        "nome"
    )
    return {
        COUNTRIES.name: documents.select(
            col("_id").alias("iso_code"), region_code, "nome"
        ),
        REGIONS.name: documents.groupBy(region_code).agg(region_name),
    }


def _validate_elements(documents: DataFrame) -> DataFrame:
    """Return every array element with its `fonte_id` and a rejection `reason`, null if valid."""
    is_from_array = col("list_name").eqNullSafe
    source_name = col("fonte")
    source_id = when(
        is_from_array(EMISSIONS.name), name_to_code(source_name, POLLUTANT_NAMES)
    ).otherwise(name_to_code(source_name, ENERGY_NAMES))
    dedup_window = Window.partitionBy("_id", "list_name", "fonte_id", "ano").orderBy(
        "element_no"
    )
    reason = (
        when(isnull("ano"), "no_year")
        .when(isnull("fonte_id") & ~is_from_array(GDP.name), "unknown_source")
        .when(row_number().over(dedup_window) > 1, "repeat")
    )
    elements = explode_all_arrays(documents).drop("nome", "regiao_code", "regiao_nome")
    return elements.withColumn("fonte_id", source_id.cast("bigint")).withColumn(
        "reason", reason
    )


def restore_tables(documents: DataFrame, store: Store) -> Snapshot:
    """Publish the five `TABLES`, plus a `quarantine` of rejected elements with position and reason.

    A valid element has a year and, except in the GDP array, a known source. Each array is
    deduplicated by source and year, keeping the first element. Countries without a region get the
    fallback region, and a region with several names takes the first in code point order. Nothing is
    published unless the row counts reconcile with the element count.
    """
    with ScratchSpace(store.spark) as scratch, store.update() as draft:
        validated_df = scratch.table(_validate_elements(documents))
        element_tables = {
            QUARANTINE: validated_df.filter("reason IS NOT NULL").drop("fonte_id")
        }
        for table, array_field in FACT_TABLES.items():
            source_exprs = (
                [f"fonte_id AS {array_field.source_field}_id"]
                if array_field.source_field
                else []
            )
            valid_df = validated_df.filter(
                isnull("reason") & (col("list_name") == array_field.name)
            )
            element_tables[table] = valid_df.selectExpr(
                "_id AS iso_code",
                *source_exprs,
                "ano",
                f"valor AS {array_field.value_field}",
            )
        draft.write_all({**_extract_dimensions(documents), **element_tables})

        written_count = sum(
            count_rows(
                store.spark, {name: draft[name] for name in element_tables}
            ).values()
        )
        expected_count = sum(
            documents.agg(
                *(sum_or_zero(array_size_or_zero(field.name)) for field in ARRAY_FIELDS)
            ).first()
        )
        if written_count != expected_count:
            raise RowCountMismatchError(
                f"Wrote {written_count} rows for {expected_count} elements"
            )
    return store.latest()
