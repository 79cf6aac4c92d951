"""Nest the relational tables into one document per country."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    assert_true,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
)

from carbonloom.documents.lists import (
    EMISSIONS,
    ENERGY,
    GDP,
    ARRAY_FIELDS,
    YearlyArrayField,
)
from carbonloom.functions.measures import filled
from carbonloom.model.codes import ENERGY_NAMES, FALLBACK_REGION_NAME, POLLUTANT_NAMES
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.model.tables import (
    COUNTRIES,
    ECONOMY,
    ENERGY_ACTIVITY,
    ENERGY_LIST,
    POLLUTANT_LIST,
    REGIONS,
    SOURCE_EMISSIONS,
)
from carbonloom.operators.frames import quoted, union_by_name
from carbonloom.operators.joins import join_lookup
from carbonloom.warehouse.views import label_emissions, label_energy

# A Spark row must be smaller than 2 GiB, and each array element takes up to 64 bytes.
MAX_ELEMENTS = 2**31 // 64

# Source names are shuffled as one-byte indexes into these sorted lists, which preserves sort order.
_SOURCE_NAMES = {
    EMISSIONS: sorted(POLLUTANT_NAMES.values()),
    ENERGY: sorted(ENERGY_NAMES.values()),
}


def _heads(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Build each document's non-array fields. Unknown regions keep their code and are named World."""
    region_name = coalesce("region_name", lit(FALLBACK_REGION_NAME)).alias("nome")
    region_lookup = regions.selectExpr("regiao_code", "nome AS region_name")
    return countries.join(region_lookup, "regiao_code", "left").select(
        "iso_code", "nome", struct("regiao_code", region_name).alias("regiao")
    )


def _get_shuffle_column_names(
    array_field: YearlyArrayField, fields: list[str]
) -> dict[str, str]:
    """Map each field to its shuffle column. The arrays share columns to keep shuffled rows narrow."""
    shared_columns = {
        array_field.source_field: "source",
        array_field.value_field: "figure",
    }
    return {
        name: shared_columns.get(name, f"other_{i}") for i, name in enumerate(fields)
    }


def _to_tagged_rows(
    facts: DataFrame, array_field: YearlyArrayField, columns: Mapping[str, str]
) -> DataFrame:
    """Project facts onto the shuffle columns, tagged with the index of their target array."""
    values = {name: col(quoted(name)) for name in columns}
    if source_field := array_field.source_field:
        values[source_field] = array_position(
            lit(_SOURCE_NAMES[array_field]), values[source_field]
        ).cast("byte")
    return facts.filter(filled(*COUNTRY_YEAR_KEY)).select(
        *COUNTRY_YEAR_KEY,
        lit(ARRAY_FIELDS.index(array_field)).alias("list_no"),
        *(value.alias(columns[name]) for name, value in values.items()),
    )


def _collect_year_chunk(
    array_field: YearlyArrayField, columns: Mapping[str, str]
) -> Column:
    """Aggregate one year's facts for an array, sorted by each field with nulls last."""
    field_exprs = (
        f"{column} IS NULL AS no_{column}, {column}" for column in columns.values()
    )
    element_expr = f"if(list_no = {ARRAY_FIELDS.index(array_field)}, struct({', '.join(field_exprs)}), NULL)"
    return expr(f"sort_array(collect_list({element_expr}))").alias(array_field.name)


def _to_columnar_exprs(
    array_field: YearlyArrayField, columns: Mapping[str, str]
) -> list[str]:
    """Encode a chunk as its length and one array per field, far smaller than an array of structs."""
    array_exprs = (
        f"{array_field.name}.{column} AS {array_field.name}_{column}"
        for column in columns.values()
    )
    return [f"size({array_field.name}) AS n_{array_field.name}", *array_exprs]


def _concat_year_chunks(
    array_field: YearlyArrayField, columns: Mapping[str, str]
) -> Column:
    """Concatenate the chunks in `years`, restoring each element's year and source name."""

    def build_element(chunk: Column, index: Column) -> Column:
        values = {
            name: chunk[f"{array_field.name}_{column}"][index]
            for name, column in columns.items()
        }
        if source_field := array_field.source_field:
            values[source_field] = element_at(
                lit(_SOURCE_NAMES[array_field]), values[source_field].cast("int")
            )
        fields = (value.alias(name) for name, value in values.items())
        return struct(chunk["ano"].alias("ano"), *fields)

    def decode_chunk(chunk: Column) -> Column:
        placeholders = array_repeat(lit(0), chunk[f"n_{array_field.name}"])
        return transform(placeholders, lambda _, index: build_element(chunk, index))

    return coalesce(flatten(transform("years", decode_chunk)), array()).alias(
        array_field.name
    )


def _enforce_max_elements(chunks: DataFrame, max_elements: int) -> DataFrame:
    """Fail with a clear error before assembling a document that is too large for a Spark row."""
    chunk_size = expr(
        " + ".join(f"n_{array_field.name}" for array_field in ARRAY_FIELDS)
    )
    error_message = format_string(
        "The document of %s would have %d elements, more than fit in a row",
        "iso_code",
        "elements",
    )
    with_counts = chunks.withColumn(
        "elements", F.sum(chunk_size).over(Window.partitionBy("iso_code"))
    )
    return with_counts.filter(
        assert_true(col("elements") <= max_elements, error_message).isNull()
    )


def nest_documents(
    tables: Mapping[str, DataFrame],
    all_indicators: bool = False,
    max_elements: int = MAX_ELEMENTS,
) -> DataFrame:
    """Build exactly one row per country, with its region and its emission, energy and GDP arrays.

    Facts with a null year, an unknown source or an unknown country are dropped; duplicates and null
    values are kept. Arrays are sorted field by field, nulls last, and are empty rather than null.
    With `all_indicators`, each GDP element includes every column of its source row.

    Each country-year is collected and sorted separately, so a large country is spread over many
    tasks until its chunks are concatenated. A document exceeding `max_elements` fails the job.
    """
    indicator_columns = [
        name for name in tables[ECONOMY.name].columns if name not in COUNTRY_YEAR_KEY
    ]
    facts = {
        EMISSIONS: label_emissions(tables[SOURCE_EMISSIONS.name]),
        ENERGY: label_energy(tables[ENERGY_ACTIVITY.name]),
        GDP: tables[ECONOMY.name],
    }
    fields = {array_field: array_field.fields for array_field in ARRAY_FIELDS}
    if all_indicators:
        fields[GDP] = indicator_columns
    columns = {
        array_field: _get_shuffle_column_names(array_field, fields[array_field])
        for array_field in ARRAY_FIELDS
    }

    countries = tables[COUNTRIES.name]
    tagged_rows = union_by_name(
        _to_tagged_rows(facts[field], field, columns[field]) for field in ARRAY_FIELDS
    )
    chunks = (
        join_lookup(tagged_rows, countries.select("iso_code"), "iso_code", "left_semi")
        # Repartition first: map-side collection would keep every fact and only add shuffle bytes.
        .repartition(*COUNTRY_YEAR_KEY)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*(_collect_year_chunk(field, columns[field]) for field in ARRAY_FIELDS))
        .selectExpr(
            *COUNTRY_YEAR_KEY,
            *chain(
                *(_to_columnar_exprs(field, columns[field]) for field in ARRAY_FIELDS)
            ),
        )
    )
    sorted_chunks = sort_array(collect_list(struct(*chunks.drop("iso_code").columns)))
    by_country = (
        _enforce_max_elements(chunks, max_elements)
        .groupBy("iso_code")
        .agg(sorted_chunks.alias("years"))
    )
    array_columns = (
        _concat_year_chunks(field, columns[field]) for field in ARRAY_FIELDS
    )
    documents = _heads(countries, tables[REGIONS.name]).join(
        by_country, "iso_code", "left"
    )
    return documents.select(
        col("iso_code").alias("_id"), "nome", "regiao", *array_columns
    )


def build_source_collections(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert the pollutant and energy source lookup tables to collections of `_id` and `nome`."""
    return {
        table.name: tables[table.name].select(*table.key, "nome").toDF("_id", "nome")
        for table in (POLLUTANT_LIST, ENERGY_LIST)
    }
