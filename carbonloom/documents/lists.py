"""The three yearly array fields of a country document, and helpers to flatten them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    posexplode_outer,
)

from carbonloom.operators.frames import with_columns_no_pushdown
from carbonloom.sources.store import Snapshot

COLLECTION = "country_docs"


@dataclass(frozen=True)
class YearlyArrayField:
    """An array field whose structs contain `ano`, an optional source name and a measure."""

    name: str
    source_field: str | None
    value_field: str

    @property
    def fields(self) -> list[str]:
        """The struct field names, excluding `ano`."""
        return [name for name in (self.source_field, self.value_field) if name]


EMISSIONS = YearlyArrayField("emissoes", "fonte_poluente", "emissao")
ENERGY = YearlyArrayField("energia", "fonte_energia", "consumo")
GDP = YearlyArrayField("pib", None, "pib")
ARRAY_FIELDS = (EMISSIONS, ENERGY, GDP)


def array_size_or_zero(col_name: str) -> Column:
    """Return the size of an array column, or 0 if the array is null."""
    return coalesce(array_size(col_name), lit(0))


def sum_array_measure(array_field: YearlyArrayField) -> Column:
    """Sum the non-null measure values in an array, returning 0 if there are none."""
    values = array_compact(f"{array_field.name}.{array_field.value_field}")
    return coalesce(aggregate(values, lit(0.0), lambda acc, x: acc + x), lit(0.0))


def explode_array(
    documents: DataFrame, array_field: YearlyArrayField, *parent_exprs: str
) -> DataFrame:
    """Return one row per array element, with its fields and the document's `parent_exprs`."""
    return documents.selectExpr(*parent_exprs, f"inline({array_field.name})")


def explode_measures(
    documents: DataFrame, array_field: YearlyArrayField, *parent_exprs: str
) -> DataFrame:
    """Like `explode_array`, but read only `ano` and the measure so the scan prunes source names."""
    fields = ("ano", array_field.value_field)
    pruned_df = documents.selectExpr(
        *parent_exprs, *(f"{array_field.name}.{field}" for field in fields)
    )
    return pruned_df.select(
        *pruned_df.columns[: len(parent_exprs)], inline(arrays_zip(*fields))
    )


def explode_all_arrays(
    documents: DataFrame, keep_empty: bool = False, with_keys: bool = False
) -> DataFrame:
    """Explode all three arrays to one row per element, with its 1-based position in `element_no`.

    With `keep_empty`, a null or empty array yields one row with `element_no` 0. `with_keys` adds
    each element's raw JSON keys as `saved_keys` and requires documents from `read_with_raw_keys`.
    """

    def build_stack_args(array_field: YearlyArrayField) -> str:
        array_expr = array_field.name
        if not array_field.source_field:
            array_expr = f"arrays_zip({array_expr}.ano, array(), {array_expr}.{array_field.value_field})"
        common_type = "array<struct<ano: int, fonte: string, valor: double>>"
        raw_maps_expr = f"saved.{array_field.name}" if with_keys else "NULL"
        return f"'{array_field.name}', CAST({array_expr} AS {common_type}), {raw_maps_expr}"

    stack_args = ", ".join(map(build_stack_args, ARRAY_FIELDS))
    stacked_df = documents.selectExpr(
        "_id",
        "nome",
        "regiao.regiao_code",
        "regiao.nome AS regiao_nome",
        f"stack({len(ARRAY_FIELDS)}, {stack_args}) AS (list_name, elements, saved)",
    )
    explode_fn = posexplode_outer if keep_empty else posexplode
    return stacked_df.select("*", explode_fn("elements")).selectExpr(
        *stacked_df.columns[:-2],
        "coalesce(pos + 1, 0) AS element_no",
        "col.*",
        *(["map_keys(saved[pos]) AS saved_keys"] if with_keys else []),
    )


def read_with_raw_keys(snapshot: Snapshot) -> DataFrame:
    """Read a JSON Lines collection, adding its array elements as raw key-value maps in `saved`."""
    lines = snapshot.store.spark.read.text(snapshot.locations(COLLECTION))
    raw_schema = ", ".join(
        f"{field.name} array<map<string, string>>" for field in ARRAY_FIELDS
    )
    schemas = {"document": snapshot[COLLECTION].schema, "saved": raw_schema}
    parsed_cols = {
        name: from_json("value", schema, {"mode": "FAILFAST"})
        for name, schema in schemas.items()
    }
    return with_columns_no_pushdown(lines, parsed_cols).select("document.*", "saved")


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return each country's name, region, array sizes and all-time totals."""
    return documents.select(
        "_id",
        "nome",
        "regiao.regiao_code",
        col("regiao.nome").alias("regiao_nome"),
        *(
            array_size_or_zero(field.name).alias(f"n_{field.name}")
            for field in ARRAY_FIELDS
        ),
        sum_array_measure(EMISSIONS).alias("total_emissao"),
        sum_array_measure(ENERGY).alias("total_consumo"),
    )
