"""Build the region and country dimensions. Text is never trimmed, case-folded or normalised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from carbonloom.functions.labels import cut_code, truncate_name
from carbonloom.functions.measures import filled
from carbonloom.model.codes import FALLBACK_REGION_CODE, FALLBACK_REGION_NAME
from carbonloom.model.tables import REGIONS
from carbonloom.operators.frames import create_literal_df, union_by_name
from carbonloom.operators.selection import first_per_key
from carbonloom.warehouse.lines import ORIGIN, union_country_name_rows


def regions(lookup_df: DataFrame) -> DataFrame:
    """Return the first row per truncated region code, adding the fallback region if absent."""
    regions_df = lookup_df.filter(filled("region_code", "region_name")).select(
        cut_code("region_code").alias("regiao_code"),
        truncate_name("region_name").alias("nome"),
        lit(False).alias("is_fallback"),
        "line_no",
    )
    fallback_df = create_literal_df(
        lookup_df.sparkSession,
        [(FALLBACK_REGION_CODE, FALLBACK_REGION_NAME, True)],
        f"{REGIONS.ddl}, is_fallback boolean",
    )
    deduplicated_df = first_per_key(
        union_by_name([regions_df, fallback_df]),
        REGIONS.key,
        ["is_fallback", "line_no"],
    )
    return deduplicated_df.select(*REGIONS.columns)


def get_region_mapping(lookup_df: DataFrame) -> DataFrame:
    """Map each untruncated `iso_code` to the `region_code` of its first row, even if null."""
    mapping_df = lookup_df.filter(filled("country_code")).selectExpr(
        "country_code AS iso_code", "region_code", "line_no"
    )
    return first_per_key(mapping_df, ["iso_code"], ["line_no"]).drop("line_no")


def region_or_fallback() -> Column:
    """Derive `regiao_code` after a left join to `get_region_mapping`, using the fallback if null."""
    return coalesce(cut_code("region_code"), lit(FALLBACK_REGION_CODE)).alias(
        "regiao_code"
    )


def countries(
    co2_df: DataFrame, energy_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return one row per truncated country code, with the name and region of its earliest row.

    The region join key is that row's untruncated code, so codes that collide after truncation get
    the region of the earliest one.
    """
    countries_df = union_country_name_rows(co2_df, energy_df).withColumn(
        "cut", cut_code("iso_code")
    )
    return (
        first_per_key(countries_df, ["cut"], [ORIGIN])
        .join(get_region_mapping(lookup_df), "iso_code", "left")
        .select(
            col("cut").alias("iso_code"),
            region_or_fallback(),
            truncate_name("country").alias("nome"),
        )
    )
