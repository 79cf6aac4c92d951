"""Audit a raw release for key collisions, missing data and conflicting values before a refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnan,
    lit,
    min_by,
    posexplode,
    struct,
)

from carbonloom.functions.labels import cut_code
from carbonloom.functions.measures import filled, only_if, sum_or_zero
from carbonloom.operators.components import connected_components
from carbonloom.operators.frames import (
    get_double_columns,
    create_literal_df,
    nan_to_null,
    quoted,
    union_by_name,
)
from carbonloom.operators.joins import join_lookup
from carbonloom.operators.selection import first_per_key
from carbonloom.sources.scratch import checkpoint_eagerly
from carbonloom.warehouse.dimensions import get_region_mapping
from carbonloom.warehouse.lines import (
    ORIGIN,
    union_country_year_rows,
    is_from_energy_file,
    union_country_name_rows,
)

SHARED_MEASURES = ["gdp", "population"]


def countries_without_region(
    co2_df: DataFrame, energy_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Find untruncated codes that would default to the World region, with their first-seen name.

    `reason` is `not_listed`, or `null_region` if the code's first lookup row has no region.
    """
    countries_df = first_per_key(
        union_country_name_rows(co2_df, energy_df), ["iso_code"], [ORIGIN]
    )
    region_mapping_df = get_region_mapping(lookup_df).withColumn("listed", lit(True))
    return (
        countries_df.join(region_mapping_df, "iso_code", "left")
        .filter("region_code IS NULL")
        .selectExpr(
            "iso_code",
            "country AS nome",
            "if(listed, 'null_region', 'not_listed') AS reason",
        )
    )


def find_code_collisions(co2_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Find codes that collide when truncated, and flag the one that supplies the country name."""
    codes_df = checkpoint_eagerly(
        union_country_name_rows(co2_df, energy_df)
        .groupBy("iso_code")
        .agg(count("*").alias("line_count"), F.min(ORIGIN).alias(ORIGIN))
        .withColumn("cut_code", cut_code("iso_code"))
    )
    collisions_df = (
        codes_df.groupBy("cut_code")
        .agg(count("*").alias("codes_in_group"), F.min(ORIGIN).alias("earliest"))
        .filter("codes_in_group > 1")
    )
    return join_lookup(codes_df, collisions_df, "cut_code").selectExpr(
        "iso_code",
        "cut_code",
        "codes_in_group",
        "line_count",
        f"{ORIGIN} = earliest AS wins",
    )


def source_disagreements(co2_df: DataFrame, energy_df: DataFrame) -> DataFrame:
    """Find country-years whose first non-null GDP or population differs between the two files."""

    def first_non_null(measure: str, source_filter: Column) -> Column:
        return min_by(measure, only_if(source_filter & filled(measure), ORIGIN))

    comparisons = [
        struct(
            lit(measure).alias("measure"),
            first_non_null(measure, ~is_from_energy_file()).alias("co2_value"),
            first_non_null(measure, is_from_energy_file()).alias("energy_value"),
        )
        for measure in SHARED_MEASURES
    ]
    return (
        nan_to_null(union_country_year_rows(co2_df, energy_df, *SHARED_MEASURES))
        .groupBy("iso_code", "ano")
        .agg(array(*comparisons).alias("comparisons"))
        .select("iso_code", "ano", inline("comparisons"))
        .filter("co2_value != energy_value")
        .withColumn("difference", expr("energy_value - co2_value"))
    )


def _coverage_by_country(df: DataFrame) -> DataFrame:
    measures = get_double_columns(df)
    unpivoted_df = df.select(
        "iso_code", "year", posexplode(array(*map(quoted, measures)))
    )
    value = col("col")
    has_value = value.isNotNull() & ~isnan(value)
    return unpivoted_df.groupBy("iso_code", "pos").agg(
        get(lit(measures), "pos").alias("column_name"),
        count_if(value.isNull()).alias("null_rows"),
        count_if(isnan(value)).alias("nan_rows"),
        count_if(has_value).alias("filled_rows"),
        count_if(value < 0).alias("negative_rows"),
        F.min(only_if(has_value, value)).alias("min_value"),
        F.max(only_if(has_value, value)).alias("max_value"),
        F.min(only_if(has_value, "year")).alias("first_year"),
        F.max(only_if(has_value, "year")).alias("last_year"),
    )


def profile_coverage(wide_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each measure column's completeness, value range, and country and year coverage.

    Aggregating by country first gives an exact distinct country count without a second pass. An
    empty file still produces one row per measure column.
    """
    country_stats_df = union_by_name(
        _coverage_by_country(df).withColumn("table_name", lit(name))
        for name, df in wide_dfs.items()
    )
    all_columns_df = create_literal_df(
        country_stats_df.sparkSession,
        [
            (name, column)
            for name, df in wide_dfs.items()
            for column in get_double_columns(df)
        ],
        "table_name string, column_name string",
    )
    count_cols = ("null_rows", "nan_rows", "filled_rows", "negative_rows")
    return (
        union_by_name([country_stats_df, all_columns_df])
        .groupBy("table_name", "column_name")
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_cols),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            count(only_if(col("filled_rows") > 0, "iso_code")).alias("countries"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def group_codes_by_shared_name(
    co2_df: DataFrame, energy_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Group codes that are transitively linked by shared names and may be the same country.

    Names are trimmed and lowercased before matching, and blank names are ignored. Each group is
    identified by its smallest code. A code gets an edge only to the smallest code for each of its
    names, so the edge count stays linear even if a million codes share a placeholder name.
    """
    raw_names_df = union_by_name(
        [
            co2_df.selectExpr("iso_code", "country"),
            energy_df.selectExpr("iso_code", "country"),
            lookup_df.selectExpr("country_code AS iso_code", "country_name AS country"),
        ]
    )
    names_df = checkpoint_eagerly(
        raw_names_df.filter(filled("iso_code"))
        .selectExpr("iso_code", "nullif(lower(trim(country)), '') AS name")
        .distinct()
    )
    min_codes_df = (
        names_df.filter(filled("name"))
        .groupBy("name")
        .agg(F.min("iso_code").alias("hub"))
    )
    edges_df = join_lookup(names_df, min_codes_df, "name").select("iso_code", "hub")
    components_df = connected_components(edges_df).toDF("iso_code", "smallest", "size")
    return (
        names_df.select("iso_code")
        .distinct()
        .join(components_df, "iso_code", "left")
        .selectExpr(
            "iso_code",
            "coalesce(smallest, iso_code) AS group_code",
            "coalesce(size, 1) AS group_size",
        )
    )
