"""Build the thirteen tables from a raw release, separating out the rows that need validation.

Every fact derives from the raw rows of one country and year. If that country is loadable, neither
file duplicates the year and the files agree on its GDP, none of those facts can violate a
constraint. This is checked on the raw rows, which are several times fewer than the facts they
produce. Most facts then go from the scan to the warehouse without ever being grouped by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, greatest

from carbonloom.concurrency import run_concurrently
from carbonloom.functions.measures import filled, only_if, sum_or_zero
from carbonloom.model.tables import CODE_LISTS, COUNTRIES, REGIONS, Table
from carbonloom.operators.frames import nan_to_null
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.inputs import RawRelease, code_list
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.warehouse import dimensions
from carbonloom.warehouse.facts import (
    COUNTED_BY_LINE,
    build_fact_tables,
    with_fact_counts,
)
from carbonloom.warehouse.lines import (
    CO2_FILE,
    ENERGY_FILE,
    union_country_year_rows,
    is_from_energy_file,
)


@dataclass(frozen=True)
class ScreenedTables:
    """Warehouse tables split into prevalidated rows and rows that still need validation.

    `certain` holds the prevalidated fact rows, which satisfy every constraint and have unique keys.
    `doubtful` holds the remaining fact rows, plus the full dimensions and code lists.
    `certain_sizes` holds the prevalidated row count of each table counted during screening.
    """

    certain: dict[str, DataFrame]
    doubtful: dict[str, DataFrame]
    certain_sizes: dict[str, int]

    def with_certain(self, table: Table, validated_df: DataFrame) -> DataFrame:
        """Return the rows to store: the table's prevalidated rows unioned with `validated_df`.

        Fact tables are sorted by year within partitions so single-year reports can skip other years.
        """
        df = validated_df.select(*table.columns)
        if table.name in self.certain:
            df = self.certain[table.name].select(*table.columns).union(df)
            df = df.sortWithinPartitions("ano")
        return df


def _find_conflicting_years(
    co2: DataFrame, energy: DataFrame, counted_tables: Sequence[str]
) -> DataFrame:
    """Collect each country's `contested` years: those duplicated in a file or with conflicting GDP.

    Adds one column per table in `counted_tables` with its row count from the non-conflicting years.
    Such a year has at most one row per file, and a fact present in both files counts once.
    """
    source_dfs = with_fact_counts(co2, CO2_FILE), with_fact_counts(energy, ENERGY_FILE)
    is_energy_row = is_from_energy_file()
    has_conflict = col("is_contested")
    is_duplicated = greatest(count_if(is_energy_row), count_if(~is_energy_row)) > 1
    has_gdp_conflict = expr("(min(gdp) < max(gdp)) IS TRUE")
    country_years = (
        nan_to_null(union_country_year_rows(*source_dfs, "gdp", *counted_tables))
        .groupBy("iso_code", "ano")
        .agg(
            (is_duplicated | has_gdp_conflict).alias("is_contested"),
            *(F.max(name).alias(name) for name in counted_tables),
        )
    )
    relevant_years = (
        country_years if counted_tables else country_years.filter(has_conflict)
    )
    return relevant_years.groupBy("iso_code").agg(
        collect_list(only_if(has_conflict, "ano")).alias("contested"),
        *(F.sum(only_if(~has_conflict, name)).alias(name) for name in counted_tables),
    )


def _count_prevalidated_rows(
    country_status: DataFrame, counted_tables: Sequence[str]
) -> dict[str, int]:
    [row_counts] = (
        country_status.filter("has_region")
        .agg(*map(sum_or_zero, counted_tables))
        .collect()
    )
    return dict(zip(counted_tables, row_counts))


def _with_prevalidated_flag(raw_df: DataFrame, country_status: DataFrame) -> DataFrame:
    lookup = country_status.select("iso_code", "has_region", "contested")
    is_prevalidated = (
        "has_region IS TRUE AND array_contains(contested, year) IS NOT TRUE"
    )
    joined_df = join_lookup(
        raw_df.filter(filled("iso_code", "year")), lookup, "iso_code", "left"
    )
    return joined_df.withColumn("is_certain", expr(is_prevalidated)).drop(
        "has_region", "contested"
    )


def screen_release(
    release: RawRelease,
    scratch: ScratchSpace,
    with_temperature: bool = False,
    with_sizes: bool = False,
) -> ScreenedTables:
    """Build the tables of a release, without running constraint checks or loading them.

    Each wide file is joined to the countries once, and all its fact tables reuse that result.
    `with_temperature` is passed to `build_fact_tables`. `with_sizes` counts the prevalidated facts
    in the same pass that finds conflicting years.
    """
    co2, energy, region_lookup = release
    counted_tables = COUNTED_BY_LINE if with_sizes else ()
    spark = co2.sparkSession
    regions = scratch.table(dimensions.regions(region_lookup))
    country_status = scratch.table(
        dimensions.countries(co2, energy, region_lookup)
        .join(_find_conflicting_years(co2, energy, counted_tables), "iso_code", "left")
        .join(
            regions.selectExpr("regiao_code", "true AS has_region"),
            "regiao_code",
            "left",
        )
    )

    def flag_and_materialize(raw_df: DataFrame) -> DataFrame:
        return scratch.table(
            _with_prevalidated_flag(raw_df, country_status), "is_certain"
        )

    flagged_dfs = run_concurrently(spark, flag_and_materialize, (co2, energy))
    prevalidated_dfs = [df.filter("is_certain") for df in flagged_dfs]
    unvalidated_dfs = [df.filter("NOT is_certain") for df in flagged_dfs]
    return ScreenedTables(
        certain=build_fact_tables(*prevalidated_dfs, with_temperature),
        doubtful={
            **{table.name: code_list(spark, table) for table in CODE_LISTS},
            REGIONS.name: regions,
            COUNTRIES.name: country_status.select(*COUNTRIES.columns),
            **build_fact_tables(*unvalidated_dfs, with_temperature),
        },
        certain_sizes=(
            _count_prevalidated_rows(country_status, counted_tables)
            if counted_tables
            else {}
        ),
    )
