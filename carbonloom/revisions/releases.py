"""Diff a new release of emission facts against the stored one, and reload its recent years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from carbonloom.model.tables import SOURCE_EMISSIONS
from carbonloom.operators.frames import union_by_name
from carbonloom.sources.store import Store
from carbonloom.warehouse.views import filter_co2_facts


def release_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `changed` CO2 facts, comparing the maximum per key."""
    key_cols = ["iso_code", "fonte_poluente_id", "ano"]
    releases = {"old_emissao": old_df, "new_emissao": new_df}
    co2_dfs = (
        filter_co2_facts(df).withColumnRenamed("emissao", value_col)
        for value_col, df in releases.items()
    )
    return (
        union_by_name(co2_dfs)
        .groupBy(*key_cols)
        .agg(*(F.max(value_col).alias(value_col) for value_col in releases))
        .filter("old_emissao IS DISTINCT FROM new_emissao")
        .selectExpr(
            *key_cols,
            """CASE WHEN old_emissao IS NULL THEN 'added' WHEN new_emissao IS NULL THEN 'removed'
               ELSE 'changed' END AS change""",
            *releases,
        )
    )


def write_partitioned_by_year(store: Store, emissions_df: DataFrame) -> None:
    """Publish the facts partitioned by year, so that each year can be overwritten separately."""
    with store.update() as draft:
        draft.write_partitions(
            SOURCE_EMISSIONS.name, emissions_df.select(*SOURCE_EMISSIONS.columns), "ano"
        )


def reload_recent_years(
    store: Store, release_df: DataFrame, first_year: int = 2020
) -> list[int]:
    """Overwrite each year partition from `first_year` onwards that has facts in the release.

    All other partitions are neither read nor written. Returns the years that were overwritten
    or added.
    """
    recent_df = release_df.filter(col("ano") >= first_year).select(
        *SOURCE_EMISSIONS.columns
    )
    with store.update() as draft:
        years = draft.write_partitions(
            SOURCE_EMISSIONS.name, recent_df, "ano", keep_others=True
        )
    return sorted(map(int, years))


def summarise_years(
    emissions_df: DataFrame, reloaded_years: Sequence[int]
) -> DataFrame:
    """Compute control totals per year. Rows with a null year form their own group."""
    was_reloaded = col("ano").isin(*reloaded_years).eqNullSafe(True).alias("reloaded")
    return emissions_df.groupBy("ano").agg(
        was_reloaded,
        count("*").alias("row_count"),
        count_distinct("iso_code").alias("countries"),
        F.sum("emissao").alias("total_emissao"),
    )
