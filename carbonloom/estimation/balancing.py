"""Estimate a target year's split by source from a base-year split and the target's marginal totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carbonloom.functions.measures import filled, only_if
from carbonloom.model.codes import LAND_USE_ID, POLLUTANT_NAMES
from carbonloom.sources.scratch import checkpoint_eagerly
from carbonloom.warehouse.views import filter_co2_facts

_FOSSIL_SOURCE_IDS = [code for code in POLLUTANT_NAMES if code != LAND_USE_ID]


def _pivot_sources_by_country(
    emissions: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    """Pivot to one row per country, with `base_N` and `actual_N` for each source N that has both."""
    year = col("ano")
    source_id = col("fonte_poluente_id")
    years = {"base": base_year, "actual": target_year}
    return (
        filter_co2_facts(emissions)
        .filter(
            source_id.isin(_FOSSIL_SOURCE_IDS)
            & year.isin(*years.values())
            & (col("emissao") > 0)
        )
        .groupBy("iso_code", source_id)
        .agg(
            *(
                F.sum(only_if(year == y, "emissao")).alias(name)
                for name, y in years.items()
            )
        )
        .filter(filled(*years))
        .groupBy("iso_code")
        .agg(
            F.sum("actual").alias("country_target"),
            *(
                expr(
                    f"max({name}) FILTER (WHERE fonte_poluente_id = {code}) AS {name}_{code}"
                )
                for code in _FOSSIL_SOURCE_IDS
                for name in years
            ),
        )
    )


def _country_scale_factor(source_factors: dict[int, float]) -> Column:
    """Return the factor that scales a country's source-adjusted cells to its target total."""
    scaled_terms = (
        f"coalesce(base_{code}, 0) * {factor!r}D"
        for code, factor in source_factors.items()
    )
    return expr(f"country_target / ({' + '.join(scaled_terms)})")


def _update_source_factors(
    countries: DataFrame, source_factors: dict[int, float]
) -> dict[int, float]:
    ratio_exprs = [
        f"sum(actual_{code}) / sum(base_{code} * country_factor)"
        for code in source_factors
    ]
    with_country_factor = countries.withColumn(
        "country_factor", _country_scale_factor(source_factors)
    )
    [updated_factors] = with_country_factor.selectExpr(*ratio_exprs).collect()
    return {
        code: factor or 1.0 for code, factor in zip(source_factors, updated_factors)
    }


def balance_source_split(
    emissions: DataFrame,
    base_year: int = 2010,
    target_year: int = 2020,
    iterations: int = 20,
) -> DataFrame:
    """Run iterative proportional fitting on the country-by-source matrix of fossil CO2.

    Each iteration scales the cells to the target year's country totals, then to its source totals.
    A cell always equals its base value times a country factor and a source factor, and the country
    factor can be derived from the source factors within one row. The only state is therefore the six
    source factors, and each iteration is one scan that shuffles no cells and doesn't grow the plan.
    """
    countries = checkpoint_eagerly(
        _pivot_sources_by_country(emissions, base_year, target_year)
    )
    source_factors = dict.fromkeys(_FOSSIL_SOURCE_IDS, 1.0)
    country_factor = lit(1.0)
    for _ in range(iterations):
        country_factor, source_factors = _country_scale_factor(
            source_factors
        ), _update_source_factors(countries, source_factors)

    cell_structs = ", ".join(
        f"struct({code}L AS fonte_poluente_id, base_{code} AS base, actual_{code} AS actual, "
        f"base_{code} * country_factor * {factor!r}D AS estimate)"
        for code, factor in source_factors.items()
    )
    column_renames = {
        "base": f"emissao_{base_year}",
        "actual": f"emissao_{target_year}",
        "estimate": f"estimate_{target_year}",
    }
    return (
        countries.withColumn("country_factor", country_factor)
        .selectExpr("iso_code", f"inline(array({cell_structs}))")
        .filter(filled("base"))
        .withColumnsRenamed(column_renames)
    )
