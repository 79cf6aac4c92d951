"""Analyses of emissions relative to energy consumption, GDP and population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, log, try_divide

from carbonloom.functions.measures import filled, only_if, ratio
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.numbering import add_cumulative_weight

# Emissions and consumption are additive. Conflicting indicator values resolve to the maximum.
_PANEL_MEASURES = {
    "emissao": "sum(emissao) AS total_emissao",
    "consumo": "sum(consumo) AS total_consumo",
    "pib": "max(pib) AS pib",
    "populacao": "max(populacao) AS populacao",
}


def build_country_year_panel(*facts: DataFrame) -> DataFrame:
    """Aggregate the measures in the given fact tables to one row per country and year.

    Uses a union instead of joins, which needs only one shuffle and avoids join fan-out.
    """
    df = union_by_name(facts).filter(filled(*COUNTRY_YEAR_KEY))
    return df.groupBy(*COUNTRY_YEAR_KEY).agg(
        *(
            expr(agg_expr)
            for measure, agg_expr in _PANEL_MEASURES.items()
            if measure in df.columns
        )
    )


def _with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    return df.join(countries.selectExpr("iso_code", "nome AS pais"), "iso_code")


def compute_emission_intensities(
    emissions: DataFrame, energy: DataFrame, indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute yearly emissions per million people, per million of GDP and per unit of energy."""
    totals = build_country_year_panel(emissions, energy, indicators).filter(
        filled("total_emissao")
    )
    scaled_emissions = col("total_emissao") * 1_000_000
    return _with_country_name(totals, countries).select(
        *COUNTRY_YEAR_KEY,
        "pais",
        "total_emissao",
        "total_consumo",
        "pib",
        "populacao",
        ratio(scaled_emissions, "populacao").alias("emissao_per_million_people"),
        ratio(scaled_emissions, "pib").alias("emissao_per_million_pib"),
        ratio("total_emissao", "total_consumo").alias("emissao_per_consumo"),
    )


def _compute_growth_ratios(
    facts: Sequence[DataFrame], start_year: int, end_year: int
) -> DataFrame:
    """Compute `start_<measure>` and `<measure>_ratio` (end / start) per country and measure."""
    panel = build_country_year_panel(*facts).filter(
        col("ano").isin(start_year, end_year)
    )
    agg_exprs = []
    for measure in panel.columns[len(COUNTRY_YEAR_KEY) :]:
        start, end = (
            F.max(only_if(col("ano") == y, measure)) for y in (start_year, end_year)
        )
        agg_exprs += [
            start.alias(f"start_{measure}"),
            ratio(end, start).alias(f"{measure}_ratio"),
        ]
    return panel.groupBy("iso_code").agg(*agg_exprs)


def classify_decoupling(
    emissions: DataFrame,
    indicators: DataFrame,
    countries: DataFrame,
    start_year: int = 2010,
    end_year: int = 2020,
) -> DataFrame:
    """Classify each country's decoupling of emissions from GDP between two years.

    The status is `no_growth` if GDP didn't grow, `absolute` if emissions fell, `relative` if they
    grew more slowly than GDP, and `coupled` otherwise. Emissions and GDP must both be positive in
    `start_year`.
    """
    ratios = (
        _compute_growth_ratios([emissions, indicators], start_year, end_year)
        .withColumnRenamed("total_emissao_ratio", "emissao_ratio")
        .filter(filled("emissao_ratio", "pib_ratio"))
    )
    return _with_country_name(ratios, countries).selectExpr(
        "iso_code",
        "pais",
        "emissao_ratio",
        "pib_ratio",
        """CASE WHEN pib_ratio <= 1 THEN 'no_growth' WHEN emissao_ratio < 1 THEN 'absolute'
           WHEN emissao_ratio < pib_ratio THEN 'relative' ELSE 'coupled' END AS status""",
    )


def decompose_emission_change(
    emissions: DataFrame,
    energy: DataFrame,
    indicators: DataFrame,
    countries: DataFrame,
    start_year: int = 2010,
    end_year: int = 2020,
) -> DataFrame:
    """Decompose each country's change in emissions into four additive effects.

    Uses the Kaya identity: emissions = population * GDP per capita * energy / GDP * emissions /
    energy. Each factor's effect is its log change times the logarithmic mean of the two years'
    emissions (Ang's LMDI). All four measures must be positive in both years.
    """
    factors = {
        "population_effect": "populacao_ratio",
        "income_effect": "pib_ratio / populacao_ratio",
        "energy_intensity_effect": "total_consumo_ratio / pib_ratio",
        "carbon_intensity_effect": "total_emissao_ratio / total_consumo_ratio",
    }
    ratios = _compute_growth_ratios(
        [emissions, energy, indicators], start_year, end_year
    ).filter(
        "populacao_ratio > 0 AND pib_ratio > 0 AND total_consumo_ratio > 0 "
        "AND total_emissao_ratio > 0"
    )
    start_emissions = col("start_total_emissao")
    growth_ratio = col("total_emissao_ratio")
    change = start_emissions * (growth_ratio - 1)
    log_mean = coalesce(try_divide(change, log(growth_ratio)), start_emissions)
    return _with_country_name(ratios, countries).select(
        "iso_code",
        "pais",
        change.alias("change"),
        *(
            (log_mean * log(expr(factor))).alias(name)
            for name, factor in factors.items()
        ),
    )


def compute_emission_inequality(
    emissions: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute yearly inequality in per capita emissions, assuming none within a country.

    Returns the Gini coefficient and the emission shares of the bottom 50% and top 10% of the
    population. Only countries with a positive population and non-negative emissions are included.
    Each year contains every country, so ranking is distributed across tasks instead of using a
    window partitioned by year.
    """
    per_capita_df = (
        build_country_year_panel(emissions, indicators)
        .filter("populacao > 0 AND total_emissao >= 0")
        .selectExpr(
            *COUNTRY_YEAR_KEY, "total_emissao AS emitted", "double(populacao) AS people"
        )
        .withColumn("per_head", ratio("emitted", "people"))
    )
    ranked = add_cumulative_weight(
        per_capita_df, ["ano"], ["per_head", "iso_code"], col("people")
    )

    def emission_weighted_mean(sql_expr: str) -> Column:
        return ratio(F.sum(expr(f"emitted * ({sql_expr})")), F.sum("emitted"))

    def bottom_share(fraction: float) -> Column:
        people_below_cutoff = (
            f"least(greatest({fraction}D * group_weight - preceding, 0), people)"
        )
        return emission_weighted_mean(f"{people_below_cutoff} / people")

    return ranked.groupBy("ano").agg(
        count("*").alias("countries"),
        emission_weighted_mean("(2 * preceding + people) / group_weight - 1").alias(
            "gini"
        ),
        bottom_share(0.5).alias("lowest_half_share"),
        (1 - bottom_share(0.9)).alias("highest_tenth_share"),
    )
