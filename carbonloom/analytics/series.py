"""Per-country time series analyses.

Facts are pre-aggregated to one row per country and year, so the size of a window partition is
bounded by the country's number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    max_by,
    struct,
)

from carbonloom.functions.measures import filled, only_if, ratio, sum_or_zero
from carbonloom.functions.years import by_year, previous_year_value
from carbonloom.model.codes import LAND_USE_ID
from carbonloom.model.keys import COUNTRY_KEY, COUNTRY_YEAR_KEY
from carbonloom.warehouse.views import filter_co2_facts, sum_yearly_emissions


def compute_yearly_change(emissions: DataFrame) -> DataFrame:
    """Compute yearly totals with year-over-year change and a rolling mean over five calendar years.

    Missing years are not treated as zero: the next year's change is null and the mean covers fewer
    years.
    """
    five_year_window = by_year(COUNTRY_KEY).rangeBetween(-4, 0)
    previous_total = previous_year_value("total_emissao", COUNTRY_KEY)
    change = col("total_emissao") - previous_total
    return sum_yearly_emissions(emissions).withColumns(
        {
            "change": change,
            "change_pct": ratio(100 * change, previous_total),
            "mean_5y": avg("total_emissao").over(five_year_window),
            "years_5y": count("*").over(five_year_window).cast("int"),
        }
    )


def find_emission_peaks(emissions: DataFrame) -> DataFrame:
    """Find each country's peak, latest total and longest streak of consecutive yearly declines.

    A missing year ends a streak. Ties resolve to the earliest peak and the latest streak.
    """
    year = col("ano").cast("bigint")
    is_decline = (
        col("total_emissao") < previous_year_value("total_emissao", COUNTRY_KEY)
    ).eqNullSafe(True)
    last_non_decline_year = F.max(only_if(~col("fell"), year)).over(
        by_year(COUNTRY_KEY)
    )
    longest_streak_end_year = max_by(only_if(col("fell"), "ano"), struct("run", "ano"))
    return (
        sum_yearly_emissions(emissions)
        .withColumn("fell", is_decline)
        .withColumn("run", year - last_non_decline_year)
        .groupBy(*COUNTRY_KEY)
        .agg(
            max_by("ano", struct("total_emissao", -year)).alias("peak_ano"),
            F.max("total_emissao").alias("peak_emissao"),
            F.max("ano").alias("last_ano"),
            max_by("total_emissao", "ano").alias("last_emissao"),
            F.max("run").cast("int").alias("longest_decline"),
            longest_streak_end_year.alias("decline_end_ano"),
        )
    )


def compute_land_use_corrected_totals(emissions: DataFrame) -> DataFrame:
    """Compute CO2 totals by country and year, corrected for land-use double counting.

    The land-use source already includes the other six sources. When reported, it is used as the
    corrected total, and its difference from the sum of the other six is the net land-use effect.
    """
    is_land_use = col("fonte_poluente_id") == LAND_USE_ID
    return (
        filter_co2_facts(emissions)
        .filter(filled("emissao"))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.sum("emissao").alias("reported_total"),
            sum_or_zero(only_if(~is_land_use, "emissao")).alias("fossil_total"),
            F.sum(only_if(is_land_use, "emissao")).alias("including_land_use"),
        )
        .selectExpr(
            *COUNTRY_YEAR_KEY,
            "reported_total",
            "fossil_total",
            "including_land_use - fossil_total AS land_use_net",
            "coalesce(including_land_use, fossil_total) AS corrected_total",
        )
    )


def interpolate_missing_years(indicators: DataFrame, measure: str = "pib") -> DataFrame:
    """Fill gaps between each country's first and last observed years by linear interpolation.

    Duplicate rows for a year resolve to the maximum value. Each observed year is exploded into the
    years up to the next observation, which avoids joining a calendar table.
    """
    country_window = by_year(COUNTRY_KEY)
    years_to_next = lead("ano").over(country_window) - col("ano")
    return (
        indicators.filter(filled(*COUNTRY_YEAR_KEY, measure))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(F.max(measure).alias("known"))
        .withColumns(
            {
                "next_known": lead("known").over(country_window),
                "span": coalesce(years_to_next, lit(1)),
            }
        )
        .withColumn("step", explode(expr("sequence(0, span - 1)")))
        .selectExpr(
            "iso_code",
            "ano + step AS ano",
            f"if(step = 0, known, known + (next_known - known) * step / span) AS {measure}",
            "step > 0 AS filled",
            "if(step = 0, 0, span - 1) AS gap_years",
        )
    )
