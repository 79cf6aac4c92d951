"""Audit the emission time series for each country, gas and source.

Rows are deduplicated before any window function, so each window partition has one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, expr, size, sort_array

from carbonloom.functions.measures import all_equal, filled, median_of_sorted
from carbonloom.functions.years import by_year, previous_year_value
from carbonloom.model.keys import FACT_KEY, SERIES_KEY
from carbonloom.operators.frames import with_columns_no_pushdown
from carbonloom.warehouse.views import deduplicate_yearly_emissions


def audit_cumulative_emissions(
    emissions_df: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find cumulative values that differ from the prior year's total plus that year's emissions.

    Exact duplicates count once. A year with conflicting rows is skipped, as is the following year.
    """
    measures = ["emissao", "emissao_cumulativa"]
    yearly_df = (
        emissions_df.filter(filled(*FACT_KEY))
        .groupBy(*FACT_KEY)
        .agg(
            *(F.max(measure).alias(measure) for measure in measures),
            (all_equal("emissao") & all_equal("emissao_cumulativa")).alias(
                "undisputed"
            ),
        )
        .filter("undisputed")
    )
    previous_total = previous_year_value("emissao_cumulativa", SERIES_KEY).alias(
        "previous_cumulativa"
    )
    return (
        yearly_df.select(*FACT_KEY, *measures, previous_total)
        .withColumn(
            "discrepancy", expr("emissao_cumulativa - previous_cumulativa - emissao")
        )
        .filter(F.abs("discrepancy") > tolerance)
    )


def find_outliers(
    emissions_df: DataFrame,
    factor: float = 5.0,
    reach: int = 3,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find values above `factor` times the median of the `reach` years on either side.

    This catches isolated spikes, such as a misplaced decimal point, but not sustained increases.
    """
    window = by_year(SERIES_KEY)
    neighbour_values = concat(
        collect_list("emissao").over(window.rangeBetween(-reach, -1)),
        collect_list("emissao").over(window.rangeBetween(1, reach)),
    )
    median = col("neighbour_median")
    windowed_df = deduplicate_yearly_emissions(emissions_df).withColumn(
        "nearby", neighbour_values
    )
    return (
        with_columns_no_pushdown(windowed_df, {"ascending": sort_array("nearby")})
        .select(
            *FACT_KEY,
            "emissao",
            size("ascending").alias("neighbours"),
            median_of_sorted("ascending").alias("neighbour_median"),
        )
        .filter((col("neighbours") >= min_neighbours) & (median > 0))
        .filter(col("emissao") > factor * median)
        .withColumn("ratio", col("emissao") / median)
    )
