"""Approximate aggregations using mergeable sketches.

Each task shuffles a few kilobytes per group instead of its input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from carbonloom.functions.measures import filled, sum_or_zero
from carbonloom.model.codes import CO2_ID, POLLUTANT_NAMES
from carbonloom.model.keys import FACT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_emission_quantiles(
    emissions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper percentiles of country CO2 emissions, by source and year.

    Each estimate is an input value whose rank is within `rank_error` * group size of the exact
    rank.
    """
    co2_df = emissions.filter(
        (col("gas_id") == CO2_ID)
        & col("fonte_poluente_id").isin(*POLLUTANT_NAMES)
        & filled("ano", "emissao")
    )
    estimates = percentile_approx(
        "emissao", list(QUANTILES.values()), int(1 / rank_error)
    )
    return co2_df.groupBy("fonte_poluente_id", "ano").agg(
        count("*").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def revised_facts(revisions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct counts of revised facts and countries by publication month.

    The HyperLogLog sketches have 2 ** `precision` registers; 14 gives a standard error of 0.8%. The
    `all` row merges the monthly sketches, so the revision feed is scanned only once.
    """
    key_hashes = {"facts": xxhash64(*FACT_KEY), "countries": xxhash64("iso_code")}
    monthly = (
        revisions.filter(filled(*FACT_KEY))
        .groupBy(trunc(col("published_at").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("deliveries"),
            *(
                hll_sketch_agg(value, precision).alias(name)
                for name, value in key_hashes.items()
            ),
        )
    )
    overall = monthly.agg(
        sum_or_zero("deliveries").alias("deliveries"),
        *(hll_union_agg(name).alias(name) for name in key_hashes),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "deliveries",
        *(hll_sketch_estimate(name).alias(name) for name in key_hashes),
    )
