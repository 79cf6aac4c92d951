"""Cross-check the emissions of each fossil fuel against its consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from carbonloom.functions.labels import code_to_name
from carbonloom.functions.measures import filled, ratio
from carbonloom.model.codes import FOSSIL_NAMES, POLLUTANT_NAMES
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.joins import join_lookup
from carbonloom.operators.numbering import exact_medians
from carbonloom.sources.scratch import materialise
from carbonloom.warehouse.views import filter_co2_facts

_EMITTING_FUELS = {
    code: name
    for code, name in POLLUTANT_NAMES.items()
    if name in FOSSIL_NAMES.values()
}


def _select_fuel_measure(
    facts_df: DataFrame, source_col: str, fuel_names: dict[int, str], measure: str
) -> DataFrame:
    fuel_df = facts_df.filter(
        col(source_col).isin(*fuel_names) & filled(*COUNTRY_YEAR_KEY, measure)
    )
    return fuel_df.select(
        *COUNTRY_YEAR_KEY,
        code_to_name(col(source_col), fuel_names).alias("fuel"),
        measure,
    )


def compute_emission_factors(
    emissions_df: DataFrame, energy_df: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Compute CO2 per unit of coal, oil and gas consumed, by country and year.

    Duplicate keys resolve to the maximum value. `status` is `no_emission` or `no_consumption` if
    that measure is missing, and `implausible` if the factor is more than `tolerance` times above
    or below the median for its fuel and year.
    """
    measure_dfs = [
        _select_fuel_measure(
            filter_co2_facts(emissions_df),
            "fonte_poluente_id",
            _EMITTING_FUELS,
            "emissao",
        ),
        _select_fuel_measure(energy_df, "fonte_energia_id", FOSSIL_NAMES, "consumo"),
    ]
    factors_df = materialise(
        union_by_name(measure_dfs)
        .groupBy(*COUNTRY_YEAR_KEY, "fuel")
        .agg(*(F.max(measure).alias(measure) for measure in ("emissao", "consumo")))
        .withColumn("factor", ratio("emissao", "consumo"))
    )
    medians_df = exact_medians(factors_df, ["ano", "fuel"], "factor").toDF(
        "ano", "fuel", "median_factor"
    )
    factor = col("factor")
    median = col("median_factor")
    status = (
        when(isnull("emissao"), "no_emission")
        .when(factor.isNull(), "no_consumption")
        .when(
            (factor < median / tolerance) | (factor > median * tolerance), "implausible"
        )
        .otherwise("ok")
    )
    return join_lookup(factors_df, medians_df, ["ano", "fuel"], "left").withColumn(
        "status", status
    )
