"""Regress greenhouse gas emissions on population, income and time, pooling all country-years."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.frames import create_literal_df, nan_to_null
from carbonloom.warehouse.lines import CO2_FILE, ORIGIN, select_country_year_rows

_MEASURES = ("total_ghg_excluding_lucf", "population", "gdp")
_TERMS = {
    "log_population": "ln(population)",
    "log_income": "ln(gdp) - ln(population)",
    "years_since_2020": "ano - 2020D",
}
_RESPONSE = "ln(total_ghg_excluding_lucf)"

# Standard deviations and eigenvalues below this are floating-point noise and treated as 0.
_RANK_TOLERANCE = 1e-12


def _select_observations(co2: DataFrame) -> DataFrame:
    """Return the first row per country and year in which all three measures are positive."""
    return (
        nan_to_null(select_country_year_rows(co2, CO2_FILE, *_MEASURES))
        .filter(" AND ".join(f"{measure} > 0" for measure in _MEASURES))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*(min_by(measure, ORIGIN).alias(measure) for measure in _MEASURES))
    )


def _compute_moments(
    df: DataFrame, variables: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and covariance matrix in a single pass."""
    pairs = list(combinations_with_replacement(variables, 2))
    [(count, means, upper_triangle)] = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({variable})' for variable in variables)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
    ).collect()
    covariances = np.zeros((len(variables), len(variables)))
    if count:
        covariances[np.triu_indices(len(variables))] = upper_triangle
    return count, np.array(means, float), covariances + np.triu(covariances, 1).T


def _has_full_rank(covariances: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariances))
    if stddevs.min() < _RANK_TOLERANCE:
        return False
    return (
        np.linalg.eigvalsh(covariances / np.outer(stddevs, stddevs)).min()
        > _RANK_TOLERANCE
    )


def estimate_emission_elasticities(co2: DataFrame) -> DataFrame:
    """Fit an OLS regression of log emissions on log population, log per-capita income and year.

    Returns one row per term. The coefficients of the two log terms are elasticities. If the fit is
    not unique, `coefficient` and `r_squared` are null. Only the aggregated moments (count, means
    and a 4x4 covariance matrix) are collected to the driver.
    """
    count, means, covariances = _compute_moments(
        _select_observations(co2), [*_TERMS.values(), _RESPONSE]
    )
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    coefficients, r_squared = [None] * (len(_TERMS) + 1), None
    if _has_full_rank(cov_xx):
        slopes = np.linalg.solve(cov_xx, cov_xy)
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
        if covariances[-1, -1] > 0:
            r_squared = float(slopes @ cov_xy / covariances[-1, -1])
    return create_literal_df(
        co2.sparkSession,
        [
            (*term, count, r_squared)
            for term in zip(["intercept", *_TERMS], coefficients)
        ],
        "term string, coefficient double, n_rows bigint, r_squared double",
    )
