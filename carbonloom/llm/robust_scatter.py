"""Minimum covariance determinant (MCD) estimation for many groups of vectors of any size.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its vectors whose
covariance has the smallest determinant, so outliers cannot affect it however extreme they are. It
is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the
vectors nearest to the current estimate, then re-estimate from them. Iteration starts from the
coordinate-wise median, and the covariance is regularised, following Boudt et al. (2020), so that
constant features do not make it singular.

Each step is a single aggregation. Vectors are pre-aggregated into narrow distance bins (shells),
and only a group's few hundred shells are collected in one task, so skewed group sizes are safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    log1p,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
)

from carbonloom.llm.tasks import Batches, Columns, map_batches
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import ScratchSpace

_BINS_PER_RESOLUTION = 4
_SHELLS_PER_LOG_UNIT = 64
_ESTIMATE_SCHEMA = "group string, centre array<double>, whitening array<double>, log_det double, gain double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    exponents = (shape + term for term in range(int(value) + 60))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def squared_mahalanobis_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance, using each row's `centre` and `whitening`."""
    n_features = len(feature_cols)

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"whitening[{row * n_features + column}] * ({feature_cols[column]} - centre[{column}])"
            for column in range(row + 1)
        )

    return expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in range(n_features))
    )


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator fitted on the nearest `support` fraction of each group's vectors.

    `resolutions` maps each feature to a difference considered negligible, whose square is added to
    the variance. Iteration stops when no log determinant changes by more than `tolerance`.
    """

    resolutions: dict[str, float]
    support: float = 0.6
    tolerance: float = 0.05
    max_steps: int = 20

    def fit(self, vectors_df: DataFrame) -> DataFrame:
        """Estimate `centre` and `whitening` per `group`, for `squared_mahalanobis_distance`.

        `vectors_df` must have a string `group` column and finite feature columns. It is scanned
        once per step.
        """
        with ScratchSpace(vectors_df.sparkSession) as scratch:
            estimates_df = scratch.table(self._start(vectors_df))
            for _ in range(self.max_steps):
                estimates_df = scratch.table(self._step(vectors_df, estimates_df))
                if estimates_df.filter(F.abs("gain") > self.tolerance).isEmpty():
                    break
            return scratch.keep(estimates_df).select("group", "centre", "whitening")

    def _start(self, vectors_df: DataFrame) -> DataFrame:
        """Initialise each group at its medians, from histograms finer than the resolutions."""
        bin_widths = {
            name: resolution / _BINS_PER_RESOLUTION
            for name, resolution in self.resolutions.items()
        }
        binned_values = array(
            *(rint(col(name) / width) * width for name, width in bin_widths.items())
        )
        whitening = (
            np.diag([1 / resolution for resolution in self.resolutions.values()])
            .ravel()
            .tolist()
        )
        return (
            vectors_df.select("group", posexplode(binned_values).alias("axis", "value"))
            .groupBy("group", "axis", "value")
            .count()
            .groupBy("group", "axis")
            .agg(percentile("value", 0.5, col("count")).alias("median"))
            .groupBy("group")
            .agg(
                expr("sort_array(collect_list(struct(axis, median))).median AS centre")
            )
            .withColumns({"whitening": lit(whitening), "log_det": lit(math.inf)})
        )

    def _step(self, vectors_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        factors = ["1D", *self.resolutions]
        moment_exprs = ", ".join(
            f"sum({factors[row]} * {factors[column]})"
            for row, column in zip(*np.triu_indices(len(factors)))
        )
        shell = floor(
            log1p(squared_mahalanobis_distance(factors[1:])) * _SHELLS_PER_LOG_UNIT
        )
        shells_df = (
            join_lookup(vectors_df, estimates_df, "group")
            .groupBy("group", "log_det", shell.alias("shell"))
            .agg(expr(f"array({moment_exprs})").alias("moments"))
            .groupBy("group", "log_det")
            .agg(sort_array(collect_list(struct("shell", "moments"))).alias("shells"))
            .select("group", "log_det", flatten("shells.moments").alias("moments"))
        )
        return map_batches(shells_df, self._estimate_groups, _ESTIMATE_SCHEMA)

    def _estimate_groups(self, batches: Batches) -> Iterator[Columns]:
        n_features = len(self.resolutions)
        # Trimming a normal sample to its central part scales its covariance down by this factor.
        squared_radius = chi_square_quantile(self.support, n_features)
        consistency_factor = (
            chi_square_cdf(squared_radius, n_features + 2) / self.support
        )
        regulariser = np.diag(np.square(list(self.resolutions.values())))
        for batch in batches:
            means = np.stack(
                [self._inner_means(shells.values) for shells in batch["moments"]]
            )
            centres = means[:, 0, 1:]
            covariances = means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
            cholesky_factors = np.linalg.cholesky(
                covariances / consistency_factor + regulariser
            )
            log_dets = 2 * np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
                axis=1
            )
            yield {
                "group": batch["group"],
                "centre": list(centres),
                "whitening": list(
                    np.linalg.inv(cholesky_factors).reshape(len(cholesky_factors), -1)
                ),
                "log_det": log_dets,
                "gain": batch["log_det"].to_numpy() - log_dets,
            }

    def _inner_means(self, shell_moments: pa.Array) -> np.ndarray:
        """Return the mean outer product of (1, vector) over one group's nearest vectors."""
        means = np.empty((len(self.resolutions) + 1,) * 2)
        upper_indices = np.triu_indices(len(means))
        moments = shell_moments.to_numpy().reshape(-1, len(upper_indices[0]))
        counts = moments[:, 0]
        support_size = self.support * counts.sum()
        weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        means[upper_indices] = means.T[upper_indices] = weights @ moments / support_size
        return means
