"""Cluster energy mixes with k-means.

A single k-means run often converges to a poor local optimum, and restarts on the full dataset are
expensive. Restarts therefore run on a small weighted summary, and only the best result is refined
on the full dataset, which takes few passes. MLlib's KMeans doesn't accept initial centres.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, count, expr, lit

from carbonloom.model.codes import ENERGY_SOURCES
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.frames import create_literal_df

CENTRES_TABLE = "energy_mix_centres"
MAX_CLUSTERS = 100

_SHARE_EXPRS = [f"mix[{i}]" for i in range(len(ENERGY_SOURCES))]
# With a grid step of 1/8, nine shares that sum to 1 occupy at most 24,310 cells.
_GRID_STEPS = 8
_N_RESTARTS = 12
_MAX_ITERATIONS = 100
_TOLERANCE = 2e-4


def _mean_mix() -> Column:
    return expr(f"array({', '.join(f'avg({share})' for share in _SHARE_EXPRS)})")


def _build_weighted_points(
    mixes: DataFrame, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each grid cell's mean mix and row count, or distinct mixes if there are too few cells."""
    cell_key = [expr(f"floor({share} * {_GRID_STEPS})") for share in _SHARE_EXPRS]
    cells = mixes.groupBy(*cell_key).agg(
        _mean_mix().alias("mix"), count("*").alias("weight")
    )
    summary = cells.select("mix", "weight").collect()
    if len(summary) < clusters:
        summary = (
            mixes.select("mix", lit(1))
            .distinct()
            .orderBy("mix")
            .limit(clusters)
            .collect()
        )
    summary.sort()
    return np.array([mix for mix, _ in summary]), np.array(
        [weight for _, weight in summary]
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation; return the inertia and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < clusters and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            in_cluster = labels == cluster
            centres[cluster] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return weights @ squared_distances(centres).min(axis=1), centres


def _with_nearest_centre(
    mixes: DataFrame, centres: Iterable[tuple[int, Sequence[float]]]
) -> DataFrame:
    """Add the `cluster` with the nearest centre and the Euclidean `distance` to it."""

    def build_candidate_expr(cluster: int, centre: Sequence[float]) -> str:
        squared_distance = " + ".join(
            f"power({share} - {x!r}D, 2)" for share, x in zip(_SHARE_EXPRS, centre)
        )
        return f"struct(sqrt({squared_distance}), {cluster})"

    candidates = expr(
        f"array({', '.join(build_candidate_expr(*centre) for centre in centres)})"
    )
    nearest = array_min(
        candidates.cast("array<struct<distance: double, cluster: int>>")
    )
    return mixes.withColumn("nearest", nearest).select(
        "*", "nearest.cluster", "nearest.distance"
    )


def fit_centres(mixes: DataFrame, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Fit the `centre` of each `cluster`. Returns fewer clusters if there are too few distinct mixes."""
    points, weights = _build_weighted_points(mixes, clusters)
    centres = points
    if len(points):
        rng = np.random.default_rng(seed)
        runs = [
            _weighted_k_means(points, weights, clusters, rng)
            for _ in range(_N_RESTARTS)
        ]
        _, centres = min(runs, key=lambda run: run[0])

    for _ in range(_MAX_ITERATIONS):
        previous_centres = centres.copy()
        assignments = _with_nearest_centre(mixes, enumerate(centres.tolist()))
        for cluster, mean in assignments.groupBy("cluster").agg(_mean_mix()).collect():
            centres[cluster] = mean
        if np.allclose(previous_centres, centres, rtol=0, atol=_TOLERANCE):
            break

    centre_rows = enumerate(sorted(centres.tolist()))
    return create_literal_df(
        mixes.sparkSession, centre_rows, "cluster int, centre array<double>"
    )


def assign_clusters(mixes: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each country-year to the `cluster` with the nearest centre, with its `distance`."""
    centre_rows = centres.limit(MAX_CLUSTERS + 1).collect()
    if len(centre_rows) > MAX_CLUSTERS:
        raise ValueError(f"At most {MAX_CLUSTERS} centres can be assigned")
    return _with_nearest_centre(mixes, centre_rows).select(
        *COUNTRY_YEAR_KEY, "cluster", "distance"
    )
