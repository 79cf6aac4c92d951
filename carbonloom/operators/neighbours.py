"""Distributed k-nearest-neighbour search using a k-d tree whose leaves are Spark groups.

Points are partitioned at quantiles into cells of bounded size. Each point first searches its own
cell to get an upper bound on the distance to its neighbours. It then traverses the tree, visiting
only cells whose bounding boxes lie within that distance. The full set of pairs is never built and
the tree is stored in tables, so nothing proportional to the input is collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    arrays_zip,
    collect_list,
    explode,
    expr,
    inline,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    when,
)

from carbonloom.operators.joins import join_lookup
from carbonloom.operators.selection import top_n_per_group
from carbonloom.sources.scratch import ScratchSpace, checkpoint_eagerly, materialise

MAX_FAN_OUT = 4
_QUERIES_PER_BLOCK = 512


def _split_cells(points: DataFrame, dimensions: int, fan_out: int) -> DataFrame:
    """Split each cell into `fan_out` equally sized children along its highest-variance axis."""
    variances = ", ".join(
        f"struct(var_pop(vector[{i}]), {i} AS axis)" for i in range(dimensions)
    )
    axes = points.groupBy("cell").agg(
        expr(f"array_max(array({variances})).axis").alias("axis")
    )
    # Hash-based jitter breaks ties between equal coordinates, which keeps the split balanced.
    projected = join_lookup(points, axes, "cell").withColumn(
        "position", expr("vector[axis] + xxhash64(id) * 1e-30")
    )
    quantiles = [part / fan_out for part in range(1, fan_out)]
    boundaries = projected.groupBy("cell").agg(
        percentile_approx("position", quantiles, 200).alias("cuts")
    )
    child_cell = f"cell * {fan_out} + size(filter(cuts, cut -> position > cut)) AS cell"
    return join_lookup(projected, boundaries, "cell").selectExpr(
        "id", "vector", child_cell
    )


def _compute_bounding_boxes(bounds: DataFrame, dimensions: int) -> DataFrame:
    """Compute the minimum bounding box (`low`, `high`) of the boxes or points in each cell."""

    def aggregate_bound(name: str, agg_func: str) -> Column:
        coordinates = ", ".join(f"{agg_func}({name}[{i}])" for i in range(dimensions))
        return expr(f"array({coordinates})").alias(name)

    return materialise(
        bounds.groupBy("cell").agg(
            aggregate_bound("low", "min"), aggregate_bound("high", "max")
        )
    )


def _find_candidate_leaves(
    queries: DataFrame, points: DataFrame, dimensions: int, fan_out: int, levels: int
) -> DataFrame:
    """Pair each query point with every other leaf whose bounding box is within its `radius`."""
    boxes_by_level = [
        _compute_bounding_boxes(
            points.selectExpr("cell", "vector AS low", "vector AS high"), dimensions
        )
    ]
    while len(boxes_by_level) < levels:
        by_parent = boxes_by_level[-1].withColumn("cell", expr(f"cell DIV {fan_out}"))
        boxes_by_level.append(_compute_bounding_boxes(by_parent, dimensions))

    squared_distance = " + ".join(
        f"power(greatest(low[{i}] - vector[{i}], vector[{i}] - high[{i}], 0), 2)"
        for i in range(dimensions)
    )
    children = explode(
        expr(f"sequence(cell * {fan_out}, cell * {fan_out} + {fan_out - 1})")
    )
    frontier = queries.selectExpr(
        "id", "vector", "radius", "cell AS home", "0L AS cell"
    )
    for boxes in reversed(boxes_by_level):
        candidates = frontier.withColumn("cell", children).join(boxes, "cell")
        frontier = candidates.where(f"{squared_distance} < radius * radius").select(
            *frontier.columns
        )
    return frontier.where("cell != home").select(*points.columns)


def _search_within_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Add the IDs (`found`) and `distances` of each query's k nearest neighbours in its cell."""
    block_size = _QUERIES_PER_BLOCK

    # Nested so that it is pickled by value: workers need numpy and pandas, but not this package.
    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        ids = cell_pdf["member"].to_numpy()
        vectors = np.stack(cell_pdf["member_vector"].to_numpy())
        neighbour_ids, distances = [], []
        for start in range(0, len(query_pdf), block_size):
            block = query_pdf.iloc[start : start + block_size]
            offsets = np.stack(block["vector"].to_numpy())[:, None, :] - vectors
            sq_distances = np.einsum("ijk,ijk->ij", offsets, offsets)
            sq_distances[block["id"].to_numpy()[:, None] == ids] = np.inf
            nearest = np.argpartition(sq_distances, min(k, len(ids)) - 1, axis=1)[:, :k]
            sort_order = np.argsort(
                np.take_along_axis(sq_distances, nearest, axis=1), axis=1
            )
            nearest = np.take_along_axis(nearest, sort_order, axis=1)
            neighbour_ids.extend(ids[nearest])
            distances.extend(np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1)))
        return query_pdf.assign(
            found=pd.Series(neighbour_ids, query_pdf.index, object),
            distances=pd.Series(distances, query_pdf.index, object),
        )

    id_type = dict(queries.dtypes)["id"]
    schema = (
        f"{queries.schema.toDDL()}, found array<{id_type}>, distances array<double>"
    )
    cells = points.toDF("member", "member_vector", "member_cell").groupBy("member_cell")
    nearest = queries.groupBy("cell").cogroup(cells).applyInPandas(search_cell, schema)
    # Drop the self-match, which appears last with infinite distance in cells of k points or fewer.
    neighbour_count = size(array_remove("distances", math.inf))
    return nearest.withColumns(
        {name: F.slice(name, 1, neighbour_count) for name in ("found", "distances")}
    )


def _tree_search(
    points: DataFrame, k: int, dimensions: int, cell_size: int, reach: float
) -> DataFrame:
    points = checkpoint_eagerly(points.selectExpr("id", "vector", "0L AS cell"))
    leaf_count = max(points.count() / cell_size, 1)
    levels = math.ceil(math.log(leaf_count, MAX_FAN_OUT))
    fan_out = math.ceil(leaf_count ** (1 / max(levels, 1)))
    if levels:
        with ScratchSpace(points.sparkSession) as scratch:
            for _ in range(levels):
                points = scratch.table(_split_cells(points, dimensions, fan_out))
            scratch.keep(points)

    results = _search_within_cells(points, points, k)
    if levels:
        results = checkpoint_eagerly(results)
        radius = when(size("found") == k, array_max("distances") * reach).otherwise(
            math.inf
        )
        leaf_queries = _find_candidate_leaves(
            results.withColumn("radius", radius), points, dimensions, fan_out, levels
        )
        results = results.unionByName(_search_within_cells(leaf_queries, points, k))

    candidates = results.select("id", inline(arrays_zip("found", "distances")))
    return top_n_per_group(
        candidates.toDF("id", "neighbour", "distance"),
        ["id"],
        ["distance", "neighbour"],
        k,
    )


def nearest_neighbours(
    points: DataFrame,
    k: int,
    dimensions: int,
    cell_size: int = 1024,
    reach: float = 1.0,
) -> DataFrame:
    """Return each point's k nearest neighbours as `id`, `place`, `neighbour` and `distance`.

    `points` must have a unique `id` and a `vector` of roughly unit-scale coordinates. Distances
    are Euclidean. The search is exact when `reach` is 1. Lower values visit fewer cells, and each
    neighbour is then at most 1 / `reach` times as far away as the true neighbour of that rank.
    """
    points = checkpoint_eagerly(points.select("id", "vector"))

    # Any number of points may share a vector. Search only k + 1 representatives per vector, and
    # assign the remaining duplicates k of those representatives as neighbours, at distance 0.
    representatives = top_n_per_group(points, ["vector"], ["id"], k + 1)
    duplicate_groups = (
        representatives.groupBy("vector")
        .agg(sort_array(collect_list("id")).alias("stand_ins"))
        .where(size("stand_ins") > k)
    )
    duplicate_neighbours = (
        join_lookup(points, duplicate_groups, "vector")
        .where("NOT array_contains(stand_ins, id)")
        .select("id", posexplode(F.slice("stand_ins", 1, k)))
        .selectExpr("id", "pos + 1 AS place", "col AS neighbour", "0D AS distance")
    )
    return duplicate_neighbours.unionByName(
        _tree_search(representatives, k, dimensions, cell_size, reach)
    )
