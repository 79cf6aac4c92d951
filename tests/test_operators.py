"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from carbonloom.operators.components import connected_components
from carbonloom.operators.frames import create_literal_df
from carbonloom.operators.joins import join_lookup
from carbonloom.operators.neighbours import nearest_neighbours
from carbonloom.operators.numbering import add_cumulative_weight, split_skewed_groups
from carbonloom.operators.selection import first_per_key, last_per_key
from carbonloom.session import temporary_settings
from tests.support import assert_rows_equal, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_first_and_last_per_key_break_ties_on_remaining_columns(spark):
    records = [
        ("b", "k", 1),
        ("a", "k", 1),
        ("c", "k", 2),
        ("d", None, None),
        ("e", None, 0),
    ]
    df = create_literal_df(spark, records, "payload string, key string, position int")
    assert_rows_equal(
        first_per_key(df, ["key"], ["position"]), [("a", "k", 1), ("d", None, None)]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["position"]), [("c", "k", 2), ("e", None, 0)]
    )


def test_join_lookup_matches_standard_join(spark):
    df = create_literal_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "payload string, key int"
    )
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    joined_df = join_lookup(df, lookup_df, "key", "left")
    assert_rows_equal(joined_df, [("a", 1, "one"), ("b", 2, None), ("c", None, None)])
    with pytest.raises(TypeError, match="types differ"):
        join_lookup(df, lookup_df.selectExpr("bigint(key) AS key"), "key")


def test_split_skewed_groups_separates_groups_above_threshold(spark):
    df = create_literal_df(spark, zip("aaab"), "key string")
    regular_df, skewed_df = split_skewed_groups(df, ["key"], 2)
    assert (rows(regular_df), rows(skewed_df)) == ([("b",)], [("a",)] * 3)
    assert split_skewed_groups(df, ["key"], 3)[1] is None


def test_cumulative_weight_spans_range_partitions(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("aaab"), position, rng.randint(1, 3)) for position in range(400)
    ]
    running_totals, expected = Counter(), []
    for key, position, weight in records:
        expected.append((key, position, weight, running_totals[key]))
        running_totals[key] += weight

    df = create_literal_df(
        spark, rng.sample(records, 400), "key string, place int, weight int"
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        cumulative_df = add_cumulative_weight(df, ["key"], ["place"], col("weight"))
    assert_rows_equal(
        cumulative_df, [(*row, running_totals[row[0]]) for row in expected]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(399, n) for n in range(200, 399)]
        + [(7000, 7000)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert_rows_equal(
        components_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_connected_components_on_long_chain_does_not_stall_planner(spark):
    components_df = connected_components(spark.range(30_000).selectExpr("id", "id + 1"))
    assert rows(components_df.groupBy("smallest", "size").count()) == [
        (0, 30_001, 30_001)
    ]


@pytest.fixture(scope="module")
def vectors():
    """Return L1-normalised vectors with many zero entries. A third of the vectors are identical."""
    rng = np.random.default_rng(1)
    amounts = (
        rng.gamma(1, size=(1500, 9)) * (rng.random((1500, 9)) < 0.6)
        + np.eye(9)[0] / 100
    )
    amounts[:500] = amounts[0]
    return amounts / amounts.sum(axis=1, keepdims=True)


@pytest.mark.parametrize(("reach", "least_recall"), [(1.0, 1.0), (0.7, 0.95)])
def test_nearest_neighbours_across_many_cells(spark, vectors, reach, least_recall):
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(exact_distances, np.inf)
    sorted_distances = np.sort(exact_distances, axis=1)

    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    actual = rows(nearest_neighbours(points_df, 5, 9, cell_size=64, reach=reach))

    assert sorted(row[:2] for row in actual) == [
        (i, rank) for i in range(1500) for rank in range(1, 6)
    ]
    assert len({(i, neighbour) for i, _, neighbour, _ in actual}) == len(actual)
    for i, rank, neighbour, distance in actual:
        assert distance == pytest.approx(exact_distances[i, neighbour], abs=1e-12)
        assert distance <= sorted_distances[i, rank - 1] / reach + 1e-12
    assert (
        np.mean(
            [distance <= sorted_distances[i, 4] + 1e-12 for i, *_, distance in actual]
        )
        >= least_recall
    )


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    points_df = create_literal_df(
        spark, [("a", [0.0]), ("b", [0.5])], "id string, vector array<double>"
    )
    assert_rows_equal(
        nearest_neighbours(points_df, 5, 1), [("a", 1, "b", 0.5), ("b", 1, "a", 0.5)]
    )
    assert_rows_equal(nearest_neighbours(points_df.limit(1), 5, 1), [])
