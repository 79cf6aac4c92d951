from __future__ import annotations

import math

import numpy as np
import pytest

from carbonloom.llm import queries, vector_search
from carbonloom.llm.vector_search import VectorBlock, nearest_neighbours
from carbonloom.operators.frames import create_literal_df
from tests.llm.support import (
    assert_matches_reference_sql,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


def embeddings(spark, records):
    return create_literal_df(spark, records, "vec_id long, embedding array<double>")


def test_query_matches_reference_sql(spark, tiny_dir):
    neighbours_df = queries.embedding_neighbours(spark, tiny_dir)
    table = read_sample_table(tiny_dir, "embeddings")
    assert_matches_reference_sql(
        neighbours_df, "embedding_neighbours", embeddings=table
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_quantised_score_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(300, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (300, 1)
    )
    block = VectorBlock.quantise(np.arange(300), np.arange(300), vectors)
    lower, upper = (bound * block.scales[:, None] for bound in block.bounds(block))
    exact_scores = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert (upper - lower < 0.05 * np.outer(norms, norms)).all()


def test_full_recall_across_tiles_with_many_near_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16)) * rng.lognormal(0, 0.2, (900, 1))
    vectors[:300] = vectors[0] + rng.normal(0, 1e-5, (300, 16))
    vectors[100:140] = vectors[100]
    expected = []
    for query_id in range(0, 900, 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]

    monkeypatch.setattr(vector_search, "_LISTS_PER_HEAP", 8)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, block_values=500
    )
    assert_rows_equal(neighbours_df, expected)


@pytest.mark.parametrize("block_values", [300, 1 << 18])
def test_duplicate_vectors_break_ties_by_lowest_id_excluding_self(spark, block_values):
    duplicates = [(n, [2.0, 1.0]) for n in range(600, 0, -3)]
    others = [(n, [n / 1000, -1.0]) for n in range(600) if n % 3]
    neighbours_df = nearest_neighbours(
        embeddings(spark, duplicates),
        embeddings(spark, duplicates + others),
        4,
        block_values,
    )
    expected = [
        (query_id, rank, n, 5.0)
        for query_id, _ in duplicates
        for rank, n in enumerate([n for n in (3, 6, 9, 12, 15) if n != query_id][:4], 1)
    ]
    assert_rows_equal(neighbours_df, expected)


@pytest.mark.parametrize(
    "odd_one, width", [(0.5, 4), (0.1, 8), (1e150, 8), (1e-150, 8)]
)
def test_block_is_stored_as_float32_only_when_lossless(odd_one, width):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(50, 8))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[7, 3] = odd_one
    block = VectorBlock.quantise(np.arange(50), np.arange(50), vectors)
    loaded = VectorBlock.load(block.stored())
    assert loaded.vectors.itemsize == width
    assert np.array_equal(loaded.nearest(loaded, 5), block.nearest(block, 5))


def test_invalid_vectors_are_skipped_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    records = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (2, [3.0]),
        *[(1, [1.0, 1.0])] * 2,
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, records), "vector", "score"
    )
    assert_rows_equal(
        nearest_neighbours(embeddings_df, embeddings_df),
        [(1, 1, 2, 3.0), (1, 2, 1, 2.0)] * 2 + [(2, 1, 1, 3.0), (2, 2, 1, 3.0)],
    )


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for inputs in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert rows(nearest_neighbours(*inputs)) == []
