from __future__ import annotations

import random
from functools import partial

import pytest

from carbonloom.llm import jaccard_join, queries
from carbonloom.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from carbonloom.llm.shingles import JaccardSimilarity
from carbonloom.operators.joins import broadcast_if_few
from carbonloom.session import temporary_settings
from tests.llm.support import (
    assert_matches_reference_sql,
    corpus,
    preserves_conflicting_columns,
    lower_words,
    make_edge_case_records,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import NO_AUTO_BROADCAST_CONF, assert_rows_equal


def brute_force_jaccard_join(records, similarity):
    def build_shingles(text):
        words = lower_words(text)
        starts = range(max(len(words) - similarity.width + 1, 1)) if words else ()
        return {tuple(words[i : i + similarity.width]) for i in starts}

    shingle_sets = [build_shingles(text) for _, text in records]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and is_similar(left, right, similarity)
        ]
        for i, left in enumerate(shingle_sets)
    ]

    def find_min_id_in_component(start):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return min(
            (records[i][0] for i in visited if records[i][0] is not None), default=None
        )

    return [
        (doc_id, len(shingle_sets[i]), find_min_id_in_component(i), len(neighbors[i]))
        for i, (doc_id, _) in enumerate(records)
    ]


def is_similar(a, b, similarity):
    intersection_size = len(a & b)
    return 100 * intersection_size >= similarity.min_percent * (
        len(a) + len(b) - intersection_size
    )


def make_near_duplicate_records():
    """Return clusters of varying similarity, a chain, growing prefixes, a shared passage and edge cases."""
    rng, texts = random.Random(4), []
    for cluster_id, size in enumerate([2, 3, 8, 60]):
        for _ in range(size):
            words = generate_text(cluster_id, 150).split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(["", "new", "NEW words"])
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_text("chain", 400).split()[i : i + 100])
        for i in range(0, 120, 4)
    ]
    texts += [
        " ".join(generate_text("prefix", 40).split()[:length])
        for length in range(1, 40)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(n, n)}" for n in range(40)
    ]
    texts += [
        generate_text("copy"),
        generate_text("copy").upper(),
        "one two",
        generate_text("long", 19_990),
    ] * 3
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_records(20_000),
        (None, generate_text("copy")),
    ]


@pytest.mark.parametrize(
    ("similarity", "group_members"),
    [
        (JaccardSimilarity(3, 90), 4),
        (JaccardSimilarity(5, 80), 256),
        (JaccardSimilarity(1, 50), 7),
    ],
)
def test_components_and_neighbor_counts_match_brute_force(
    spark, similarity, group_members
):
    records = make_near_duplicate_records()
    components = find_similarity_components(
        corpus(spark, records), similarity, group_members
    )
    assert_rows_equal(components, brute_force_jaccard_join(records, similarity))


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(5, 80), JaccardSimilarity(3, 93)]
)
def test_comparing_large_buckets_via_one_group_preserves_components(
    spark, similarity, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_GROUPS_IN_A_CROWD", 3)
    records = [
        record for record in make_near_duplicate_records() if record[0] in range(1000)
    ]
    deduplicated = drop_near_duplicates(
        corpus(spark, records), similarity, group_members=1
    )
    expected_ids = {
        (component,)
        for _, _, component, _ in brute_force_jaccard_join(records, similarity)
    }
    assert_rows_equal(deduplicated.select("doc_id"), expected_ids)


def test_dense_cluster_comparisons_are_linear_in_group_count(spark, monkeypatch):
    def record_pair_count(join, pairs, *sides):
        pair_counts.append(pairs.count())
        return original_method(join, pairs, *sides)

    pair_counts = []
    original_method = jaccard_join._SimilarityJoin._opened
    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_opened", record_pair_count)
    docs = corpus(
        spark, [(n, f"{generate_text('template')} visit {n}") for n in range(2000)]
    )
    assert_rows_equal(
        drop_near_duplicates(docs, group_members=10).select("doc_id"), [(0,)]
    )
    assert sum(pair_counts) < 2 * 200


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.similar_documents(spark, corpus_dir)
    assert_matches_reference_sql(
        result, "similar_documents", documents=read_sample_table(corpus_dir)
    )


@pytest.mark.parametrize("max_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_keeps_one_row_per_component_and_preserves_columns(
    spark, max_rows, monkeypatch
):
    bounded_broadcast = partial(broadcast_if_few, max_rows=max_rows)
    monkeypatch.setattr(jaccard_join, "broadcast_if_few", bounded_broadcast)
    original = generate_text("original", 300)
    expected = [
        (1, original),
        (5, generate_text(5)),
        (6, None),
        (6, None),
        (7, ""),
        (None, generate_text(8)),
    ]
    duplicates = [
        (1, original),
        (2, original + " more"),
        (None, original),
        (5, original.upper()),
    ]
    docs = with_conflicting_columns(corpus(spark, duplicates + expected))

    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        deduplicated = drop_near_duplicates(docs)
        assert deduplicated.dtypes == docs.dtypes and preserves_conflicting_columns(
            deduplicated
        )
        assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_empty_corpus_has_no_components(spark):
    assert find_similarity_components(corpus(spark, [])).isEmpty()
