from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from carbonloom.llm import queries
from carbonloom.llm.bit_predictors import log_odds, build_text_windows
from carbonloom.llm.context_mixing import SCORES, train_mixing_model, score_documents
from tests.llm.support import (
    as_texts,
    assert_matches_reference_sql,
    corpus,
    preserves_conflicting_columns,
    lower_words,
    make_edge_case_records,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


@pytest.fixture(scope="module")
def training(spark):
    return corpus(spark, [(n, generate_text(n, 300)) for n in range(100)])


@pytest.fixture(scope="module")
def model(training):
    return train_mixing_model(training, table_bits=18)


def bits(model, *texts):
    words = as_texts(texts).lowered().words()
    return model.code_lengths(*build_text_windows(words, model.contexts.orders[-1]))


def test_base_score_matches_reference_sql_and_model_beats_zlib_on_held_out_text(
    spark, corpus_dir
):
    documents = read_sample_table(corpus_dir)
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    scores = queries.language_model_scores(spark, corpus_dir)
    documents = documents.append_column("held_out", pa.array(held_out))
    assert_matches_reference_sql(scores, "unigram_scores", documents=documents)

    texts = documents.filter(documents["held_out"])["text"].to_pylist()
    zlib_bits = 8 * len(
        zlib.compress(" ".join(sum(map(lower_words, texts), [])).encode(), 9)
    )
    [[log_probability]] = rows(scores.filter("held_out").groupBy().sum("score"))
    assert 0 < -log_probability / math.log10(2) < 0.9 * zlib_bits


def test_next_byte_probabilities_sum_to_one(model):
    windows, _ = build_text_windows(
        as_texts([generate_text("any", 90)]).lowered().words(), 5
    )
    candidates = np.tile(windows, (256, 1))
    candidates[:, -1] &= np.uint64((1 << 56) - 1)
    candidates[:, -1] |= np.arange(256, dtype=np.uint64) << np.uint64(56)

    total_bits = model.code_lengths(candidates.ravel(), np.arange(257) * len(windows))
    prefix_bits = model.code_lengths(windows[:-1], np.array([0, len(windows) - 1]))
    assert np.exp2(prefix_bits - total_bits).sum() == pytest.approx(1, abs=1e-3)


def test_in_domain_text_has_shortest_code_length(model):
    text = generate_text("unseen", 400)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    in_domain, shuffled, out_of_domain = bits(
        model, text, shuffled_text, generate_text(1, 400, "south")[: len(text)]
    )
    assert 1.5 * in_domain < min(shuffled, out_of_domain)


def test_weight_adaptation_improves_out_of_domain_compression(model):
    frozen_model = replace(model, step_directions=np.zeros_like(model.step_directions))
    out_of_domain = generate_text(1, 3000, "east")
    in_domain = generate_text("unseen", 3000)
    assert (
        bits(model, out_of_domain, in_domain)
        < bits(frozen_model, out_of_domain, in_domain) * (0.97, 1.01)
    ).all()


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(n, 40 * n) for n in range(6)]
    assert bits(model, *texts) == pytest.approx(
        [bits(model, text)[0] for text in texts]
    )


def test_edge_case_scores_are_independent_of_frequent_word_limit(
    spark, training, model
):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_records()), "score")
    scores = score_documents(docs, training, docs.columns, model)
    assert preserves_conflicting_columns(scores) and scores.count() == len(
        make_edge_case_records()
    )
    assert all(-math.inf < score < 0 for [score] in rows(scores.select("score")))

    scores_via_join = score_documents(
        docs, training, model=model, max_frequent_words=1000
    )
    assert_rows_equal(scores_via_join, scores.select("doc_id", *SCORES))


def test_scores_are_independent_of_context_table_size(spark, training, model):
    records = [
        *make_edge_case_records(3000),
        (1, generate_text(1, 300)),
        (2, generate_text(2, 300, "south")),
    ]
    docs = corpus(spark, records)

    def collect_scores(scoring_model):
        scored_df = score_documents(docs, training, model=scoring_model).orderBy(
            "doc_id", "n_bytes"
        )
        return [row.score for row in scored_df.collect()]

    expected = collect_scores(model)
    for table_bits in (1, 12):
        small_model = train_mixing_model(training, table_bits=table_bits)
        assert collect_scores(small_model) == pytest.approx(expected, rel=1e-5)


def test_log_odds_match_per_context_counts_and_are_zero_for_unseen_contexts(model):
    def extract_observations(texts):
        windows, _ = build_text_windows(as_texts(texts).lowered().words(), 5)
        decisions = model.contexts.decisions(windows)
        decision_windows = decisions.spread(windows[decisions.longest_first]).tolist()
        contexts = [window.to_bytes(8, "big")[1:] for window in decision_windows]
        return decisions, list(
            zip(contexts, decisions.nodes.tolist(), decisions.bits.tolist())
        )

    _, train_observations = extract_observations(
        [generate_text(n, 300) for n in range(100)]
    )
    decisions, test_observations = extract_observations(
        [generate_text("unseen"), generate_text(1, 120, "south")]
    )
    for order, scaled_log_odds in zip(
        model.contexts.orders, model.opinions.look_up(decisions)
    ):
        counts = Counter(
            (context[:order], node, bit) for context, node, bit in train_observations
        )
        zeros, ones = np.array(
            [
                [
                    counts[context[:order], node, bit]
                    for context, node, _ in test_observations
                ]
                for bit in (0, 1)
            ]
        )
        assert ((scaled_log_odds == 0) == (zeros + ones == 0)).all()
        assert scaled_log_odds / 512 == pytest.approx(log_odds(zeros, ones), abs=0.02)


def test_scores_are_finite_with_empty_training_set(spark):
    empty_df = corpus(spark, [])
    [row] = score_documents(corpus(spark, [(1, "Two words")]), empty_df).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
    assert score_documents(empty_df, empty_df).isEmpty()
