from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonloom.llm import queries
from carbonloom.llm.language import train_language_model
from carbonloom.llm.lattice import Lattice, PieceTrie
from tests.llm.support import (
    SYLLABLES,
    as_texts,
    corpus,
    preserves_conflicting_columns,
    make_edge_case_records,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"aab", b"abca", b"bb"]
WORDS = ["a", "abc", "aabcab", "bbbbb", "cabcaab"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_text(n, 200, language), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    invalid_records = [(1, None, "west"), (2, "unlabelled", None)]
    return train_language_model(
        corpus(spark, records + invalid_records), documents_per_language=20
    )


def test_lattice_marginalizes_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(as_texts(WORDS), PieceTrie(PIECES))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in WORDS:
        paths = enumerate_segmentations(word.encode())
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(weights.sum(axis=0))
        for path, weight in zip(paths, weights[:, 0] / likelihoods[-1][0]):
            np.add.at(expected_counts, path, weight)

    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    posteriors = lattice.edge_posteriors(probabilities[:, 0], lattice.pieces)
    assert np.bincount(lattice.pieces, posteriors) == pytest.approx(expected_counts)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    records = read_sample_table(sample_dir).to_pylist()
    true_labels = {
        r["doc_id"]: r["lang"]
        for r in records
        if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked = [
        {**r, "lang": "secret"} if r["doc_id"] in true_labels else r for r in records
    ]
    pq.write_table(pa.Table.from_pylist(masked), tmp_path / "documents.parquet")

    predicted = queries.predicted_languages(spark, str(tmp_path)).collect()
    held_out = {row.doc_id: row.lang_pred for row in predicted if row.held_out}
    assert len(predicted) == len(records) and held_out.keys() == true_labels.keys()
    assert len(held_out.items() & true_labels.items()) >= 0.98 * len(true_labels)
    assert "secret" not in {row.lang_pred for row in predicted}


def test_duplicates_do_not_affect_training_sample_or_priors(spark):
    records = [
        (n, generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    baseline_model, model_with_duplicates = (
        train_language_model(
            corpus(spark, training_records), documents_per_language=20, rounds=1
        )
        for training_records in (records, records + records[:1] * 1000)
    )
    assert np.allclose(
        model_with_duplicates.probabilities,
        baseline_model.probabilities,
        rtol=1e-9,
        atol=0,
    )
    assert model_with_duplicates.log_priors == pytest.approx(baseline_model.log_priors)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, 'south')} {generate_text(2, 9000, 'east')}"
    assert model.languages == tuple(sorted(SYLLABLES))
    assert model.predict(corpus(spark, [(1, text)])).first().lang_pred == "east"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predicted = model.predict(
        with_conflicting_columns(corpus(spark, make_edge_case_records()), "score")
    )
    assert preserves_conflicting_columns(predicted) and predicted.count() == len(
        make_edge_case_records()
    )
    for text, language, score in rows(predicted.select("text", "lang_pred", "score")):
        assert (
            (language != "und") == any(map(str.isalpha, text or "")) == (0 < score <= 1)
        )
        assert math.isfinite(score)


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    valid_records = [
        (n, generate_text(n, 60, language))
        for n, language in enumerate(SYLLABLES, start=500)
    ]
    docs = corpus(
        spark, [*valid_records, (7, "漢字と仮名の文" * 30), (8, "1 2 3"), (9, None)]
    )
    filtered = model.filter(with_conflicting_columns(docs, "score"))
    assert preserves_conflicting_columns(filtered)
    assert_rows_equal(filtered.select("doc_id", "text"), valid_records)


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_language_model(corpus(spark, []))
    docs = corpus(spark, [(1, "words"), (2, "1 2")])
    predicted = model.predict(docs).select("lang_pred", "score", "bits_per_byte")
    assert rows(predicted) == [("und", 0.0, None)] * 2
    assert rows(model.filter(docs).select("doc_id")) == [(1,)]
