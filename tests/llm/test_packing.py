from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carbonloom.llm import queries
from carbonloom.llm.packing import assemble_sequences, split_into_pieces, pack_best_fit
from carbonloom.llm.tasks import resolve_tokenizer_path
from carbonloom.llm.tokens import TOKENIZER, DocumentEncoder, tokenise
from carbonloom.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_texts,
    corpus,
    count_sequences,
    finishing_within,
    preserves_conflicting_columns,
    encode_with_reference_tokenizer,
    make_edge_case_records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

FRAGMENTS = [*"aZé×Ωж漢1'.,! \n\t\r\x0b\x1c\x85    　"]
FRAGMENTS += [" the", "'s", "'ll", "\n\n", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request):
    path = resolve_tokenizer_path(request.param)
    return DocumentEncoder.from_file(path), Tokenizer.from_file(path)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
@example(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, reference = both_encoders
    ids, offsets = encoder.encode(as_texts(texts))
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_query_packs_every_piece_of_every_document(spark, corpus_dir):
    documents = read_sample_table(corpus_dir).to_pydict()
    expected = []
    for doc_id, ids in zip(
        documents["doc_id"], encode_with_reference_tokenizer(documents["text"])
    ):
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((doc_id, piece_index, start, end - start, checksum))

    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed_df, 2048)
        <= best_fit_decreasing([row[3] for row in expected], 2048) + 1
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).integers(1, 101, 3000).tolist(),
        [1] * 5000 + [34] * 2000 + [50, 50, 51, 100],
    ],
    ids=["even", "ties"],
)
def test_batched_packing_is_close_to_sequential_best_fit(spark, lengths):
    packed_df = pack_best_fit(
        create_literal_df(spark, zip(lengths), "length int"), capacity=100
    )
    assert_rows_equal(packed_df.select("length"), zip(lengths))
    assert count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_long_context_packing_is_close_to_sequential_best_fit(spark):
    capacity = 1 << 20
    lengths = np.random.default_rng(0).integers(1, capacity, 5000).tolist()
    with finishing_within(spark, seconds=90):
        packed_df = pack_best_fit(
            create_literal_df(spark, zip(lengths), "length int"), capacity
        )
        assert_rows_equal(packed_df.select("length"), zip(lengths))
    assert count_sequences(packed_df, capacity) <= 1.01 * best_fit_decreasing(
        lengths, capacity
    )


def test_pieces_take_best_fit_and_invalid_lengths_get_null_sequence_id(spark):
    lengths_df = create_literal_df(
        spark, zip([55, 70, 80, 29, 19, 101, 0, None]), "length int"
    )
    sequence_by_length = dict(
        rows(pack_best_fit(lengths_df, capacity=100).select("length", "sequence_id"))
    )
    assert (sequence_by_length[29], sequence_by_length[19]) == (
        sequence_by_length[70],
        sequence_by_length[80],
    )
    assert [sequence_by_length[length] for length in (101, 0, None)] == [None] * 3


def test_last_pieces_of_large_input_fill_remaining_capacity(spark):
    lengths_df = create_literal_df(
        spark, zip([100] * 2000 + [60, 25, 15]), "length int"
    )
    assert count_sequences(pack_best_fit(lengths_df, capacity=100), 100) == 2001


def test_edge_case_documents_can_be_reconstructed_from_sequences(spark):
    records = make_edge_case_records()
    docs_df = with_conflicting_columns(
        corpus(spark, records), "ids", "length", "offset"
    )
    packed_df = pack_best_fit(split_into_pieces(tokenise(docs_df).drop("text")))
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    assert preserves_conflicting_columns(packed_df)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id] += enumerate(ids.tolist(), piece.start)
    for (doc_id, _), ids in zip(
        records, encode_with_reference_tokenizer(text for _, text in records)
    ):
        expected[doc_id] += enumerate(ids)
    assert all(
        sorted(actual[doc_id]) == sorted(ids) for doc_id, ids in expected.items()
    )


def test_empty_corpus_produces_no_sequences(spark):
    assert pack_best_fit(split_into_pieces(tokenise(corpus(spark, [])))).isEmpty()
