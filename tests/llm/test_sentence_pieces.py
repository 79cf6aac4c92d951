from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from carbonloom.llm import queries
from carbonloom.llm.sentence_pieces import (
    MODEL_FILE,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from carbonloom.llm.tasks import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_texts,
    corpus,
    preserves_conflicting_columns,
    make_edge_case_records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

FRAGMENTS = [*"aAẹ́ﬁ㍿Ａ½¨ｶﾞ漢😀🦖▁1. \n\t\r\x01 　각", " the", "  "]


@pytest.fixture(
    scope="module", params=["as given", "mapped", "spaces kept", "no byte pieces"]
)
def model_path(request, tmp_path_factory):
    """Return a path to the public model or a variant using SentencePiece's precompiled charsmap."""
    model = ModelProto.FromString(Path(resolve_tokenizer_path(MODEL_FILE)).read_bytes())
    if request.param != "as given":
        serialized_spec = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_normalizer_spec()
        charsmap = NormalizerSpec.FromString(serialized_spec).precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
        model.normalizer_spec.remove_extra_whitespaces = request.param != "spaces kept"
    if request.param == "no byte pieces":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / MODEL_FILE
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(scope="module")
def both_models(model_path):
    return SentencePieceModel(model_path), SentencePieceProcessor(model_file=model_path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), min_size=1)
)
@example(EDGE_CASE_TEXTS)
def test_ids_and_spans_match_reference_tokenizer(both_models, texts):
    model, reference = both_models
    columns = (column.to_pylist() for column in model.encode(as_texts(texts)).values())
    for text, ids, starts, ends in zip(texts, *columns):
        n_bytes, pieces = (
            len((text or "").encode()),
            reference.encode_as_proto(text or "").pieces,
        )
        assert list(zip(np.frombuffer(ids, "<u4").tolist(), starts, ends)) == [
            (reference.bos_id(), 0, 0),
            *((piece.id, piece.begin, piece.end) for piece in pieces),
            (reference.eos_id(), n_bytes, n_bytes),
        ]


def test_query_digests_match_reference_tokenizer(spark, corpus_dir):
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))
    expected = []
    for record in read_sample_table(corpus_dir).to_pylist():
        ids = reference.encode(record["text"] or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4"), reference.decode(ids).encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((record["doc_id"], len(ids), *digests))
    assert_rows_equal(
        queries.piece_round_trip(spark, corpus_dir).drop("spans_hash"), expected
    )


def test_edge_case_rows_round_trip(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, make_edge_case_records()), "ids", "decoded"
    )
    decoded_df = decode_pieces(encode_pieces(docs_df))
    assert preserves_conflicting_columns(decoded_df)
    expected = [
        (doc_id, (text or "").replace("▁", " "))
        for doc_id, text in make_edge_case_records()
    ]
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), expected)
    assert decode_pieces(encode_pieces(corpus(spark, []))).isEmpty()


def test_invalid_utf8_becomes_replacement_character(spark):
    # Deliberately invalid UTF-8: "a", an unexpected continuation byte, "b".
    malformed_df = spark.sql("SELECT string(X'618062') AS text")
    assert rows(
        encode_pieces(malformed_df, keep=[], round_trip=True).select("decoded")
    ) == [("a�b",)]
