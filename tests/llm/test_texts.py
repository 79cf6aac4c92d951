"""Test the array utilities shared by all operators against plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonloom.llm.memo import WordCache, TokenCache
from carbonloom.llm.tasks import iter_text_blocks
from tests.llm.support import EDGE_CASE_TEXTS, as_texts, lower_words, generate_text

texts = st.lists(
    st.none() | st.text("aAzZ@[`{é𠮷 \t\n\r\0\x08\x0e ", max_size=30), min_size=1
)


def contents(spans) -> list[bytes]:
    return list(spans.contents(np.arange(len(spans.starts))))


@settings(deadline=None, database=None, derandomize=True)
@given(texts)
def test_words_are_split_within_each_text(values):
    words = as_texts(values).lowered().words()
    decoded_words = [word.decode() for word in contents(words)]
    words_by_text = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == list(map(lower_words, values))


def test_word_hashes_are_consistent_and_collision_free():
    variants = [
        "a" * n + char + "a" * m
        for n in range(80)
        for char in "ab\0"
        for m in (0, 1, 9)
    ]
    words = as_texts([" ".join(variants), "\n".join(reversed(variants))]).words()
    word_hash_pairs = set(zip(contents(words), words.hashes().tolist()))
    assert (
        len(word_hash_pairs)
        == len(set(variants))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_blocks_preserve_text_boundaries_and_order():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    blocks = [list(block) for block, _ in iter_text_blocks([batch], block_bytes=100)]
    assert len(blocks) > 3
    assert sum(blocks, []) == [(text or "").encode() for text in EDGE_CASE_TEXTS * 3]


def test_caches_return_correct_values_after_eviction():
    word_cache = WordCache(1, np.int64, max_bytes=256)
    token_cache = TokenCache(pool_size=64)
    for seed in [1, 2, 1, 1, 3]:
        words = as_texts([generate_text(seed), "", generate_text(seed, 7)]).words()
        lengths = word_cache.lookup(
            words, lambda misses: np.diff(misses.offsets)[:, None]
        )
        byte_tokens, _ = token_cache.lookup(
            words, lambda misses: [list(word.encode()) for word in misses]
        )
        assert lengths[:, 0].tolist() == list(map(len, contents(words)))
        assert bytes(byte_tokens.tolist()) == b"".join(contents(words))
