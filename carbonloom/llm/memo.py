"""Bounded-memory caches for per-word results.

Most words in a block are cache hits, so only a small fraction of the text needs the expensive
computation. Words are keyed by their 64-bit hashes. The compute function is passed to each call
rather than stored, because a reference cycle with the cache's owner would keep both alive in a
worker after their job has finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np

from carbonloom.llm.arrays import lengths_to_offsets, concat_ranges
from carbonloom.llm.texts import Spans, TextBatch

_WORD_BATCH_SIZE = 1 << 12

EncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]


class WordCache:
    """A direct-mapped cache of `width` values per word. A slot collision evicts the older word."""

    def __init__(self, width: int, dtype: type, max_bytes: int) -> None:
        n_slots = (
            1 << (max_bytes // (8 + width * np.dtype(dtype).itemsize)).bit_length() - 1
        )
        self._values = np.zeros((n_slots, width), dtype)
        self.clear()

    def clear(self) -> None:
        # Mark each slot empty with the complement of its index, a hash that can never map to it.
        self._hashes = ~np.arange(len(self._values), dtype=np.uint64)

    def lookup(
        self, words: Spans, compute: Callable[[TextBatch], np.ndarray]
    ) -> np.ndarray:
        hashes = words.hashes()
        slots = hashes.view(np.int64) & (len(self._hashes) - 1)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes.take(slots) != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            batches = np.array_split(
                unique_misses, 1 + len(unique_misses) // _WORD_BATCH_SIZE
            )
            computed = [compute(words.contents(batch)) for batch in batches]
            values[misses] = np.concatenate(computed)[inverse]
            self._hashes[slots[unique_misses]] = hashes[unique_misses]
            inserted = unique_misses[
                self._hashes[slots[unique_misses]] == hashes[unique_misses]
            ]
            self._values[slots[inserted]] = values[inserted]
        return values


class TokenCache:
    """A cache of token ids per word, cleared when its id pool is full."""

    def __init__(self, pool_size: int = 1 << 23) -> None:
        self._pool_size = pool_size
        self._pool = np.empty(pool_size, np.uint32)
        self._used = 0
        self._places = WordCache(2, np.int32, max_bytes=4 * pool_size)

    def _add(self, encode: EncodeFn, words: TextBatch) -> np.ndarray:
        encoded = encode([word.decode(errors="replace") for word in words])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, offsets[-1] - len(self._pool)))
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], lengths])

    def lookup(self, words: Spans, encode: EncodeFn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each text's offset into them."""
        if self._used >= self._pool_size:
            self._places.clear()
            self._used = 0
        starts, lengths = self._places.lookup(words, partial(self._add, encode)).T
        return (
            self._pool.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )
