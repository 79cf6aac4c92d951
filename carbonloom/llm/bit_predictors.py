"""Predict each binary decision of a text from the preceding bytes, with one predictor per order.

Each byte is packed with the seven preceding bytes into a 64-bit window, with the current byte in
the most significant position. The byte is encoded as a path in a Huffman tree, which needs about
half as many binary decisions as its eight bits. A predictor is a table of the 0 and 1 counts of
each decision in every observed context. Its order is the context length in bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from carbonloom.llm.arrays import gather, lengths_to_offsets, concat_ranges
from carbonloom.llm.texts import SPACE, Spans, byte_windows

END_OF_TEXT = ord("\n")
MAX_ORDER = 7
N_NODES = 255

# The gate is selected by the count of the longest context and by whether the byte starts a word.
_CONFIDENCE_STEPS = np.array([1, 3, 12, 100, 1000])
N_GATES = 2 * (len(_CONFIDENCE_STEPS) + 1)

_PSEUDO_COUNT = 0.3
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 56 - 8 * order) for order in range(8)], np.uint64
)


def build_text_windows(words: Spans, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window of every byte to predict and the offset of each text in that array.

    A text is encoded as its words, each followed by a space, and then `END_OF_TEXT`. Bytes more
    than `order` positions back, or before the start of the text, are masked to zero.
    """
    lengths = words.ends - words.starts + 1
    word_offsets = lengths_to_offsets(lengths)
    data = words.data.take(concat_ranges(words.starts, lengths), mode="clip")
    data[word_offsets[1:] - 1] = SPACE
    offsets = word_offsets[words.offsets]
    data = np.insert(data, offsets[1:], END_OF_TEXT)
    offsets += np.arange(len(offsets))

    windows = (
        byte_windows(np.pad(data, (MAX_ORDER, 0)))[: len(data)]
        & _HIGH_BYTE_MASKS[order]
    )
    n_partial = np.minimum(np.diff(offsets), order)
    windows[concat_ranges(offsets[:-1], n_partial)] &= _HIGH_BYTE_MASKS[
        concat_ranges(0, n_partial)
    ]
    return windows, offsets


def log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log-odds of a 1 bit. An unseen context yields 0."""
    return np.log((one_counts + _PSEUDO_COUNT) / (zero_counts + _PSEUDO_COUNT)).astype(
        np.float32
    )


def confidence_bucket(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_CONFIDENCE_STEPS, counts, "right").astype(np.uint8)


class BinaryDecisions(NamedTuple):
    """The binary decisions that encode a sequence of bytes, stored by Huffman tree level.

    `windows` is sorted by descending path length, using the permutation `longest_first`. The bytes
    that reach a level therefore form a prefix, so plain slices map between bytes and decisions.
    """

    longest_first: np.ndarray
    levels: list[tuple[slice, slice]]
    nodes: np.ndarray
    bits: np.ndarray
    windows: np.ndarray

    def spread(self, byte_values: np.ndarray) -> np.ndarray:
        """Expand per-byte values to one value per decision."""
        return np.concatenate(
            [byte_values[..., active] for active, _ in self.levels], axis=-1
        )

    def fold(self, decision_values: np.ndarray) -> np.ndarray:
        """Sum per-decision values for each byte."""
        sums = decision_values[..., : len(self.longest_first)].copy()
        for active, level in self.levels[1:]:
            sums[..., active] += decision_values[..., level]
        return sums


class ContextEncoder:
    """Huffman-encodes bytes as binary decisions and computes each predictor's context key."""

    def __init__(self, byte_counts: Sequence[int], orders: Sequence[int]) -> None:
        if not orders or min(orders) < 0 or max(orders) > MAX_ORDER:
            raise ValueError(f"Context lengths must be from 0 to {MAX_ORDER} bytes")
        self.orders = sorted(orders)

        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        subtrees = [(int(count) + 1, [byte]) for byte, count in enumerate(byte_counts)]
        heapq.heapify(subtrees)
        for node in reversed(range(N_NODES)):
            children = heapq.heappop(subtrees), heapq.heappop(subtrees)
            for bit, (_, leaves) in enumerate(children):
                for byte in leaves:
                    paths[byte].insert(0, (node, bit))
            (left_count, left_leaves), (right_count, right_leaves) = children
            heapq.heappush(
                subtrees, (left_count + right_count, left_leaves + right_leaves)
            )
        self._depth = max(map(len, paths))
        self._unused_depths = np.array(
            [self._depth - len(path) for path in paths], np.uint8
        )
        nodes, bits = np.array(
            [path + [(0, 0)] * (self._depth - len(path)) for path in paths]
        ).T
        self._nodes = nodes.copy()
        self._outcomes = bits.astype(np.float32, order="C")

    def decisions(self, windows: np.ndarray) -> BinaryDecisions:
        unused_depths = gather(
            self._unused_depths, (windows >> np.uint64(56)).view(np.int64)
        )
        longest_first = np.argsort(unused_depths, kind="stable")
        windows = gather(windows, longest_first)
        symbols = (windows >> np.uint64(56)).view(np.int64)

        level_sizes = np.cumsum(np.bincount(unused_depths, minlength=self._depth))[::-1]
        offsets = lengths_to_offsets(level_sizes[level_sizes > 0]).tolist()
        levels = [
            (slice(end - start), slice(start, end))
            for start, end in zip(offsets, offsets[1:])
        ]
        nodes = np.empty(offsets[-1], np.int64)
        outcomes = np.empty(offsets[-1], np.float32)
        for depth, (active, level) in enumerate(levels):
            nodes[level] = gather(self._nodes[depth], symbols[active])
            outcomes[level] = gather(self._outcomes[depth], symbols[active])
        return BinaryDecisions(longest_first, levels, nodes, outcomes, windows)

    @staticmethod
    def keys(windows: np.ndarray, order: int) -> np.ndarray:
        """Return context keys: the `order` preceding bytes, with a sentinel 1 bit marking the length."""
        with_sentinel = windows & np.uint64((1 << 56) - 1) | np.uint64(1 << 56)
        return with_sentinel >> np.uint64(56 - 8 * order)

    @staticmethod
    def first_gates(windows: np.ndarray) -> np.ndarray:
        """Return each byte's base gate index, before adding its longest context's `confidence_bucket`."""
        is_word_start = windows >> np.uint64(48) & np.uint64(0xFF) <= SPACE
        return is_word_start * (N_GATES // 2)
