"""A keyed pseudorandom permutation of the integers in [0, size), computed independently per value."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from carbonloom.llm.arrays import mix


class FeistelPermutation:
    """An eight-round Feistel network over the smallest domain of 4^n integers that covers `size`.

    Results of `size` or more are permuted again until they are in range. This cycle-walking, from
    Black and Rogaway, "Ciphers with arbitrary finite domains" (2002), keeps the mapping bijective
    and takes under four passes on average. It is meant for shuffling, not for cryptographic use.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(hashlib.blake2b(key.encode()).digest(), "<u8")

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys:
            left, right = right, left ^ mix(right ^ key) & self._half_mask
        return left << self._half_bits | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys[::-1]:
            left, right = right ^ mix(left ^ key) & self._half_mask, left
        return left << self._half_bits | right

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self._size - 1} are permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._forward)

    def invert(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._backward)
