"""Represent a batch of texts as one UTF-8 byte array, and its words as spans of that array.

No Python object is allocated per word, so a task can process tens of megabytes per second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from carbonloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORISED_HASH_BYTES = 64


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & np.uint8(0xC0) != 0x80


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Byte ranges `data[start:end]` in text order. The spans of text `i` start at `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        windows = byte_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_HASH_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index, content in zip(pending, self.contents(pending)):
            hashes[index] = xxhash.xxh3_64_intdigest(content)
        return hashes

    def contents(self, indices: np.ndarray) -> TextBatch:
        """Return the bytes of the selected spans as a batch with one text per span."""
        lengths = self.ends[indices] - self.starts[indices]
        return TextBatch(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        content = self.data.tobytes()
        offsets = self.offsets.tolist()
        return (content[start:end] for start, end in zip(offsets, offsets[1:]))

    def first_bytes(self) -> np.ndarray:
        """Return the start offset of each non-empty text."""
        return self.offsets[:-1][np.diff(self.offsets) > 0]

    def repaired(self) -> TextBatch:
        """Return a copy with invalid UTF-8 bytes replaced by U+FFFD."""
        decoded = [text.decode(errors="replace") for text in self]
        return TextBatch.from_arrow(pa.array(decoded, pa.large_string()))

    def lowered(self) -> TextBatch:
        """Return a copy with A-Z lowercased and all other characters unchanged."""
        return TextBatch(
            self.data + is_uppercase(self.data).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def words(self) -> Spans:
        """Split each text into words on ASCII whitespace."""
        non_space = ~is_space(self.data)
        continues_word = np.zeros(len(non_space) + 1, bool)
        np.logical_and(non_space[:-1], non_space[1:], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def cut(self, split_mask: np.ndarray) -> Spans:
        """Split all bytes into spans, starting one at each text and wherever `split_mask` is set."""
        split_mask = split_mask.copy()
        split_mask[self.first_bytes()] = True
        starts = np.flatnonzero(split_mask)
        ends = np.append(starts, len(self.data))[1:]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` consecutive hashes."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_ngrams]
    for shift in range(1, width):
        combined = mix(combined) + hashes[shift : shift + n_ngrams]
    return mix(combined)
