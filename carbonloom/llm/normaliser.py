"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from carbonloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from carbonloom.llm.texts import SPACE, Spans, TextBatch, is_utf8_char_start

SPACE_MARK = "▁".encode()


@dataclass(frozen=True)
class AlignedTexts:
    """Normalised texts, with each byte and text end mapped to an offset in the original block.

    All bytes of a character or replacement map to the offset of its first source byte.
    """

    texts: TextBatch
    sources: np.ndarray
    source_ends: np.ndarray

    @classmethod
    def unchanged(cls, texts: TextBatch) -> AlignedTexts:
        char_starts = np.arange(len(texts.data), dtype=np.int32) * is_utf8_char_start(
            texts.data
        )
        return cls(texts, np.maximum.accumulate(char_starts), texts.offsets[1:])

    def replaced(
        self, starts: np.ndarray, lengths: np.ndarray, replacements: TextBatch
    ) -> AlignedTexts:
        """Return the texts with the given byte ranges replaced. Ranges must be sorted and disjoint."""
        if not len(starts):
            return self
        repeats = np.ones(len(self.sources), np.int64)
        repeats[concat_ranges(starts, lengths)] = 0
        repeats[starts] = np.diff(replacements.offsets)
        new_positions = lengths_to_offsets(repeats)
        data = np.repeat(self.texts.data, repeats)
        data[concat_ranges(new_positions[starts], repeats[starts])] = replacements.data
        texts = TextBatch(data, new_positions[self.texts.offsets])
        return replace(self, texts=texts, sources=np.repeat(self.sources, repeats))

    def without(self, positions: np.ndarray) -> AlignedTexts:
        empty_texts = TextBatch(
            np.empty(0, np.uint8), np.zeros(len(positions) + 1, np.int64)
        )
        return self.replaced(positions, np.ones_like(positions), empty_texts)


class CharacterMap:
    """A model's precompiled rules: a double-array trie of patterns, then NUL-terminated replacements.

    Each trie unit holds a byte label, a flag marking the end of a rule, and the XOR offset to its
    children. The child with label 0 holds the start offset of the replacement.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (1 << 31 | 0xFF)
        self._ends_rule = units & 1 << 8 != 0
        self._child_offsets = units >> 10 << ((units & 1 << 9) >> 6)
        self._values = units & (1 << 31) - 1
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_rules(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest rule starting at each byte."""
        lengths, replacement_starts = np.zeros((2, len(texts.data)), np.int64)
        text_ends = texts.offsets[1:][offsets_to_row_indices(texts.offsets)]
        starts = np.flatnonzero(is_utf8_char_start(texts.data))
        nodes = np.full(len(starts), self._child_offsets[0])
        for length in count(1):
            if not len(starts):
                break
            next_bytes = texts.data[starts + (length - 1)]
            children = nodes ^ next_bytes
            has_child = self._labels[children] == next_bytes
            starts = starts[has_child]
            children = children[has_child]
            nodes = children ^ self._child_offsets[children]
            is_terminal = self._ends_rule[children]
            lengths[starts[is_terminal]], replacement_starts[starts[is_terminal]] = (
                length,
                self._values[nodes[is_terminal]],
            )
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, replacement_starts

    def matches(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, TextBatch]:
        """Return the starts, lengths and replacements of the matching rules.

        Rules are selected by greedy longest-prefix matching, from left to right.
        """
        lengths, replacement_starts = self._longest_rules(texts)
        starts = np.flatnonzero(lengths)
        # Only multi-character rules can overlap a later match. They are rare, so this loop is cheap.
        for start in starts[:-1][(starts + lengths[starts])[:-1] > starts[1:]].tolist():
            lengths[start + 1 : start + lengths[start]] = 0
        starts = np.flatnonzero(lengths)
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_starts[starts])
        ]
        replacements = Spans(
            self._replacements,
            replacement_starts[starts],
            replacement_ends,
            np.array([0, len(starts)]),
        )
        return starts, lengths[starts], replacements.contents(np.arange(len(starts)))


def _is_single_space(texts: TextBatch) -> np.ndarray:
    return (np.diff(texts.offsets) == 1) & (
        row_sums(texts.data, texts.offsets) == SPACE
    )


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    space_mask = aligned.texts.data == SPACE
    at_start_or_after_space = np.roll(space_mask, 1)
    at_start_or_after_space[aligned.texts.first_bytes()] = True
    return aligned.without(np.flatnonzero(space_mask & at_start_or_after_space))


def _replace_marks_with_spaces(aligned: AlignedTexts) -> AlignedTexts:
    data = aligned.texts.data
    starts = np.flatnonzero(data[:-2] == SPACE_MARK[0])
    starts = starts[
        (data[starts + 1] == SPACE_MARK[1]) & (data[starts + 2] == SPACE_MARK[2])
    ]
    spaces = TextBatch(
        np.full(len(starts), SPACE, np.uint8), np.arange(len(starts) + 1)
    )
    return aligned.replaced(starts, np.full(len(starts), len(SPACE_MARK)), spaces)


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    offsets = aligned.texts.offsets
    non_space_ends = np.append(0, np.flatnonzero(aligned.texts.data != SPACE) + 1)
    last_indices = np.searchsorted(non_space_ends, offsets[1:], "right") - 1
    ends = np.maximum(non_space_ends[last_indices], offsets[:-1])
    is_trimmed = ends < offsets[1:]
    source_ends = aligned.source_ends.copy()
    source_ends[is_trimmed] = aligned.sources[ends[is_trimmed]]
    return replace(aligned, source_ends=source_ends).without(
        concat_ranges(ends, offsets[1:] - ends)
    )


def _prepend_space(
    aligned: AlignedTexts, text_mask: np.ndarray, source_starts: np.ndarray
) -> AlignedTexts:
    texts = aligned.texts
    positions = texts.offsets[:-1][text_mask]
    texts = TextBatch(
        np.insert(texts.data, positions, SPACE),
        texts.offsets + lengths_to_offsets(text_mask),
    )
    return replace(
        aligned,
        texts=texts,
        sources=np.insert(aligned.sources, positions, source_starts),
    )


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's normalisation steps, using a plain space in place of `SPACE_MARK`."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalise(self, texts: TextBatch) -> AlignedTexts:
        aligned = AlignedTexts.unchanged(texts)
        space_mask = texts.data == SPACE
        non_empty = np.diff(texts.offsets) > 0
        source_starts = texts.first_bytes()
        if self.character_map:
            starts, lengths, replacements = self.character_map.matches(texts)
            aligned = aligned.replaced(starts, lengths, replacements)
            space_mask[concat_ranges(starts, lengths)] = np.repeat(
                _is_single_space(replacements), lengths
            )
        if self.remove_extra_whitespaces:
            aligned = _strip_trailing_spaces(
                _replace_marks_with_spaces(_collapse_spaces(aligned))
            )
            non_empty = np.diff(aligned.texts.offsets) > 0
            non_space_positions = np.flatnonzero(~space_mask)
            source_starts = non_space_positions[
                np.searchsorted(non_space_positions, texts.offsets[:-1][non_empty])
            ]
        else:
            aligned = _replace_marks_with_spaces(aligned)
        return (
            _prepend_space(aligned, non_empty, source_starts)
            if self.add_dummy_prefix
            else aligned
        )
