"""Text quality statistics that distinguish prose from lists, all-caps, noise and repetition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from carbonloom.llm.arrays import GOLDEN_RATIO_64, offsets_to_row_indices, row_sums
from carbonloom.llm.tasks import Columns, annotate
from carbonloom.llm.texts import (
    Spans,
    TextBatch,
    is_utf8_char_start,
    is_uppercase,
    is_space,
    hash_ngrams,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


def _repeated_ngram_mask(words: Spans) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    text_indices = offsets_to_row_indices(words.offsets)
    ngram_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + text_indices[starts].view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _compute_statistics(texts: TextBatch) -> Columns:
    data, words = texts.data, texts.words()
    is_char_start = is_utf8_char_start(data)
    is_letter = is_uppercase(data & np.uint8(0xDF)) | (data >= 0xC0)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    n_lines, n_dup_lines = zip(*map(_count_lines, texts))
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(is_char_start & ~is_space(data), texts.offsets),
        "n_symbols": row_sums(is_symbol, texts.offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(_repeated_ngram_mask(words), words.offsets),
        "n_lines": n_lines,
        "n_letters": row_sums(is_letter, texts.offsets),
        "n_capitals": row_sums(is_uppercase(data), texts.offsets),
    }


def add_text_statistics(
    docs: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the following counts, computed over each full text. All are zero for null or empty text.

    - `n_words`: words delimited by ASCII whitespace; `word_chars`: code points in those words
    - `n_symbols`: characters in `SYMBOLS`
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence
    - `n_letters`: ASCII letters and all non-ASCII characters; `n_capitals`: A-Z
    """
    return annotate(
        docs,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        keep,
    )
