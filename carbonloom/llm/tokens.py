"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from carbonloom.llm.arrays import to_binary_column
from carbonloom.llm.memo import TokenCache
from carbonloom.llm.tasks import Columns, annotate, resolve_tokenizer_path
from carbonloom.llm.texts import TextBatch, is_uppercase, is_space

TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = (0xC2, 0x80, 0x81, 0x9A)
# Runs of Latin, Greek and Cyrillic letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# A byte-level vocabulary maps printable bytes to Latin-1, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def _has_gpt2_pretokenizer(config: dict) -> bool:
    """Return whether splitting a text at `_find_safe_split_points` leaves its ids unchanged."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(_may_span_split_point, config.get("added_tokens", ())))
    )


def _may_span_split_point(added_token: dict) -> bool:
    """Return whether an added token could be missed when a text is encoded word by word."""
    content = added_token["content"]
    is_context_dependent = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return bool(
        is_context_dependent or content.isalpha() or re.search(r"[\s.,]", content)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark splits before whitespace, between a letter and `.` or `,`, and after a lone newline."""
    is_whitespace = is_space(data)
    is_letter = is_uppercase(data & np.uint8(0xDF))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (
        is_whitespace[1:] & ~is_whitespace[:-1] | is_punctuation[1:] & is_letter[:-1]
    )
    ambiguous = np.flatnonzero(split_mask[2:] & (data[1:-1] >= 0x80))
    split_mask[ambiguous[np.isin(data[ambiguous], _UNICODE_SPACE_MARKER_BYTES)] + 2] = (
        False
    )
    split_mask[1:] |= split_mask[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    return split_mask


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes a text as the tokenizer does, without adding special tokens, and appends `end_id`."""

    definition: str
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 0) -> DocumentEncoder:
        """Load a tokenizer file, by default from TOKENIZER_DIR. Executors do not need the file."""
        return cls(
            Path(path or resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8"),
            end_id,
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast a copy to the workers, each of which reuses its token cache across tasks."""
        return spark.sparkContext.broadcast(replace(self))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_words(self) -> bool:
        return _has_gpt2_pretokenizer(json.loads(self.definition))

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache()

    def _library_ids(self, segments: list[str]) -> list[list[int]]:
        """Encode each segment. Plain words need no pre-tokenization, so they skip it for speed."""
        tokenizer = self._tokenizer
        apply_bpe = self._tokenizer.model.tokenize
        by_words = self._by_words

        def encode_segment(segment: str) -> list[int]:
            if by_words and _PLAIN_WORD.fullmatch(segment):
                byte_level_text, _ = codecs.charmap_decode(
                    segment.encode(), "strict", _BYTE_ALPHABET
                )
                return [token.id for token in apply_bpe(byte_level_text)]
            return tokenizer.encode(segment, add_special_tokens=False).ids

        return list(map(encode_segment, segments))

    @property
    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        split_mask = (
            _find_safe_split_points(texts.data)
            if self._by_words
            else np.zeros(len(texts.data), bool)
        )
        ids, offsets = self._memo.lookup(texts.cut(split_mask), self._library_ids)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def tokenise(
    docs: DataFrame,
    encoder: DocumentEncoder | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's token `ids`, packed as little-endian uint32. Null text is treated as empty."""
    broadcast_encoder = (encoder or DocumentEncoder.from_file()).broadcast(
        docs.sparkSession
    )

    def encode_batch(texts: TextBatch) -> Columns:
        return {"ids": to_binary_column(*broadcast_encoder.value.encode(texts))}

    return annotate(docs, encode_batch, "ids binary", keep)
