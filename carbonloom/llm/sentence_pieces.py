"""SentencePiece encoding with byte offsets from each piece into the original text.

Normalisation is done here so that the source offset of every normalised byte is known. The
SentencePiece library only segments the normalised text, and piece boundaries are mapped back
through that alignment. This allows labels, masks and findings to be mapped between raw text and
tokens in either direction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StringType, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from carbonloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_column,
    to_list_column,
)
from carbonloom.llm.memo import TokenCache
from carbonloom.llm.normaliser import SPACE_MARK, AlignedTexts, CharacterMap, Normaliser
from carbonloom.llm.tasks import (
    Batches,
    Columns,
    annotate,
    map_batches,
    resolve_tokenizer_path,
)
from carbonloom.llm.texts import TextBatch, is_utf8_char_start
from carbonloom.operators.frames import get_passthrough_columns, quoted

MODEL_FILE = "piece_bpe_32k.model"

_ENCODING_SCHEMA = "ids binary, starts array<int>, ends array<int>"
_Piece = ModelProto.SentencePiece


def _piece_to_bytes(piece: str) -> bytes:
    return piece.encode().replace(SPACE_MARK, b" ")


class _Segmenter:
    """Segments normalised texts into a model's pieces."""

    def __init__(self, serialised_model: bytes) -> None:
        source_model = ModelProto.FromString(serialised_model)
        identity_spec = NormalizerSpec(
            add_dummy_prefix=False, remove_extra_whitespaces=False
        )
        model = ModelProto(
            pieces=source_model.pieces,
            trainer_spec=source_model.trainer_spec,
            normalizer_spec=identity_spec,
        )
        self._library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._memo = TokenCache()
        self._encode = partial(self._library.encode, num_threads=1)

        piece_bytes = [
            b"?" if p.type == _Piece.BYTE else _piece_to_bytes(p.piece)
            for p in model.pieces
        ]
        self._lengths = np.array([len(piece) for piece in piece_bytes])
        # BPE never merges across a byte pair that occurs in no piece, so texts can be split there.
        # Other models need the whole text, as they score full paths or merge unknown characters.
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._separable = np.full(1 << 16, is_bpe and model.trainer_spec.byte_fallback)
        byte_pairs = [
            a << 8 | b for piece in piece_bytes for a, b in zip(piece, piece[1:])
        ]
        self._separable[byte_pairs] = False

    def segment(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, their byte lengths and each text's token offset."""
        split_mask = is_utf8_char_start(texts.data)
        split_mask[1:] &= self._separable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        ids, offsets = self._memo.lookup(texts.cut(split_mask), self._encode)
        lengths = self._lengths.take(ids)
        unk_positions = np.flatnonzero(ids == self._library.unk_id())
        for text_idx in set(np.searchsorted(offsets, unk_positions, "right") - 1):
            text = (
                texts.data[texts.offsets[text_idx] : texts.offsets[text_idx + 1]]
                .tobytes()
                .decode()
            )
            pieces = self._library.encode_as_pieces(text)
            lengths[offsets[text_idx] : offsets[text_idx + 1]] = [
                len(_piece_to_bytes(p)) for p in pieces
            ]
        return ids, lengths, offsets


def _compute_source_spans(
    aligned: AlignedTexts, lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's span, from the source offset of its first byte to the next piece's."""
    starts = aligned.sources.take(lengths_to_offsets(lengths)[:-1])
    ends = np.roll(starts, -1)
    has_pieces = np.diff(offsets) > 0
    ends[offsets[1:][has_pieces] - 1] = aligned.source_ends[has_pieces]
    return starts, ends


class SentencePieceModel:
    """A SentencePiece model. Its file (by default in TOKENIZER_DIR) is read only at construction."""

    def __init__(self, path: str | None = None) -> None:
        self._serialised = Path(path or resolve_tokenizer_path(MODEL_FILE)).read_bytes()
        model = ModelProto.FromString(self._serialised)
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        if spec.precompiled_charsmap and any(
            p.type == _Piece.USER_DEFINED for p in model.pieces
        ):
            raise ValueError(
                "User-defined symbols cannot be shielded from the character map"
            )
        self._normaliser = Normaliser(
            (
                CharacterMap(spec.precompiled_charsmap)
                if spec.precompiled_charsmap
                else None
            ),
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        )

    def __getstate__(self) -> dict[str, object]:
        return {"_serialised": self._serialised, "_normaliser": self._normaliser}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _segmenter(self) -> _Segmenter:
        return _Segmenter(self._serialised)

    def encode(self, texts: TextBatch) -> Columns:
        aligned = self._normaliser.normalise(texts)
        ids, lengths, offsets = self._segmenter.segment(aligned.texts)
        text_starts = texts.offsets[offsets_to_row_indices(offsets)].astype(np.int32)
        starts, ends = (
            bounds - text_starts
            for bounds in _compute_source_spans(aligned, lengths, offsets)
        )

        special_tokens = [
            (self._library.bos_id(), slice(None, -1), 0),
            (self._library.eos_id(), slice(1, None), np.diff(texts.offsets)),
        ]
        for token_id, offset_slice, position in special_tokens:
            if token_id >= 0:
                ids = np.insert(ids, offsets[offset_slice], token_id)
                starts, ends = (
                    np.insert(bounds, offsets[offset_slice], position)
                    for bounds in (starts, ends)
                )
                offsets = offsets + np.arange(len(offsets))
        return {
            "ids": to_binary_column(ids, offsets),
            "starts": to_list_column(starts, offsets),
            "ends": to_list_column(ends, offsets),
        }

    def decode(self, encoded: TextBatch) -> list[str]:
        return [self._library.decode(np.frombuffer(ids, "<i4")) for ids in encoded]


def encode_pieces(
    docs_df: DataFrame,
    model: SentencePieceModel | None = None,
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add each full text's token `ids` and the `starts` and `ends` byte offsets of its pieces.

    The ids match the SentencePiece library's, include the model's BOS and EOS ids, and are stored
    as little-endian unsigned 32-bit integers. Spans are contiguous in the text's UTF-8 encoding.
    When several pieces map to one source character, the last gets its span and the others get empty
    spans, as do BOS and EOS. Null text is treated as empty, and invalid UTF-8 is repaired first.
    `round_trip` also adds the output of `decode_pieces`, without a second pass through Python.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        model or SentencePieceModel()
    )

    def encode_batch(texts: TextBatch) -> Columns:
        columns = dict(broadcast_model.value.encode(texts.repaired()))
        if round_trip:
            columns["decoded"] = broadcast_model.value.decode(
                TextBatch.from_arrow(columns["ids"])
            )
        return columns

    return annotate(
        docs_df, encode_batch, _ENCODING_SCHEMA + ", decoded string" * round_trip, keep
    )


def decode_pieces(
    encoded_df: DataFrame, model: SentencePieceModel | None = None
) -> DataFrame:
    """Decode the binary `ids` into a `decoded` text column. Null ids decode to an empty string."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        model or SentencePieceModel()
    )
    passthrough_cols = map(
        quoted, get_passthrough_columns(encoded_df, None, ["decoded"])
    )
    input_df = encoded_df.select(struct(*passthrough_cols).alias("row"))

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = TextBatch.from_arrow(batch["row"].field("ids"))
            yield {"row": batch["row"], "decoded": broadcast_model.value.decode(ids)}

    schema = StructType(list(input_df.schema)).add("decoded", StringType())
    return map_batches(input_df, decode_batches, schema).select("row.*", "decoded")
