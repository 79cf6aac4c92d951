"""Identify languages with subword unigram models, marginalised over all segmentations.

Each language assigns a probability to every piece of one fixed, public vocabulary. The likelihood
of a text is summed over all its segmentations with the forward algorithm, so it does not depend on
the segmentation a particular tokenizer would choose. The probabilities are trained by expectation
maximisation (EM), as in Kudo, "Subword regularization" (2018), but the vocabulary stays fixed.

Pieces never span whitespace, so the likelihood of a text is the product over its units. A unit is
a word with its leading space, split every `MAX_UNIT_BYTES` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from carbonloom.llm.arrays import (
    mix,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_binary_column,
)
from carbonloom.llm.lattice import Lattice, PieceTrie, read_pieces
from carbonloom.llm.memo import WordCache
from carbonloom.llm.tasks import (
    CHUNK_SCHEMA,
    Batches,
    Columns,
    annotate,
    map_batches,
    split_into_chunks,
    sum_array_chunks,
    iter_text_blocks,
    resolve_tokenizer_path,
)
from carbonloom.llm.texts import SPACE, Spans, TextBatch, is_space
from carbonloom.operators.frames import create_literal_df
from carbonloom.sources.scratch import ScratchSpace

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 256
# Short enough to avoid float64 underflow, even if every byte is a minimum-probability piece.
MAX_UNIT_BYTES = 40

_UNIFORM_SMOOTHING_WEIGHT = 0.01
_LETTER_PATTERN = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_BLOCK_BYTES = 1 << 19
_SAMPLING_BUCKETS = 1 << 40


def split_into_units(texts: TextBatch) -> Spans:
    """Split each text into units, lowercasing A-Z and converting all whitespace to spaces."""
    split_mask = is_space(texts.data)
    normalised = TextBatch(
        np.where(split_mask, np.uint8(SPACE), texts.lowered().data), texts.offsets
    )
    words = normalised.cut(split_mask)
    oversized = np.flatnonzero(words.ends - words.starts > MAX_UNIT_BYTES)
    if not len(oversized):
        return words
    n_splits = (words.ends[oversized] - words.starts[oversized] - 1) // MAX_UNIT_BYTES
    split_numbers = concat_ranges(np.ones_like(oversized), n_splits)
    split_mask[
        np.repeat(words.starts[oversized], n_splits) + MAX_UNIT_BYTES * split_numbers
    ] = True
    return normalised.cut(split_mask)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `probabilities` has shape (n_pieces, n_languages)."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def unit_log_likelihoods(self, units: TextBatch) -> np.ndarray:
        return Lattice(units, self.trie).log_likelihoods(self.probabilities)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(len(self.languages), np.float32, max_bytes=1 << 26)

    def describe(self, texts: TextBatch) -> Columns:
        labels = np.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                [bool(_LETTER_PATTERN.search(t.decode(errors="ignore"))) for t in texts]
            )
            spans = split_into_units(texts)
            unit_log_probs = self._memo.lookup(spans, self.unit_log_likelihoods)
            log_likelihoods = row_sums(unit_log_probs, spans.offsets, np.float64)[
                has_letter
            ]
            log_joint = log_likelihoods + self.log_priors
            label_ids[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            bits_per_byte[has_letter] = (
                -log_likelihoods.max(axis=1)
                / np.log(2)
                / np.diff(texts.offsets)[has_letter]
            )
        return {
            "lang_pred": labels[label_ids],
            "score": scores,
            "bits_per_byte": np.ma.array(bits_per_byte, mask=label_ids < 0),
        }

    def predict(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add `lang_pred`, its posterior probability as `score`, and the text's `bits_per_byte`.

        Predictions use the full text and no other column. Texts that are null or contain no letters
        get `und` with score 0, as do all texts if the model has no languages. Ties resolve to the
        first language by name.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(self))
        return annotate(
            docs,
            lambda texts: broadcast_model.value.describe(texts),
            _PREDICTION_SCHEMA,
            keep,
            _BLOCK_BYTES,
        )

    def filter(
        self, docs: DataFrame, min_score: float = 0.9, max_bits_per_byte: float = 5.0
    ) -> DataFrame:
        """Return the documents confidently classified as a trained language, with columns unchanged.

        The posterior only compares the trained languages, so `max_bits_per_byte` is needed to reject
        texts that fit none of them, such as those in another script. If the model has no languages,
        only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(_LETTER_PATTERN.pattern))
        predictions_df = self.predict(
            docs.select("text", struct("*").alias("row")), ["row"]
        )
        is_confident = (col("score") >= min_score) & (
            col("bits_per_byte") <= max_bits_per_byte
        )
        return predictions_df.filter(is_confident).select("row.*")


def _count_units(batches: Batches) -> Iterator[Columns]:
    for texts, block in iter_text_blocks(batches):
        spans = split_into_units(texts)
        languages = block["language"].to_numpy()[offsets_to_row_indices(spans.offsets)]
        keys = spans.hashes() + mix(languages.astype(np.uint64))
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        distinct_units = spans.contents(first_indices)
        unit_column = to_binary_column(distinct_units.data, distinct_units.offsets)
        yield {
            "language": languages[first_indices],
            "unit": unit_column,
            "count": counts,
        }


def _run_em_iteration(model: LanguageModel, unit_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration and return the updated model."""
    broadcast_model = unit_counts_df.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(batches: Batches) -> Iterator[Columns]:
        probabilities = broadcast_model.value.probabilities
        expected_counts = np.zeros(probabilities.size)
        for batch in batches:
            lattice = Lattice(
                TextBatch.from_arrow(batch["unit"]), broadcast_model.value.trie
            )
            languages, counts = (
                batch[name].to_numpy()[lattice.words] for name in ("language", "count")
            )
            flat_indices = lattice.pieces * probabilities.shape[1] + languages
            np.add.at(
                expected_counts,
                flat_indices,
                counts * lattice.edge_posteriors(probabilities.ravel(), flat_indices),
            )
        yield from split_into_chunks(expected_counts)

    partial_counts_df = map_batches(
        unit_counts_df, compute_expected_counts, CHUNK_SCHEMA
    )
    expected_counts = sum_array_chunks(partial_counts_df, model.probabilities.shape)
    broadcast_model.unpersist()
    smoothed = expected_counts + np.maximum(
        _UNIFORM_SMOOTHING_WEIGHT * expected_counts.sum(axis=0), 1
    ) / len(expected_counts)
    return replace(model, probabilities=smoothed / smoothed.sum(axis=0))


def train_language_model(
    labelled_df: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 2000,
    rounds: int = 3,
) -> LanguageModel:
    """Train a model to predict `lang` from the rows where both `lang` and `text` are non-null.

    About `documents_per_language` full texts are sampled per language by text hash. Duplicate texts
    count once, including in the priors. `vocabulary_path` is a tiktoken rank file and defaults to
    `VOCABULARY_FILE` in TOKENIZER_DIR.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    n_texts = count_distinct(xxhash64("text"))
    doc_counts = sorted(
        labelled_df.groupBy("lang").agg(n_texts).take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    trie = PieceTrie(
        read_pieces(vocabulary_path or resolve_tokenizer_path(VOCABULARY_FILE))
    )
    model = LanguageModel(
        trie,
        languages=tuple(lang for lang, _ in doc_counts),
        log_priors=np.log([n_docs for _, n_docs in doc_counts]),
        probabilities=np.full((trie.n_pieces, len(doc_counts)), 1 / trie.n_pieces),
    )

    sampling_rates = [
        (lang, i, documents_per_language / n_docs)
        for i, (lang, n_docs) in enumerate(doc_counts)
    ]
    sampling_rates = create_literal_df(
        spark, sampling_rates, "lang string, language int, rate double"
    )
    sample_df = (
        labelled_df.join(broadcast(sampling_rates), "lang")
        .filter(
            pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
            < col("rate") * _SAMPLING_BUCKETS
        )
        .select("language", "text")
        .distinct()
    )
    partial_counts_df = map_batches(
        sample_df, _count_units, "language int, unit binary, count long"
    )
    with ScratchSpace(spark) as scratch:
        unit_counts_df = partial_counts_df.groupBy("language", "unit").agg(
            F.sum("count").alias("count")
        )
        unit_counts_df = scratch.table(unit_counts_df)
        for _ in range(rounds):
            model = _run_em_iteration(model, unit_counts_df)
    return model
