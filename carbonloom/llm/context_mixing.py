"""Score documents by how well a context-mixing compressor, trained on a corpus, predicts them.

1. Count every byte of the training texts together with its preceding bytes. The resulting table
   grows with the corpus and stays distributed.
2. Keep separate counts for every context. Broadcast a bounded number of frequent contexts as a
   hash table, and look up each text's rare contexts with a join.
3. Train a mixer online on each partition of the table, then merge the mixers.
4. Score each document starting from the merged state, adapting the weights to that document online.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from carbonloom.llm.arrays import lengths_to_offsets, to_binary_column
from carbonloom.llm.bit_predictors import ContextEncoder, build_text_windows
from carbonloom.llm.context_tables import ContextTable
from carbonloom.llm.mixer import Mixer, MixingModel
from carbonloom.llm.tallies import count_values
from carbonloom.llm.tasks import (
    CHUNK_SCHEMA,
    Batches,
    Columns,
    annotate,
    map_batches,
    split_into_chunks,
    sum_array_chunks,
    iter_text_blocks,
)
from carbonloom.llm.texts import TextBatch
from carbonloom.llm.unigrams import (
    MAX_FREQUENT_WORDS,
    PARTIAL_SCORE_SCHEMA,
    UnigramModel,
    count_words,
)
from carbonloom.operators.frames import get_passthrough_columns, quoted
from carbonloom.sources.scratch import ScratchSpace, materialise

ORDERS = (1, 2, 3, 5)
TABLE_BITS = 21
SCORES = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "n_bytes",
    "bits_per_byte",
)

_WINDOWS_PER_STEP = 1024
_WINDOWS_PER_BLOCK = 8 * _WINDOWS_PER_STEP
_BANDS_PER_DOUBLING = 8


def _unpack_window_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["value"].to_numpy().view(np.uint64), batch["count"].to_numpy().astype(
        np.float64
    )


def _count_bytes(windows: DataFrame) -> list[int]:
    counts = dict(
        windows.groupBy(shiftrightunsigned("value", 56)).sum("count").collect()
    )
    return [counts.get(byte, 0) for byte in range(256)]


def _count_pairs(windows: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count each (`context`, `symbol`) pair. Context keys match `ContextEncoder.keys`."""
    with_sentinel = col("value").bitwiseAND((1 << 56) - 1).bitwiseOR(1 << 56)
    keys = array(*(shiftright(with_sentinel, 56 - 8 * order) for order in orders))
    symbol = shiftrightunsigned("value", 56).cast("short").alias("symbol")
    return (
        windows.select(explode(keys).alias("context"), symbol, "count")
        .groupBy("context", "symbol")
        .agg(F.sum("count").alias("count"))
    )


def _group_by_context(pairs: DataFrame) -> DataFrame:
    """Collect the `pairs` of each `context` (at most 256) and assign a log-scale frequency `band`."""
    return pairs.groupBy("context").agg(
        collect_list(struct("context", "symbol", "count")).alias("pairs"),
        floor(log2(F.sum("count")) * _BANDS_PER_DOUBLING).alias("band"),
    )


def _find_rare_band_cutoff(context_counts: DataFrame, max_pairs: int) -> int:
    """Return the cutoff above which bands total at most `max_pairs` pairs, or -1 if all bands fit."""
    band_sizes = context_counts.groupBy("band").agg(F.sum(size("pairs"))).collect()
    for band, n_pairs in sorted(band_sizes, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return band
    return -1


def _with_rare_pairs(df: DataFrame, rare_contexts: DataFrame, key: str) -> DataFrame:
    """Replace each row's `missing` contexts with their `pairs`. The `key` column must be unique."""
    matched_pairs = (
        df.select(key, explode("missing").alias("context"))
        .join(rare_contexts.hint("shuffle_hash"), "context")
        .groupBy(key)
        .agg(flatten(collect_list("pairs")).alias("pairs"))
    )
    # These rows are wide, and only a sort-merge join can spill them to disk.
    return df.drop("missing").join(matched_pairs.hint("merge"), key, "left")


def _build_rare_context_table(
    encoder: ContextEncoder, batch: pa.RecordBatch
) -> ContextTable:
    return ContextTable(
        encoder, pa.RecordBatch.from_struct_array(batch["pairs"].flatten())
    )


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    """Yield batches of `batch_size` rows regardless of input boundaries. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        while len(rows) > batch_size:
            yield rows.slice(0, batch_size)
            rows = rows.slice(batch_size)
        buffer = [rows]
    yield from buffer


def _train_mixer(
    windows: DataFrame, table: ContextTable, rare_contexts: DataFrame | None
) -> Mixer:
    table_broadcast = windows.sparkSession.sparkContext.broadcast(table)
    encoder = table.contexts

    def find_missing_contexts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values, _ = _unpack_window_counts(batch)
            missing = table_broadcast.value.missing(values, np.arange(len(batch) + 1))
            yield {"value": batch["value"], "count": batch["count"], "missing": missing}

    def train_partition(batches: Batches) -> Iterator[Columns]:
        mixer = Mixer(len(encoder.orders))
        for batch in _rebatch(batches, _WINDOWS_PER_BLOCK):
            rare_table = (
                _build_rare_context_table(encoder, batch)
                if "pairs" in batch.column_names
                else None
            )
            for start in range(0, len(batch), _WINDOWS_PER_STEP):
                minibatch = _unpack_window_counts(batch.slice(start, _WINDOWS_PER_STEP))
                mixer.learn(table_broadcast.value, *minibatch, rare_table)
        yield from split_into_chunks(mixer.state)

    n_partitions = max(windows.rdd.getNumPartitions(), 1)
    if rare_contexts is not None:
        windows = map_batches(
            windows,
            find_missing_contexts,
            "value long, count long, missing array<long>",
        )
        windows = _with_rare_pairs(windows, rare_contexts, "value")
    merged = Mixer(len(encoder.orders))
    # Online learning is sensitive to row order, which must be the same with and without the join.
    shuffled = windows.repartition(n_partitions, "value").sortWithinPartitions(
        xxhash64("value")
    )
    merged.state += sum_array_chunks(
        map_batches(shuffled, train_partition, CHUNK_SCHEMA), merged.state.shape
    )
    table_broadcast.unpersist()
    return merged


def train_mixing_model(
    training: DataFrame, orders: Sequence[int] = ORDERS, table_bits: int = TABLE_BITS
) -> MixingModel:
    """Train a model on all `text` in `training`, with one predictor per context length in `orders`.

    The model grows with the corpus and counts every context separately. At most `2 ** table_bits`
    (context, next byte) pairs are held in memory; the rest are stored in the shared scratch directory.
    """
    max_order = max(orders)
    with ScratchSpace(training.sparkSession) as scratch:
        windows = count_values(
            training,
            lambda texts: build_text_windows(texts.lowered().words(), max_order)[0],
        )
        windows = scratch.table(windows)
        encoder = ContextEncoder(_count_bytes(windows), orders)
        context_counts = scratch.table(
            _group_by_context(_count_pairs(windows, sorted(set(orders))))
        )
        cutoff = _find_rare_band_cutoff(context_counts, 1 << table_bits)
        frequent_pairs = context_counts.filter(col("band") > cutoff).select(
            inline("pairs")
        )
        table = ContextTable(encoder, frequent_pairs.toArrow())
        rare_contexts = (
            scratch.keep(context_counts).filter(col("band") <= cutoff)
            if cutoff >= 0
            else None
        )
        return MixingModel.of(
            table, _train_mixer(windows, table, rare_contexts), rare_contexts
        )


def _mask_rows(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and offsets in which rows not selected by `mask` are empty."""
    lengths = np.diff(offsets)
    return values[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask)


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    model: MixingModel | None = None,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score the full text of each document and return the `keep` columns plus `SCORES`.

    A text is normalised to its words, with A-Z lowercased, followed by an end-of-text marker; a
    null text is only the marker. `score` is its log10 probability under the mixing `model`, which
    is trained on `training` by default. `bits_per_byte` is the code length divided by `n_bytes`,
    which counts the words, one space after each, and the marker. `base_score` is the log10
    probability under a unigram model of the `train_tokens` tokens in `training`; `n_known` of the
    text's `n_tokens` are in its vocabulary.

    Rows of `docs` are scored independently, so duplicate rows get identical scores. If `training`
    is empty, the models are untrained but the scores are still finite.
    """
    spark = docs.sparkSession
    model = model or train_mixing_model(training)
    model_broadcast = spark.sparkContext.broadcast(replace(model, rare=None))
    encoder = model.contexts
    has_rare = model.rare is not None
    passthrough_columns = [
        quoted(name) for name in get_passthrough_columns(docs, keep, SCORES)
    ]
    source = docs.select(
        "text", struct(lit(0).alias("_filler"), *passthrough_columns).alias("row")
    )
    with ScratchSpace(spark) as scratch:
        word_counts = scratch.table(count_words(training))
        unigrams = UnigramModel.of(word_counts, training.count(), max_frequent_words)
        unigrams_broadcast = spark.sparkContext.broadcast(unigrams)

        def score_batch(texts: TextBatch) -> Columns:
            """Score texts, deferring those with `missing` contexts in `waiting` until after the join."""
            words = texts.lowered().words()
            windows, offsets = build_text_windows(words, encoder.orders[-1])
            lookup_rows = _mask_rows(windows, offsets, np.full(len(texts), has_rare))
            missing = model_broadcast.value.opinions.missing(*lookup_rows)
            is_deferred = missing.value_lengths().to_numpy() > 0
            return {
                **unigrams_broadcast.value.describe(words),
                "bits": model_broadcast.value.code_lengths(
                    *_mask_rows(windows, offsets, ~is_deferred)
                ),
                "n_bytes": np.diff(offsets),
                "missing": missing,
                "waiting": to_binary_column(
                    *_mask_rows(texts.data, texts.offsets, is_deferred)
                ),
            }

        def score_deferred(batches: Batches) -> Iterator[Columns]:
            for texts, block in iter_text_blocks(batches):
                windows, offsets = build_text_windows(
                    texts.lowered().words(), encoder.orders[-1]
                )
                bits = model_broadcast.value.code_lengths(
                    windows, offsets, _build_rare_context_table(encoder, block)
                )
                yield {"id": block["id"], "late_bits": bits}

        schema = f"{PARTIAL_SCORE_SCHEMA}, bits double, n_bytes long, missing array<long>, waiting binary"
        partial_scores = annotate(source, score_batch, schema, ["row"])
        partial_scores = scratch.table(
            partial_scores.withColumn("id", monotonically_increasing_id())
        )
        scores = unigrams.complete(partial_scores, word_counts)
        if has_rare:
            deferred = partial_scores.filter("size(missing) > 0")
            deferred = deferred.selectExpr("id", "missing", "string(waiting) AS text")
            deferred = _with_rare_pairs(deferred, model.rare, "id")
            deferred_scores = map_batches(
                deferred, score_deferred, "id long, late_bits double"
            )
            scores = scores.join(deferred_scores, "id", "left")
            scores = scores.withColumn("bits", coalesce("late_bits", "bits"))
        scores = scores.withColumns(
            {
                "score": col("bits") * -math.log10(2),
                "bits_per_byte": expr("bits / n_bytes"),
            }
        )
        scores = materialise(scores.select("row", *SCORES))
    return scores.select(*(f"row.{name}" for name in passthrough_columns), *SCORES)
