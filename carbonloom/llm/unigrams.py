"""A smoothed word unigram model, used as the baseline for stronger models.

The vocabulary grows with the corpus, so it is never collected to the driver. Only a bounded
number of frequent words is sent to the tasks. The rare words of each text are looked up with a
join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, log10

from carbonloom.llm.arrays import row_sums, to_list_column
from carbonloom.llm.tallies import count_values
from carbonloom.llm.tasks import Columns
from carbonloom.llm.texts import Spans, TextBatch

SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 1 << 22
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<long>"
)


def _hash_words(texts: TextBatch) -> np.ndarray:
    return texts.lowered().words().hashes()


def count_words(docs: DataFrame) -> DataFrame:
    return count_values(docs, _hash_words)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model whose tokens are a text's word hashes followed by one end-of-text token."""

    n_texts: int
    n_tokens: int
    n_distinct: int
    frequent: pd.Series

    @classmethod
    def of(
        cls,
        word_counts: DataFrame,
        n_texts: int,
        max_frequent: int = MAX_FREQUENT_WORDS,
    ) -> UnigramModel:
        n_words, n_distinct = word_counts.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        # Fewer than `max_frequent` words can exceed this threshold, which bounds the collect.
        frequent_words = word_counts.where(
            col("count") > n_words / max_frequent
        ).toArrow()
        counts = pd.Series(
            frequent_words["count"].to_numpy(), frequent_words["value"].to_numpy()
        )
        return cls(n_texts, n_words + n_texts, n_distinct + (n_texts > 0), counts)

    def describe(self, words: Spans) -> Columns:
        """Compute the `PARTIAL_SCORE_SCHEMA` columns, scoring all rare words as unseen for now."""
        hashes = words.hashes().view(np.int64)
        vocab_indices = self.frequent.index.get_indexer(hashes)
        is_frequent = vocab_indices >= 0
        rare_indices = np.flatnonzero(vocab_indices < 0)
        counts = np.zeros(len(hashes))
        counts[is_frequent] = self.frequent.to_numpy()[vocab_indices[is_frequent]]
        log_counts = row_sums(np.log10(counts + SMOOTHING), words.offsets, np.float64)
        return {
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": row_sums(is_frequent, words.offsets) + (self.n_texts > 0),
            "log_counts": log_counts + np.log10(self.n_texts + SMOOTHING),
            "rare_words": to_list_column(
                hashes[rare_indices], np.searchsorted(rare_indices, words.offsets)
            ),
        }

    def complete(self, partial_scores: DataFrame, word_counts: DataFrame) -> DataFrame:
        """Add `train_tokens` and `base_score` to materialised partial scores with a unique `id`."""
        rare_word_stats = (
            partial_scores.select("id", explode("rare_words").alias("value"))
            .join(word_counts.hint("shuffle_hash"), "value")
            .groupBy("id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
            )
        )
        log_total = float(np.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1)))
        log_counts = expr("log_counts + nvl(rare_gain, 0)")
        return partial_scores.join(rare_word_stats, "id", "left").withColumns(
            {
                "n_known": expr("n_known + nvl(rare_known, 0)"),
                "train_tokens": lit(self.n_tokens).cast("long"),
                "base_score": log_counts - col("n_tokens") * log_total,
            }
        )
