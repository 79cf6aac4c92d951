"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds suit only one kind of text. Instead, each peer group gets its own baseline: a
robust centre and scatter of the transformed statistics, from which a document's Mahalanobis
distance is computed. Two base rules apply first, rejecting texts that are too short to measure or
mostly repetition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)

from carbonloom.llm.robust_scatter import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
    squared_mahalanobis_distance,
)
from carbonloom.llm.text_statistics import (
    REPEAT_WINDOW,
    STATISTICS,
    add_text_statistics,
)
from carbonloom.operators.frames import get_passthrough_columns, quoted
from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import ScratchSpace, materialise


def _share(numerator: str, denominator: str) -> str:
    """Return SQL for an arcsine-transformed proportion, which stabilises its sampling variance."""
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


# Feature name -> (SQL expression, resolution). Differences within the resolution are negligible.
FEATURES = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.07),
    "symbol_share": (_share("n_symbols", "word_chars"), 0.04),
    "letter_share": (_share("n_letters", "word_chars"), 0.06),
    "capital_share": (_share("n_capitals", "n_letters"), 0.07),
    "repeat_share": (_share("n_repeat_words", "n_words"), 0.07),
    "repeated_line_share": (_share("n_dup_lines", "n_lines"), 0.07),
}
# Repetition features are proportions over few trials, so they are noisier for shorter texts. A
# repeated window counts the words of both its occurrences.
_TRIAL_COUNT_EXPRS = {
    "repeat_share": f"n_words / {2 * REPEAT_WINDOW}",
    "repeated_line_share": "n_lines",
}
_RESOLUTIONS = {name: resolution for name, (_, resolution) in FEATURES.items()}
_VERDICT_COLUMNS = ("base_failed", "kept", "distance")


def _build_feature_columns() -> dict[str, Column]:
    return {name: expr(sql_expr) for name, (sql_expr, _) in FEATURES.items()}


def _shrink_towards_centre(feature: str) -> Column:
    """Shrink a feature towards its peer group's centre according to the text's sampling error.

    On the arcsine scale, a proportion over n trials has variance 1 / (4n). When that exceeds the
    squared resolution, it replaces the squared resolution in the peer group's variance.
    """
    axis = list(FEATURES).index(feature)
    excess_variance = f"greatest(0.25D / greatest({_TRIAL_COUNT_EXPRS[feature]}, 1) - pow({_RESOLUTIONS[feature]}, 2), 0)"
    scale_factor = (
        f"sqrt(1 + {excess_variance} * pow(whitening[{axis * (len(FEATURES) + 1)}], 2))"
    )
    return expr(f"centre[{axis}] + ({feature} - centre[{axis}]) / {scale_factor}")


@dataclass(frozen=True)
class QualityRules:
    """Document quality filter that combines base rules with outlier detection per peer group.

    Peer groups are keyed by the `peers_by` columns, with null treated as a regular value. A group
    with fewer than `min_peers` documents falls back to the estimate of its parent group, formed by
    dropping the last column, and ultimately to that of the whole corpus. Documents with identical
    statistics are deduplicated within a group, so that copies cannot dominate its baseline. A
    document is an outlier if the probability of a normally distributed vector lying at least as far
    from the centre is below `tail_probability`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    peers_by: tuple[str, ...] = ("lang", "source")
    min_peers: int = 60
    tail_probability: float = 1e-6

    def _base_failed(self) -> Column:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def _groups(self) -> Column:
        """Return a document's group keys, from the most specific to the whole corpus."""
        key_values = array(
            *(col(quoted(name)).cast("string") for name in self.peers_by)
        )
        prefix_lengths = range(len(self.peers_by), -1, -1)
        return array(
            *(to_json(F.slice(key_values, 1, length)) for length in prefix_lengths)
        )

    def _measure(
        self, docs_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Compute each document's statistics and `groups`, nesting passthrough columns in `row`."""
        row = struct(lit(0).alias("_filler"), *map(quoted, passthrough_cols)).alias(
            "row"
        )
        input_df = docs_df.select("text", row, self._groups().alias("groups"))
        return add_text_statistics(input_df, keep=["row", "groups"])

    def _fit(self, stats_df: DataFrame) -> DataFrame:
        """Fit the baselines and return the one that applies to each most specific `group`."""
        with ScratchSpace(stats_df.sparkSession) as scratch:
            passed_df = stats_df.filter(~self._base_failed()).withColumns(
                _build_feature_columns()
            )
            vectors_df = scratch.table(passed_df.select("groups", *FEATURES).distinct())
            levels_df = (
                vectors_df.groupBy("groups")
                .count()
                .select("groups", "count", posexplode("groups").alias("level", "group"))
            )
            group_sizes_df = levels_df.groupBy("group").agg(
                F.sum("count").alias("peers")
            )
            is_eligible = (col("peers") >= self.min_peers) | (
                col("level") == len(self.peers_by)
            )
            group_mapping_df = scratch.table(
                join_lookup(levels_df, group_sizes_df, "group")
                .filter(is_eligible)
                .groupBy(col("groups")[0].alias("narrowest"))
                .agg(min_by("group", "level").alias("group"))
            )
            members_df = vectors_df.select(explode("groups").alias("group"), *FEATURES)
            groups_to_fit_df = group_mapping_df.select("group").distinct()
            members_df = scratch.table(
                join_lookup(members_df, groups_to_fit_df, "group", "left_semi")
            )
            scratch.release(vectors_df)
            estimates_df = MinimumCovarianceDeterminant(_RESOLUTIONS).fit(members_df)
            baselines_df = join_lookup(group_mapping_df, estimates_df, "group")
            return materialise(
                baselines_df.selectExpr("narrowest AS group", "centre", "whitening")
            )

    def _judge(self, stats_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
        max_distance = (
            chi_square_quantile(1 - self.tail_probability, len(FEATURES)) ** 0.5
        )
        features_df = stats_df.withColumns(
            {"group": col("groups")[0], **_build_feature_columns()}
        )
        distance = when(
            ~self._base_failed(), sqrt(squared_mahalanobis_distance(list(FEATURES)))
        )
        return (
            join_lookup(features_df, baselines_df, "group", "left")
            .withColumns(
                {name: _shrink_towards_centre(name) for name in _TRIAL_COUNT_EXPRS}
            )
            .withColumns({"base_failed": self._base_failed(), "distance": distance})
            .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
        )

    def assess(
        self, docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return one row per document with its text statistics and quality verdict.

        The output has the `keep` columns, the statistics from `add_text_statistics`, `base_failed`,
        `kept` and `distance`. A document that fails a base rule, such as a null or empty text, is
        rejected and has a null distance. Duplicate rows get the same verdict, and an empty corpus
        returns no rows.
        """
        passthrough_cols = get_passthrough_columns(
            docs_df, keep, [*STATISTICS, *_VERDICT_COLUMNS]
        )
        stats_df = materialise(self._measure(docs_df, passthrough_cols))
        scored_df = self._judge(stats_df, self._fit(stats_df))
        return scored_df.select(
            *(f"row.{quoted(name)}" for name in passthrough_cols),
            *STATISTICS,
            *_VERDICT_COLUMNS,
        )

    def filter(self, docs_df: DataFrame) -> DataFrame:
        """Return the documents that pass `assess`, with all their columns unchanged.

        Statistics are computed twice, which is cheaper than joining the verdicts back to the texts.
        """
        with ScratchSpace(docs_df.sparkSession) as scratch:
            baselines_df = self._fit(scratch.table(self._measure(docs_df, [])))
        scored_df = self._judge(self._measure(docs_df, docs_df.columns), baselines_df)
        return scored_df.filter("kept").select(
            *(f"row.{quoted(name)}" for name in docs_df.columns)
        )
