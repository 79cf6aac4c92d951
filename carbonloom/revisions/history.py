"""Version history and point-in-time queries over the revision feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from carbonloom.functions.measures import filled, only_if, ratio
from carbonloom.model.keys import FACT_KEY
from carbonloom.operators.numbering import add_cumulative_weight, split_skewed_groups
from carbonloom.revisions.feed import REVISION_ORDER

MAX_REVISIONS_PER_TASK = 100_000
QUARTER_ENDS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")


def _versions(revisions_df: DataFrame) -> DataFrame:
    """Add `version` and `valid_to`. Deduplication and the window share one shuffle by key."""
    window = Window.partitionBy(*FACT_KEY).orderBy(*REVISION_ORDER)
    return (
        revisions_df.repartition(*FACT_KEY)
        .distinct()
        .withColumns(
            {
                "version": row_number().over(window).cast("bigint"),
                "valid_to": lead("published_at").over(window),
            }
        )
    )


def _build_skewed_fact_versions(revisions_df: DataFrame) -> DataFrame:
    """Add `version` and `valid_to` for keys with too many revisions for one task.

    Revisions are numbered and then self-joined to the next version.
    """
    numbered_df = add_cumulative_weight(
        revisions_df.distinct(), FACT_KEY, REVISION_ORDER, lit(1)
    )
    next_versions_df = numbered_df.selectExpr(
        *FACT_KEY, "preceding AS version", "published_at AS valid_to"
    )
    versions_df = numbered_df.selectExpr(
        *revisions_df.columns, "preceding + 1 AS version"
    )
    return versions_df.join(next_versions_df, [*FACT_KEY, "version"], "left")


def revision_history(
    revisions_df: DataFrame, max_revisions_per_task: int = MAX_REVISIONS_PER_TASK
) -> DataFrame:
    """Return every published value with its validity interval (SCD Type 2).

    A withdrawal uses a version number and closes the previous version, but has no output row.
    """
    valid_df = revisions_df.filter(filled(*FACT_KEY)).select(
        *FACT_KEY, *REVISION_ORDER, "emissao", "withdrawn"
    )
    non_skewed_df, skewed_df = split_skewed_groups(
        valid_df, FACT_KEY, max_revisions_per_task
    )
    versions_df = _versions(non_skewed_df)
    if skewed_df is not None:
        versions_df = versions_df.unionByName(_build_skewed_fact_versions(skewed_df))
    return versions_df.filter("NOT withdrawn").selectExpr(
        "revision_id",
        *FACT_KEY,
        "version",
        "emissao",
        "published_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def totals_as_published(
    revisions_df: DataFrame, cutoffs: Sequence[str] = QUARTER_ENDS
) -> DataFrame:
    """Compute each country's yearly totals from revisions received before each cutoff day starts.

    One aggregation finds a fact's latest revision at every cutoff, so the feed is shuffled once.
    """

    def latest_as_of_sql(cutoff_date: date) -> str:
        return f"""
            struct(
                DATE '{cutoff_date}' AS as_of,
                max(struct({", ".join(REVISION_ORDER)}, withdrawn, emissao))
                    FILTER (WHERE received_at < TIMESTAMP_NTZ '{cutoff_date}') AS winner
            )
        """

    cutoff_dates = sorted({date.fromisoformat(str(cutoff)) for cutoff in cutoffs})
    return (
        revisions_df.filter(filled(*FACT_KEY))
        .filter(f"received_at < TIMESTAMP_NTZ '{cutoff_dates[-1]}'")
        .groupBy(*FACT_KEY)
        .agg(
            expr(f"array({', '.join(map(latest_as_of_sql, cutoff_dates))})").alias(
                "winners"
            )
        )
        .select("iso_code", "ano", inline("winners"))
        .filter("NOT winner.withdrawn")
        .groupBy("as_of", "iso_code", "ano")
        .agg(count("*").alias("facts"), F.sum("winner.emissao").alias("total_emissao"))
    )


def revision_impact(revisions_df: DataFrame) -> DataFrame:
    """Measure the change from first published to latest values, by source and year.

    `facts` counts the facts that ever had a value, `withdrawn` those now withdrawn, and `changed`
    those whose latest value differs from the first. Both percentages are relative to the sum of
    absolute first values over facts that still have a value: `net_change_pct` measures bias in the
    first values, and `absolute_change_pct` measures the size of their error.
    """
    sort_key = struct(*REVISION_ORDER)
    value = only_if(~col("withdrawn"), "emissao")
    change = col("latest") - col("earliest")
    baseline = F.sum(only_if(filled("latest"), F.abs("earliest")))
    return (
        revisions_df.filter(filled(*FACT_KEY))
        .groupBy(*FACT_KEY)
        .agg(
            min_by(value, only_if(value.isNotNull(), sort_key)).alias("earliest"),
            max_by(value, sort_key).alias("latest"),
            max_by("withdrawn", sort_key).alias("withdrawn"),
        )
        .filter(filled("earliest"))
        .groupBy("fonte_poluente_id", "ano")
        .agg(
            count("*").alias("facts"),
            count_if("withdrawn").alias("withdrawn"),
            count_if(change != 0).alias("changed"),
            ratio(100 * F.sum(change), baseline).alias("net_change_pct"),
            ratio(100 * F.sum(F.abs(change)), baseline).alias("absolute_change_pct"),
        )
    )
