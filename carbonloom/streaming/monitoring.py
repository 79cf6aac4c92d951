"""Monitor the revision stream: daily volume and submission sessions.

These jobs count each revision exactly once, regardless of file arrival order. Processed IDs are
stored in a table that is committed atomically with each batch's results. A redelivery retains its
original arrival time, so a batch only needs the IDs for its own days. No Spark state is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.functions.measures import filled, only_if, sum_or_zero
from carbonloom.functions.times import as_micros, epoch_micros
from carbonloom.model.layouts import REVISIONS, ddl
from carbonloom.operators.frames import cached
from carbonloom.sources.incremental import IncrementalTable
from carbonloom.sources.store import Draft, Store
from carbonloom.streaming.batches import write_stream_to_store, filter_to_batch_periods

LATENESS_THRESHOLD = timedelta(days=7)
SUBMISSION_GAP = timedelta(minutes=30)

SEEN_REVISIONS = IncrementalTable(
    "seen_revisions", "received_day date, revision_id bigint", sorted_by="received_day"
)


@contextmanager
def _deduplicate_revisions(draft: Draft, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch's distinct, previously unseen revisions and record their IDs in the draft."""
    dated_df = batch.withColumn("received_day", col("received_at").cast("date"))
    # Duplicates are identical in every column, so each task can deduplicate before the shuffle.
    new_df = dated_df.distinct()
    if SEEN_REVISIONS.name in draft:
        seen_df = filter_to_batch_periods(
            draft[SEEN_REVISIONS.name], dated_df, "received_day"
        )
        new_df = new_df.join(seen_df, "revision_id", "left_anti")
    with cached(new_df):
        SEEN_REVISIONS.add(draft, new_df.select("received_day", "revision_id"))
        yield new_df.select(*batch.columns)


def _is_late() -> Column:
    return col("received_at") - col("published_at") > LATENESS_THRESHOLD


def _sum_by_day(rows: DataFrame) -> DataFrame:
    metric_cols = ("revisions", "late_revisions", "withdrawals", "total_emissao")
    return rows.groupBy("published_day", "fonte_poluente_id").agg(
        *(sum_or_zero(column).alias(column) for column in metric_cols)
    )


DAILY_REVISIONS = IncrementalTable(
    "daily_revisions",
    "published_day date, fonte_poluente_id bigint, revisions bigint, late_revisions bigint, "
    "withdrawals bigint, total_emissao double",
    _sum_by_day,
)
LATE_REVISIONS = IncrementalTable("late_revisions", ddl(REVISIONS))


def count_daily_revisions(revisions_df: DataFrame, store: Store) -> DataStreamWriter:
    """Aggregate revisions by publication day and source into DAILY_REVISIONS.

    Revisions that arrive more than LATENESS_THRESHOLD after publication are counted separately and
    written to LATE_REVISIONS.
    """
    is_late = _is_late()
    is_withdrawn = col("withdrawn")
    select_exprs = [
        col("published_at").cast("date").alias("published_day"),
        "fonte_poluente_id",
        (~is_late).cast("int").alias("revisions"),
        is_late.cast("int").alias("late_revisions"),
        (is_withdrawn & ~is_late).cast("int").alias("withdrawals"),
        only_if(~is_withdrawn & ~is_late, "emissao").alias("total_emissao"),
    ]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with _deduplicate_revisions(draft, batch) as new_df:
            DAILY_REVISIONS.add(draft, _sum_by_day(new_df.select(*select_exprs)))
            LATE_REVISIONS.add(draft, new_df.filter(is_late))

    return write_stream_to_store(revisions_df, store, process_batch)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged_df = spans.groupBy("iso_code", group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("revisions").alias("revisions"),
        F.sum("withdrawals").alias("withdrawals"),
        F.min("first_ano").alias("first_ano"),
        F.max("last_ano").alias("last_ano"),
    )
    return merged_df.drop("group")


def _sessionise_submissions(spans: DataFrame) -> DataFrame:
    """Merge each country's time spans into sessions, splitting at gaps longer than SUBMISSION_GAP.

    Spans that start in the same gap-sized time bucket always share a session, so they are
    pre-aggregated. This limits the window to one row per bucket, even for heavily skewed countries.
    """
    gap_micros = as_micros(SUBMISSION_GAP)
    start_micros = epoch_micros("started_at")
    buckets_df = _merge_spans(spans, start_micros - pmod(start_micros, lit(gap_micros)))

    country_window = Window.partitionBy("iso_code").orderBy("started_at")
    preceding_window = country_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = start_micros - F.max(epoch_micros("ended_at")).over(preceding_window)
    sessionised_df = buckets_df.withColumn(
        "opens", idle_micros > gap_micros
    ).withColumn("submission", count_if("opens").over(country_window))
    return _merge_spans(sessionised_df, col("submission"))


SUBMISSIONS = IncrementalTable(
    "submissions",
    "iso_code string, started_at timestamp_ntz, ended_at timestamp_ntz, revisions bigint, "
    "withdrawals bigint, first_ano int, last_ano int",
    _sessionise_submissions,
)


def group_submissions(revisions_df: DataFrame, store: Store) -> DataStreamWriter:
    """Sessionise each country's on-time revisions by publication time into SUBMISSIONS.

    The table includes open sessions, and an out-of-order revision can merge two existing ones.
    Spark's `session_window` would not emit open sessions and would shuffle all of a country's
    revisions to a single task.
    """
    on_time_df = revisions_df.filter(filled("iso_code") & ~_is_late()).select(
        "revision_id", "iso_code", "ano", "withdrawn", "published_at", "received_at"
    )
    span_exprs = (
        "iso_code",
        "published_at AS started_at",
        "published_at AS ended_at",
        "1 AS revisions",
        "int(withdrawn) AS withdrawals",
        "ano AS first_ano",
        "ano AS last_ano",
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with _deduplicate_revisions(draft, batch) as new_df:
            SUBMISSIONS.add(
                draft, _sessionise_submissions(new_df.selectExpr(*span_exprs))
            )

    return write_stream_to_store(on_time_df, store, process_batch)
