"""Upsert batches of revisions into a stored table of emission facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, isnull, lit, when

from carbonloom.functions.measures import filled
from carbonloom.model.keys import FACT_KEY
from carbonloom.model.tables import SOURCE_EMISSIONS
from carbonloom.operators.frames import union_by_name
from carbonloom.operators.selection import last_per_key
from carbonloom.revisions.feed import REVISED_FACTS, drop_withdrawn, winning_revisions
from carbonloom.sources.store import Snapshot, Store

QUARANTINED_FACTS = "set_aside_facts"
QUARANTINED_REVISIONS = "set_aside_revisions"


def _find_null_key_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null in the fact key, with a `reason` that lists the null columns."""
    null_col_names = concat_ws(
        ", ", *(when(isnull(column), column) for column in FACT_KEY)
    )
    return df.filter(~filled(*FACT_KEY)).withColumn(
        "reason", concat(lit("null "), null_col_names)
    )


def create_target(store: Store, emissions_df: DataFrame) -> Snapshot:
    """Create the merge target, deduplicating by key and keeping the row with the largest values."""
    valid_df = emissions_df.select(*SOURCE_EMISSIONS.columns).filter(filled(*FACT_KEY))
    target_df = last_per_key(
        valid_df, FACT_KEY, ["emissao", "emissao_cumulativa"]
    ).selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
        "false AS withdrawn",
    )
    return store.publish(
        {
            REVISED_FACTS.name: target_df,
            QUARANTINED_FACTS: _find_null_key_rows(emissions_df),
        }
    )


def merge_feed(store: Store, revisions_df: DataFrame) -> Snapshot:
    """Apply the feed's inserts, updates and deletes to the target in one shuffle and one commit.

    Feeds may overlap and arrive in any order. This rewrites the whole table, which suits a large
    backlog; `streaming.corrections` applies small batches to the same table incrementally.
    """
    with store.update() as txn:
        quarantined_df = _find_null_key_rows(revisions_df)
        if QUARANTINED_REVISIONS in txn:
            quarantined_df = txn[QUARANTINED_REVISIONS].unionByName(quarantined_df)
        merged_df = winning_revisions(
            union_by_name([txn[REVISED_FACTS.name], revisions_df])
        )
        txn.write_all(
            {
                REVISED_FACTS.name: merged_df,
                QUARANTINED_REVISIONS: quarantined_df.distinct(),
            }
        )
    return store.latest()


def current_facts(snapshot: Snapshot) -> DataFrame:
    """Return the current facts, with the revision ID and publication time of any revised fact."""
    return drop_withdrawn(REVISED_FACTS.read(snapshot))
