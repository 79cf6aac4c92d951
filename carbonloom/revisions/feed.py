"""Conflict resolution rules for the revision feed, shared by the batch and streaming jobs.

The most recently published revision of a fact wins, regardless of arrival order, and the higher
`revision_id` breaks ties. If that revision is `withdrawn`, the fact is deleted. Rows with the same
`revision_id` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carbonloom.functions.measures import filled
from carbonloom.model.keys import FACT_KEY
from carbonloom.model.tables import SOURCE_EMISSIONS
from carbonloom.operators.selection import last_per_key
from carbonloom.sources.incremental import IncrementalTable

REVISION_ORDER = ["published_at", "revision_id"]


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each non-null key, including withdrawals.

    The output is also a valid input, so results from different batches can be merged in any order.
    A stored fact that was never revised has a null `published_at`, so any revision supersedes it.
    """
    valid_df = revisions.filter(filled(*FACT_KEY))
    versions_df = valid_df.select(
        *SOURCE_EMISSIONS.columns, "revision_id", "published_at", "withdrawn"
    )
    return last_per_key(versions_df, FACT_KEY, REVISION_ORDER)


def drop_withdrawn(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter("NOT withdrawn").drop("withdrawn")


# Withdrawals are stored as tombstones so a late-arriving older revision can't restore a fact.
REVISED_FACTS = IncrementalTable(
    "revised_facts",
    f"{SOURCE_EMISSIONS.ddl}, revision_id bigint, published_at timestamp_ntz, withdrawn boolean",
    winning_revisions,
    sorted_by="ano",
)
