"""Read the published output of any job as final tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonloom.model.tables import DEMOGRAPHY
from carbonloom.revisions.feed import REVISED_FACTS
from carbonloom.revisions.merge import current_facts
from carbonloom.sources.inputs import LazyTables
from carbonloom.sources.store import Snapshot, Store
from carbonloom.streaming import corrections, monitoring, raw_files

# Maps each dataset of partial results to readers for the final tables exposed instead.
_FINAL_TABLES: dict[str, dict[str, Callable[[Snapshot], DataFrame]]] = {
    REVISED_FACTS.name: {"current_facts": current_facts},
    corrections.COUNTRY_TOTALS.name: {
        "regional_totals": corrections.read_regional_totals
    },
    raw_files.POPULATION_SUMS.name: {DEMOGRAPHY.name: raw_files.read_demography},
    monitoring.DAILY_REVISIONS.name: {
        "daily_revisions": monitoring.DAILY_REVISIONS.read
    },
    monitoring.SUBMISSIONS.name: {"submissions": monitoring.SUBMISSIONS.read},
    monitoring.SEEN_REVISIONS.name: {},
}


def read_output(spark: SparkSession, location: str) -> LazyTables:
    """Return the latest snapshot's tables by name, with streaming updates merged."""
    snapshot = Store(spark, location).latest()
    readers = {}
    for dataset in snapshot:
        if dataset in _FINAL_TABLES:
            for name, reader in _FINAL_TABLES[dataset].items():
                readers[name] = partial(reader, snapshot)
        else:
            readers[dataset] = partial(snapshot.get, dataset)
    return LazyTables(readers)
