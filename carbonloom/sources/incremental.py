"""A merge-on-read table whose update cost scales with the update size, not the table size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carbonloom.operators.frames import create_literal_df
from carbonloom.sources.store import Draft, Snapshot

FOLDERS_PER_COMPACTION = 4


def count_folders_to_compact(sizes_newest_first: Iterable[int]) -> int:
    """Return how many of the newest folders to merge by size-tiered compaction, or 0 if too few.

    A large old folder is not compacted until the newer ones total half its size. Both the folder
    count and the write amplification therefore grow logarithmically with the table size.
    """
    count, total_size = 0, 0
    for size in sizes_newest_first:
        if count and size > 2 * total_size:
            break
        count, total_size = count + 1, total_size + size
    return count if count >= FOLDERS_PER_COMPACTION else 0


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class IncrementalTable:
    """A dataset stored as folders of partial results that are merged on read.

    `combine` reduces any union of partial results to one with the same schema. It must not depend
    on how they were grouped, e.g. summing counts or keeping the latest row per key.
    Files are sorted by `sorted_by`, which enables data skipping for filters on that column.
    """

    name: str
    ddl: str
    combine: Callable[[DataFrame], DataFrame] = _identity
    sorted_by: str | None = None

    def _write(self, draft: Draft, rows: DataFrame, keep: int) -> None:
        rows = rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        draft.write(self.name, rows, keep=keep)

    def add(self, draft: Draft, partial_df: DataFrame) -> DataFrame:
        """Append an already combined partial result, and return it as read back from storage."""
        folders = draft.locations(self.name) if self.name in draft else []
        sizes = map(draft.store.filesystem.size, reversed(folders))
        num_retained = len(folders) - count_folders_to_compact(sizes)
        if folders[num_retained:]:
            self._write(
                draft,
                self.combine(draft.read(self.name, folders[num_retained:])),
                num_retained,
            )
            num_retained += 1
        self._write(draft, partial_df, num_retained)
        return draft.read(self.name, draft.locations(self.name)[num_retained:])

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the table with all updates applied, or an empty DataFrame if there are none."""
        if self.name not in snapshot:
            return create_literal_df(snapshot.store.spark, [], self.ddl)
        df = snapshot[self.name]
        return self.combine(df) if len(snapshot.locations(self.name)) > 1 else df
