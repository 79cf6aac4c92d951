"""Compute corpus-wide counts of 64-bit values extracted from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carbonloom.llm.arrays import find_run_starts, value_counts
from carbonloom.llm.tasks import Batches, Columns, map_batches, iter_text_blocks
from carbonloom.llm.texts import TextBatch

_VALUES_PER_TASK = 1 << 21

_ValueCounts = tuple[np.ndarray, np.ndarray]


def _merge_counts(partial_counts: Sequence[_ValueCounts]) -> _ValueCounts:
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values, kind="stable")
    starts = find_run_starts(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)


def count_values(
    docs: DataFrame, extract: Callable[[TextBatch], np.ndarray]
) -> DataFrame:
    """Return each distinct `value` and its `count`, pre-aggregating per task in bounded memory."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer: list[_ValueCounts] = []
        for texts, _ in iter_text_blocks(batches):
            buffer.append(value_counts(extract(texts).view(np.int64)))
            if sum(len(values) for values, _ in buffer) > _VALUES_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _VALUES_PER_TASK * 3 // 4:
                    yield dict(zip(("value", "count"), buffer.pop()))
        if buffer:
            yield dict(zip(("value", "count"), _merge_counts(buffer)))

    text_df = docs.select(col("text").cast("string"))
    partial_counts = map_batches(text_df, count_partition, "value long, count long")
    return partial_counts.groupBy("value").agg(F.sum("count").alias("count"))
