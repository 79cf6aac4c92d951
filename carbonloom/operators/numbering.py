"""Row numbering for groups that are too large to sort in a single task.

A window function sends each group to one task. `split_skewed_groups` separates out the oversized
groups, and `add_cumulative_weight` numbers their rows across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from carbonloom.operators.joins import join_lookup
from carbonloom.sources.scratch import checkpoint_eagerly, materialise


def split_skewed_groups(
    df: DataFrame, keys: list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger groups (None if there are none).

    Keys must be non-null. Group sizes are computed eagerly, reading only the key columns.
    """
    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if skewed_keys.isEmpty():
        return df, None
    skewed_keys = materialise(skewed_keys)
    unskewed_df = join_lookup(df, skewed_keys, keys, "left_anti")
    return unskewed_df, join_lookup(df, skewed_keys, keys, "left_semi")


def add_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum of `weight` (`preceding`) and total (`group_weight`).

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the
    totals of earlier partitions, so only those totals are shuffled to a single task. Keys must be
    non-null, and `order_by` must be unique within each group.
    """
    partitioned = checkpoint_eagerly(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    range_keys = [*keys, "_range"]

    def sum_preceding_weight(
        partition_by: Sequence[str], ordering: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        return F.sum("_weight").over(window) - col("_weight")

    group_weight = (
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("group_weight")
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_keys,
            sum_preceding_weight(keys, ["_range"]).alias("_shift"),
            group_weight,
        )
    )
    preceding = col("_shift") + sum_preceding_weight(range_keys, order_by)
    return join_lookup(partitioned, offsets, range_keys).select(
        *df.columns, preceding.alias("preceding"), "group_weight"
    )


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact `median`, ignoring nulls, without loading it into one task."""
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    ranked = add_cumulative_weight(counts, keys, [column], col("count"))
    middle = ranked.filter(
        "group_weight BETWEEN 2 * preceding AND 2 * (preceding + count)"
    )
    return middle.groupBy(*keys).agg(
        ((F.min(column) + F.max(column)) / 2).alias("median")
    )
