"""Skew-tolerant joins between large DataFrames and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from carbonloom.operators.frames import quoted

MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, which must have unique join keys of matching types.

    Spark broadcasts a small lookup, and otherwise splits the skewed partitions of `rows` across
    tasks. However, it silently skips this skew join optimisation if an adjacent operator shares
    the join's partitioning, such as an aggregation on the same key. Adding a hash of the keys to
    the join condition gives the join a distinct partitioning, so the split is always possible.
    """
    keys = [on] if isinstance(on, str) else on
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} would hash differently, as their types differ"
        )
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (rows, lookup))
    joined = left.join(right, ["_hash", *keys], how).drop("_hash")
    return joined.select(*map(quoted, dict.fromkeys([*rows.columns, *joined.columns])))


def broadcast_if_few(keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the other side of the join. Larger tables are returned unchanged.
    """
    return broadcast(keys) if keys.count() <= max_rows else keys
