"""Select the first, last or top N rows per group, reducing map-side to tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def _min_or_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_picked")
    )
    return aggregated.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Other columns break ties; nulls sort first."""
    return _min_or_max_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Other columns break ties; nulls sort first."""
    return _min_or_max_per_key(df, keys, order_by, F.max)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit both before and after the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
