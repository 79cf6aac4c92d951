"""Predicates, arithmetic and aggregates with null handling suited to sparse yearly data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    rint,
    shiftright,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def filled(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = _to_column(denominator)
    return when(denominator > 0, _to_column(numerator) / denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def only_if(condition: Column, value: Column | str) -> Column:
    """Return the value where the condition is true, otherwise null so aggregates skip the row."""
    return when(condition, _to_column(value))


def all_equal(column: str) -> Column:
    """Aggregate: check that all rows in the group have the same value, using null-safe equality."""
    non_nulls = count(column)
    return (non_nulls == 0) | (
        (non_nulls == count("*")) & (F.min(column) == F.max(column))
    )


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer as a bigint, with ties going to the even value."""
    return rint(value).cast("bigint")


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array, or null if it is empty.

    For an even length, this is the mean of the two middle values.
    """
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
