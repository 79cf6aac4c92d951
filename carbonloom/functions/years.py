"""Window functions for yearly series that may have gaps. Expects one row per series and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lead, when


def by_year(series_key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by year.

    `rangeBetween` on this window counts calendar years, not rows.
    """
    return Window.partitionBy(*series_key).orderBy("ano")


def _adjacent_year_value(column: str, series_key: Sequence[str], offset: int) -> Column:
    window = by_year(series_key)
    year_diff = lead("ano", offset).over(window) - col("ano").cast("bigint")
    return when(year_diff == offset, lead(column, offset).over(window))


def previous_year_value(column: str, series_key: Sequence[str]) -> Column:
    """Return the previous calendar year's value, or null if missing. Gaps are never filled."""
    return _adjacent_year_value(column, series_key, -1)


def next_year_value(column: str, series_key: Sequence[str]) -> Column:
    """Return the next calendar year's value, or null if missing."""
    return _adjacent_year_value(column, series_key, 1)
