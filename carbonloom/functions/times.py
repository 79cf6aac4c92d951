"""Arithmetic on TIMESTAMP_NTZ values that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def epoch_micros(column: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01.

    A cast or `timestamp_diff` would apply the session time zone and its DST transitions.
    """
    return expr(f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND")


def as_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
