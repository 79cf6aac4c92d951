"""Run a user-supplied Spark SQL query against a set of named tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query that references `tables` by name, and return the result.

    The names are bound as CTEs for this query only, so the session's views are unaffected and
    queries on different warehouses can run concurrently. Write statements are rejected.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    referenced_tables = {
        name: tables[name] for name in tables if name.lower() in tokens
    }
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    body = query.strip().removesuffix(";")
    if not referenced_tables:
        return spark.sql(f"({body}\n)")
    body = body.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({body}\n)", **referenced_tables)
