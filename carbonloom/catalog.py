"""Discover the named queries and the DuckDB statements that cross-check them.

Each package's `queries` module exposes functions that take (spark, data_dir). The package's
`sql/<name>.sql` file reimplements the query of that name in plain DuckDB SQL, against views named
after the input tables. In these files, `$other` is a placeholder for the statement in `other.sql`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "warehouse",
    "reports",
    "documents",
    "ingest",
    "quality",
    "analytics",
    "revisions",
    "streaming",
    "estimation",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_crosscheck_statements() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has it, with referenced statements inlined."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in QUERY_PACKAGES
        for file in (files(__package__) / package / "sql").iterdir()
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\$([a-z_0-9]+)",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in get_named_queries() if name in templates}
