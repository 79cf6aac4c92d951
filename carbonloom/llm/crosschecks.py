"""DuckDB reference SQL used by the tests to cross-check the queries, as far as SQL can express them."""

from __future__ import annotations

from importlib.resources import files


def read_crosscheck_statement(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
