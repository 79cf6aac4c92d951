"""Map between static codes and their names without a join."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, substring, try_element_at

from carbonloom.model.codes import CODE_LENGTH, NAME_LENGTH


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    lookup_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(lookup_map, key)


def code_to_name(code: Column, names: Mapping[int, str]) -> Column:
    """Return the name for a code, or null if the code is unknown."""
    return _map_lookup(code, names)


def name_to_code(name: Column, names: Mapping[int, str]) -> Column:
    """Return the code whose name matches exactly, or null if there is no match."""
    return _map_lookup(name, {label: code for code, label in names.items()})


def cut_code(column: str) -> Column:
    """Truncate a country or region code to the warehouse column length."""
    return substring(column, 1, CODE_LENGTH)


def truncate_name(column: str) -> Column:
    """Truncate a country or region name to the warehouse column length."""
    return substring(column, 1, NAME_LENGTH)
