"""Split CSV records into fields and parse them with strict numeric validation.

Spark's built-in CSV reader requires one schema for all files, does not expose a line's field count,
and accepts text such as `NaN` or `1d` as numeric. These expressions avoid those limitations.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    forall,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field and its trailing comma. An escaped (doubled) quote matches as adjacent quoted segments.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'

_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV record with any number of fields into an array of unquoted values."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",", -1)
    )


def null_if_in(text: Column, tokens: Collection[str]) -> Column:
    """Replace the text with null if it exactly matches one of the tokens."""
    return when(~text.isin(*tokens), text)


def parse_as(fields: Column, sql_type: str) -> Column:
    """Parse an array of fields as string, int, bigint or double, using one regex match per array.

    Null fields stay null. For numeric types, the whole array is null if any other field is not a
    plain number that fits the type.
    """
    if sql_type == "string":
        return fields
    pattern = rf"\A(?:{_NUMBER_PATTERNS[sql_type]}(?:\n|\z))*+\z"
    is_valid = concat_ws("\n", fields).rlike(pattern)
    if sql_type != "double":
        is_valid &= forall(
            fields, lambda x: x.isNull() | x.try_cast(sql_type).isNotNull()
        )
    return when(is_valid, fields.cast(f"array<{sql_type}>"))
