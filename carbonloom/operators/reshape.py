"""Pivot and unpivot between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from carbonloom.operators.frames import quoted


def unpivot_measures(
    wide_df: DataFrame,
    id_columns: Sequence[str],
    code_column: str,
    groups: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and column group, with one column per measure.

    `groups` maps each code to {measure: wide column}. A measure is null if the group has no
    column for it or that column is missing from the input. Each row is expanded independently, so
    no join or shuffle is needed.
    """
    measures = list(
        dict.fromkeys(measure for group in groups.values() for measure in group)
    )
    input_columns = set(wide_df.columns)

    def build_struct_sql(code: int, group: Mapping[str, str]) -> str:
        fields = [f"CAST({code:d} AS BIGINT) AS {quoted(code_column)}"]
        for measure in measures:
            source = (
                quoted(group[measure])
                if group.get(measure) in input_columns
                else "NULL"
            )
            fields.append(f"CAST({source} AS DOUBLE) AS {quoted(measure)}")
        return f"struct({', '.join(fields)})"

    structs = ", ".join(build_struct_sql(code, group) for code, group in groups.items())
    return wide_df.select(*id_columns, expr(f"inline(array({structs}))"))


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    code_column: str,
    value_column: str,
    columns: Mapping[int, str],
) -> DataFrame:
    """Sum `value_column` by key into one column per code, null where a code has no values.

    Unlike `GroupedData.pivot`, this needs only one shuffle.
    """
    code = col(code_column)
    value = col(value_column)
    return df.groupBy(*keys).agg(
        *(
            F.sum(when(code == pivot_code, value)).alias(name)
            for pivot_code, name in columns.items()
        )
    )
