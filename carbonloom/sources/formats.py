"""File formats, with reader and writer options that let data round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from carbonloom.operators.frames import nan_to_null

PARQUET = "parquet"
CSV = "csv"
JSON_LINES = "json"
MAX_CSV_RECORDS = 1_000_000

# Follow RFC 4180 for interoperability. By default Spark escapes with a backslash and trims spaces.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    PARQUET: {},
    CSV: {**CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n", "emptyValue": ""},
    JSON_LINES: {**_TIMESTAMP_OPTIONS, "encoding": "UTF-8", "ignoreNullFields": True},
}
_READ_OPTIONS = {
    PARQUET: {},
    CSV: {
        **CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "multiLine": True,
        "mode": "FAILFAST",
    },
    JSON_LINES: {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a DataFrameWriter configured for `file_format`.

    CSV output has a header and writes null, NaN and empty strings as empty fields. JSON Lines omits
    null fields at every nesting level but keeps all array elements.
    """
    options = _WRITE_OPTIONS[file_format]
    if file_format == CSV:
        df = nan_to_null(df)
        # Without quotes, a null in the only column would be a blank line, which readers skip.
        options = {**options, "quoteAll": len(df.columns) == 1}
        # Multiline CSV isn't splittable, so limit the size of the file that one task must read.
        if int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0:
            options["maxRecordsPerFile"] = MAX_CSV_RECORDS
    return df.write.format(file_format).options(**options)


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    """Create a reader for `create_writer` output. Corrupt records raise instead of yielding nulls."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
