"""Read input tables from a data directory.

Each table is stored as a file or directory named `<name>.parquet`. The output of an upstream job is
also a valid data directory, so analyses of the staging tables can run on a published warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carbonloom.model import layouts
from carbonloom.model.tables import (
    CODE_LISTS,
    DEMOGRAPHY,
    ECONOMY,
    STAGING_NAME_BY_TABLE,
    STAGING,
    Table,
)
from carbonloom.operators.frames import create_literal_df, require_columns
from carbonloom.sources.csv_files import list_csv_files, read_raw_csv, read_text_lines
from carbonloom.sources.filesystem import FileSystem
from carbonloom.sources.store import Snapshot, Store

RAW_LAYOUTS = {
    "raw_co2": layouts.WIDE_EMISSIONS,
    "raw_energy": layouts.WIDE_ENERGY,
    "raw_regions": layouts.REGION_LOOKUP,
}

# Raw tables are omitted: their columns vary by release, and the builders validate them.
DECLARED_SCHEMAS = {
    **{table.name: table.ddl for table in STAGING},
    "country_docs": layouts.ddl(layouts.DOCUMENTS),
    "emission_revisions": layouts.ddl(layouts.REVISIONS),
    "site_emissions": layouts.ddl(layouts.SITE_EMISSIONS),
    "emission_csv_lines": layouts.ddl(layouts.TEXT_LINES),
    "energy_csv_lines": layouts.ddl(layouts.TEXT_LINES),
}

_LINE_BYTES_PER_TASK = 128 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class RawRelease(NamedTuple):
    """The three raw inputs that a warehouse is built from. Each has a `line_no` column."""

    co2: DataFrame
    energy: DataFrame
    regions: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = table_path(data_dir, name)
    return FileSystem(spark, path).exists(path)


def _get_published_table(snapshot: Snapshot, name: str) -> DataFrame:
    if name in snapshot:
        return snapshot[name]
    warehouse_name = {
        staging: warehouse for warehouse, staging in STAGING_NAME_BY_TABLE.items()
    }.get(name)
    if warehouse_name not in snapshot:
        raise FileNotFoundError(f"There is no table {name} in {snapshot.store.root}")
    if warehouse_name == ECONOMY.name:
        return snapshot[ECONOMY.name].join(
            snapshot[DEMOGRAPHY.name], ECONOMY.key, "full"
        )
    return snapshot[warehouse_name]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if not _has_table(spark, data_dir, name):
        return _get_published_table(Store(spark, data_dir).latest(), name)
    return spark.read.load(
        table_path(data_dir, name), "parquet", DECLARED_SCHEMAS.get(name)
    )


def read_documents_with_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with schema merging, so that jobs that rewrite them keep every field."""
    name = "country_docs"
    if _has_table(spark, data_dir, name):
        documents_df = spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
    else:
        documents_df = read_table(spark, data_dir, name)
    require_columns(documents_df, layouts.DOCUMENTS, name)
    return documents_df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw CSV lines from the table `name`, falling back to the CSV files in `data_dir`."""
    filesystem = FileSystem(spark, str(data_dir))
    if not _has_table(spark, data_dir, name):
        if not list_csv_files(spark, str(data_dir)):
            raise FileNotFoundError(
                f"There is neither a table {name} nor a CSV file in {data_dir}"
            )
        return read_text_lines(spark, data_dir)

    # Text compresses well, so a table too small for Spark to split can have many lines to parse.
    lines_df = read_table(spark, data_dir, name)
    size_bytes = filesystem.size(table_path(data_dir, name))
    num_partitions = min(
        size_bytes // _LINE_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        lines_df.repartition(num_partitions)
        if num_partitions > 1 + size_bytes // _MIN_SPLIT_BYTES
        else lines_df
    )


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input from the table `name`, falling back to `<name>.csv`."""
    if _has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    path = f"{str(data_dir).rstrip('/')}/{name}.csv"
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(
            f"There is neither {name}.parquet nor {name}.csv in {data_dir}"
        )
    return read_raw_csv(spark, path, RAW_LAYOUTS[name])


def read_wide_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the wide-format emissions and energy inputs."""
    return read_raw(spark, data_dir, "raw_co2"), read_raw(spark, data_dir, "raw_energy")


def read_release(spark: SparkSession, data_dir: str) -> RawRelease:
    return RawRelease(*(read_raw(spark, data_dir, name) for name in RAW_LAYOUTS))


def read_staged(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = STAGING
) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by their staging names."""
    return {table.name: read_table(spark, data_dir, table.name) for table in tables}


def code_list(spark: SparkSession, table: Table) -> DataFrame:
    """Return a table's static rows in a single partition, so that they are written as one file."""
    return create_literal_df(spark, table.fixed_rows, table.ddl).coalesce(1)


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each loaded on first access."""

    def __init__(self, readers: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._readers = {name: cache(reader) for name, reader in readers.items()}
        self._locks = {name: Lock() for name in readers}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._readers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


def read_staged_as_warehouse(spark: SparkSession, data_dir: str) -> LazyTables:
    """Return the staging tables and code lists, keyed by their warehouse names.

    Reports and the document builder accept either this mapping or a published warehouse.
    """
    code_list_readers = {
        table.name: partial(code_list, spark, table) for table in CODE_LISTS
    }
    staging_readers = {
        name: partial(read_table, spark, data_dir, staging_name)
        for name, staging_name in STAGING_NAME_BY_TABLE.items()
    }
    return LazyTables({**code_list_readers, **staging_readers})
