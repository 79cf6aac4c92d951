"""Read and write relational database tables over JDBC.

The JDBC driver jar must be on the classpath of both the Spark driver and the executors.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

from carbonloom.concurrency import run_concurrently
from carbonloom.model.tables import Field, Table
from carbonloom.session import is_single_process
from carbonloom.sources.inputs import LazyTables
from carbonloom.sources.scratch import ScratchSpace, materialise

URL_SETTING = "spark.carbonloom.jdbc.url"

_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}
_UNLIMITED_TEXT_LENGTH = 500
_LOAD_ATTEMPTS = 3
_EMBEDDED_DERBY_PROPERTIES = {
    "derby.stream.error.file": os.devnull,
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "8000",
    "derby.storage.pageSize": "16384",
}


def _sql_type(column: Field) -> str:
    if column.parent:
        return _sql_type(column.parent.key_fields[0])
    if column.type != "string":
        return _SQL_TYPES[column.type]
    # Some databases measure length in UTF-16 code units, and one character can take two.
    return f"VARCHAR({2 * (column.max_length or _UNLIMITED_TEXT_LENGTH)})"


def build_create_table_sql(table: Table, name: str) -> str:
    """Build a standard SQL CREATE TABLE with the columns of `table` and no key constraints."""
    column_defs = (
        f"{column.name} {_sql_type(column)}{' NOT NULL' if column.name in table.required else ''}"
        for column in table.fields
    )
    return f"CREATE TABLE {name} ({', '.join(column_defs)})"


def build_key_constraints_sql(table: Table) -> list[str]:
    """Build the standard SQL statements that add a table's primary and foreign keys."""
    constraints = [f"PRIMARY KEY ({', '.join(table.key)})"]
    constraints += [
        f"FOREIGN KEY ({column.name}) REFERENCES {column.parent.name} ({column.parent.key[0]})"
        for column in table.fields
        if column.parent
    ]
    return [f"ALTER TABLE {table.name} ADD {constraint}" for constraint in constraints]


@dataclass(frozen=True)
class Database:
    """A JDBC database. Each table write and each query uses up to `connections` parallel tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace_tables(
        self, schema: Sequence[Table], dataframes: Mapping[str, DataFrame]
    ) -> dict:
        """Overwrite the given tables, creating any that are missing, and return their row counts.

        Executors load landing tables in parallel. A single transaction then swaps them in and adds
        the keys, parent tables first, so no rows are copied again and a constraint violation leaves
        the old tables intact. This requires transactional DDL, and grants on the old tables are
        not preserved. Exact duplicate rows are dropped before loading.
        """
        landing_tables: dict[str, str] = {}

        def load_landing_table(table: Table) -> int:
            with ScratchSpace(self.spark) as scratch:
                df = scratch.table(
                    dataframes[table.name].select(*table.columns).distinct()
                )
                return self._fill(landing_tables[table.name], df)

        try:
            for table in schema:
                landing_name = f"landing_{uuid4().hex[:16]}"
                self._execute([build_create_table_sql(table, landing_name)])
                landing_tables[table.name] = landing_name
            row_counts = run_concurrently(self.spark, load_landing_table, schema)
            self._swap_in(schema, landing_tables)
        except BaseException:
            self._execute(
                [
                    f"DROP TABLE {landing_name}"
                    for landing_name in landing_tables.values()
                ]
            )
            raise
        return dict(zip(landing_tables, row_counts))

    def read_query(self, query: str, split_column: str | None = None) -> DataFrame:
        """Run a read-only query in the database's SQL dialect and return the result.

        The read is range-partitioned on `split_column`, falling back to `ano` and then to the first
        integer column, so the query must be deterministic. A result with no integer column is read
        over a single connection. All-uppercase column names are converted to lowercase.
        """
        query = query.strip().removesuffix(";") + "\n"
        df = self._reader(query).load()
        int_col_names = (
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        )
        int_cols = {name.lower(): name for name in int_col_names}
        if split_column and split_column.lower() not in int_cols:
            raise ValueError(f"The query has no integer column {split_column}")
        if int_cols and self.connections > 1:
            partition_col = int_cols.get(
                (split_column or "ano").lower(), next(iter(int_cols.values()))
            )
            df = self._reader(query).load(**self._ranges(query, partition_col))
        return df.toDF(
            *(name.lower() if name.isupper() else name for name in df.columns)
        )

    def tables(self, schema: Sequence[Table], copy: bool = False) -> LazyTables:
        """Return the database's tables by name, with predicate pushdown and column pruning.

        With `copy`, each table is instead fetched in full once and materialised for reuse.
        """

        def fetch_table(table: Table) -> DataFrame:
            df = self.read_query(f"SELECT {', '.join(table.columns)} FROM {table.name}")
            return materialise(df) if copy else df

        return LazyTables({table.name: partial(fetch_table, table) for table in schema})

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _ranges(self, query: str, partition_col: str) -> dict:
        quoted_col = self._dialect().quoteIdentifier(partition_col)
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM ({query}) q"
        [(min_value, max_value)] = self._reader(bounds_query).load().collect()
        return {
            "partitionColumn": partition_col,
            "lowerBound": min_value or 0,
            "upperBound": min((max_value or 0) + 1, 2**63 - 1),
            "numPartitions": self.connections,
        }

    def _reader(self, query: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url,
            dbtable=f"({query}) extracted",
            fetchsize=10_000,
            **self.properties,
        )

    def _append(self, df: DataFrame, table_name: str) -> None:
        df.repartition(self.connections).write.format("jdbc").mode("append").save(
            url=self.url, dbtable=table_name, batchsize=10_000, **self.properties
        )

    def _fill(self, table_name: str, df: DataFrame) -> int:
        """Load an empty landing table owned by this run, and return its row count.

        Each task commits atomically, but one that is lost just after committing is retried and
        inserts duplicates. The row count check detects this, and the table is then reloaded.
        """
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._append(df, table_name)
            [[actual_count]] = (
                self._reader(f"SELECT COUNT(*) AS n FROM {table_name}").load().collect()
            )
            if actual_count == expected_count:
                return expected_count
            self._execute([f"TRUNCATE TABLE {table_name}"])
        raise RuntimeError(
            f"Loaded {actual_count} rows and not {expected_count}, in {_LOAD_ATTEMPTS} attempts"
        )

    def _swap_in(
        self, schema: Sequence[Table], landing_tables: Mapping[str, str]
    ) -> None:
        is_derby = self.url.startswith("jdbc:derby:")
        rename_template = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as statement:
            existing_tables = _list_tables(statement.getConnection())
            for table in reversed(schema):
                if table.name in existing_tables:
                    statement.execute(f"DROP TABLE {table.name}")
            for table in schema:
                statement.execute(
                    rename_template.format(landing_tables[table.name], table.name)
                )
                for sql in build_key_constraints_sql(table):
                    statement.execute(sql)

    def _execute(self, statements: Sequence[str]) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    java_properties.update(properties)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _list_tables(connection: JavaObject) -> set[str]:
    catalog = connection.getCatalog()
    schema = connection.getSchema()
    with closing(
        connection.getMetaData().getTables(catalog, schema, "%", None)
    ) as result_set:
        return {
            result_set.getString("TABLE_NAME").lower()
            for _ in iter(result_set.next, False)
        }


@contextmanager
def _embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an empty embedded Derby database, which is deleted on exit."""
    system_properties = spark._jvm.java.lang.System.getProperties()
    for key, value in _EMBEDDED_DERBY_PROPERTIES.items():
        system_properties.putIfAbsent(key, value)
    with tempfile.TemporaryDirectory(prefix="carbonloom-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/database"
        _connect(spark, url, {"create": "true"}).close()
        try:
            yield url
        finally:
            # Derby reports a clean shutdown by raising an error.
            with suppress(Py4JJavaError):
                _connect(spark, url, {"shutdown": "true"})


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Open the database at `url`, which defaults to the `spark.carbonloom.jdbc.url` setting.

    If neither is set, a local-mode session uses a temporary embedded database. Other processes
    cannot access it, so a URL is required on a cluster.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
    elif is_single_process(spark):
        with _embedded_database(spark) as embedded_url:
            yield Database(spark, embedded_url, connections=2)
    else:
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
