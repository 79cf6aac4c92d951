"""Read files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.model.layouts import Layout, ddl
from carbonloom.sources.filesystem import FileSystem
from carbonloom.sources.store import Draft, Store


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    layout: Layout,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder (oldest file first) or a single Parquet file as a stream."""
    reader = spark.readStream.schema(ddl(layout))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.parquet(path)


def filter_to_batch_periods(
    stored_df: DataFrame, batch_df: DataFrame, period_col: str
) -> DataFrame:
    """Filter stored rows to the days or years present in the batch, using predicate pushdown."""
    periods = [value for [value] in batch_df.select(period_col).distinct().collect()]
    predicate = col(period_col).isin([value for value in periods if value is not None])
    return stored_df.filter(
        predicate | isnull(period_col) if None in periods else predicate
    )


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Draft, DataFrame], object],
) -> DataStreamWriter:
    """Write each micro-batch to a draft with `process_batch` and commit it with the batch ID.

    Spark can replay the last batch after a restart; the stored batch ID makes this idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.latest().notes.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            with store.update(batch_id=batch_id) as draft:
                process_batch(draft, batch_df)
        elif batch_id != last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {store.root} is at batch {batch_id}, its tables at {last_batch_id}"
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    return writer.foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available files, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
