"""Run this package's vectorised code inside Spark tasks, on size-bounded blocks."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import carbonloom
from carbonloom.llm.arrays import find_run_starts
from carbonloom.llm.texts import TextBatch
from carbonloom.operators.frames import get_passthrough_columns, quoted
from carbonloom.sources.filesystem import FileSystem
from carbonloom.sources.scratch import new_scratch_path

BLOCK_BYTES = 1 << 20
CHUNK_SCHEMA = "start long, numbers binary"
_CHUNK_LENGTH = 1 << 13
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is not installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(carbonloom.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{package_dir.name}-{uuid4().hex}.zip"
    FileSystem(spark, path).create_file(path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    Sending a batch to Python keeps several copies of it in memory, outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _to_arrow_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == arrow_type else values.cast(arrow_type)
    return pa.array(values, arrow_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings of column name to Arrow array or sequence."""
    _ship_library(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Yield rows in blocks of about `block_bytes` of `text`. A longer text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = np.append(
            find_run_starts(np.cumsum(sizes, dtype=np.int64) // block_bytes), len(sizes)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            block = batch.slice(start, end - start)
            yield TextBatch.from_arrow(block["text"]), block


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[TextBatch], Columns],
    ddl: str,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus those `compute_columns` derives from `text`."""
    added_schema = StructType.fromDDL(ddl)
    passthrough_names = get_passthrough_columns(docs, keep, added_schema.names)
    aliased_cols = [
        col(quoted(name)).alias(f"_{i}") for i, name in enumerate(passthrough_names)
    ]
    input_df = docs.select(*aliased_cols, col("text").cast("string").alias("text"))
    fields = [
        StructField(field.name, field.dataType) for field in input_df.schema.fields[:-1]
    ]

    def annotate_partition(batches: Batches) -> Iterator[Columns]:
        for texts, block in iter_text_blocks(batches, block_bytes):
            yield {
                **dict(zip(block.column_names, block.columns)),
                **compute_columns(texts),
            }

    return map_batches(
        input_df, annotate_partition, StructType([*fields, *added_schema])
    ).toDF(*passthrough_names, *added_schema.names)


def split_into_chunks(partial_sum: np.ndarray) -> Iterator[Columns]:
    """Split a task's float64 partial sum into `CHUNK_SCHEMA` rows for `sum_array_chunks`."""
    for start in range(0, len(partial_sum), _CHUNK_LENGTH):
        chunk = partial_sum[start : start + _CHUNK_LENGTH]
        if chunk.any():
            yield {"start": [start], "numbers": [chunk.tobytes()]}


def sum_array_chunks(
    chunks_df: DataFrame, shape: tuple[int, ...], dtype: type = np.float64
) -> np.ndarray:
    """Sum the per-task arrays on the executors, so the driver collects only the final result."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(chunk.as_buffer())
        for start, chunk in sums.items():
            yield {"start": [start], "numbers": [chunk.astype(dtype).tobytes()]}

    total = np.zeros(math.prod(shape), dtype)
    for start, chunk in map_batches(
        chunks_df.repartition("start"), sum_partition, CHUNK_SCHEMA
    ).collect():
        total[start : start + _CHUNK_LENGTH] = np.frombuffer(chunk, dtype)
    return total.reshape(shape)
