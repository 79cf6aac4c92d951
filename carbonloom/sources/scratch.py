"""Materialise intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from carbonloom.session import is_single_process
from carbonloom.sources.filesystem import FileSystem, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_result_owner: ContextVar[ScratchSpace | None] = ContextVar(
    "result_owner", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="carbonloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame eagerly to truncate its lineage.

    Use `materialise` for iterative joins. A checkpoint keeps the optimiser's size estimate, and
    these estimates multiply with each iteration until they are so large that planning stalls.
    """
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _write_and_read_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back, which gives accurate size statistics and column pruning.

    The files are retained for the caller to read later. Use `ScratchSpace` for intermediate steps.
    """
    owner = _result_owner.get()
    return (
        owner.table(df)
        if owner
        else _write_and_read_parquet(df, new_scratch_path(df.sparkSession, "rows"))
    )


class ScratchSpace:
    """Context manager for intermediate tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = _get_scratch_root(spark)
        self._filesystem = FileSystem(spark, self._root)
        self._folders: list[OwnedFolder] = []
        self._folder_of: dict[DataFrame, OwnedFolder] = {}

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write the DataFrame to a temporary Parquet table and read it back."""
        folder = self._filesystem.new_folder(f"{self._root}/rows")
        self._folders.append(folder)
        materialised_df = _write_and_read_parquet(df, folder.path, partition_by)
        self._folder_of[materialised_df] = folder
        return materialised_df

    def result_of(self, job: Callable[[], DataFrame]) -> DataFrame:
        """Materialise the result of `job`, then delete the tables that the job retained for it."""
        with ScratchSpace(self._spark) as job_scratch:
            token = _result_owner.set(job_scratch)
            try:
                return self.table(job())
            finally:
                _result_owner.reset(token)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup on exit, for when the block's result depends on it."""
        folder = self._folder_of.pop(table)
        self._folders.remove(folder)
        if owner := _result_owner.get():
            owner._folders.append(folder)
            owner._folder_of[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Immediately delete tables that are no longer needed."""
        for table in tables:
            folder = self._folder_of.pop(table)
            self._folders.remove(folder)
            folder.discard()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.discard()
