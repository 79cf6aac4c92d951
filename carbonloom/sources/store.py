"""Versioned storage that publishes multiple datasets atomically.

Overwriting a folder deletes the old rows before the new ones exist, and writes to separate folders
are not atomic. Each write therefore goes to a new folder, and a manifest lists the active folders:

    <root>/<dataset>/v<version>-<token>/part-...    plain Parquet, CSV or JSON Lines files
    <root>/_versions/<version>.json                 manifest of each dataset's folders

Partial writes from a failed job are never visible to readers. Replaced folders are retained for
in-flight readers; `Store.superseded` lists them so that a retention policy can clean them up.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carbonloom.concurrency import run_concurrently
from carbonloom.operators.frames import union_by_name
from carbonloom.sources import formats
from carbonloom.sources.filesystem import FileSystem, OwnedFolder
from carbonloom.sources.scratch import new_scratch_path

# Spark skips folders that start with "_" or ".", and treats several other characters as globs.
_DATASET_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


@dataclass(frozen=True)
class Dataset:
    """A dataset's manifest entry. Folders are relative to the root, so the store is relocatable."""

    file_format: str
    schema: dict
    folders: list[str]
    partitioned: bool = False


class Snapshot(Mapping[str, DataFrame]):
    """One store version: a mapping of dataset names to DataFrames, with metadata in `notes`."""

    def __init__(
        self,
        store: Store,
        version: int,
        datasets: Mapping[str, Dataset],
        notes: Mapping,
    ) -> None:
        self.store = store
        self.version = version
        self.datasets = dict(datasets)
        self.notes = dict(notes)

    def __iter__(self) -> Iterator[str]:
        return iter(self.datasets)

    def __len__(self) -> int:
        return len(self.datasets)

    def __contains__(self, name: object) -> bool:
        return name in self.datasets

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"No dataset {name!r} has been published in {self.store.root}"
            )
        return self.read(name, self.locations(name))

    def locations(self, name: str) -> list[str]:
        """Return the paths of a dataset's folders, oldest first."""
        return [f"{self.store.root}/{folder}" for folder in self.datasets[name].folders]

    def read(self, name: str, locations: Sequence[str]) -> DataFrame:
        """Read the given subset of a dataset's folders."""
        spark = self.store.spark
        dataset = self.datasets[name]
        schema = StructType.fromJson(dataset.schema)
        if not (dataset.partitioned and locations):
            return formats.create_reader(spark, dataset.file_format, schema).load(
                list(locations)
            )
        return union_by_name(
            formats.create_reader(spark, dataset.file_format, schema).load(
                list(folders), basePath=base
            )
            for base, folders in groupby(locations, posixpath.dirname)
        ).select(*schema.names)


class Draft(Snapshot):
    """The uncommitted next version. Staged writes can be read back and validated."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.store, base.version + 1, base.datasets, base.notes)
        self._made: list[OwnedFolder] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = formats.PARQUET,
        keep: int = 0,
    ) -> None:
        """Overwrite a dataset, retaining its `keep` oldest folders."""
        retained_folders = self.datasets[name].folders[:keep] if keep else []
        folder = self._write_folder(name, df, file_format)
        self.datasets[name] = Dataset(
            file_format, df.schema.jsonValue(), [*retained_folders, folder]
        )

    def write_all(
        self, dfs: Mapping[str, DataFrame], file_format: str = formats.PARQUET
    ) -> None:
        """Overwrite multiple datasets concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.write(name, dfs[name], file_format), dfs
        )

    def write_partitions(
        self, name: str, df: DataFrame, partition_col: str, keep_others: bool = False
    ) -> list[str]:
        """Write `df` partitioned by `partition_col` and return the path-encoded partition values.

        With `keep_others`, partitions absent from `df` are retained (dynamic partition overwrite).
        """
        if keep_others and not self.datasets[name].partitioned:
            raise ValueError(f"Dataset {name!r} is not partitioned")
        # Rebalance to write one file per small partition and split large ones across tasks.
        base = self._write_folder(
            name, df.hint("rebalance", partition_col), formats.PARQUET, partition_col
        )
        new_partitions = self.store.filesystem.names(
            f"{self.store.root}/{base}/{partition_col}=*"
        )
        existing_folders = self.datasets[name].folders if keep_others else []
        folders = [
            folder
            for folder in existing_folders
            if posixpath.basename(folder) not in new_partitions
        ]
        folders += [f"{base}/{partition}" for partition in new_partitions]
        self.datasets[name] = Dataset(
            formats.PARQUET, df.schema.jsonValue(), folders, partitioned=True
        )
        return [
            partition.removeprefix(f"{partition_col}=") for partition in new_partitions
        ]

    def discard(self) -> None:
        """Delete the folders written by this draft."""
        for folder in self._made:
            folder.discard()

    def _write_folder(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> str:
        if not _DATASET_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot be the name of a dataset")
        root = self.store.root
        folder = self.store.filesystem.new_folder(f"{root}/{name}/v{self.version:09d}")
        try:
            formats.create_writer(df, file_format).save(
                folder.path, partitionBy=partition_by
            )
        except Exception:
            folder.discard()
            raise
        self._made.append(folder)
        return folder.path.removeprefix(f"{root}/")


class Store:
    """A folder of versioned datasets that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.filesystem = FileSystem(spark, self.root)

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been published."""
        name = self.filesystem.last_name(f"{self.root}/_versions/*.json")
        if name is None:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(
            self.filesystem.read_text(f"{self.root}/_versions/{name}")
        )
        datasets = {
            key: Dataset(**value) for key, value in manifest["datasets"].items()
        }
        return Snapshot(self, manifest["version"], datasets, manifest["notes"])

    @contextmanager
    def update(self, **notes: object) -> Iterator[Draft]:
        """Yield a draft and commit it if the block succeeds. Unmodified datasets carry over.

        Raises FileExistsError if a concurrent writer has committed first.
        """
        draft = Draft(self.latest())
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        manifest = {
            "version": draft.version,
            "notes": {**draft.notes, **notes},
            "datasets": {
                name: asdict(dataset) for name, dataset in draft.datasets.items()
            },
        }
        manifest_path = f"{self.root}/_versions/{draft.version:09d}.json"
        self.filesystem.create_text(manifest_path, json.dumps(manifest, sort_keys=True))

    def publish(
        self,
        dfs: Mapping[str, DataFrame],
        file_format: str = formats.PARQUET,
        **notes: object,
    ) -> Snapshot:
        """Atomically overwrite the given datasets and return the new snapshot."""
        with self.update(**notes) as draft:
            draft.write_all(dfs, file_format)
        return self.latest()

    def superseded(self) -> list[str]:
        """List folders of earlier or aborted versions that the latest one does not reference."""
        snapshot = self.latest()
        unreferenced_paths = []
        for name, dataset in snapshot.datasets.items():
            referenced_folders = {folder.split("/")[1] for folder in dataset.folders}
            unreferenced_paths += [
                f"{self.root}/{name}/{folder}"
                for folder in self.filesystem.names(f"{self.root}/{name}/v*")
                if folder not in referenced_folders
                and folder < f"v{snapshot.version + 1:09d}"
            ]
        return unreferenced_paths


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at `root`, or by default an empty one in the session's scratch folder."""
    return Store(spark, root or new_scratch_path(spark, "store"))
