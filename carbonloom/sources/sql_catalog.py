"""Register published tables in the Spark catalog so other SQL jobs can query them by name."""

from __future__ import annotations

from collections.abc import Iterable

from carbonloom.operators.frames import quoted
from carbonloom.sources.formats import PARQUET
from carbonloom.sources.store import Snapshot


def register_tables(snapshot: Snapshot, namespace: str, names: Iterable[str]) -> None:
    """Create or replace a `namespace.name` view over each named dataset's files in the snapshot.

    Permanent views are used because replacing one is atomic, modifies no data files and is visible
    to other sessions immediately, whereas a table's file listing stays cached until refreshed.
    Views are replaced one at a time. Other objects in the namespace are not affected.
    """
    spark = snapshot.store.spark
    namespace = ".".join(map(quoted, namespace.split(".")))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name in names:
        dataset = snapshot.datasets[name]
        if (
            dataset.file_format != PARQUET
            or dataset.partitioned
            or len(dataset.folders) != 1
        ):
            raise ValueError(f"Dataset {name!r} is not one folder of Parquet files")
        location = snapshot.store.filesystem.qualified(*snapshot.locations(name))
        view_name = f"{namespace}.{quoted(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quoted(location)}"
        )
