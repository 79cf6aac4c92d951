from __future__ import annotations

import math
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from carbonloom.sources import scratch
from carbonloom.sources.incremental import IncrementalTable, count_folders_to_compact
from carbonloom.sources.store import Store
from tests.support import assert_rows_equal


def test_publish_replaces_only_specified_datasets(spark, store):
    first = store.publish({"a": spark.range(3), "b": spark.range(2)}, run="one")
    second = store.publish({"a": spark.range(1)})

    assert (second.version, second.notes) == (2, {"run": "one"})
    assert [second["a"].count(), second["b"].count(), first["a"].count()] == [1, 2, 3]
    assert store.superseded() == first.locations("a")


def test_failed_write_rolls_back_without_orphan_files(spark, store):
    store.publish({"a": spark.range(3)})
    original_files = set(Path(store.root).rglob("part-*"))

    with pytest.raises(PySparkException):
        store.publish(
            {"a": spark.range(9), "b": spark.range(9).selectExpr("1 / (id - 5) AS x")}
        )

    assert (store.latest().version, store.latest()["a"].count()) == (1, 3)
    assert set(Path(store.root).rglob("part-*")) == original_files


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as draft:
        draft.write("a", spark.range(1))
        store.publish({"a": spark.range(2)})
    assert store.latest()["a"].count() == 2


@pytest.mark.parametrize("name", ["../outside", "_versions", "a/b", "", "all*"])
def test_publish_rejects_unsafe_dataset_names(spark, store, name):
    with pytest.raises(ValueError, match="name of a dataset"):
        store.publish({name: spark.range(1)})


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.publish({"a": spark.range(2)})
    copied_snapshot = Store(
        spark, shutil.copytree(store.root, tmp_path / "with space")
    ).latest()
    assert all("with space" in location for location in copied_snapshot.locations("a"))
    assert_rows_equal(copied_snapshot["a"], [(0,), (1,)])


def test_incremental_table_compaction_preserves_results(spark, store):
    table = IncrementalTable(
        "sums",
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for _ in range(6):
        with store.update() as draft:
            table.add(draft, spark.range(2).selectExpr("id", "1L AS n"))
    snapshot = store.latest()
    assert [
        snapshot.read("sums", [path]).first().n for path in snapshot.locations("sums")
    ] == [4, 1, 1]
    assert_rows_equal(table.read(snapshot), [(0, 6), (1, 6)])


def test_compaction_keeps_folder_count_and_write_amplification_logarithmic():
    sizes = [10**9]
    rewritten_size = 0
    num_updates = 10_000
    for _ in range(num_updates):
        if count := count_folders_to_compact(reversed(sizes)):
            sizes[-count:] = [sum(sizes[-count:])]
            rewritten_size += sizes[-1]
        sizes.append(1)
        assert len(sizes) < 2 * math.log2(num_updates)
    assert rewritten_size < num_updates * math.log2(num_updates)


def make_stub_session(master, checkpoint_dir=None):
    """Stub a session for scratch space tests, since a real checkpoint directory can't be unset."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": checkpoint_dir})


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert scratch.new_scratch_path(session, "rows").startswith("hdfs:///shared/rows-")


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        scratch.new_scratch_path(make_stub_session("local[2]"), "rows")
    ).parent.is_dir()
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,512]"):
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
            scratch.new_scratch_path(make_stub_session(master), "rows")


def test_store_accepts_uri_as_root(spark, tmp_path):
    store = Store(spark, tmp_path.as_uri())
    with store.update() as draft:
        draft.write_partitions(
            "a", spark.range(3).selectExpr("id", "id % 2 AS part"), "part"
        )
    assert_rows_equal(store.latest()["a"], [(0, 0), (1, 1), (2, 0)])


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    with scratch.ScratchSpace(spark) as space:
        temp_df = space.table(spark.range(1))
        retained_df = space.keep(space.table(spark.range(2)))
        temp_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
        assert temp_dir.exists()
    assert not temp_dir.exists() and retained_df.count() == 2


def test_materialising_result_deletes_intermediate_tables(spark):
    def job():
        with scratch.ScratchSpace(spark) as inner_space:
            intermediate_dfs.append(inner_space.keep(inner_space.table(spark.range(1))))
        intermediate_dfs.append(scratch.materialise(spark.range(2)))
        return intermediate_dfs[0].union(intermediate_dfs[1])

    intermediate_dfs = []
    with scratch.ScratchSpace(spark) as space:
        assert space.result_of(job).count() == 3
        files = [
            file.removeprefix("file://")
            for df in intermediate_dfs
            for file in df.inputFiles()
        ]
        assert files and not any(Path(file).exists() for file in files)
