"""Test the streaming queries across micro-batches, restarts and crash recovery."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carbonloom.catalog import get_crosscheck_statements, get_named_queries
from carbonloom.outputs import read_output
from carbonloom.revisions import merge
from carbonloom.streaming import monitoring, queries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows,
    write_inputs,
)

STREAMED_TABLES = ("raw_co2", "raw_energy", "emission_revisions")
FINAL_TABLES = {
    "stream_source_emissions": "emissao_poluentes",
    "stream_demography": "demografia",
    "stream_current_emissions": "current_facts",
    "stream_regional_emissions": "regional_totals",
    "stream_daily_revisions": "daily_revisions",
    "stream_submission_sessions": "submissions",
}
STREAMING_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name.startswith("stream_")
}
NOON = datetime(2024, 5, 1, 12)


def write_input_file(input_dir: Path, table_name: str, records: list) -> None:
    """Append a Parquet file to a table. Each gets a later mtime, as the stream orders files by it."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, records), table_dir / f"{file_index}.parquet"
    )
    os.utime(table_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def make_revision(
    revision_id, value=1.0, minutes=0, withdrawn=False, delay=timedelta(hours=3)
):
    published_at = NOON + timedelta(minutes=minutes)
    return (
        revision_id,
        "BRA",
        1,
        2,
        2020,
        value,
        None,
        withdrawn,
        published_at,
        published_at + delay,
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_does_not_depend_on_batches_or_restarts(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=5)
    random.Random(1).shuffle(tables["emission_revisions"])
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for table in ("stg_paises", "stg_regiao"):
        write_input_file(input_dir, table, tables[table])

    def write_chunks_and_run(chunk_indices):
        for table in STREAMED_TABLES:
            (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
            chunk_size = -(-len(tables[table]) // 6)
            for i in chunk_indices:
                write_input_file(
                    input_dir,
                    table,
                    tables[table][i * chunk_size : (i + 1) * chunk_size],
                )
        return STREAMING_QUERIES[name](
            spark, str(input_dir), str(output_dir), max_files_per_batch=1
        )

    initial_df = write_chunks_and_run([])
    assert initial_df.isEmpty()
    write_chunks_and_run(range(2))
    delete_last_commit(output_dir)
    result_df = write_chunks_and_run(range(2, 6))

    assert (output_dir / "_checkpoint" / "commits" / "5").exists()
    assert result_df.dtypes == initial_df.dtypes
    full_input_dir = write_inputs(tmp_path / "everything", **tables)
    assert_matches_sql(result_df, get_crosscheck_statements()[name], full_input_dir)
    assert_rows_equal(
        read_output(spark, str(output_dir))[FINAL_TABLES[name]], result_df
    )


def test_retracting_large_value_causes_no_precision_loss(spark, tmp_path):
    write_input_file(tmp_path, "stg_regiao", [("R1", "North")])
    write_input_file(tmp_path, "stg_paises", [("BRA", "R1", "Bra")])
    other_source_revision = (9, "BRA", 1, 3, 2020, 0.1, None, False, NOON, NOON)
    write_input_file(
        tmp_path, "emission_revisions", [make_revision(1, 1e20), other_source_revision]
    )
    write_input_file(tmp_path, "emission_revisions", [make_revision(2, 0.2, minutes=1)])

    totals_df = queries.stream_regional_emissions(
        spark, str(tmp_path), max_files_per_batch=1
    )
    assert rows(totals_df) == [("North", 2020, 2, 0.1 + 0.2)]


def test_regional_totals_preserve_very_small_and_large_values(spark, tmp_path):
    write_input_file(tmp_path, "stg_regiao", [("R1", "North")])
    write_input_file(tmp_path, "stg_paises", [("BRA", "R1", "Bra")])
    values_by_year = {2018: 1.23456789e-10, 2019: 4e-13, 2020: 1e27}
    feed = [
        (year, "BRA", 1, 2, year, value, None, False, NOON, NOON)
        for year, value in values_by_year.items()
    ]
    write_input_file(tmp_path, "emission_revisions", feed)

    totals_df = queries.stream_regional_emissions(spark, str(tmp_path))
    assert dict(rows(totals_df.select("ano", "total_emissao"))) == values_by_year


def test_out_of_order_revision_merges_two_submission_sessions(spark, store, tmp_path):
    def get_sessions():
        sessions_df = queries.stream_submission_sessions(
            spark, str(tmp_path), store.root
        )
        return sessions_df.select("started_at", "ended_at", "revisions")

    one_pm = NOON + timedelta(hours=1)
    write_input_file(
        tmp_path, "emission_revisions", [make_revision(1), make_revision(2, minutes=60)]
    )
    assert_rows_equal(get_sessions(), [(NOON, NOON, 1), (one_pm, one_pm, 1)])
    write_input_file(
        tmp_path,
        "emission_revisions",
        [make_revision(3, minutes=30, delay=timedelta(days=7))],
    )
    assert_rows_equal(get_sessions(), [(NOON, one_pm, 3)])


def test_late_revisions_are_quarantined_and_duplicates_dropped(spark, store, tmp_path):
    late_revision = make_revision(2, delay=timedelta(days=20))
    for records in (
        [make_revision(1)],
        [late_revision],
        [late_revision],
        [make_revision(1)],
    ):
        write_input_file(tmp_path, "emission_revisions", records)

    counts_df = queries.stream_daily_revisions(
        spark, str(tmp_path), store.root, max_files_per_batch=1
    )
    assert rows(counts_df) == [(NOON.date(), 2, 1, 1, 0, 1.0)]
    assert rows(monitoring.LATE_REVISIONS.read(store.latest())) == [late_revision]
    assert not Path(store.root, "_checkpoint", "state").exists()


def test_stream_merges_into_table_created_by_batch_job(spark, store, tmp_path):
    facts = [("BRA", 1, 2, 2020, 5.0, None), ("BRA", 1, 2, 2019, 4.0, None)]
    merge.create_target(store, make_df(spark, "stg_emissao_poluentes", facts))
    write_input_file(tmp_path, "emission_revisions", [make_revision(1, withdrawn=True)])

    current_df = queries.stream_current_emissions(spark, str(tmp_path), store.root)
    assert rows(current_df) == [(*facts[1], None, None)]
