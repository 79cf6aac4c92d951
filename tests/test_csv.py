"""Tests for reading and writing CSV. All edge-case and malformed input here is synthetic."""

from __future__ import annotations

import csv
import gzip
import math
from itertools import groupby

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from carbonloom.functions.csv_text import split_fields
from carbonloom.ingest import queries
from carbonloom.ingest.energy_files import (
    DELIVERIES_TABLE,
    load_energy_lines,
    parse_energy_lines,
)
from carbonloom.ingest.records import REJECTED_LINES_TABLE
from carbonloom.ingest.staging_files import RejectedLineError, load_staging_lines
from carbonloom.model.layouts import SHARED_COLUMNS
from carbonloom.model.tables import SOURCE_EMISSIONS
from carbonloom.operators.frames import create_literal_df
from carbonloom.session import temporary_settings
from carbonloom.sources import csv_files
from carbonloom.sources.csv_files import read_raw_csv
from carbonloom.sources.csv_records import whole_records
from carbonloom.sources.formats import CSV
from carbonloom.sources.store import open_store
from tests.awkward import generate_edge_case_tables, format_csv_line
from tests.support import assert_rows_equal, make_df, rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}
# Shrinking is disabled because every example runs a Spark job.
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def make_csv_lines_df(spark, **files):
    records = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, "energy_csv_lines", records)


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é𠮷', max_size=5), min_size=1, max_size=5), min_size=40
    )
)
def test_split_fields_parses_stdlib_csv_output(spark, records):
    lines = [
        (format_csv_line(record, quote_all),)
        for record in records
        for quote_all in (False, True)
    ]
    fields_df = create_literal_df(spark, lines, "line string").select(
        split_fields(col("line"))
    )
    assert rows(fields_df) == [(record,) for record in records for _ in range(2)]


def test_split_fields_handles_very_long_quoted_field(spark):
    record = ["a", 'say "x", ' * 100_000, "b"]
    lines_df = create_literal_df(spark, [(format_csv_line(record),)], "line string")
    assert rows(lines_df.select(split_fields(col("line")))) == [(record,)]


@few_large_examples
@given(
    st.lists(
        st.tuples(st.text('NA,"\\ #\t\r\n\0\ufeff\u2028𠮷', max_size=5), st.floats()),
        min_size=60,
    )
)
def test_csv_round_trip(spark, records):
    df = create_literal_df(spark, records, "text string, figure double")
    saved_df = open_store(spark).publish({"t": df}, CSV)["t"]
    expected = [(text or None, None if math.isnan(x) else x) for text, x in records]
    assert sorted(rows(saved_df), key=repr) == sorted(expected, key=repr)


def test_single_column_round_trip_preserves_null_rows(spark, store):
    records = [("a",), (None,), (" ",), ("b",)]
    assert_rows_equal(
        store.publish({"t": create_literal_df(spark, records, "x string")}, CSV)["t"],
        records,
    )


def test_directory_scan_matches_parsed_lines_table(spark, tmp_path):
    lines = generate_edge_case_tables(seed=3)["energy_csv_lines"]
    for file_name, records in groupby(lines, lambda record: record[0]):
        (tmp_path / file_name).write_text(
            "".join(f"{text}\r\n" for *_, text in records), "utf-8-sig"
        )
    with temporary_settings(spark, SMALL_PARTITIONS_CONF):
        actual_df = queries.csv_wide_scan(spark, str(tmp_path))
    expected_df = parse_energy_lines(make_df(spark, "energy_csv_lines", lines)).drop(
        "rejected_text"
    )
    assert_rows_equal(actual_df, expected_df)


def test_typed_load_quarantines_invalid_lines_or_raises_in_strict_mode(spark, store):
    lines = ["any,header", '" NA",1,2, 2020 ,1e1,""', "BRA,1,2,2020.0,1,1", "BRA,1,2"]
    loaded = load_staging_lines(
        make_csv_lines_df(spark, a=lines), SOURCE_EMISSIONS, store
    )
    assert rows(loaded["emissao_poluentes"]) == [
        (" NA", 1, 2, 2020, 10.0, None, "a", 2)
    ]
    assert_rows_equal(
        loaded[REJECTED_LINES_TABLE],
        [("a", 3, "bad_number", lines[2]), ("a", 4, "field_count", lines[3])],
    )

    with pytest.raises(RejectedLineError, match="a, line 3: bad_number"):
        load_staging_lines(
            make_csv_lines_df(spark, a=lines), SOURCE_EMISSIONS, store, strict=True
        )
    assert store.latest().version == 1
    valid_df = make_csv_lines_df(spark, a=lines[:2])
    assert (
        load_staging_lines(valid_df, SOURCE_EMISSIONS, store, strict=True).version == 2
    )


def test_typed_load_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "economy.csv").write_text("iso_code,year,gdp\nBRA,2020,5\n")
    loaded_df = queries.csv_typed_load(
        spark, str(tmp_path), table="indicadores_economicos"
    )
    assert rows(loaded_df.select("status", "iso_code", "ano", "pib")) == [
        ("ok", "BRA", 2020, 5.0)
    ]


def test_typed_load_preserves_file_names_and_logs_skipped_files(
    spark, tmp_path, caplog
):
    content = b"iso_code,year,gdp\nBRA,2020,5\n"
    supported_files = ["my file.csv", "B.CSV", "a+b 100%.csv", "packed.csv.gz"]
    for name in [*supported_files, "c.csv.bak"]:
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    loaded_df = queries.csv_typed_load(
        spark, str(tmp_path), table="indicadores_economicos"
    )
    assert_rows_equal(loaded_df.select("file_name"), zip(supported_files))
    assert "Skipped" in caplog.text and "c.csv.bak" in caplog.text


def test_rejected_file_does_not_block_other_files(spark, store, caplog):
    lines_df = make_csv_lines_df(
        spark,
        good=[
            "oil_consumption,year,iso_code",
            "2.5,2020,BRA",
            "x,2020,BRA",
            "NA,2021,BRA",
        ],
        useless=["iso_code,year,oil_production", "BRA,2020,1"],
    )
    loaded = load_energy_lines(lines_df, store)
    assert rows(loaded["atividades_energia"]) == [("BRA", 6, 2020, None, None, 2.5)]
    assert rows(loaded[REJECTED_LINES_TABLE]) == [
        ("good", 3, "bad_number", "x,2020,BRA")
    ]
    status_df = loaded[DELIVERIES_TABLE].select("file_name", "status")
    assert_rows_equal(status_df, [("good", "loaded"), ("useless", "refused")])
    assert "2 files lack energy columns and 1 were refused" in caplog.text


def test_filter_does_not_reparse_lines(spark):
    lines_df = make_csv_lines_df(spark, a=["year", "2020"]).repartition(2)

    def count_split_expressions(df):
        return (
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("regexp_extract_all")
        )

    parsed_df = parse_energy_lines(lines_df)
    assert (
        count_split_expressions(parsed_df.filter("status = 'ok' AND gdp > 0"))
        == count_split_expressions(parsed_df)
        == 2
    )


@pytest.mark.parametrize("name", ["plain", "two\nlines"])
def test_read_raw_csv_numbers_rows_in_file_order(spark, tmp_path, name):
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        records = [(year, "ignored", name, "NA", "n/a") for year in range(300)]
        csv.writer(file).writerows(
            [("year", "notes", "country", "iso_code", "gdp"), *records]
        )
    with temporary_settings(spark, SMALL_PARTITIONS_CONF):
        raw_df = read_raw_csv(spark, str(tmp_path / "raw.csv"), SHARED_COLUMNS)
    assert raw_df.columns == ["iso_code", "country", "year", "gdp", "line_no"]
    assert_rows_equal(
        raw_df, [(None, name, year, None, year + 1) for year in range(300)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_raw_csv_reads_multiline_records_in_parallel(
    spark, tmp_path, line_end, monkeypatch
):
    names = [
        "plain",
        "\n",
        'a "b"\n\n"c",\r\nd',
        "longer than a block" + "\n,x" * 600,
        "\n" * 900,
    ]
    records = [
        (year, names[year % 5] if year < 10 else names[year % 3]) for year in range(200)
    ]
    for part, chunk in enumerate([records[:120], records[120:]]):
        with open(
            tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("year", "country"), (), *chunk]
            )

    partition_counts = []

    def spy_whole_records(lines, scratch):
        partition_counts.append(lines.rdd.getNumPartitions())
        return whole_records(lines, scratch)

    monkeypatch.setattr(csv_files, "whole_records", spy_whole_records)
    with temporary_settings(spark, SMALL_PARTITIONS_CONF):
        raw_df = read_raw_csv(spark, str(tmp_path), SHARED_COLUMNS)
    assert_rows_equal(raw_df, [(name, year, year + 1) for year, name in records])
    assert partition_counts[0] > 10


def test_read_raw_csv_raises_on_stray_quotes_instead_of_merging_lines(spark, tmp_path):
    (tmp_path / "raw.csv").write_text('year,country\n1,5" disk\n2,lost\n3,3" disk\n')
    with pytest.raises(PySparkException, match="stray quote"):
        read_raw_csv(spark, str(tmp_path / "raw.csv"), SHARED_COLUMNS)


def test_read_raw_csv_accepts_float_formatted_year(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("year,gdp\n2020.0,1.0\n,2\n")
    raw_df = read_raw_csv(spark, str(tmp_path / "raw.csv"), SHARED_COLUMNS)
    assert_rows_equal(raw_df, [(2020, 1.0, 1), (None, 2.0, 2)])


def test_read_raw_csv_reads_directory_of_gzip_files(spark, tmp_path):
    for part in (1, 2):
        (tmp_path / f"part-{part}.csv.gz").write_bytes(
            gzip.compress(b"year\n%d\n" % part)
        )
    assert_rows_equal(
        read_raw_csv(spark, str(tmp_path), SHARED_COLUMNS), [(1, 1), (2, 2)]
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("2020,lots", "gdp holds no double: lots"),
        ("2020,5d", "gdp holds no double: 5d"),
        ("2020.5,1", "year holds no int: 2020.5"),
        ("2020,1,5", "MALFORMED"),
    ],
)
def test_read_raw_csv_raises_on_malformed_record(spark, tmp_path, line, complaint):
    (tmp_path / "raw.csv").write_text(f"notes,year,gdp\n,{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        read_raw_csv(spark, str(tmp_path / "raw.csv"), SHARED_COLUMNS)
