"""Command-line interface. See `python -m carbonloom --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carbonloom.catalog import get_named_queries
from carbonloom.documents.lists import COLLECTION
from carbonloom.documents.reports import build_document_reports, spot_check_documents
from carbonloom.ingest.staging_files import RejectedLineError
from carbonloom.model.tables import COUNTRIES, STAGING, WAREHOUSE
from carbonloom.operators.frames import MissingColumnsError, preview
from carbonloom.outputs import read_output
from carbonloom.plans import refresh
from carbonloom.plans.exchange import STANDARD_EXTRACTS, extract
from carbonloom.plans.migration import migrate
from carbonloom.plans.rebuild import STAGES, rebuild
from carbonloom.plans.report_folder import build_numbered_reports
from carbonloom.reports.export import export_files, export_sql_reports
from carbonloom.reports.standard import standard_reports
from carbonloom.session import build_session
from carbonloom.sources.formats import CSV, JSON_LINES, PARQUET
from carbonloom.sources.inputs import (
    read_release,
    read_staged,
    read_table,
    read_staged_as_warehouse,
)
from carbonloom.sources.jdbc import Database
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.sources.store import Snapshot, Store
from carbonloom.warehouse.validation import judge_tables

PREVIEW_ROWS = 20

# Exit codes. An unhandled exception exits with Python's default code of 1.
DONE, UNUSABLE_INPUT, REFUSED = 0, 2, 3


def _show(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=60)


def _print_locations(snapshot: Snapshot) -> None:
    for name in snapshot:
        print(f"{name}: {' '.join(snapshot.locations(name))}")


def _load_warehouse_tables(
    spark: SparkSession, location: str, copy: bool = False
) -> Mapping[str, DataFrame]:
    """Load the warehouse from a JDBC URL or a store, falling back to staged tables at that path."""
    if location.startswith("jdbc:"):
        return Database(spark, location).tables(WAREHOUSE, copy)
    snapshot = Store(spark, location).latest()
    return (
        snapshot
        if COUNTRIES.name in snapshot
        else read_staged_as_warehouse(spark, location)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the warehouse from raw_co2, raw_energy and raw_regions (.csv or .parquet)."""
    release = read_release(spark, args.raw)
    store = Store(spark, args.warehouse)
    refresh_args = (release, store, args.with_temperature, args.namespace)
    if args.quarantine:
        _show(
            refresh.summarise_warehouse(refresh.refresh_with_quarantine(*refresh_args))
        )
        return True
    status_df = refresh.refresh_strict(*refresh_args)
    _show(status_df)
    return status_df.first().published


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate the five staged tables against their constraints and load them atomically."""
    with ScratchSpace(spark) as scratch:
        validated = judge_tables(STAGING, read_staged(spark, args.staged), scratch)
        tables_to_load = validated.without_invalid() if args.skip_invalid else validated
        status_df = refresh.load_tables(tables_to_load, Store(spark, args.output))
    _show(status_df)
    return status_df.first().accepted


def _to_database(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite the thirteen tables in a relational database with the warehouse tables."""
    warehouse = Store(spark, args.warehouse).latest()
    if COUNTRIES.name not in warehouse:
        raise FileNotFoundError(f"There is no warehouse in {args.warehouse}")
    for name, row_count in (
        Database(spark, args.jdbc_url).replace_tables(WAREHOUSE, warehouse).items()
    ):
        print(f"{name}: {row_count} rows")
    return True


def _read_sql_files(paths: Sequence[Path]) -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _all_exports_succeeded(status_df: DataFrame, output: Store) -> bool:
    _show(status_df)
    _print_locations(output.latest())
    return status_df.filter("status = 'failed'").isEmpty()


def _extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the standard extracts or custom SQL files on a database (read-only) and save as CSV."""
    queries = _read_sql_files(args.sql) or STANDARD_EXTRACTS
    output = Store(spark, args.output)
    return _all_exports_succeeded(
        extract(Database(spark, args.jdbc_url), output, queries), output
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the standard reports or custom SQL files on a warehouse and save as CSV."""
    reports = _read_sql_files(args.sql) or standard_reports()
    output = Store(spark, args.output)
    warehouse = _load_warehouse_tables(spark, args.warehouse)
    return _all_exports_succeeded(
        export_sql_reports(reports, warehouse, output), output
    )


def _report_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the ten reports to a directory as plain files, query1.csv to query5.txt."""
    reports = build_numbered_reports(spark, args.warehouse, args.documents)
    return not export_files(spark, reports, args.folder)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Denormalise a warehouse into one nested document per country and spot-check the result."""
    tables = _load_warehouse_tables(spark, args.warehouse, copy=True)
    snapshot = migrate(
        tables, Store(spark, args.output), args.format, all_indicators=args.indicators
    )
    _show(spot_check_documents(snapshot[COLLECTION], args.check))
    return True


def _report_documents(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the five document reports on a migrated collection and save as CSV."""
    documents = read_table(spark, args.documents, COLLECTION)
    _print_locations(
        Store(spark, args.output).publish(build_document_reports(documents), CSV)
    )
    return True


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the warehouse, documents and report from raw files. Rerun to resume a stopped run."""
    for stage in rebuild(
        spark, args.raw, args.output, args.run_id, args.stop_after
    ).values():
        print(f"{stage.store.root}: version {stage.version}")
    return True


def _inspect(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Preview the datasets in any output, or list its superseded directories."""
    store = Store(spark, args.store)
    if args.superseded:
        for directory in store.superseded():
            print(directory)
        return True
    tables = read_output(spark, args.store)
    if not tables or not set(args.dataset) <= set(tables):
        raise FileNotFoundError(
            f"Datasets in {store.root}: {', '.join(tables) or 'none'}"
        )
    for name in args.dataset or tables:
        print(name)
        _show(preview(tables[name]))
    _print_locations(store.latest())
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query on a data directory."""
    result = get_named_queries()[args.name](spark, args.data, **dict(args.option))
    if args.save:
        _print_locations(
            Store(spark, args.save).publish({args.name: result}, args.format)
        )
    else:
        _show(result)
    return True


def _parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding VALUE as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carbonloom", description="Climate and energy jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    command = add_command("refresh", _refresh, "raw", "warehouse")
    command.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )
    command.add_argument(
        "--with-temperature", action="store_true", help="fill that table too"
    )
    command.add_argument(
        "--namespace", help="register the tables there in Spark's catalog"
    )

    command = add_command("load", _load, "staged", "output")
    command.add_argument(
        "--skip-invalid", action="store_true", help="offer only the valid rows"
    )

    add_command("to-database", _to_database, "warehouse", "jdbc_url")

    for command in (
        add_command("extract", _extract, "jdbc_url", "output"),
        add_command("report", _report, "warehouse", "output"),
    ):
        command.add_argument("--sql", nargs="+", type=Path, default=[], metavar="FILE")

    add_command("report-files", _report_files, "warehouse", "documents", "folder")

    command = add_command("migrate", _migrate, "warehouse", "output")
    command.add_argument(
        "--indicators", action="store_true", help="embed all their columns"
    )
    command.add_argument("--format", choices=[PARQUET, JSON_LINES], default=PARQUET)
    command.add_argument("--check", nargs="+", default=["BRA", "USA"], metavar="CODE")

    add_command("report-documents", _report_documents, "documents", "output")

    command = add_command("rebuild", _rebuild, "raw", "output")
    command.add_argument(
        "--run-id", help="by default that of an unfinished run, or a new one"
    )
    command.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    command = add_command("inspect", _inspect, "store")
    command.add_argument("dataset", nargs="*")
    command.add_argument("--superseded", action="store_true")

    command = add_command("query", _query)
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument("data")
    command.add_argument("option", nargs="*", type=_parse_option, help="NAME=VALUE")
    command.add_argument(
        "--save", metavar="STORE", help="publish the whole result there"
    )
    command.add_argument(
        "--format", choices=[PARQUET, CSV, JSON_LINES], default=PARQUET
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return DONE
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return DONE if args.run(build_session(), args) else REFUSED
    except (FileNotFoundError, MissingColumnsError, RejectedLineError) as error:
        print(f"carbonloom: {error}", file=sys.stderr)
        return UNUSABLE_INPUT
