"""Map the ten standard reports to the fixed file names that external tools expect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbonloom.documents.lists import COLLECTION
from carbonloom.documents.reports import STANDARD_REPORTS
from carbonloom.reports.export import Report, sql_reports
from carbonloom.reports.standard import standard_reports
from carbonloom.sources.inputs import read_table, read_staged_as_warehouse


def build_numbered_reports(
    spark: SparkSession, tables_dir: str, documents_dir: str
) -> dict[str, Report]:
    """Build table reports `query1.csv`-`query5.csv` and document reports `query1.txt`-`query5.txt`.

    Inputs are read lazily when a report runs, so a missing input fails only the reports using it.
    """

    def make_document_report(report: Callable[[DataFrame], DataFrame]) -> Report:
        return lambda: report(read_table(spark, documents_dir, COLLECTION))

    table_reports = sql_reports(
        spark, standard_reports(), read_staged_as_warehouse(spark, tables_dir)
    )
    reports_by_suffix = {
        "csv": table_reports.values(),
        "txt": map(make_document_report, STANDARD_REPORTS),
    }
    return {
        f"query{number}.{suffix}": report
        for suffix, reports in reports_by_suffix.items()
        for number, report in enumerate(reports, start=1)
    }
