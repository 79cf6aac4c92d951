"""Rebuild all outputs from the raw files in resumable stages.

    <output>/warehouse    the thirteen tables and the quarantined rows
    <output>/documents    one document per country, and the source collections
    <output>/report       regional totals from both models

Each stage commits its output atomically with the run ID and the upstream version it was built
from. That commit also marks the stage as complete, so a stage is never partially published.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carbonloom.documents.lists import COLLECTION, EMISSIONS, explode_measures
from carbonloom.model.keys import REGION_YEAR_KEY
from carbonloom.model.tables import COUNTRIES, REGIONS, SOURCE_EMISSIONS
from carbonloom.plans.migration import write_collections
from carbonloom.plans.refresh import refresh_with_quarantine
from carbonloom.sources.inputs import read_release
from carbonloom.sources.store import Snapshot, Store
from carbonloom.warehouse.views import join_country_regions, sum_yearly_emissions

log = logging.getLogger(__name__)

STAGES = WAREHOUSE_STAGE, DOCUMENT_STAGE, REPORT_STAGE = (
    "warehouse",
    "documents",
    "report",
)
REGIONAL_TOTALS = "regional_totals"


class ModelMismatchError(RuntimeError):
    """Raised when emission totals in the documents do not match their source tables."""


def compare_models(tables: Mapping[str, DataFrame], documents: DataFrame) -> DataFrame:
    """Sum emissions by region name and year in both the tables and the documents, to reconcile."""
    table_totals = (
        sum_yearly_emissions(tables[SOURCE_EMISSIONS.name])
        .join(
            join_country_regions(tables[COUNTRIES.name], tables[REGIONS.name]),
            "iso_code",
        )
        .groupBy(*REGION_YEAR_KEY)
        .agg(
            count("*").alias("countries"), F.sum("total_emissao").alias("total_tables")
        )
    )
    document_totals = (
        explode_measures(documents, EMISSIONS, "regiao.nome AS regiao")
        .groupBy(*REGION_YEAR_KEY)
        .agg(F.sum("emissao").alias("total_documents"))
    )
    return table_totals.join(document_totals, REGION_YEAR_KEY, "full")


def _require_matching_totals(totals: DataFrame) -> None:
    """Raise unless the totals, which sum the same values, match within floating-point tolerance."""
    within_tolerance = "abs(total_tables - total_documents) <= 1e-6 * greatest(abs(total_tables), 1000)"
    if mismatch := totals.filter(f"({within_tolerance}) IS NOT TRUE").first():
        raise ModelMismatchError(f"The tables and the documents disagree: {mismatch}")


def find_unfinished_run(spark: SparkSession, output: str) -> str | None:
    """Return the ID of the run that completed the warehouse stage but not the report, if any."""
    warehouse, report = (
        Store(spark, f"{output}/{stage}").latest() for stage in (STAGES[0], STAGES[-1])
    )
    run_id = warehouse.notes.get("run_id")
    return run_id if run_id != report.notes.get("run_id") else None


def rebuild(
    spark: SparkSession,
    raw_dir: str,
    output: str,
    run_id: str | None = None,
    stop_after: str = REPORT_STAGE,
) -> dict[str, Snapshot]:
    """Run the stages through `stop_after`, skipping those already completed for `run_id`.

    Returns each stage's snapshot. Reuse a run ID to resume, or pass a new one for a new release.
    If `run_id` is omitted, an unfinished run in `output` is resumed, or else a new run is started.
    """
    run_id = run_id or find_unfinished_run(spark, output) or uuid4().hex
    snapshots: dict[str, Snapshot] = {}

    def load_warehouse(store: Store, metadata: dict) -> None:
        refresh_with_quarantine(read_release(spark, raw_dir), store, **metadata)

    def build_documents(store: Store, metadata: dict) -> None:
        with store.update(**metadata) as draft:
            write_collections(draft, snapshots[WAREHOUSE_STAGE])

    def build_report(store: Store, metadata: dict) -> None:
        totals = compare_models(
            snapshots[WAREHOUSE_STAGE], snapshots[DOCUMENT_STAGE][COLLECTION]
        )
        with store.update(**metadata) as draft:
            draft.write(REGIONAL_TOTALS, totals)
            _require_matching_totals(draft[REGIONAL_TOTALS])

    upstream_version = 0
    for stage, run_stage in zip(
        STAGES[: STAGES.index(stop_after) + 1],
        (load_warehouse, build_documents, build_report),
    ):
        store = Store(spark, f"{output}/{stage}")
        metadata = {"run_id": run_id, "built_from": upstream_version}
        if store.latest().notes == metadata:
            log.info("Run %s has already finished the stage %s", run_id, stage)
        else:
            run_stage(store, metadata)
        snapshots[stage] = store.latest()
        upstream_version = snapshots[stage].version
    return snapshots
