"""Migrate the relational tables to the document model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from carbonloom.concurrency import run_concurrently
from carbonloom.documents.lists import COLLECTION
from carbonloom.documents.nesting import nest_documents, build_source_collections
from carbonloom.model.tables import (
    COUNTRIES,
    ECONOMY,
    ENERGY_ACTIVITY,
    REGIONS,
    SOURCE_EMISSIONS,
)
from carbonloom.sources.formats import CSV, PARQUET
from carbonloom.sources.store import Draft, Snapshot, Store
from carbonloom.warehouse.views import label_emissions, label_energy


class IncompleteCollectionError(RuntimeError):
    """Raised when the written document count does not match the country count."""


def build_relational_extracts(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Extract the five input tables for the documents, adding source names to the facts."""
    extracts = {
        REGIONS.name: tables[REGIONS.name],
        COUNTRIES.name: tables[COUNTRIES.name].select(
            "iso_code", "nome", "regiao_code"
        ),
        SOURCE_EMISSIONS.name: label_emissions(tables[SOURCE_EMISSIONS.name]),
        ENERGY_ACTIVITY.name: label_energy(tables[ENERGY_ACTIVITY.name]),
        ECONOMY.name: tables[ECONOMY.name],
    }
    return {f"extract_{name}": df for name, df in extracts.items()}


def write_collections(
    draft: Draft, tables: Mapping[str, DataFrame], file_format: str = PARQUET, **options
) -> None:
    """Write the country documents and both source collections, then validate the document count.

    `options` are passed to `nest_documents`.
    """
    collections = {
        COLLECTION: nest_documents(tables, **options),
        **build_source_collections(tables),
    }
    draft.write_all(collections, file_format)
    document_count = draft[COLLECTION].count()
    country_count = tables[COUNTRIES.name].count()
    if document_count != country_count:
        raise IncompleteCollectionError(
            f"Wrote {document_count} documents for {country_count} countries"
        )


def migrate(
    tables: Mapping[str, DataFrame], store: Store, file_format: str = PARQUET, **options
) -> Snapshot:
    """Overwrite the collections (Parquet or JSON Lines) and the CSV extracts of their inputs.

    If validation fails, the previous snapshot remains current.
    """
    with store.update() as draft:
        steps = [
            partial(write_collections, draft, tables, file_format, **options),
            partial(draft.write_all, build_relational_extracts(tables), CSV),
        ]
        run_concurrently(store.spark, lambda step: step(), steps)
    return store.latest()
