"""Load the warehouse from a raw release or from staged tables, and report load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from carbonloom.concurrency import count_rows
from carbonloom.model import tables
from carbonloom.model.tables import WAREHOUSE
from carbonloom.operators.frames import create_literal_df, union_by_name
from carbonloom.sources.inputs import RawRelease
from carbonloom.sources.scratch import ScratchSpace
from carbonloom.sources.sql_catalog import register_tables
from carbonloom.sources.store import Snapshot, Store
from carbonloom.warehouse import loading
from carbonloom.warehouse.loading import ORPHAN, QUARANTINE_TABLE, REPEAT
from carbonloom.warehouse.screening import screen_release
from carbonloom.warehouse.validation import JudgedTables

# The measure column that is summed to get each table's control total.
CONTROL_MEASURES = {
    tables.ECONOMY.name: "pib",
    tables.DEMOGRAPHY.name: "populacao",
    tables.GHG_TOTALS.name: "total_ghg",
    tables.TRADE_EMISSIONS.name: "consumo_co2",
    tables.SOURCE_EMISSIONS.name: "emissao",
    tables.ENERGY_ACTIVITY.name: "consumo",
}


def register_warehouse(store: Store, namespace: str | None) -> None:
    """Register the latest warehouse tables as `namespace.table`, if a namespace is given."""
    if namespace:
        register_tables(store.latest(), namespace, (table.name for table in WAREHOUSE))


def refresh_strict(
    release: RawRelease,
    store: Store,
    with_temperature: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite all thirteen tables, or none if any row is invalid. Return row counts per table.

    Catalog entries in `namespace` are updated only if the release is accepted.
    """
    with ScratchSpace(store.spark) as scratch:
        validated_tables = screen_release(
            release, scratch, with_temperature, with_sizes=True
        )
        result = loading.load_strict(store, validated_tables)
    if result.accepted:
        register_warehouse(store, namespace)
    return create_literal_df(
        store.spark,
        [(*check, result.accepted) for check in result.checks],
        "table_name string, built_rows bigint, bad_rows bigint, published boolean",
    )


def refresh_with_quarantine(
    release: RawRelease,
    store: Store,
    with_temperature: bool = False,
    namespace: str | None = None,
    **notes: object,
) -> Snapshot:
    """Overwrite all thirteen tables with the valid rows of a release and quarantine the rest."""
    with ScratchSpace(store.spark) as scratch:
        validated_tables = screen_release(release, scratch, with_temperature)
        snapshot = loading.load_with_quarantine(
            store, validated_tables, scratch, **notes
        )
    register_warehouse(store, namespace)
    return snapshot


def summarise_warehouse(warehouse: Snapshot) -> DataFrame:
    """Compute loaded and quarantined row counts and a control total for each stored table."""
    table_names = [table.name for table in WAREHOUSE]
    loaded_dfs = (
        warehouse[name].selectExpr(
            f"'{name}' AS table_name",
            "'loaded' AS reason",
            f"double({CONTROL_MEASURES.get(name, 'NULL')}) AS measure",
        )
        for name in table_names
    )
    table_names_df = create_literal_df(
        warehouse.store.spark, zip(table_names), "table_name string"
    )
    count_exprs = (
        count_if(col("reason") == reason).alias(f"{reason}_rows")
        for reason in ("loaded", ORPHAN, REPEAT)
    )
    return (
        union_by_name(
            [
                *loaded_dfs,
                warehouse[QUARANTINE_TABLE].select("table_name", "reason"),
                table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(*count_exprs, F.sum("measure").alias("measure_total"))
    )


def load_tables(validated_tables: JudgedTables, store: Store) -> DataFrame:
    """Load prebuilt tables atomically, or reject them all. Return row counts per table.

    `stored_rows` is counted after the load, so on rejection it reflects the existing tables.
    """
    result = loading.load_tables(store, validated_tables)
    snapshot = store.latest()
    row_counts = count_rows(
        store.spark,
        {name: snapshot[name] for name in validated_tables.valid.keys() & snapshot},
    )
    return create_literal_df(
        store.spark,
        [
            (*check, result.accepted, row_counts.get(check.table_name, 0))
            for check in result.checks
        ],
        "table_name string, offered_rows bigint, invalid_rows bigint, accepted boolean, "
        "stored_rows bigint",
    )
