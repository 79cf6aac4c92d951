"""Incrementally update warehouse tables from streams of raw wide-format rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.functions.measures import round_half_even
from carbonloom.model.tables import DEMOGRAPHY, SOURCE_EMISSIONS
from carbonloom.sources.incremental import IncrementalTable
from carbonloom.sources.store import Draft, Snapshot, Store
from carbonloom.streaming.batches import write_stream_to_store
from carbonloom.warehouse import facts
from carbonloom.warehouse.lines import ORIGIN, origin_line

APPENDED_EMISSIONS = IncrementalTable(
    SOURCE_EMISSIONS.name, f"line_no bigint, {SOURCE_EMISSIONS.ddl}", sorted_by="ano"
)


def append_source_emissions(co2_df: DataFrame, store: Store) -> DataStreamWriter:
    """Append the facts derived from each incoming row to APPENDED_EMISSIONS."""
    line_no = origin_line().alias("line_no")
    emissions_df = facts.source_emissions(co2_df).select(
        line_no, *SOURCE_EMISSIONS.columns
    )
    return write_stream_to_store(emissions_df, store, APPENDED_EMISSIONS.add)


def _sum_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DEMOGRAPHY.key).agg(
        *(F.sum(column).alias(column) for column in ("population", "readings"))
    )


# Store sums and counts rather than means, so that only the final mean is rounded.
POPULATION_SUMS = IncrementalTable(
    "population_sums",
    "iso_code string, ano int, population double, readings bigint",
    _sum_readings,
)


def maintain_demography(
    co2_df: DataFrame, energy_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Merge the population readings from both streams into POPULATION_SUMS.

    Rows may arrive arbitrarily late, so no watermark could bound a streaming aggregation and its
    state would duplicate the table. Each batch adds its partial sums to the table instead.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        POPULATION_SUMS.add(draft, _sum_readings(batch_df))

    readings_df = facts.readings(co2_df, energy_df, "population").withColumn(
        "readings", lit(1)
    )
    return write_stream_to_store(readings_df.drop(ORIGIN), store, process_batch)


def read_demography(snapshot: Snapshot) -> DataFrame:
    """Return the mean population and the number of readings per country and year."""
    mean_population = round_half_even(col("population") / col("readings")).alias(
        "populacao"
    )
    return POPULATION_SUMS.read(snapshot).select(
        *DEMOGRAPHY.key, mean_population, "readings"
    )
