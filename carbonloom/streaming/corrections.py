"""Keep the latest figures, and their regional totals, current from the stream of corrections.

No revision is too late, so these jobs keep no streaming state: the stored winners are the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from carbonloom.functions.measures import only_if
from carbonloom.model.keys import COUNTRY_YEAR_KEY, REGION_YEAR_KEY
from carbonloom.operators.joins import join_lookup
from carbonloom.operators.selection import last_per_key
from carbonloom.revisions.feed import REVISED_FACTS, winning_revisions
from carbonloom.sources.incremental import IncrementalTable
from carbonloom.sources.store import Draft, Snapshot, Store
from carbonloom.streaming.batches import write_stream_to_store, filter_to_batch_periods
from carbonloom.warehouse.views import join_country_regions

COUNTRY_TOTALS = IncrementalTable(
    "country_totals",
    "iso_code string, ano int, facts bigint, total_emissao double, regiao string, version int",
    lambda rows: last_per_key(rows, COUNTRY_YEAR_KEY, ["version"]),
)


def maintain_current_facts(revisions: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each batch's winners into the table that `revisions.merge.current_facts` reads."""

    def apply(draft: Draft, batch: DataFrame) -> None:
        REVISED_FACTS.add(draft, winning_revisions(batch))

    return write_stream_to_store(revisions, store, apply)


def _get_affected_latest_revisions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The winners of all facts of the countries and years that a batch has touched."""
    touched = arrived.select(*COUNTRY_YEAR_KEY).distinct()
    nearby = join_lookup(
        filter_to_batch_periods(stored, arrived, "ano"),
        touched,
        COUNTRY_YEAR_KEY,
        "left_semi",
    )
    return winning_revisions(nearby)


def maintain_regional_totals(
    revisions: DataFrame, countries: DataFrame, regions: DataFrame, store: Store
) -> DataStreamWriter:
    """Sum each country and year that a batch touches anew from its winners.

    Nothing is ever subtracted, so a figure that is taken back leaves no trace, however large it
    was. The winners and the totals are published together. The two dimensions must not change, and
    facts of a country without a known region count nowhere.
    """
    placed = join_country_regions(countries, regions).select("iso_code", "regiao")
    live = ~col("withdrawn")
    totals = count_if(live).alias("facts"), F.sum(only_if(live, "emissao")).alias(
        "total_emissao"
    )

    def apply(draft: Draft, batch: DataFrame) -> None:
        continues = REVISED_FACTS.name in draft
        if continues and COUNTRY_TOTALS.name not in draft:
            raise ValueError(
                f"{store.root} holds facts that no regional total has counted"
            )
        winners = REVISED_FACTS.add(draft, winning_revisions(batch))
        if continues:
            winners = _get_affected_latest_revisions(draft[REVISED_FACTS.name], winners)
        summed = (
            winners.groupBy(*COUNTRY_YEAR_KEY).agg(*totals).join(placed, "iso_code")
        )
        COUNTRY_TOTALS.add(draft, summed.withColumn("version", lit(draft.version)))

    return write_stream_to_store(revisions, store, apply)


def read_regional_totals(snapshot: Snapshot) -> DataFrame:
    """The live facts of each region and year, and their total; null if none has a figure."""
    by_region = (
        COUNTRY_TOTALS.read(snapshot).filter("facts > 0").groupBy(*REGION_YEAR_KEY)
    )
    return by_region.agg(
        *(F.sum(total).alias(total) for total in ("facts", "total_emissao"))
    )
