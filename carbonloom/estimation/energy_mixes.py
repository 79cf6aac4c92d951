"""Compare countries by energy mix, normalised by their total consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carbonloom.functions.measures import filled
from carbonloom.model.codes import ENERGY_SOURCES
from carbonloom.model.keys import COUNTRY_YEAR_KEY
from carbonloom.operators.neighbours import nearest_neighbours
from carbonloom.operators.reshape import pivot_sums

_SOURCE_STEMS = {source.id: source.stem for source in ENERGY_SOURCES}


def compute_energy_mixes(energy: DataFrame) -> DataFrame:
    """Compute `mix`, each known source's share of positive consumption per country and year."""
    consumption = energy.filter(
        filled(*COUNTRY_YEAR_KEY)
        & col("fonte_energia_id").isin(*_SOURCE_STEMS)
        & (col("consumo") > 0)
    )
    pivoted = pivot_sums(
        consumption, COUNTRY_YEAR_KEY, "fonte_energia_id", "consumo", _SOURCE_STEMS
    ).fillna(0.0)
    shares = ", ".join(f"{stem} / total" for stem in _SOURCE_STEMS.values())
    return pivoted.withColumn(
        "total", expr(" + ".join(_SOURCE_STEMS.values()))
    ).selectExpr(*COUNTRY_YEAR_KEY, f"array({shares}) AS mix")


def find_energy_peers(
    energy: DataFrame, year: int = 2020, peers: int = 5, reach: float = 1.0
) -> DataFrame:
    """Find each country's nearest neighbours by energy mix in `year`, ranked by distance.

    The search is exact by default. A `reach` below 1 trades accuracy for speed; see
    `nearest_neighbours`.
    """
    points = compute_energy_mixes(energy.filter(col("ano") == year)).selectExpr(
        "iso_code AS id", "mix AS vector"
    )
    neighbours = nearest_neighbours(points, peers, len(_SOURCE_STEMS), reach=reach)
    return neighbours.toDF("iso_code", "place", "peer_code", "distance")
