"""Entry points that fit the models to the tables in a data directory.

Models that produce cluster centres or evaluation metrics save them to the store at `output`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carbonloom.estimation import (
    balancing,
    clusters,
    decline,
    elasticities,
    gdp,
    trends,
)
from carbonloom.estimation.energy_mixes import compute_energy_mixes, find_energy_peers
from carbonloom.operators.frames import create_literal_df
from carbonloom.sources.inputs import read_raw, read_table, read_tables
from carbonloom.sources.scratch import checkpoint_eagerly
from carbonloom.sources.store import open_store

log = logging.getLogger(__name__)

_EMISSIONS_TABLE = "stg_emissao_poluentes"
_ENERGY_TABLE = "stg_atividades_energia"


def _publish_metrics(
    spark: SparkSession, output: str | None, table_name: str, **metrics: float | None
) -> None:
    log.info("%s: %s", table_name, metrics)
    metrics_df = create_literal_df(spark, metrics.items(), "score string, value double")
    open_store(spark, output).publish({table_name: metrics_df.coalesce(1)})


def emission_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extrapolate each country's emission trend to a target year."""
    return trends.forecast_emissions(
        read_table(spark, data_dir, _EMISSIONS_TABLE), **options
    )


def emission_trend_breaks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect structural breaks in each country's emission trends by source."""
    return trends.detect_trend_breaks(
        read_table(spark, data_dir, _EMISSIONS_TABLE), **options
    )


def emission_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress greenhouse gas emissions on population, income and time."""
    return elasticities.estimate_emission_elasticities(
        read_raw(spark, data_dir, "raw_co2")
    )


def balance_source_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each country's emissions by source from an earlier split and later totals."""
    return balancing.balance_source_split(
        read_table(spark, data_dir, _EMISSIONS_TABLE), **options
    )


def approx_energy_peers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each country's nearest neighbours by energy mix."""
    return find_energy_peers(read_table(spark, data_dir, _ENERGY_TABLE), **options)


def energy_mix_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Cluster all country-years by energy mix and save the centres for assigning new data."""
    mixes = checkpoint_eagerly(
        compute_energy_mixes(read_table(spark, data_dir, _ENERGY_TABLE))
    )
    centres = clusters.fit_centres(mixes, **options).coalesce(1)
    snapshot = open_store(spark, output).publish({clusters.CENTRES_TABLE: centres})
    return clusters.assign_clusters(mixes, snapshot[clusters.CENTRES_TABLE])


def gdp_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate GDP from population and energy use, including country-years where it is missing."""
    result = gdp.impute_gdp(
        *read_tables(spark, data_dir, "stg_indicadores", _ENERGY_TABLE)
    )
    _publish_metrics(
        spark,
        output,
        "gdp_scores",
        test_rows=result.test_rows,
        model_log_rmse=result.model_error,
        baseline_log_rmse=result.baseline_error,
    )
    return result.estimates


def emission_decline_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Predict the probability that a country's emissions decline in the following year."""
    result = decline.predict_declines(
        read_table(spark, data_dir, _EMISSIONS_TABLE), **options
    )
    _publish_metrics(
        spark, output, "decline_scores", area_under_roc=result.area_under_roc
    )
    return result.probabilities
