"""Impute missing GDP values with a regression on population and energy use."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    sqrt,
    var_pop,
    zeroifnull,
)

from carbonloom.functions.measures import filled, only_if
from carbonloom.functions.years import by_year
from carbonloom.model.codes import ENERGY_SOURCES
from carbonloom.model.keys import COUNTRY_KEY, COUNTRY_YEAR_KEY
from carbonloom.operators.frames import union_by_name
from carbonloom.sources.scratch import checkpoint_eagerly

TEST_EVERY_NTH_YEAR = 5
NEARBY_YEARS = 4

_FEATURES = {
    "log_population": "ln(populacao)",
    "log_energy_per_head": "ln(energy / populacao)",
    "log_energy_per_head_squared": "power(ln(energy / populacao), 2)",
    "decades": "(ano - 2000D) / 10",
    **{
        f"{source.stem}_share": f"coalesce({source.stem}, 0) / energy"
        for source in ENERGY_SOURCES
    },
}


class ImputationResult(NamedTuple):
    """GDP estimates and the test-set RMSEs of log GDP, which are None if the test set is empty."""

    estimates: DataFrame
    test_rows: int
    model_error: float | None
    baseline_error: float | None


def _build_examples(indicators: DataFrame, energy: DataFrame) -> DataFrame:
    """Build the features and dataset split (`role`) for each country and year.

    Only training rows get a `label`, the log of GDP per capita.
    """
    consumption_by_source = (
        expr(
            f"sum(consumo) FILTER (WHERE fonte_energia_id = {source.id}) AS {source.stem}"
        )
        for source in ENERGY_SOURCES
    )
    role = f"""CASE WHEN pib IS NULL THEN 'missing'
               WHEN ano % {TEST_EVERY_NTH_YEAR} = 0 THEN 'test' ELSE 'train' END"""
    return (
        union_by_name([indicators, energy.filter("consumo > 0")])
        .filter(filled(*COUNTRY_YEAR_KEY))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.max("populacao").alias("populacao"),
            F.max(only_if(col("pib") > 0, "pib")).alias("pib"),
            F.sum("consumo").alias("energy"),
            *consumption_by_source,
        )
        .filter("populacao > 0 AND energy > 0")
        .selectExpr(
            *COUNTRY_YEAR_KEY,
            "populacao",
            "pib",
            f"{role} AS role",
            *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
        )
        .withColumn("label", expr("if(role = 'train', ln(pib / populacao), NULL)"))
    )


def _with_regression_prediction(examples: DataFrame) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        assembled.filter(filled("label"))
    )
    return model.transform(assembled)


def _bias_corrected_prediction(window: WindowSpec) -> Column:
    """Add the window's mean training residual to the prediction, shrunk for small samples."""
    residual = col("label") - col("prediction")
    mean_residual = zeroifnull(F.sum(residual).over(window)) / (
        count(residual).over(window) + 1
    )
    return col("prediction") + mean_residual


def impute_gdp(indicators: DataFrame, energy: DataFrame) -> ImputationResult:
    """Estimate GDP for every country and year with positive population and energy consumption.

    A ridge regression predicts per-capita income from per-capita energy use, energy mix, population
    and year. Predictions are then bias-corrected with each country's training residuals, first over
    all years and then over nearby years. Every fifth year is held out to evaluate the model against
    a baseline that predicts a constant per-capita income.
    """
    examples = checkpoint_eagerly(_build_examples(indicators, energy))
    [(mean_label, variance)] = examples.agg(avg("label"), var_pop("label")).collect()
    baseline = lit(mean_label or 0.0)
    predictions = (
        _with_regression_prediction(examples)
        if variance
        else examples.withColumn("prediction", baseline)
    )

    nearby_window = by_year(COUNTRY_KEY).rangeBetween(-NEARBY_YEARS, NEARBY_YEARS)
    estimates = checkpoint_eagerly(
        predictions.withColumn(
            "prediction", _bias_corrected_prediction(Window.partitionBy(*COUNTRY_KEY))
        )
        .withColumn(
            "pib_estimate",
            col("populacao") * exp(_bias_corrected_prediction(nearby_window)),
        )
        .select(*COUNTRY_YEAR_KEY, "populacao", "pib", "role", "pib_estimate")
    )

    def log_rmse(log_estimate: Column) -> Column:
        return sqrt(avg(F.pow(log_estimate - log("pib"), 2)))

    [metrics] = (
        estimates.filter("role = 'test'")
        .agg(
            count("*"),
            log_rmse(log("pib_estimate")),
            log_rmse(log("populacao") + baseline),
        )
        .collect()
    )
    return ImputationResult(estimates, *metrics)
