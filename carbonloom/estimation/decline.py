"""Predict from a country's history whether its emissions will decline next year."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    signum,
    sort_array,
    try_divide,
    zeroifnull,
)

from carbonloom.functions.measures import filled, median_of_sorted
from carbonloom.functions.years import by_year, next_year_value, previous_year_value
from carbonloom.model.keys import COUNTRY_KEY, COUNTRY_YEAR_KEY
from carbonloom.sources.scratch import checkpoint_eagerly
from carbonloom.warehouse.views import sum_yearly_emissions


class DeclineForecast(NamedTuple):
    """Predicted probabilities and their ROC AUC, which is None unless the test set has both classes."""

    probabilities: DataFrame
    area_under_roc: float | None


def _relative_change(new: Column, old: Column) -> Column:
    """Return the change relative to the mean absolute value, which tolerates zeros and negatives."""
    return try_divide(2 * (new - old), F.abs(new) + F.abs(old))


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def _rolling_median(column: str, start_offset: int, end_offset: int) -> Column:
    window = by_year(COUNTRY_KEY).rangeBetween(start_offset, end_offset)
    return median_of_sorted(sort_array(collect_list(column).over(window)))


def _build_features() -> dict[str, Column]:
    """Build features for a country's trend and this year's deviation from it, with no look-ahead.

    Medians and clipping limit the effect of outliers from misplaced decimals or missing sources.
    """
    change = col("change")
    trend = _rolling_median("change", -9, 0)
    deviation = _relative_change(
        col("total_emissao"), _rolling_median("total_emissao", -3, -1)
    )
    decline_score = avg(signum(-change)).over(by_year(COUNTRY_KEY).rangeBetween(-14, 0))
    return {
        "trend": _clip(trend, 0.1),
        "falls": zeroifnull(decline_score),
        "last_change": _clip(change, 0.1),
        "surplus": _clip(deviation - 2 * zeroifnull(trend), 0.1),
        "large_surplus": _clip(deviation, 0.5),
    }


def predict_declines(emissions: DataFrame, first_year: int = 2015) -> DeclineForecast:
    """Predict the `probability` of a next-year decline for each yearly total from `first_year` on.

    A logistic regression is trained on the earlier years only. `declined` is the observed outcome,
    and is null if the next year has no total. If the training set lacks either class, every row
    gets the Laplace-smoothed base rate.
    """
    total = col("total_emissao")
    features = _build_features()
    examples = checkpoint_eagerly(
        sum_yearly_emissions(emissions)
        .withColumn("declined", next_year_value("total_emissao", COUNTRY_KEY) < total)
        .withColumn(
            "change",
            _relative_change(total, previous_year_value("total_emissao", COUNTRY_KEY)),
        )
        .withColumns({"label": col("declined").cast("double"), **features})
    )
    is_test = col("ano") >= first_year
    count_rows = (
        examples.filter(filled("label")).groupBy(is_test, "declined").count().collect()
    )
    class_counts = {
        (in_test, declined): count for in_test, declined, count in count_rows
    }
    n_positive = class_counts.get((False, True), 0)
    n_negative = class_counts.get((False, False), 0)

    dataset = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    if n_positive and n_negative:
        classifier = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        dataset = classifier.fit(dataset.filter(~is_test & filled("label"))).transform(
            dataset
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((n_positive + 1) / (n_positive + n_negative + 2))
    predictions = dataset.filter(is_test).withColumn("probability", probability)

    auc = None
    if (True, True) in class_counts and (True, False) in class_counts:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(predictions.filter(filled("label")))
    return DeclineForecast(
        predictions.select(*COUNTRY_YEAR_KEY, total, "declined", "probability"), auc
    )
