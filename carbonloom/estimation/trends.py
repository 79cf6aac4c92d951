"""Least-squares trend fitting and structural break detection for emission time series."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    regr_intercept,
    regr_r2,
    regr_slope,
    rint,
    sinh,
    sort_array,
    struct,
    when,
)

from carbonloom.functions.measures import median_of_sorted, only_if
from carbonloom.functions.years import by_year
from carbonloom.model.keys import FACT_KEY, SERIES_KEY
from carbonloom.operators.frames import with_columns_no_pushdown
from carbonloom.warehouse.views import (
    sum_yearly_emissions,
    deduplicate_yearly_emissions,
)

# Minimum residual standard deviation, on the natural log scale. Keeps the F-statistic finite.
_NOISE_FLOOR = 0.005
_SPIKE_FACTOR = 1.5
_MAX_DECIMALS = 9
_MOMENTS = {"n": "1D", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}


def forecast_emissions(
    emissions: DataFrame,
    first_year: int = 2000,
    last_year: int = 2020,
    target_year: int = 2030,
    min_years: int = 5,
) -> DataFrame:
    """Fit a linear trend to each country's yearly totals and extrapolate it to `target_year`.

    If all totals are equal, the slope is 0 and `r_squared` is null.
    """
    total = col("total_emissao")
    year_offset = col("ano") - target_year
    has_variance = F.max(total) > F.min(total)
    return (
        sum_yearly_emissions(
            emissions.filter(col("ano").between(first_year, last_year))
        )
        .groupBy("iso_code")
        .agg(
            count("*").cast("int").alias("n_years"),
            when(has_variance, regr_slope(total, year_offset))
            .otherwise(0.0)
            .alias("slope"),
            regr_intercept(total, year_offset).alias(f"forecast_{target_year}"),
            only_if(has_variance, regr_r2(total, year_offset)).alias("r_squared"),
        )
        .filter(col("n_years") >= min_years)
    )


@dataclass(frozen=True)
class _LinearFit:
    """A least-squares line computed from `sums`, the name of a struct of summed `_MOMENTS`."""

    sums: str

    def _centred(self, a: str, b: str) -> Column:
        return expr(
            f"{self.sums}.{a}{b} - {self.sums}.{a} * {self.sums}.{b} / {self.sums}.n"
        )

    @property
    def slope(self) -> Column:
        return self._centred("x", "y") / self._centred("x", "x")

    @property
    def value_at_x(self) -> Column:
        mean_x, mean_y = (expr(f"{self.sums}.{axis} / {self.sums}.n") for axis in "xy")
        return mean_y + self.slope * (col("x") - mean_x)

    @property
    def squared_error(self) -> Column:
        return self._centred("y", "y") - self.slope * self._centred("x", "y")


def _log_ratio_to_percent(log_ratio: Column) -> Column:
    return 100 * expm1(log_ratio)


def _rounding_unit(value: Column) -> Column:
    """Return the unit of the last decimal place: 1 for a whole number, 0 for an unrounded value."""
    decimals = range(_MAX_DECIMALS + 1)
    units = (when(rint(value * 10.0**n) / 10.0**n == value, 10.0**-n) for n in decimals)
    return coalesce(*units, lit(0.0))


def _build_smoothed_log_series(emissions: DataFrame) -> DataFrame:
    """Add the year offset `x` and signed log emissions `y`, and filter out spikes.

    Spikes are detected with a rolling median, which preserves step changes.

    `y` is asinh(value / scale), which is logarithmic well above the scale and linear around zero.
    Each series' scale is set below the 10th percentile of its non-zero magnitudes, but is at least
    ten rounding units, so that rounding alone never looks like a level shift.
    """
    value = col("emissao")
    series_window = Window.partitionBy(*SERIES_KEY)
    p10_magnitude = percentile(only_if(value != 0, F.abs(value)), 0.1).over(
        series_window
    )
    scale = greatest(
        p10_magnitude / 8, 10 * F.min(_rounding_unit(value)).over(series_window)
    )
    rolling_values = collect_list("y").over(by_year(SERIES_KEY).rowsBetween(-2, 2))
    points = (
        deduplicate_yearly_emissions(emissions)
        .withColumn("scale", scale)
        .selectExpr(
            "*", "ano - 2000D AS x", "sign(emissao) * asinh(abs(emissao) / scale) AS y"
        )
        .withColumn("nearby", rolling_values)
    )
    return (
        with_columns_no_pushdown(points, {"ascending": sort_array("nearby")})
        .filter(
            F.abs(col("y") - median_of_sorted("ascending")) < math.log(_SPIKE_FACTOR)
        )
        .drop("nearby", "ascending")
    )


def detect_trend_breaks(
    emissions: DataFrame,
    span: int = 10,
    min_years: int = 6,
    min_f: float = 20.0,
    min_level_pct: float = 20.0,
    min_growth_points: float = 3.0,
) -> DataFrame:
    """Detect persistent structural breaks in each (country, gas, source) time series.

    For each year, a Chow test compares separate exponential trends for the `span` years before it
    and the `span` years starting at it against a single pooled trend. A break must have an
    F-statistic of at least `min_f`, improve the fit more than any other year within `span`, and
    meet an effect size threshold. Its `kind` is `level` for a level shift of at least
    `min_level_pct` (e.g. a new accounting method), `growth` if annual growth changes by at least
    `min_growth_points` percentage points (e.g. a new policy), or `both`.

    Zero and negative values are included, so phase-outs, starts and sign changes also count as
    level shifts. `level_before` and `level_after` are the two fitted values in the break year, and
    `level_change_pct` is null for a start from zero. Spikes of one or two years are ignored. Each
    side needs `min_years` observations, so a change is reported only once it has persisted. Yearly
    residuals are usually autocorrelated, so use `f_statistic` to rank breaks, not to test
    significance.
    """
    series_window = by_year(SERIES_KEY)

    def sum_moments(start: int, end: int) -> Column:
        frame = series_window.rangeBetween(start, end)
        return struct(
            *(F.sum(expr(m)).over(frame).alias(n) for n, m in _MOMENTS.items())
        )

    pooled_moments = ", ".join(
        f"before.{moment} + after.{moment} AS {moment}" for moment in _MOMENTS
    )
    before_fit = _LinearFit("before")
    after_fit = _LinearFit("after")
    pooled_fit = _LinearFit("whole")
    split_error = before_fit.squared_error + after_fit.squared_error
    residual_variance = greatest(
        split_error / (col("whole.n") - 4), lit(_NOISE_FLOOR**2)
    )
    candidates = (
        _build_smoothed_log_series(emissions)
        .withColumns(
            {"before": sum_moments(-span, -1), "after": sum_moments(0, span - 1)}
        )
        .filter(least("before.n", "after.n") >= max(min_years, 3))
        .withColumn("whole", expr(f"struct({pooled_moments})"))
        .select(
            *FACT_KEY,
            "scale",
            _log_ratio_to_percent(after_fit.value_at_x - before_fit.value_at_x).alias(
                "jump_pct"
            ),
            (col("scale") * sinh(before_fit.value_at_x)).alias("level_before"),
            (col("scale") * sinh(after_fit.value_at_x)).alias("level_after"),
            _log_ratio_to_percent(before_fit.slope).alias("growth_before_pct"),
            _log_ratio_to_percent(after_fit.slope).alias("growth_after_pct"),
            (pooled_fit.squared_error - split_error).alias("gain"),
            residual_variance.alias("noise"),
        )
        .withColumn("f_statistic", expr("gain / 2 / noise"))
    )

    pct_change = "100 * (level_after - level_before) / abs(level_before)"
    is_level_shift = F.abs("jump_pct") >= min_level_pct
    is_growth_shift = (
        F.abs(expr("growth_after_pct - growth_before_pct")) >= min_growth_points
    )
    kind = (
        when(is_level_shift & is_growth_shift, "both")
        .when(is_level_shift, "level")
        .otherwise("growth")
    )
    return (
        candidates.withColumn(
            "best", max_by("ano", "gain").over(series_window.rangeBetween(-span, span))
        )
        .filter(
            (col("ano") == col("best"))
            & (col("f_statistic") >= min_f)
            & (is_level_shift | is_growth_shift)
        )
        .select(
            *FACT_KEY,
            kind.alias("kind"),
            "level_before",
            "level_after",
            expr(
                f"if(abs(level_before) > scale / 10, {pct_change}, NULL) AS level_change_pct"
            ),
            "growth_before_pct",
            "growth_after_pct",
            "f_statistic",
        )
    )
