"""Trend, seasonality and autocorrelation of daily series that have one `value` for every date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import NOISE_TOLERANCE, zero_if_negligible, total
from wickline.operators.calendars import date_window

# Standard normal quantile for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96
# 10 * log10(n) lags, where n is the maximum number of days in the calendar.
MAX_LAGS = 66


def filter_by_min_distinct(
    daily: DataFrame, keys: Sequence[str], min_distinct: int
) -> DataFrame:
    """Keep only the series with at least `min_distinct` distinct values."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    series_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = daily.withColumn("_rank", F.dense_rank().over(value_window))
    return (
        ranked.withColumn("_rank", F.max("_rank").over(series_window))
        .filter(f"_rank >= {min_distinct}")
        .drop("_rank")
    )


def _centred_moving_average(keys: Sequence[str], period: int) -> Column:
    """Return the centred moving average, null near the series ends. An even period gives both endpoints half weight."""
    window = date_window(keys)
    half_period = period // 2
    endpoint_sum = F.lag("value", half_period).over(window) + F.lead(
        "value", half_period
    ).over(window)
    window_sum = F.sum("value").over(window.rowsBetween(-half_period, half_period))
    return (
        F.when(
            endpoint_sum.isNotNull(),
            window_sum if period % 2 else window_sum - endpoint_sum / 2,
        )
        / period
    )


def with_trend(daily: DataFrame, keys: Sequence[str], period: int = 7) -> DataFrame:
    """Add `trend` and its day-to-day change, `trend_diff`."""
    trend_df = daily.withColumn("trend", _centred_moving_average(keys, period))
    return trend_df.withColumn(
        "trend_diff", F.col("trend") - F.lag("trend").over(date_window(keys))
    )


def decompose(daily: DataFrame, keys: Sequence[str], period: int = 7) -> DataFrame:
    """Decompose each value into `trend` + `seasonal` + `residual`, dropping series shorter than two periods.

    The seasonal component is the mean detrended value for each day of the period, centred to sum to zero.
    """
    with_phase = with_trend(daily, keys, period).withColumn(
        "_phase", F.expr(f"pmod(unix_date(date), {period})")
    )
    series_window = date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    phase_means = {
        f"_mean_{phase}": F.expr(
            f"avg(IF(_phase = {phase}, value - trend, NULL))"
        ).over(series_window)
        for phase in range(period)
    }
    seasonal = (
        F.array(*phase_means)[F.col("_phase")] - total(map(F.col, phase_means)) / period
    )
    tolerance = NOISE_TOLERANCE * F.abs("value")
    components = {
        "seasonal": zero_if_negligible(seasonal, tolerance),
        "residual": zero_if_negligible(F.expr("value - trend") - seasonal, tolerance),
    }
    with_means = with_phase.withColumns(
        {**phase_means, "_days": F.count("*").over(series_window)}
    ).filter(f"_days >= {2 * period}")
    return with_means.withColumns(components).drop("_phase", "_days", *phase_means)


# Durbin-Levinson recursion over the `acf` array: `phi` solves the Yule-Walker equations for the current order,
# `variance` is the fraction of variance unexplained, and `pacf` collects the last coefficient of each order.
_PARTIAL_AUTOCORRELATIONS = """
aggregate(
    acf,
    named_struct('phi', CAST(array() AS array<double>), 'variance', 1D, 'pacf', CAST(array() AS array<double>)),
    (fit, r) -> aggregate(
        transform(fit.phi, (weight, j) -> weight * acf[size(fit.phi) - 1 - j]),
        try_divide(r, fit.variance),
        (partial, explained) -> partial - try_divide(explained, fit.variance),
        partial -> named_struct(
            'phi', concat(zip_with(fit.phi, reverse(fit.phi), (near, far) -> near - partial * far), array(partial)),
            'variance', fit.variance * (1 - partial * partial),
            'pacf', concat(fit.pacf, array(partial))
        )
    ),
    fit -> fit.pacf
)"""


def autocorrelation(
    daily: DataFrame, keys: Sequence[str], column: str, lags: int | None = None
) -> DataFrame:
    """Compute `acf` and the Yule-Walker `pacf` per series and `lag`, with confidence bands (Bartlett's for `acf`).

    `lags` defaults to 10 * log10(n), rounded up, for a series of n values.
    """
    window = date_window(keys)
    series_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null = daily.filter(F.col(column).isNotNull())
    centred = non_null.select(
        *keys,
        "date",
        F.count("*").over(series_window).alias("n"),
        (F.col(column) - F.avg(column).over(series_window)).alias("y"),
    )
    with_leads = centred.withColumn(
        "ahead", F.collect_list("y").over(window.rowsBetween(0, lags or MAX_LAGS))
    )
    max_lag = lags or "int(ceil(10 * log10(n)))"
    lag_pairs = with_leads.selectExpr(
        *keys, "n", "y", f"posexplode(slice(ahead, 1, 1 + {max_lag})) AS (lag, later)"
    )
    lag_sums = lag_pairs.groupBy(*keys, "n", "lag").agg(
        F.expr("sum(y * later) AS product")
    )
    sorted_sums = lag_sums.groupBy(*keys, "n").agg(
        F.expr("sort_array(collect_list(struct(lag, product))).product AS products")
    )
    acf_sql = "transform(slice(products, 2, size(products)), product -> try_divide(product, products[0]))"
    with_acf = sorted_sums.withColumn("acf", F.expr(acf_sql))
    return with_acf.selectExpr(
        "*", f"posexplode({_PARTIAL_AUTOCORRELATIONS}) AS (earlier, pacf)"
    ).selectExpr(
        *keys,
        "earlier + 1 AS lag",
        "acf[earlier] AS acf",
        f"{CONFIDENCE_Z_SCORE}D * sqrt(aggregate(slice(acf, 1, earlier), 1D, (total, r) -> total + 2 * r * r) / n) AS acf_band",
        "pacf",
        f"{CONFIDENCE_Z_SCORE}D / sqrt(n) AS pacf_band",
    )
