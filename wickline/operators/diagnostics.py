"""Regression metrics and residual diagnostics (autocorrelation and normality tests)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.distributions import kolmogorov_sf, normal_cdf, normal_quantile
from wickline.functions.numbers import (
    zero_if_negligible,
    has_min_distinct,
    polynomial,
    varies,
)
from wickline.operators.layout import Layout, by_series

# Q-Q plotting position formulas: the cumulative probability of the value ranked `position` out of `n`.
PLOTTING_POSITIONS = {
    "uniform": "position / (n + 1D)",
    "blom": "(position - 0.375D) / (n + 0.25D)",
    "filliben": """CASE position
        WHEN n THEN pow(0.5D, 1D / n) WHEN 1 THEN 1 - pow(0.5D, 1D / n) ELSE (position - 0.3175D) / (n + 0.365D)
    END""",
}

# Shapiro-Wilk polynomial coefficients, constant term first (Royston 1992). The first two correct the
# outermost weights, in 1 / sqrt(n); the others give the mean and log standard deviation of ln(1 - W), in ln(n).
LAST_WEIGHT_COEFFICIENTS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SECOND_LAST_WEIGHT_COEFFICIENTS = (
    0.0,
    0.042981,
    -0.293762,
    -1.752461,
    5.682633,
    -3.582633,
)
SHAPIRO_MEAN_COEFFICIENTS = (-1.5861, -0.31082, -0.083751, 0.0038915)
SHAPIRO_LOG_STD_COEFFICIENTS = (-0.4803, -0.082676, 0.0030302)
# Minimum and maximum sample sizes for which Royston's approximation is valid.
SHAPIRO_LEAST, SHAPIRO_MOST = 12, 5000


def regression_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    prediction_col: str = "predicted",
) -> DataFrame:
    """Compute n, mse, rmse, r2 and wape_pct per key.

    Rows with a null label or prediction are ignored. r2 is null if the label is constant.
    """
    errors = rows.selectExpr(
        *keys, f"`{label}` AS actual", f"`{prediction_col}` - `{label}` AS error"
    )
    metric_exprs = (
        "count(*) AS n",
        "avg(error * error) AS mse",
        "sqrt(avg(error * error)) AS rmse",
        "IF(min(actual) < max(actual), 1 - try_divide(avg(error * error), var_pop(actual)), NULL) AS r2",
        "try_divide(100 * sum(abs(error)), sum(abs(actual))) AS wape_pct",
    )
    return (
        errors.filter("error IS NOT NULL")
        .groupBy(*keys)
        .agg(*map(F.expr, metric_exprs))
    )


def holdout_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the row count, mse, rmse and r2 of each `split`, prefixed train_ and test_."""
    split_metrics = regression_metrics(predictions, [*keys, "split"])
    metric_exprs = []
    for split in ("train", "test"):
        metric_exprs.append(f"sum(IF(split = '{split}', n, 0)) AS {split}_rows")
        metric_exprs += [
            f"max(IF(split = '{split}', {name}, NULL)) AS {split}_{name}"
            for name in ("mse", "rmse", "r2")
        ]
    return split_metrics.groupBy(*keys).agg(*map(F.expr, metric_exprs))


@by_series
def histogram(rows: DataFrame, by: Layout, column: str, bins: int = 30) -> DataFrame:
    """Count rows per equal-width bin between each group's min and max, including empty bins.

    A group with a constant value gets a single bin.
    """
    values = rows.select(*by.keys, F.col(column).alias("value")).dropna(subset="value")
    with_bounds = by.with_totals(values, low=F.min("value"), high=F.max("value"))
    bin_expr = f"int(IF(low = high, 0, least(floor(round({bins} * (value - low) / (high - low), 9)), {bins - 1})))"
    counts = with_bounds.groupBy(
        *by.keys, "low", "high", F.expr(bin_expr).alias("bin")
    ).count()
    groups = counts.groupBy(*by.keys, "low", "high").agg(
        F.expr("map_from_entries(collect_list(struct(bin, `count`))) AS counts")
    )
    return groups.withColumn(
        "bin", F.expr(f"explode(sequence(0, IF(low = high, 0, {bins - 1})))")
    ).selectExpr(
        *by.keys,
        "bin",
        f"low + (high - low) * bin / {bins} AS bin_start",
        f"IF(bin = {bins - 1}, high, low + (high - low) * (bin + 1) / {bins}) AS bin_end",
        "coalesce(counts[bin], 0) AS `rows`",
    )


@by_series
def qq_points(
    rows: DataFrame,
    by: Layout,
    column: str,
    tiebreak: str = "datetime",
    positions: str = "uniform",
) -> DataFrame:
    """Add Q-Q plot columns: each value's rank (`position`), group size (`n`) and theoretical `normal_quantile`."""
    ranked = by.split(rows, [column, tiebreak]).numbered().merge()
    with_probability = ranked.withColumn(
        "_share",
        F.expr(f"IF(2 * position = n + 1, 0.5D, {PLOTTING_POSITIONS[positions]})"),
    )
    return with_probability.withColumn(
        "normal_quantile", normal_quantile("_share")
    ).drop("_share")


def _select_errors(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return rows.select(*keys, "datetime", F.col(column).alias("error")).filter(
        "error IS NOT NULL"
    )


def _with_error_diffs(errors: DataFrame, by: Layout) -> DataFrame:
    blocks = by.split(errors, before=1)
    return blocks.add(step=F.col("error") - F.lag("error").over(blocks.window)).merge()


def _with_ks_distance(
    errors: DataFrame, by: Layout, standardize: bool = True
) -> DataFrame:
    """Add `gap`, the distance between the normal and empirical CDFs, maximised over both sides of each step."""
    if standardize:
        errors = by.with_totals(
            errors, centre=F.avg("error"), spread=F.stddev_pop("error")
        )
    z_scores = errors.withColumn(
        "z", F.expr("try_divide(error - centre, spread)" if standardize else "error")
    )
    ranked = (
        by.split(z_scores.drop("centre", "spread"), ["error", "datetime"])
        .numbered()
        .merge()
    )
    with_cdf = ranked.withColumn("expected", normal_cdf("z"))
    return with_cdf.withColumn(
        "gap",
        F.expr("greatest(position / n - expected, expected - (position - 1) / n)"),
    )


_DURBIN_WATSON = "try_divide(sum(step * step), sum(error * error)) AS durbin_watson"
_KOLMOGOROV_SMIRNOV = "max(gap) AS ks_statistic"


def _jarque_bera_aggregates() -> list[Column]:
    statistic = F.expr(
        "count(*) / 6 * (pow(skewness(error), 2) + pow(kurtosis(error), 2) / 4)"
    )
    return [
        F.skewness("error").alias("skewness"),
        F.kurtosis("error").alias("excess_kurtosis"),
        statistic.alias("jarque_bera"),
        zero_if_negligible(F.exp(statistic / -2)).alias("jarque_bera_p"),
    ]


@by_series
def durbin_watson(rows: DataFrame, by: Layout, column: str = "error") -> DataFrame:
    """Compute the Durbin-Watson statistic: near 2 for no autocorrelation, near 0 for positive autocorrelation."""
    return (
        _with_error_diffs(_select_errors(rows, by.keys, column), by)
        .groupBy(*by.keys)
        .agg(F.expr(_DURBIN_WATSON))
    )


def jarque_bera(
    rows: DataFrame, keys: Sequence[str], column: str = "error"
) -> DataFrame:
    """Compute population skewness, excess kurtosis and the Jarque-Bera normality test per key."""
    return (
        _select_errors(rows, keys, column)
        .groupBy(*keys)
        .agg(*_jarque_bera_aggregates())
    )


@by_series
def ks_normal(
    rows: DataFrame, by: Layout, column: str = "error", standardize: bool = True
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic of the errors against the standard normal distribution."""
    distances = _with_ks_distance(
        _select_errors(rows, by.keys, column), by, standardize
    )
    return distances.groupBy(*by.keys).agg(F.expr(_KOLMOGOROV_SMIRNOV))


@by_series
def error_tests(rows: DataFrame, by: Layout, column: str = "error") -> DataFrame:
    """Run the Durbin-Watson, Jarque-Bera and Kolmogorov-Smirnov tests on groups with at least 3 distinct errors."""
    prepared = _with_ks_distance(
        _with_error_diffs(_select_errors(rows, by.keys, column), by), by
    )
    results = prepared.groupBy(*by.keys).agg(
        F.count("*").alias("n"),
        F.expr(_DURBIN_WATSON),
        *_jarque_bera_aggregates(),
        F.expr(_KOLMOGOROV_SMIRNOV),
        has_min_distinct("error", 3).alias("_testable"),
    )
    return results.filter("_testable").drop("_testable")


@by_series
def shapiro_wilk(rows: DataFrame, by: Layout, column: str = "error") -> DataFrame:
    """Compute the Shapiro-Wilk statistic `w` for groups with at least 12 errors that are not all equal.

    `p_value` is null above 5000 errors, where its approximation is no longer valid.
    """
    ranked = qq_points(
        _select_errors(rows, by.keys, column), by, "error", positions="blom"
    )
    scores = ranked.selectExpr(
        *by.keys,
        "error",
        "normal_quantile AS m",
        "least(position, n + 1 - position) AS depth",
    )
    sums = scores.groupBy(*by.keys).agg(
        varies("error").alias("varies"),
        F.expr("count(*) AS n"),
        F.expr("var_pop(error) * count(*) AS squares"),
        F.expr("sqrt(sum(m * m)) AS norm"),
        F.expr("sum(IF(depth > 2, m * m, 0D)) AS inner_squares"),
        F.expr("sum(IF(depth > 2, m * error, 0D)) AS inner_sum"),
        *(
            F.expr(f"max(IF(depth = {depth}, m, NULL)) AS score_{depth}")
            for depth in (1, 2)
        ),
        *(
            F.expr(f"sum(IF(depth = {depth}, signum(m) * error, 0D)) AS range_{depth}")
            for depth in (1, 2)
        ),
    )
    inv_sqrt_n = F.expr("1 / sqrt(n)")
    log_n = F.log("n")
    with_weights = sums.filter(f"varies AND n >= {SHAPIRO_LEAST}").withColumns(
        {
            "a1": F.expr("score_1 / norm")
            + polynomial(inv_sqrt_n, LAST_WEIGHT_COEFFICIENTS),
            "a2": F.expr("score_2 / norm")
            + polynomial(inv_sqrt_n, SECOND_LAST_WEIGHT_COEFFICIENTS),
        }
    )
    weighted_sum = "a1 * range_1 + a2 * range_2 + inner_sum * sqrt((1 - 2 * a1 * a1 - 2 * a2 * a2) / inner_squares)"
    with_statistic = with_weights.withColumn(
        "w", F.expr(f"pow({weighted_sum}, 2) / squares")
    )
    z = (
        polynomial(log_n, SHAPIRO_MEAN_COEFFICIENTS)
        - F.expr("ln(greatest(1 - w, 1e-300))")
    ) / F.exp(polynomial(log_n, SHAPIRO_LOG_STD_COEFFICIENTS))
    p_value = F.when(
        F.col("n") <= SHAPIRO_MOST, zero_if_negligible(normal_cdf("z"), 1e-6)
    )
    return with_statistic.withColumn("z", z).select(
        *by.keys, "n", "w", p_value.alias("p_value")
    )


@by_series
def error_report(rows: DataFrame, by: Layout, column: str = "error") -> DataFrame:
    """Return one row per group with RMSE, autocorrelation, three normality tests and a `histogram` of the errors.

    Groups need at least 12 errors and 3 distinct values. The input is read several times and should be materialized.
    """
    keys = list(by.keys)
    errors = by.gather(_select_errors(rows, by.keys, column))
    rmse = errors.groupBy(*keys).agg(F.expr("sqrt(avg(error * error)) AS rmse"))
    shapiro = shapiro_wilk(errors, by).selectExpr(
        *keys, "w AS shapiro_w", "p_value AS shapiro_p"
    )
    histograms = (
        histogram(errors, by, "error")
        .groupBy(*keys)
        .agg(
            F.expr("min(bin_start) AS min_error"),
            F.expr("max_by(bin_end, bin) AS max_error"),
            F.expr("sort_array(collect_list(struct(bin, `rows`))).rows AS histogram"),
        )
    )
    results = error_tests(errors, by).join(rmse, keys)
    results = results.select(
        *keys,
        "n",
        "rmse",
        "durbin_watson",
        "jarque_bera",
        "jarque_bera_p",
        "ks_statistic",
    )
    ks_p = zero_if_negligible(kolmogorov_sf(F.expr("sqrt(n) * ks_statistic")))
    return results.withColumn("ks_p", ks_p).join(shapiro, keys).join(histograms, keys)
