"""Unit-root tests and ARIMA order selection for daily series."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.distributions import normal_cdf
from wickline.functions.numbers import zero_if_negligible, polynomial
from wickline.models.arima import lag_matrix
from wickline.models.fitted import apply_per_group, spread

# Asymptotic 5% critical value of the ADF test with a constant.
CRITICAL_VALUE = -2.86
# MacKinnon's response surface coefficients for the test with a constant, lowest order first. Critical values, keyed by
# significance level in percent, are polynomials in 1 / observations (2010); the p-value's z-score is a polynomial in the statistic (1994).
CRITICAL_VALUE_COEFFICIENTS = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809, 0.0),
}
LOW_SCORE = (2.1659, 1.4412, 0.038269)
HIGH_SCORE = (1.7339, 0.93202, -0.12745, -0.010368)
LEAST_STATISTIC = -18.83
LAST_LOW_STATISTIC = -1.61
GREATEST_STATISTIC = 2.74
# A regressor is collinear with the preceding ones if less than this fraction of its norm remains after projecting them out.
RANK_TOLERANCE = 1e-10


def _lag_regression_qr(y: np.ndarray, lags: int) -> tuple[np.ndarray, int]:
    """Return the R factor of (constant, lagged y, lagged differences, difference) and the number of leading independent regressors."""
    diffs = np.diff(y)
    design = np.column_stack(
        [np.ones(len(diffs)), y[:-1], lag_matrix(diffs, lags), diffs]
    )[lags:]
    r_matrix = np.linalg.qr(design, mode="r")
    is_independent = np.abs(np.diag(r_matrix)) > RANK_TOLERANCE * np.linalg.norm(
        design, axis=0
    )
    return r_matrix, int(np.argmin([*is_independent[:-1], False]))


def _dickey_fuller(y: np.ndarray, lags: int | None) -> dict:
    """Compute the ADF statistic. The candidate models are nested, so one QR factorisation scores every lag order."""
    max_lags = math.ceil(12 * (len(y) / 100) ** 0.25) if lags is None else lags
    num_rows = len(y) - 1 - max_lags
    if num_rows < max_lags + 3:
        return {}
    r_matrix, num_independent = _lag_regression_qr(y, max_lags)
    if num_independent < 2 + (lags or 0):
        return {}
    if lags is None:
        rss_by_lag = np.cumsum(r_matrix[::-1, -1] ** 2)[::-1][2 : num_independent + 1]
        lags = int(
            np.argmin(
                num_rows * np.log(rss_by_lag.clip(1e-300) / num_rows)
                + 2 * np.arange(len(rss_by_lag))
            )
        )
        r_matrix, _ = _lag_regression_qr(y, lags)
    observations = len(y) - 1 - lags
    r_inverse_row = np.linalg.inv(r_matrix[:-1, :-1])[1]
    std_error = (
        abs(r_matrix[-1, -1])
        * np.linalg.norm(r_inverse_row)
        / math.sqrt(observations - lags - 2)
    )
    return (
        {
            "lags": lags,
            "observations": observations,
            "statistic": r_inverse_row @ r_matrix[:-1, -1] / std_error,
        }
        if std_error
        else {}
    )


def adf_test(
    daily_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lags: int | None = None,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each column, returning one row per series and `component`.

    If `lags` is omitted, it is selected by AIC from 0 to 12 * (n / 100) ** 0.25. The results are null if no
    regression has a unique solution. Daily series have at most one row per date, so each is tested in a single task.
    """

    def run_adf(group: pa.Table) -> Iterator[dict]:
        group = group.sort_by("date")
        for name in columns:
            values = group[name].drop_null().to_numpy()
            yield {"component": name, "n": len(values), **_dickey_fuller(values, lags)}

    schema = (
        "component string, n bigint, lags int, observations bigint, statistic double"
    )
    adf_df = apply_per_group(
        spread(daily_df.select(*keys, "date", *columns), keys), keys, run_adf, schema
    )
    return adf_df.withColumn("stationary", F.col("statistic") < CRITICAL_VALUE)


def with_significance(adf_df: DataFrame) -> DataFrame:
    """Add each test's `p_value`, its critical values, and the strictest significance level at which it rejects a unit root."""
    statistic = F.col("statistic")
    inverse_n = F.when(F.isnotnull("statistic"), 1 / F.col("observations"))
    small_p_score = polynomial(statistic, LOW_SCORE)
    large_p_score = polynomial(statistic, HIGH_SCORE)
    scored_df = adf_df.withColumn(
        "_score",
        F.when(statistic <= LAST_LOW_STATISTIC, small_p_score).otherwise(large_p_score),
    )
    out_of_range_p_value = F.when(statistic > GREATEST_STATISTIC, 1.0).when(
        statistic < LEAST_STATISTIC, 0.0
    )
    critical_values = {
        level: polynomial(inverse_n, coefficients)
        for level, coefficients in CRITICAL_VALUE_COEFFICIENTS.items()
    }
    return scored_df.select(
        *adf_df.columns,
        out_of_range_p_value.when(
            statistic.isNotNull(), zero_if_negligible(normal_cdf("_score"))
        ).alias("p_value"),
        *(
            value.alias(f"critical_{level}pct")
            for level, value in critical_values.items()
        ),
        F.coalesce(
            *(
                F.when(statistic < value, level)
                for level, value in critical_values.items()
            )
        ).alias("rejected_at_pct"),
    )


def suggest_arima_order(
    correlogram_df: DataFrame, adf_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Suggest (p, d, q) per series: p and q count the leading significant PACF and ACF lags; d makes the trend stationary."""
    cutoff_template = (
        "int(coalesce(min(IF(abs({0}) <= {0}_band, lag - 1, NULL)), count(*))) AS {1}"
    )
    lags_df = correlogram_df.groupBy(*keys).agg(
        F.expr(cutoff_template.format("pacf", "p")),
        F.expr(cutoff_template.format("acf", "q")),
    )
    diff_order = F.expr(
        "min(CASE component WHEN 'trend' THEN 0 WHEN 'trend_diff' THEN 1 END) AS d"
    )
    diff_order_df = adf_df.filter("stationary").groupBy(*keys).agg(diff_order)
    return lags_df.join(diff_order_df, list(keys), "left").selectExpr(
        *keys, "p", "coalesce(d, 2) AS d", "q"
    )
