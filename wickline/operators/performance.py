"""Backtesting: compute equity curves and risk metrics from positions. Trading fees are not modelled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import zero_if_negligible, is_valid_price
from wickline.operators.calendars import fill_missing_dates
from wickline.operators.layout import Layout, by_series

INITIAL_BALANCE = 10_000.0
RISK_FREE_RATE = 0.01
PERIODS_PER_YEAR = 252
# Floating-point error gives constant returns a tiny nonzero standard deviation; treat anything below this as zero.
MIN_STDDEV = 1e-12


@by_series
def clean_signals(signals: DataFrame, by: Layout) -> DataFrame:
    """Drop invalid rows and deduplicate by run and datetime, keeping the lowest close, then the lowest signal.

    Any signal other than 1 or -1 is set to 0 (cash).
    """
    valid_signals = signals.filter(
        F.col("datetime").isNotNull() & is_valid_price("close")
    )
    valid_signals = valid_signals.selectExpr(
        *by.keys, "datetime", "close", "IF(signal IN (1, -1), signal, 0) AS signal"
    )
    deduplicated = (
        by.gather(valid_signals)
        .groupBy(*by.keys, "datetime")
        .agg(F.expr("min(struct(close, signal)) AS chosen"))
    )
    return deduplicated.select(*by.keys, "datetime", "chosen.*")


@by_series
def equity_curve(
    signals: DataFrame, by: Layout, initial: float = INITIAL_BALANCE
) -> DataFrame:
    """Add `portfolio_value`, `bar_return`, `peak` and `drawdown`. Expects one close and signal per run and datetime.

    Each bar's return uses the previous bar's position: a long compounds by the price ratio, a short by its reciprocal.
    """
    blocks = by.split(signals, before=1)
    blocks = blocks.add(
        _held=F.lag("signal").over(blocks.window),
        _paid=F.lag("close").over(blocks.window),
    )
    blocks = blocks.add(
        _factor=F.expr(
            "CASE _held WHEN 1 THEN close / _paid WHEN -1 THEN _paid / close ELSE 1D END"
        )
    )
    compounded = blocks.compounded("_factor", "_growth", "_peak").merge()
    return compounded.select(
        *signals.columns,
        (F.col("_growth") * initial).alias("portfolio_value"),
        F.expr("IF(_paid IS NULL, NULL, _factor - 1) AS bar_return"),
        (F.col("_peak") * initial).alias("peak"),
        zero_if_negligible(F.expr("_growth / _peak - 1")).alias("drawdown"),
    )


def summarize_performance(
    curve: DataFrame,
    keys: Sequence[str],
    initial: float = INITIAL_BALANCE,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Aggregate an equity curve to one row per run: bar counts, balances, return, drawdown and risk ratios.

    Metrics are rounded to two decimals. Sharpe and Sortino ratios are annualised using `periods_per_year`.
    The win ratio is computed per bar, including bars spent in cash.
    """
    final_balance = F.max_by("portfolio_value", "datetime")
    scaled_excess_return = (
        F.avg("bar_return") - risk_free_rate / periods_per_year
    ) * math.sqrt(periods_per_year)

    def risk_adjusted_return(returns_expr: str) -> Column:
        stddev = F.stddev_samp(F.expr(returns_expr))
        return scaled_excess_return / F.when(stddev >= MIN_STDDEV, stddev)

    metrics = {
        "initial_balance": F.lit(float(initial)),
        "final_balance": final_balance,
        "total_return_pct": 100 * (final_balance / initial - 1),
        "max_drawdown_pct": F.expr("100 * min(drawdown)"),
        "sharpe": risk_adjusted_return("bar_return"),
        "sortino": risk_adjusted_return("IF(bar_return < 0, bar_return, NULL)"),
        "win_ratio_pct": F.expr(
            "try_divide(100D * count_if(bar_return > 0), count(bar_return))"
        ),
    }
    return curve.groupBy(*keys).agg(
        F.expr("count(*) AS bars"),
        F.expr("count_if(signal = 1) AS long_bars"),
        F.expr("count_if(signal = -1) AS short_bars"),
        *(F.bround(metric, 2).alias(name) for name, metric in metrics.items()),
    )


@by_series
def backtest(
    signals: DataFrame, by: Layout, initial: float = INITIAL_BALANCE
) -> DataFrame:
    """Return the performance summary of each run. Column pruning skips any metrics the caller does not select."""
    positions = signals.select(*by.keys, "datetime", "close", "signal")
    return summarize_performance(equity_curve(positions, by, initial), by.keys, initial)


def end_of_day_values(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last close and portfolio value per run and calendar day, with nulls for days that have no bars."""
    value_cols = ("close", "portfolio_value")
    grouped_by_date = curve.groupBy(*keys, F.to_date("datetime").alias("date"))
    daily_values = grouped_by_date.agg(
        *(F.max_by(name, "datetime").alias(name) for name in value_cols)
    )
    return fill_missing_dates(daily_values, keys, value_cols).select(
        *keys, "date", *value_cols
    )
