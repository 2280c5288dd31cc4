"""Trading strategies and backtests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs.evaluation import backtest_runs
from wickline.operators import performance, signals, strategies
from wickline.operators.bars import build_bar_closes
from wickline.operators.layout import chain_operators
from wickline.operators.rows import union_all
from wickline.operators.strategies import MarketData
from wickline.plans import Plan
from wickline.plans.regression import network_strategy_signals
from wickline.plans.settings import EVALUATION_PERIOD
from wickline.plans.timeseries import arimax_strategy_signals
from wickline.schemas import MODEL_KEYS, SERIES_KEYS
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.tables import read_table


def _load_market(spark: SparkSession, tables: str) -> MarketData:
    return MarketData.between(
        read_table(spark, tables, "silver_bars"), *EVALUATION_PERIOD
    )


def rsi_trend_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the RSI strategy on every series: buy dips in an uptrend and short spikes in a downtrend."""
    return _load_market(spark, tables).run(strategies.rsi_trend)


def trix_wave_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the TRIX and wave strategy on every series. The signals have a one-bar look-ahead bias."""
    return _load_market(spark, tables).run(strategies.trix_wave)


def trix_wave_signals_causal(spark: SparkSession, tables: str) -> DataFrame:
    """Run the TRIX and wave strategy with a one-bar lag, so it acts only on confirmed peaks and troughs."""
    return _load_market(spark, tables).run(strategies.causal_trix_wave)


def strategy_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest and rank the three rule-based strategies on every series."""
    ranked = strategies.compare_rules(_load_market(spark, tables))
    return ranked.select(
        *SERIES_KEYS,
        "strategy",
        "bars",
        "final_balance",
        "total_return_pct",
        "max_drawdown_pct",
        "place",
    )


def model_strategy_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the neural network and ARIMAX strategies on each coin."""

    def run_backtest(strategy: str, plan: Plan) -> DataFrame:
        return performance.backtest(
            plan(spark, tables).withColumn("strategy", F.lit(strategy)),
            ["symbol", "strategy"],
        )

    plans = {"network": network_strategy_signals, "arimax": arimax_strategy_signals}
    results = union_all(
        *run_concurrently(
            spark, *(partial(run_backtest, *item) for item in plans.items())
        )
    )
    return results.select(
        "symbol",
        "strategy",
        "bars",
        "final_balance",
        "total_return_pct",
        "max_drawdown_pct",
    )


def trades_to_rsi_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate raw trades into bars and backtest the RSI strategy on each symbol."""
    closes = materialize(
        build_bar_closes(read_table(spark, tables, "trades")), "closes"
    )
    result = chain_operators(
        closes, ["symbol"], signals.rsi_trend, performance.backtest
    )
    return result.select(
        "symbol", "bars", "long_bars", "short_bars", "final_balance", "max_drawdown_pct"
    )


def equity_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute portfolio value, return, running peak and drawdown after each bar of every stored run."""
    return chain_operators(
        read_table(spark, tables, "model_signals"),
        MODEL_KEYS,
        performance.clean_signals,
        performance.equity_curve,
    )


def backtest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Report the initial balance, final balance and total return of every stored run."""
    runs = backtest_runs(read_table(spark, tables, "model_signals"))
    return runs.select(
        *MODEL_KEYS, "bars", "initial_balance", "final_balance", "total_return_pct"
    )


def risk_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Report the Sharpe and Sortino ratios, win ratio, maximum drawdown and cumulative return of every stored run."""
    runs = backtest_runs(read_table(spark, tables, "model_signals"))
    return runs.selectExpr(
        *MODEL_KEYS,
        "sharpe",
        "sortino",
        "win_ratio_pct",
        "max_drawdown_pct",
        "total_return_pct AS cumulative_return_pct",
    )


def daily_equity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stored run's close and portfolio value at the end of every calendar day."""
    return performance.end_of_day_values(equity_curves(spark, tables), MODEL_KEYS)
