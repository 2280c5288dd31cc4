"""Tests for indicators, signals and backtests against hand-calculated results."""

import math
from dataclasses import replace

import brute_force
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from support import (
    assert_same_rows,
    bar_time,
    collect_column,
    series,
    silver_bar,
    table,
    collect_tuples,
)

from wickline.operators import forecasts, indicators, performance, signals, strategies
from wickline.operators.bracket import Bracket, bracket_positions
from wickline.operators.layout import Layout
from wickline.schemas import MODEL_FORECASTS, SERIES_KEYS, SILVER

KEYS = ["symbol"]


def run(spark, closes, positions):
    rows = [
        ("A", bar_time(index), close, signal)
        for index, (close, signal) in enumerate(zip(closes, positions))
    ]
    return table(
        spark, "symbol string, datetime timestamp, close double, signal int", rows
    )


def test_moving_average_is_null_until_window_is_full(spark):
    assert collect_column(
        indicators.moving_averages(series(spark, A=[1, 2, 3, 4]), KEYS, [3]), "sma_3"
    ) == [None, None, 2, 3]


def test_moving_average_keeps_precision_after_outlier_leaves_window(spark):
    averages = indicators.moving_averages(
        series(spark, A=[1e200] + [1e-5] * 53), KEYS, [53]
    )
    assert collect_column(averages, "sma_53")[-1] == pytest.approx(1e-5, rel=1e-14)


def test_rsi_is_fifty_when_price_is_flat(spark):
    closes = series(spark, A=[10, 11, 12, 11, 11, 11, 14, 13])
    assert collect_column(indicators.rsi(closes, KEYS), "rsi") == [
        50,
        100,
        100,
        50,
        0,
        50,
        100,
        75,
    ]


def test_ema_is_seeded_with_first_value(spark):
    assert collect_column(
        indicators.ema(series(spark, A=[2, 4, 8, 16]), KEYS, 3), "ema"
    ) == [None, None, 5.5, 10.75]


def test_trix_of_constant_price_is_zero_after_warm_up(spark):
    result = indicators.trix(series(spark, A=[0.1] * 60), KEYS)
    assert collect_column(result, "trix") == [None] * 40 + [0] * 20
    assert collect_column(result, "trix_signal") == [None] * 53 + [0] * 7


def test_peaks_and_troughs_exclude_endpoints_and_plateaus(spark):
    result = indicators.peaks_and_troughs(series(spark, A=[1, 3, 2, 2, 1, 4]), KEYS)
    assert collect_tuples(result, "datetime", "pattern", "known_at") == [
        (bar_time(1), "Peak", bar_time(2)),
        (bar_time(4), "Trough", bar_time(5)),
    ]


def test_crossovers_ignore_averages_that_only_touch(spark):
    result = indicators.crossovers(
        series(spark, crossing=[3, 2, 3, 1], touching=[3, 2, 2, 3]),
        KEYS,
        short=1,
        long=2,
    )
    assert collect_tuples(result, "symbol", "datetime", "direction") == [
        ("crossing", bar_time(2), "up"),
        ("crossing", bar_time(3), "down"),
    ]


def test_only_causal_wave_signal_has_no_lookahead_bias(spark):
    random_walk = list(100 + np.cumsum(np.random.default_rng(3).normal(size=150)))
    prefixes = series(
        spark, **{f"{length:03}": random_walk[:length] for length in range(20, 151)}
    )
    variants = signals.trix_wave_variants(prefixes, KEYS, span=5)
    assert variants.select("datetime", "causal").distinct().count() == 150
    assert variants.select("datetime", "looking_ahead").distinct().count() > 150


def test_direction_drops_the_first_row(spark):
    predictions = series(spark, "predicted", A=[5, 6, 6, 4, None, 7])
    assert collect_column(signals.direction(predictions, KEYS), "signal") == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_bracket_exits_on_take_profit_and_stop_loss(spark):
    predictions = series(spark, "predicted", A=[100, 101, 111, 112, 113, 100, 99])
    assert collect_column(bracket_positions(predictions, KEYS), "signal") == [
        0,
        1,
        1,
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "volatility, drift", [(0.03, 0), (0.002, 0), (0, 0.001), (0, -0.001)]
)
def test_blockwise_bracket_matches_brute_force(spark, volatility, drift):
    rng = np.random.default_rng(11)
    random_walk = 100 * np.exp(np.cumsum(rng.normal(drift, volatility, 1200)))
    values = [
        None if rng.random() < 0.05 or 300 < index < 340 else value
        for index, value in enumerate(random_walk)
    ]
    predictions = series(spark, "predicted", A=values)
    parallel_layout = Layout.measure(predictions, KEYS, block_rows=13)
    for layout in (parallel_layout, replace(parallel_layout, long_series=None)):
        assert collect_column(
            bracket_positions(predictions, layout), "signal"
        ) == brute_force.bracket(values)


@given(
    st.lists(
        st.sampled_from([90.0, 95.0, 96.0, 100.0, 104.0, 110.0, 111.0]), max_size=70
    )
)
def test_vectorized_exits_match_scalar_exits(values):
    prices = np.array(values)
    indices = np.arange(len(values))
    expected = [i + 1 + Bracket().exit(prices[i + 1 :], prices[i]) for i in indices]
    assert list(Bracket().exits(prices, indices + 1, prices)) == expected


@given(
    st.lists(
        st.sampled_from(
            [-5.0, 0.0, 90.0, 95.0, 96.0, 100.0, 104.0, 109.0, 110.0, 111.0]
        ),
        max_size=20,
    )
)
def test_possible_exits_include_every_actual_exit(values):
    prices = np.array(values)
    exits = {
        Bracket().exit(prices, entry)
        for entry in (-5.0, 0.0, *np.arange(80, 120, 0.25))
    }
    assert exits <= {*Bracket().possible_exits(prices), len(prices)}


def test_possible_exits_in_steady_uptrend_are_limited_to_one_bracket_width():
    assert list(Bracket().possible_exits(100 * 1.01 ** np.arange(1000))) == list(
        range(16)
    )


def test_equity_curve_uses_previous_position(spark):
    curve = performance.equity_curve(
        run(spark, [100, 110, 99, 90, 100, 120], [1, 1, -1, -1, 0, 0]), KEYS
    )
    assert collect_column(curve, "portfolio_value") == pytest.approx(
        [10000, 11000, 9900, 10890, 9801, 9801]
    )
    metrics = (
        "final_balance",
        "total_return_pct",
        "win_ratio_pct",
        "max_drawdown_pct",
        "sharpe",
        "sortino",
    )
    assert collect_tuples(performance.summarize_performance(curve, KEYS), *metrics) == [
        (9801, -1.99, 40, -10.9, -0.01, None)
    ]


def test_risk_ratios_are_null_without_volatility(spark):
    metrics = ("final_balance", "sharpe", "sortino", "win_ratio_pct")
    assert collect_tuples(
        performance.backtest(run(spark, [1, 2, 3], [0, 0, 1]), KEYS), *metrics
    ) == [(10000, None, None, 0)]
    assert collect_tuples(
        performance.backtest(run(spark, [1], [1]), KEYS), *metrics
    ) == [(10000, None, None, None)]


def test_clean_signals_handles_invalid_and_conflicting_rows(spark):
    raw_signals = run(spark, [5, math.nan, 0, 7, 8], [2, 1, 1, None, 1]).union(
        run(spark, [5, None, -1, 6, 8], [1, 1, 1, 1, -1])
    )
    assert collect_tuples(
        performance.clean_signals(raw_signals, KEYS), "datetime", "close", "signal"
    ) == [
        (bar_time(0), 5, 0),
        (bar_time(3), 6, 1),
        (bar_time(4), 8, -1),
    ]


def test_comparison_includes_every_close_in_forecast_range(spark):
    predictions = [(1, 3.0), (1, 2.5), (1, -math.inf), (3, 9.0), (4, math.nan)]
    raw_forecasts = table(
        spark,
        MODEL_FORECASTS,
        [(1, "A", bar_time(index), value) for index, value in predictions],
    )
    closes = series(spark, A=[1, 2, 3, None, 5, 6], B=[1, 2]).dropna()
    comparison = forecasts.compare_forecast(
        forecasts.clean_forecasts(raw_forecasts), closes
    )
    assert collect_tuples(comparison, "close", "difference") == [
        (2, -0.5),
        (3, None),
        (5, None),
    ]


def test_pandas_strategy_receives_warm_up_rows_and_model(spark):
    def breakout(closes, margin):
        return closes.assign(
            signal=(closes.close > closes.close.shift(3) + margin).astype(int)
        )

    bars = table(
        spark,
        SILVER,
        [silver_bar("A", bar_time(index), 1.0 + index * 7 % 11) for index in range(90)],
    )
    strategy = strategies.make_pandas_strategy(breakout, warm_up=3)
    single_block, multi_block = (
        strategies.MarketData(
            bars,
            Layout.measure(bars, SERIES_KEYS, block_rows),
            "2024-01-01",
            "2024-02-01",
        )
        for block_rows in (100, 8)
    )
    assert set(collect_column(strategy(single_block, 2), "signal")) == {0, 1}
    assert_same_rows(strategy(multi_block, 2), strategy(single_block, 2))


def test_stateful_pandas_strategy_is_independent_of_block_size(spark):
    def above_mean(closes, _):
        return closes.assign(
            signal=(closes.close > closes.close.expanding().mean()).astype(int)
        )

    closes = 50 + np.cumsum(np.random.default_rng(0).normal(size=90))
    bars = table(
        spark,
        SILVER,
        [silver_bar("A", bar_time(index), close) for index, close in enumerate(closes)],
    )
    expected = [
        int(close > closes[max(i // 40 * 40 - 5, 0) : i + 1].mean())
        for i, close in enumerate(closes)
    ]
    for block_rows in (100, 8):
        market = strategies.MarketData(
            bars,
            Layout.measure(bars, SERIES_KEYS, block_rows),
            "2024-01-01",
            "2024-02-01",
        )
        assert (
            collect_column(
                strategies.make_pandas_strategy(above_mean, warm_up=5, stretch=40)(
                    market
                ),
                "signal",
            )
            == expected
        )
