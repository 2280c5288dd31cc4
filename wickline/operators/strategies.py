"""End-to-end strategies that turn stored bars and a time range into (series, datetime, close, signal) rows.

Bars are filtered to the time range first, so a strategy's warm-up period falls inside that range.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import (
    QUARTER_HOUR,
    Instant,
    bucket_start,
    to_utc_datetime,
)
from wickline.operators import signals
from wickline.operators.bars import bucket_closes, close_series, filter_bars
from wickline.operators.layout import Layout
from wickline.operators.performance import backtest
from wickline.operators.rows import union_all
from wickline.schemas import SERIES_KEYS, extend_schema


@dataclass(frozen=True)
class MarketData:
    """Input bars for strategies, covering an inclusive time range plus the rest of its last 15-minute bucket."""

    bars: DataFrame
    layout: Layout
    start: Instant
    end: Instant

    @classmethod
    def between(cls, bars: DataFrame, start: Instant, end: Instant) -> MarketData:
        bars = filter_bars(
            bars, start, to_utc_datetime(end) + QUARTER_HOUR, closed="left"
        )
        return cls(bars, Layout.measure(bars, SERIES_KEYS), start, end)

    def run(self, strategy: Strategy, model: Any = None) -> DataFrame:
        """Apply a strategy separately to the small and the large series, and union the results."""
        subsets = self.layout.parts(self.bars)
        return union_all(
            *(
                strategy(replace(self, bars=bars, layout=layout), model)
                for bars, layout in subsets
            )
        )

    def closes(self) -> DataFrame:
        """Return one close per series and stored timestamp in the time range."""
        return close_series(filter_bars(self.bars, end=self.end), self.layout)

    def grid_closes(self) -> DataFrame:
        """Return one close per series and 15-minute bucket that starts in the time range."""
        in_range = bucket_start("datetime").between(
            to_utc_datetime(self.start), to_utc_datetime(self.end)
        )
        return bucket_closes(self.bars.where(in_range), self.layout)


# The second argument is a fitted model, or None for a rule-based strategy.
Strategy = Callable[[MarketData, Any], DataFrame]


def rsi_trend(market: MarketData, model: None = None) -> DataFrame:
    return signals.rsi_trend(market.grid_closes(), market.layout)


def trix_wave(market: MarketData, model: None = None) -> DataFrame:
    return signals.trix_wave(market.closes(), market.layout, causal=False)


def causal_trix_wave(market: MarketData, model: None = None) -> DataFrame:
    return signals.trix_wave(market.closes(), market.layout, causal=True)


def make_pandas_strategy(
    signal_fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    warm_up: int,
    stretch: int = 100_000,
) -> Strategy:
    """Wrap a pandas function that maps time-ordered (datetime, close) rows and a model to (datetime, signal) rows.

    Each series is split into chunks of `stretch` rows, starting at its first row. `signal_fn` is called once per chunk
    with the preceding `warm_up` rows included. It sees no other history, regardless of series length or partitioning.
    """

    def evaluate_chunk(pdf: pd.DataFrame, model: Any) -> pd.DataFrame:
        closes = pdf[["datetime", "close"]].sort_values("datetime", ignore_index=True)
        return pdf[pdf["_own"]].merge(
            signal_fn(closes, model)[["datetime", "signal"]], on="datetime"
        )

    def strategy(market: MarketData, model: Any = None) -> DataFrame:
        closes = market.closes()
        numbered = market.layout.split(closes).numbered("_position", "_n").merge()
        primary_chunk = f"(_position - 1) DIV {stretch}"
        last_chunk = f"(least(_position + {warm_up}, _n) - 1) DIV {stretch}"
        chunked = numbered.withColumn(
            "_stretch", F.expr(f"explode(sequence({primary_chunk}, {last_chunk}))")
        )
        chunked = chunked.selectExpr(
            *closes.columns, "_stretch", f"_stretch = {primary_chunk} AS _own"
        )
        grouped = chunked.groupBy(*market.layout.keys, "_stretch")
        schema = extend_schema(chunked, {"signal": "int"})
        return grouped.applyInPandas(
            lambda pdf: evaluate_chunk(pdf, model), schema
        ).drop("_stretch", "_own")

    return strategy


def _backtest_rules(market: MarketData, model: None = None) -> DataFrame:
    trix_signals = signals.trix_wave_variants(
        market.closes(), market.layout
    ).selectExpr(
        *SERIES_KEYS,
        "datetime",
        "close",
        "stack(2, 'trix', looking_ahead, 'trix_causal', causal) AS (strategy, signal)",
    )
    rsi_results = backtest(rsi_trend(market), market.layout).withColumn(
        "strategy", F.lit("rsi")
    )
    return backtest(trix_signals, market.layout.within("strategy")).unionByName(
        rsi_results
    )


def compare_rules(market: MarketData) -> DataFrame:
    """Backtest the rule-based strategies on every series and add their rank by final balance as `place`."""
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc("final_balance"), "strategy"
    )
    return market.run(_backtest_rules).withColumn(
        "place", F.row_number().over(rank_window)
    )
