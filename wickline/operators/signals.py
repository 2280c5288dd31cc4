"""Trading rules. Each adds `signal`, the position held after the bar: 1 long, 0 cash, -1 short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import compare_with_tolerance, round_to_decimals
from wickline.operators import indicators
from wickline.operators.layout import LayoutOrKeys, Layout, by_series


@by_series
def rsi_trend(
    closes: DataFrame,
    by: Layout,
    short: int = 50,
    long: int = 200,
    rsi_length: int = 2,
    buy: float = 30,
    sell: float = 80,
) -> DataFrame:
    """Go long when RSI is below `buy` in an uptrend, and short when it is above `sell` in a downtrend.

    The trend is up when the short moving average is above the long one, and down when it is below.
    Also adds `position_change`. RSI is rounded to six decimals first, so that floating-point error
    cannot push a value that equals a threshold to either side of it.
    """
    blocks = indicators.with_changes(
        by.split(closes, before=max(short, long, rsi_length + 1))
    )
    blocks = indicators.with_rsi(
        indicators.with_moving_averages(blocks, {"_short": short, "_long": long}),
        rsi_length,
    )
    blocks = blocks.add(
        _trend=compare_with_tolerance("_short", "_long"),
        _rsi=round_to_decimals("rsi", 6),
    )
    signal_sql = f"CASE WHEN _trend > 0 AND _rsi < {buy} THEN 1 WHEN _trend < 0 AND _rsi > {sell} THEN -1 ELSE 0 END"
    position_change = F.col("signal") - F.lag("signal").over(blocks.window)
    blocks = blocks.add(signal=F.expr(signal_sql)).add(position_change=position_change)
    return blocks.merge().select(*closes.columns, "signal", "position_change")


@by_series
def trix_wave_variants(closes: DataFrame, by: Layout, span: int = 14) -> DataFrame:
    """Compute both variants of `trix_wave` in one pass, as the columns `looking_ahead` and `causal`."""
    blocks = by.split(closes, before=indicators.ema_warmup_rows(span) + 2, after=1)
    window = blocks.window
    variants = ["looking_ahead", "causal"]
    blocks = indicators.with_trix(blocks, span).add(
        _gap=round_to_decimals(F.expr("trix - trix_signal"), 9)
    )
    blocks = blocks.add(
        _cross=indicators.crossing("_gap", window),
        _wave=indicators.turning_point("close", window),
    )
    signal_sql = f"""CASE
        WHEN _cross = '{indicators.UP}' AND _wave = '{indicators.TROUGH}' THEN 1
        WHEN _cross = '{indicators.DOWN}' AND _wave = '{indicators.PEAK}' THEN 0
    END"""
    blocks = blocks.add(looking_ahead=F.expr(signal_sql)).add(
        causal=F.lag("looking_ahead").over(window)
    )
    return (
        blocks.filled(variants)
        .merge()
        .select(*closes.columns, *variants)
        .fillna(0, variants)
    )


def trix_wave(
    closes: DataFrame, by: LayoutOrKeys, *, causal: bool, span: int = 14
) -> DataFrame:
    """Go long when TRIX crosses above its signal line at a trough, and exit when it crosses below at a peak.

    A turning point is only confirmed one bar later, so `causal` delays signals by one bar. Without it the rule
    has look-ahead bias and profits on the first bar of every trade, which is why `causal` has no default.
    """
    signal = F.col("causal" if causal else "looking_ahead").alias("signal")
    return trix_wave_variants(closes, by, span).select(*closes.columns, signal)


@by_series
def direction(forecasts: DataFrame, by: Layout, column: str = "predicted") -> DataFrame:
    """Go long whenever the forecast is above the previous one. Each series' first row has no signal and is dropped."""
    blocks = by.split(forecasts, before=1)
    is_rising = F.col(column) > F.lag(column).over(blocks.window)
    blocks = blocks.add(
        signal=F.when(is_rising, 1).otherwise(0),
        _previous=F.lag("datetime").over(blocks.window),
    )
    return blocks.merge().filter("_previous IS NOT NULL").drop("_previous")
