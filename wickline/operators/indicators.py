"""Technical indicators over DataFrames with one row per series and datetime.

Window frames are row-based, so time gaps are ignored. The `with_` functions operate on `Blocks` and are shared with
the trading rules; the `@by_series` operators take and return DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.numbers import (
    compare_with_tolerance,
    zero_if_negligible,
    is_finite,
    total,
)
from wickline.operators.blocks import Blocks
from wickline.operators.layout import Layout, by_series
from wickline.schemas import extend_schema

PEAK, TROUGH = "Peak", "Trough"
UP, DOWN = "up", "down"

# Up to this frame length, a direct sliding sum is cheaper than combining partial sums.
MAX_SHORT_FRAME_ROWS = 20
# EMA weights this small have no effect at double precision.
NEGLIGIBLE_WEIGHT = 1e-300


def with_changes(blocks: Blocks, column: str = "close") -> Blocks:
    """Add `change` and `pct_change` relative to the previous row."""
    previous = F.lag(column).over(blocks.window)
    change = F.col(column) - previous
    return blocks.add(change=change, pct_change=F.try_divide(100 * change, previous))


def with_moving_averages(
    blocks: Blocks, lengths: Mapping[str, int], column: str = "close"
) -> Blocks:
    """Add a simple moving average for each column name and length in `lengths`, null until its frame is full.

    Spark recomputes a sliding frame's sum for every row, so long frames are built from lagged copies of
    one short partial sum. This avoids the precision loss of subtracting cumulative sums.
    """
    window = blocks.window
    stride = max(MAX_SHORT_FRAME_ROWS // 2, math.isqrt(2 * max(lengths.values())))

    def frame_sum(length: int, offset: int = 0) -> Column:
        frame = window.rowsBetween(1 - length - offset, -offset)
        return F.when(F.count(column).over(frame) == length, F.sum(column).over(frame))

    def moving_average(length: int) -> Column:
        if length <= max(MAX_SHORT_FRAME_ROWS, stride):
            return frame_sum(length) / length
        num_strides, remainder = divmod(length, stride)
        partial_sums = [
            F.col("_part"),
            *(F.lag("_part", stride * i).over(window) for i in range(1, num_strides)),
        ]
        return (
            total(
                partial_sums
                + ([frame_sum(remainder, num_strides * stride)] if remainder else [])
            )
            / length
        )

    averages = {name: moving_average(length) for name, length in lengths.items()}
    return blocks.add(_part=frame_sum(stride)).add(**averages).drop("_part")


def with_rsi(blocks: Blocks, length: int = 2) -> Blocks:
    """Add `rsi`: gains as a percentage of gains plus losses over the last `length` values of `change`.

    Defaults to 50 when there are no gains or losses.
    """
    frame = blocks.window.rowsBetween(1 - length, 0)
    gains = F.expr("sum(greatest(change, 0D))").over(frame)
    losses = F.expr("sum(greatest(-change, 0D))").over(frame)
    return blocks.add(
        rsi=F.coalesce(F.try_divide(100 * gains, gains + losses), F.lit(50.0))
    )


def turning_point(column: str, window: WindowSpec) -> Column:
    """Return `PEAK` for a strict local maximum, `TROUGH` for a strict local minimum, and null otherwise."""
    value = F.col(column)
    prev_value = F.lag(column).over(window)
    next_value = F.lead(column).over(window)
    return F.when((value > prev_value) & (value > next_value), PEAK).when(
        (value < prev_value) & (value < next_value), TROUGH
    )


def crossing(diff_col: str, window: WindowSpec) -> Column:
    """Return `UP` where `diff_col` goes from negative to positive and `DOWN` for the reverse.

    Moving to or from exactly zero does not count as a crossover.
    """
    current = F.col(diff_col)
    previous = F.lag(diff_col).over(window)
    return F.when((previous < 0) & (current > 0), UP).when(
        (previous > 0) & (current < 0), DOWN
    )


def ema_warmup_rows(span: int) -> int:
    """Return the number of preceding rows that can affect a triple-smoothed EMA and its signal line.

    A block with this many warm-up rows produces the same values as a single pass over the whole series.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    return (
        math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(1 - 2 / (span + 1))) + 4 * span
    )


def _ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, min_periods=span, adjust=False, ignore_na=True).mean()


def _with_recursive_columns(
    blocks: Blocks,
    column: str,
    output_cols: Sequence[str],
    compute: Callable[[pd.Series], Sequence],
) -> Blocks:
    """Add columns that depend on their own previous values, which window functions cannot express."""
    sort_keys = [(name, "ascending") for name in blocks.order]

    def append_columns(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        for name, values in zip(output_cols, compute(block[column].to_pandas())):
            block = block.append_column(
                name, pa.array(values, pa.float64(), from_pandas=True)
            )
        return block

    schema = extend_schema(blocks.rows, dict.fromkeys(output_cols, "double"))
    return blocks.per_block(lambda groups: groups.applyInArrow(append_columns, schema))


def with_trix(blocks: Blocks, span: int = 14, column: str = "close") -> Blocks:
    """Add `ema`, `trix` (percent change of the triple-smoothed EMA) and `trix_signal` (moving average of `trix`)."""

    def compute_trix(values: pd.Series) -> tuple:
        single_ema = _ema(values, span)
        triple_ema = _ema(_ema(single_ema, span), span)
        pct_change = 100 * (triple_ema / triple_ema.shift() - 1)
        return (
            single_ema,
            pct_change,
            np.convolve(pct_change, np.ones(span))[: len(pct_change)] / span,
        )

    return _with_recursive_columns(
        blocks, column, ["ema", "trix", "trix_signal"], compute_trix
    )


@by_series
def changes(closes: DataFrame, by: Layout, column: str = "close") -> DataFrame:
    """Add `change` and `pct_change`."""
    return with_changes(by.split(closes, before=1), column).merge()


@by_series
def moving_averages(
    closes: DataFrame, by: Layout, lengths: Sequence[int], column: str = "close"
) -> DataFrame:
    """Add `sma_<length>` for each length."""
    blocks = by.split(closes, before=max(lengths) - 1)
    return with_moving_averages(
        blocks, {f"sma_{length}": length for length in lengths}, column
    ).merge()


@by_series
def rsi(closes: DataFrame, by: Layout, length: int = 2) -> DataFrame:
    """Add `rsi`, computed from simple rather than smoothed averages."""
    return (
        with_rsi(with_changes(by.split(closes, before=length)), length)
        .merge()
        .select(*closes.columns, "rsi")
    )


@by_series
def momentum(
    closes: DataFrame,
    by: Layout,
    lengths: Sequence[int] = (14, 50, 200),
    rsi_length: int = 2,
) -> DataFrame:
    """Add price changes, moving averages and RSI in a single pass."""
    blocks = with_changes(by.split(closes, before=max(*lengths, rsi_length)))
    return with_rsi(
        with_moving_averages(blocks, {f"sma_{length}": length for length in lengths}),
        rsi_length,
    ).merge()


@by_series
def ema(closes: DataFrame, by: Layout, span: int, column: str = "close") -> DataFrame:
    """Add `ema`, an exponential moving average seeded with the first value.

    It is null before the `span`-th value and is forward-filled across missing values.
    """

    def add_ema(rows: DataFrame) -> DataFrame:
        blocks = by.split(rows, before=ema_warmup_rows(span))
        return _with_recursive_columns(
            blocks, column, ["ema"], lambda values: [_ema(values, span)]
        ).merge()

    if by.all_short:
        return add_ema(closes)
    # The warm-up overlap must contain actual values, so exclude rows with missing values until the EMA is computed.
    has_value = F.coalesce(is_finite(column), F.lit(False))
    with_gaps = add_ema(closes.where(has_value)).unionByName(
        closes.where(~has_value), allowMissingColumns=True
    )
    return by.split(with_gaps).filled(["ema"]).merge()


@by_series
def trix(closes: DataFrame, by: Layout, span: int = 14) -> DataFrame:
    """Add `ema`, `trix` and `trix_signal`."""
    blocks = with_trix(by.split(closes, before=ema_warmup_rows(span)), span)
    return blocks.merge().withColumns(
        {name: zero_if_negligible(name) for name in ("trix", "trix_signal")}
    )


@by_series
def peaks_and_troughs(closes: DataFrame, by: Layout) -> DataFrame:
    """Return the bars that are local extrema, with `pattern` and `known_at` (the datetime of the confirming bar)."""
    blocks = by.split(closes, before=1, after=1)
    flagged = blocks.add(
        pattern=turning_point("close", blocks.window),
        known_at=F.lead("datetime").over(blocks.window),
    )
    return flagged.merge().where("pattern IS NOT NULL")


@by_series
def crossovers(
    closes: DataFrame, by: Layout, short: int = 50, long: int = 200
) -> DataFrame:
    """Return the bars where the short moving average crosses the long one, with `direction` and both averages."""
    fast_col, slow_col = f"sma_{short}", f"sma_{long}"
    blocks = with_moving_averages(
        by.split(closes, before=max(short, long)), {fast_col: short, slow_col: long}
    )
    blocks = blocks.add(_side=compare_with_tolerance(fast_col, slow_col)).add(
        direction=crossing("_side", blocks.window)
    )
    return blocks.merge().where("direction IS NOT NULL").drop("_side")
