"""Build feature panels by joining each target series to the closes of a fixed list of predictor symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import has_min_distinct, is_valid_price
from wickline.operators.blocks import FORWARD, Blocks
from wickline.operators.calendars import daily_layout, fill_backward, fill_missing_dates
from wickline.operators.layout import Layout, by_series


def close_column(symbol: str) -> str:
    return f"{symbol.lower()}_close"


def _pivot(
    bars: DataFrame, symbols: Sequence[str], group_key: Column, sort_key: Column
) -> DataFrame:
    """Deduplicate and pivot from long to wide in one aggregation, keeping the close with the lowest `sort_key`."""
    valid_bars = bars.filter(is_valid_price("close") & F.col("symbol").isin(*symbols))
    close_exprs = (
        F.min(F.when(F.col("symbol") == symbol, sort_key))["close"].alias(
            close_column(symbol)
        )
        for symbol in symbols
    )
    return valid_bars.groupBy(group_key).agg(*close_exprs)


def pivot_closes(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot to one row per datetime and one close column per symbol.

    Duplicates are resolved by earliest `audit_time`, then lowest close.
    """
    return _pivot(bars, symbols, F.col("datetime"), F.struct("audit_time", "close"))


def pivot_daily_closes(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot to one row per date on which any symbol has a close, using each symbol's last close of that date."""
    latest_first = F.expr("struct(-unix_micros(datetime), audit_time, close)")
    return _pivot(bars, symbols, F.to_date("datetime").alias("date"), latest_first)


def _with_label(blocks: Blocks, horizon: int) -> Blocks:
    return blocks.add(label=F.lead("close", horizon).over(blocks.window))


@by_series
def lead_label(closes: DataFrame, by: Layout, horizon: int = 1) -> DataFrame:
    """Add `label`, the close `horizon` rows ahead, and drop rows where it is null."""
    return (
        _with_label(by.split(closes, after=horizon), horizon)
        .merge()
        .filter("label IS NOT NULL")
    )


@by_series
def align(
    closes: DataFrame,
    by: Layout,
    predictors: DataFrame,
    fill: Sequence[str] = (FORWARD,),
    horizon: int = 0,
) -> DataFrame:
    """Left join pivoted predictor closes to the target bars on exact datetime and fill missing values.

    Nulls are filled from matched rows of the same target series, applying the directions in `fill` in order. Backward
    fill introduces look-ahead bias, so it is not the default. A nonzero `horizon` adds a label as in `lead_label`.
    """
    blocks = by.split(closes.join(predictors, "datetime", "left"), after=horizon)
    predictor_cols = predictors.drop("datetime").columns
    if not horizon:
        return blocks.filled(predictor_cols, fill).merge()
    return (
        _with_label(blocks, horizon)
        .filled(predictor_cols, fill)
        .merge()
        .filter("label IS NOT NULL")
    )


def align_daily(
    closes: DataFrame, keys: Sequence[str], predictors: DataFrame
) -> DataFrame:
    """Join each target's daily close, as `label`, to the predictor dates in its date range and backward-fill nulls."""
    labels = fill_missing_dates(closes, keys, ["close"]).selectExpr(
        *keys, "date", "close AS label"
    )
    value_cols = ["label", *predictors.drop("date").columns]
    panel = labels.join(predictors, "date").select(*keys, "date", *value_cols)
    return fill_backward(panel, daily_layout(panel, keys), value_cols, "date")


def trainable_series(
    panel: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    min_rows: int = 100,
    min_distinct: int = 20,
) -> DataFrame:
    """Return the keys of series with enough rows, and enough distinct values in every column, to fit a model."""
    is_trainable = F.count("*") >= min_rows
    for name in columns:
        is_trainable &= has_min_distinct(name, min_distinct)
    return (
        panel.groupBy(*keys)
        .agg(is_trainable.alias("_enough"))
        .filter("_enough")
        .drop("_enough")
    )
