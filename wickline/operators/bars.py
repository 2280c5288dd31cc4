"""Build, filter and downsample price bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null, is_finite, is_valid_price
from wickline.functions.times import (
    QUARTER_HOUR,
    Instant,
    bucket_start,
    to_utc_datetime,
)
from wickline.operators.joins import lookup_join
from wickline.operators.layout import Layout, by_series
from wickline.operators.rows import drop_incomplete, first_row_per_key, preview
from wickline.schemas import INTRADAY, MEASURE_COLUMNS, SERIES_KEYS
from wickline.scratch import materialize

# Deduplication rule for bars: the earliest audit_time wins, with ties broken by the lowest close.
FIRST_STORED_CLOSE = "min(struct(audit_time, close)).close"
# The same rule, applied to the latest bar of a group.
LATEST_CLOSE = "min(struct(-unix_micros(datetime), audit_time, close)).close"
# Buckets with more trades than this are split across tasks to limit skew.
TRADE_ID_RANGE = 2**16


def filter_bars(
    bars: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    symbols: Sequence[str] | None = None,
    frequency: str | None = None,
    closed: str = "both",
) -> DataFrame:
    """Filter bars by time range, symbols and frequency. `closed` is both, left, right or neither."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    bar_time = F.col("datetime")
    if start is not None:
        bars = bars.filter(
            bar_time >= to_utc_datetime(start)
            if closed in ("both", "left")
            else bar_time > to_utc_datetime(start)
        )
    if end is not None:
        bars = bars.filter(
            bar_time <= to_utc_datetime(end)
            if closed in ("both", "right")
            else bar_time < to_utc_datetime(end)
        )
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(*symbols))
    return bars if frequency is None else bars.filter(F.col("frequency") == frequency)


def drop_intraday_commodities(bars: DataFrame) -> DataFrame:
    """Drop 15-minute commodity bars, which cover only a short period; the daily bars are the source of truth."""
    return bars.filter(f"NOT (type = 'commodities' AND frequency = '{INTRADAY}')")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(is_valid_price("price")).select(
        "symbol", "trade_id", "time", "price", "volume"
    )


def bar_aggregates() -> list[Column]:
    """Return the OHLCV and trade count aggregates for a bucket of trades. Trade ids break timestamp ties."""
    sort_key = F.struct("time", "trade_id")
    return [
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.coalesce(F.sum(finite_or_null("volume")), F.lit(0.0)).alias("volume"),
        F.count("*").cast("int").alias("trades"),
    ]


def build_bars(
    trades: DataFrame, step: timedelta = QUARTER_HOUR, before: Instant | None = None
) -> DataFrame:
    """Aggregate deduplicated trades into one bar per symbol and non-empty bucket that starts before `before`.

    Trades are shuffled once, by bucket and id range. Deduplication and partial aggregation reuse that partitioning.
    """
    trades = filter_valid_trades(trades)
    if before is not None:
        before = to_utc_datetime(before)
        # The predicate on the raw time is pushed down to the scan; the one on the bucket is exact.
        trades = trades.filter(
            (F.col("time") < before + step) & (bucket_start("time", step) < before)
        )
    partition_cols = {
        "datetime": bucket_start("time", step),
        "_ids": F.expr(f"trade_id DIV {TRADE_ID_RANGE}"),
    }
    partitioned = trades.withColumns(partition_cols).repartition(
        "symbol", *partition_cols
    )
    return partitioned.distinct().groupBy("symbol", "datetime").agg(*bar_aggregates())


def build_bar_closes(trades: DataFrame, step: timedelta = QUARTER_HOUR) -> DataFrame:
    """Compute only the close of each bar. Duplicates cannot change it, so the deduplication shuffle is skipped."""
    buckets = filter_valid_trades(trades).groupBy(
        "symbol", bucket_start("time", step).alias("datetime")
    )
    return buckets.agg(*bar_aggregates()).select("symbol", "datetime", "close")


def _filter_valid_closes(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bars.filter(is_valid_price("close")).select(
        *keys, "datetime", "audit_time", "close"
    )


def first_stored_closes(
    bars: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Deduplicate to one finite, positive close per series and timestamp, keeping the first one stored."""
    return (
        _filter_valid_closes(bars, keys)
        .groupBy(*keys, "datetime")
        .agg(F.expr(FIRST_STORED_CLOSE).alias("close"))
    )


@by_series
def close_series(bars: DataFrame, by: Layout) -> DataFrame:
    """Return `first_stored_closes`, partitioned so that windows over the same layout need no further shuffle."""
    return first_stored_closes(by.gather(_filter_valid_closes(bars, by.keys)), by.keys)


@by_series
def bucket_closes(
    bars: DataFrame, by: Layout, step: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return each bucket's last valid close with its original timestamp. The latest audit_time wins among duplicates."""
    buckets = by.gather(_filter_valid_closes(bars, by.keys)).groupBy(
        *by.keys, bucket_start("datetime", step)
    )
    last_bars = buckets.agg(
        F.max(F.struct("datetime", "audit_time", "close")).alias("last")
    )
    return last_bars.select(*by.keys, "last.datetime", "last.close")


def daily_closes(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the last valid close per series and UTC date."""
    by_date = _filter_valid_closes(bars, keys).groupBy(
        *keys, F.to_date("datetime").alias("date")
    )
    return by_date.agg(F.expr(LATEST_CLOSE).alias("close"))


def latest_closes(bars: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest `n` closes per series, with `position` 1 for the most recent.

    They fall within the series' last `n` trading days, so the rest of the history is never shuffled.
    """
    valid_closes = _filter_valid_closes(bars, keys)
    trading_days = valid_closes.select(
        *keys, F.to_date("datetime").alias("date")
    ).distinct()
    cutoffs = (
        preview(trading_days, keys, n, tail=True, order="date")
        .groupBy(*keys)
        .agg(F.min("date").alias("since"))
    )
    recent = lookup_join(valid_closes, materialize(cutoffs, "starts"), keys).filter(
        "datetime >= since"
    )
    return preview(first_stored_closes(recent, keys), keys, n, tail=True).select(
        *keys, "position", "datetime", "close"
    )


def last_bar_of_day(
    bars: DataFrame, keys: Sequence[str] = ("symbol", "base_currency")
) -> DataFrame:
    """Return the last bar per key and date with all its columns, without validating prices."""
    order = [
        F.desc("datetime"),
        "audit_time",
        F.asc_nulls_last("close"),
        "frequency",
        "type",
    ]
    return first_row_per_key(bars, [*keys, "date"], order)


def resample_last(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    columns: Sequence[str] = MEASURE_COLUMNS,
    step: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Resample bars to a fixed interval using each column's last finite value. Incomplete buckets are dropped."""
    last_values = (
        F.max(F.when(is_finite(name), F.struct("datetime", "audit_time", name)))[
            name
        ].alias(name)
        for name in columns
    )
    buckets = bars.filter("datetime IS NOT NULL").groupBy(
        *keys, bucket_start("datetime", step).alias("_bucket")
    )
    return drop_incomplete(buckets.agg(*last_values), columns).withColumnRenamed(
        "_bucket", "datetime"
    )
