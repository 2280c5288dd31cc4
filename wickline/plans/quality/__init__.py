"""Data quality checks, profiling and resampling of stored market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.times import timestamp_from_parts
from wickline.operators import bars, quality
from wickline.operators.calendars import fill_missing_dates
from wickline.schemas import SERIES_KEYS
from wickline.sources.tables import read_table


def duplicate_bar_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate bar timestamps and whether their values match."""
    return quality.duplicates(read_table(spark, tables, "silver_bars"), SERIES_KEYS)


def series_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each series' numeric columns: time range, missing values, moments and exact quartiles."""
    return quality.profile(read_table(spark, tables, "silver_bars"))


def trade_profile_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each symbol's trade prices and volumes in a single pass, with approximate quartiles."""
    return quality.quick_profile(
        read_table(spark, tables, "trades"), ["symbol"], ["price", "volume"]
    )


def series_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Report how regularly each series is sampled and since when it has matched its nominal interval."""
    return quality.cadence(read_table(spark, tables, "silver_bars"), SERIES_KEYS)


def resample_last_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Resample crypto bars to fixed 15-minute intervals, using timestamps rebuilt from their date and time columns."""
    cryptos = read_table(spark, tables, "silver_bars").filter("type = 'cryptos'")
    return bars.resample_last(cryptos.withColumn("datetime", timestamp_from_parts()))


def daily_last_bar(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last complete bar per symbol and day, across all asset types."""
    all_bars = read_table(spark, tables, "silver_bars").unionByName(
        read_table(spark, tables, "macro_bars")
    )
    last_bars = bars.last_bar_of_day(bars.drop_intraday_commodities(all_bars))
    return last_bars.select(
        "symbol", "base_currency", "date", "type", "frequency", "datetime", "close"
    )


def daily_calendar_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Reindex every series to a full daily calendar, forward-filling and backward-filling gaps."""
    return fill_missing_dates(
        bars.daily_closes(read_table(spark, tables, "silver_bars")),
        SERIES_KEYS,
        ["close"],
    )


def series_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 15 closes of every series."""
    return bars.latest_closes(read_table(spark, tables, "silver_bars"), SERIES_KEYS, 15)
