"""Technical indicators computed over the full history of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import indicators
from wickline.operators.bars import close_series
from wickline.operators.layout import chain_operators
from wickline.schemas import SERIES_KEYS
from wickline.sources.tables import read_table


def moving_averages_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute price changes, the 14-, 50- and 200-bar moving averages and the 2-bar RSI for each bar."""
    return chain_operators(
        read_table(spark, tables_dir, "silver_bars"),
        SERIES_KEYS,
        close_series,
        indicators.momentum,
    )


def trix_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the 14-bar EMA, TRIX and its signal line for each bar."""
    return chain_operators(
        read_table(spark, tables_dir, "silver_bars"),
        SERIES_KEYS,
        close_series,
        indicators.trix,
    )


def turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return local peaks and troughs with the time each was confirmed."""
    return chain_operators(
        read_table(spark, tables_dir, "silver_bars"),
        SERIES_KEYS,
        close_series,
        indicators.peaks_and_troughs,
    )


def average_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the bars where the 50-bar moving average crosses the 200-bar moving average."""
    crossovers = chain_operators(
        read_table(spark, tables_dir, "silver_bars"),
        SERIES_KEYS,
        close_series,
        indicators.crossovers,
    )
    return crossovers.select(*SERIES_KEYS, "datetime", "direction", "sma_50", "sma_200")
