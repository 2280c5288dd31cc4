"""Plans that turn provider responses and raw trades into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import to_epoch
from wickline.operators.bars import build_bars
from wickline.plans.settings import RATE_HISTORY, RUN_DATE
from wickline.schemas import MEASURE_COLUMNS
from wickline.scratch import scratch_path
from wickline.sources import exports, feeds
from wickline.sources.tables import read_table


def _read_pages_and_report_errors(
    spark: SparkSession, tables_dir: str, feed: str
) -> DataFrame:
    pages = read_table(spark, tables_dir, "feed_pages")
    exports.write_report(
        feeds.problem_pages(pages, feed), scratch_path(spark, feed), "problem_pages"
    )
    return pages


def decode_candle_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and deduplicate exchange candles up to the run date. Error and malformed pages are written to a report."""
    return feeds.decode_candles(
        _read_pages_and_report_errors(spark, tables_dir, "candles"), RUN_DATE
    )


def decode_trade_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and deduplicate exchange trades. Error and malformed pages are written to a report."""
    return feeds.decode_trades(
        _read_pages_and_report_errors(spark, tables_dir, "trades")
    )


def decode_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the daily history from both providers into one table."""
    return feeds.decode_daily(
        read_table(spark, tables_dir, "feed_pages"), *RATE_HISTORY
    )


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest rate for each currency and commodity as JSON, then read it back."""
    quotes = feeds.decode_quotes(read_table(spark, tables_dir, "feed_pages"))
    path = scratch_path(spark, "quotes")
    exports.write_json(quotes, path)
    return spark.read.schema(quotes.schema).json(path)


def feed_page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the valid, error and malformed pages per provider and feed."""
    pages_by_status = feeds.classify_pages(
        read_table(spark, tables_dir, "feed_pages")
    ).groupBy("source", "feed", "status")
    return pages_by_status.agg(
        F.count("*").alias("pages"), F.max("fetched_at").alias("last_fetched_at")
    )


def trades_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each symbol's trades before the run date into 15-minute bars."""
    bars = build_bars(read_table(spark, tables_dir, "trades"), before=RUN_DATE)
    return bars.select(
        "symbol", "datetime", to_epoch("datetime").alias("timestamp"), *MEASURE_COLUMNS
    )
