"""Streaming plans that replay the input tables in several batches, restarting the query after each batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs.maintenance import import_tables
from wickline.operators.coverage import filter_after_watermark
from wickline.plans.settings import RUN_DATE
from wickline.schemas import SILVER
from wickline.scratch import scratch_path
from wickline.sources.lake import Lake
from wickline.sources.tables import read_table
from wickline.streaming.bars import read_current_bars, stream_bars
from wickline.streaming.equity import read_current_accounts, stream_accounts
from wickline.streaming.promotion import starting_marks, stream_promotion
from wickline.streaming.replay import compute_max_lag, replay


def _create_stream_paths(spark: SparkSession) -> list[str]:
    return [scratch_path(spark, label) for label in ("inbox", "output", "checkpoint")]


def stream_trade_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Stream trades in arrival order into 15-minute bars. The watermark delay just exceeds the max lag, so no trade is dropped."""
    trades, (input_path, output_path, checkpoint) = read_table(
        spark, tables, "trades"
    ), _create_stream_paths(spark)
    arrival_order = F.col("_metadata.row_index")
    watermark_delay = compute_max_lag(trades, arrival_order, "time") + timedelta(
        seconds=1
    )
    replay(
        trades,
        arrival_order,
        input_path,
        lambda: stream_bars(
            spark, input_path, output_path, checkpoint, watermark_delay
        ),
    )
    return read_current_bars(spark, output_path)


def stream_promote_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Stream bronze loads in load-date order and return the bars promoted to silver."""
    bronze, (input_path, lake_root, checkpoint) = read_table(
        spark, tables, "bronze_bars"
    ), _create_stream_paths(spark)
    lake = import_tables(
        Lake(spark, lake_root), silver=read_table(spark, tables, "silver_bars")
    )
    replay(
        bronze,
        F.unix_date("load_date"),
        input_path,
        lambda: stream_promotion(lake, input_path, checkpoint, RUN_DATE),
    )
    # Prune partitions for earlier years, which cannot contain any newly promoted bars.
    first_year = bronze.agg(F.year(F.min("datetime"))).first()[0]
    written_today = lake.silver().filter(
        (F.col("year") >= first_year) & (F.col("audit_time") == RUN_DATE)
    )
    return filter_after_watermark(
        written_today, starting_marks(lake, checkpoint)
    ).select(*SILVER)


def stream_equity(spark: SparkSession, tables: str) -> DataFrame:
    """Stream signals in event-time order and return each run's balance, peak and maximum drawdown."""
    signals, (input_path, output_path, checkpoint) = read_table(
        spark, tables, "model_signals"
    ), _create_stream_paths(spark)
    replay(
        signals,
        F.unix_seconds("datetime"),
        input_path,
        lambda: stream_accounts(spark, input_path, output_path, checkpoint),
    )
    return read_current_accounts(spark, output_path)
