"""Streaming aggregation of trades into bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import QUARTER_HOUR, microseconds
from wickline.operators.bars import bar_aggregates, filter_valid_trades
from wickline.schemas import MEASURE_COLUMNS, SILVER, TRADES
from wickline.session import setting
from wickline.streaming import read_input_stream, start
from wickline.streaming.revisions import DEFAULT_DELTA_SLOTS, MergeOnReadTable

BARS = {name: SILVER[name] for name in ("symbol", "datetime", *MEASURE_COLUMNS)}


def _open_bar_table(
    spark: SparkSession, path: str, num_slots: int = DEFAULT_DELTA_SLOTS
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        BARS,
        ("symbol", "datetime"),
        F.unix_date(F.to_date("datetime")),
        num_slots,
    )


def _format_interval(duration: timedelta) -> str:
    return f"{microseconds(duration)} microseconds"


def stream_bars(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    checkpoint_path: str,
    lateness: timedelta,
    bar_interval: timedelta = QUARTER_HOUR,
    every: str | None = None,
    state_partitions: int | None = None,
    compact_every: int = DEFAULT_DELTA_SLOTS,
) -> StreamingQuery:
    """Aggregate deduplicated trades into a bar table. Trades more than `lateness` late may be dropped.

    Each micro-batch upserts the bars it changed, so open windows are visible immediately. Every `compact_every` batches
    the deltas are compacted into daily partitions. Read the table with `read_current_bars`.

    The state store holds every trade ID within `lateness`, in `state_partitions` partitions (one per core by default).
    The partition count is fixed the first time the query starts with a given checkpoint.
    """
    trades = filter_valid_trades(
        read_input_stream(spark, input_path, TRADES)
    ).withWatermark("time", _format_interval(lateness))
    deduplicated = trades.dropDuplicates(["symbol", "trade_id", "time"])
    windowed = deduplicated.groupBy(
        "symbol", F.window("time", _format_interval(bar_interval))
    )
    bars = windowed.agg(*bar_aggregates()).select(
        "symbol", F.col("window.start").alias("datetime"), *MEASURE_COLUMNS
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        _open_bar_table(updates.sparkSession, table_path, compact_every).write(
            updates, batch_id
        )

    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(state_partitions or spark.sparkContext.defaultParallelism),
    ):
        return start(bars, upsert_batch, checkpoint_path, every)


def read_current_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest version of each bar."""
    return _open_bar_table(spark, table_path).read()
