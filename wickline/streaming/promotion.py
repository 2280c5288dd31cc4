"""Streaming promotion of bronze bars to silver."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.jobs.maintenance import extend_gold_coverage
from wickline.jobs.promotion import promote_new_bars
from wickline.operators import coverage, refine
from wickline.schemas import BRONZE_BARS, SERIES_KEYS
from wickline.sources.lake import Lake
from wickline.sources.replacement import VersionedTable
from wickline.streaming import read_input_stream, start

WATERMARKS = {**dict.fromkeys(SERIES_KEYS, "string"), "mark": "timestamp"}


def starting_marks(lake: Lake, checkpoint_path: str) -> DataFrame:
    """Return the silver watermarks as of the stream's first start, saving them on the first call.

    The watermarks stay fixed for the lifetime of the checkpoint, so out-of-order bars are still promoted.
    """
    watermark_table = VersionedTable(
        lake.spark, f"{checkpoint_path}/starting_marks", WATERMARKS
    )
    if watermark_table.latest() < 0:
        watermark_table.write(lake.marks(coverage.SILVER), 0)
    return watermark_table.read(0)


def stream_promotion(
    lake: Lake,
    input_path: str,
    checkpoint_path: str,
    run_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new crypto or index bar to silver exactly once and keep gold in sync. Replays are idempotent."""
    starting_marks(lake, checkpoint_path)

    def promote_batch(bronze: DataFrame, batch_id: int) -> None:
        batch_lake = replace(lake, spark=bronze.sparkSession)
        watermarks = starting_marks(batch_lake, checkpoint_path)
        bars = refine.from_bronze_bars(bronze)
        # Update gold from all new bars, not just those written now: a failed attempt may already have written the rest.
        if promote_new_bars(batch_lake, bars, run_date, marks=watermarks).counts["new"]:
            extend_gold_coverage(
                batch_lake,
                coverage.filter_after_watermark(bars, watermarks),
                coverage.SILVER,
            )

    return start(
        read_input_stream(lake.spark, input_path, BRONZE_BARS),
        promote_batch,
        checkpoint_path,
        every,
    )
