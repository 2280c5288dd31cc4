"""Structured Streaming jobs that process new Parquet files in an input directory. Each resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.schemas import Schema, to_ddl
from wickline.scratch import scratch_scope
from wickline.session import configure_session, setting


def read_input_stream(spark: SparkSession, input_dir: str, schema: Schema) -> DataFrame:
    return configure_session(spark).readStream.schema(to_ddl(schema)).parquet(input_dir)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch at `interval` (e.g. "1 minute"). If None, process available data and stop."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_dir)
    )
    # Update mode emits results immediately, so state eviction can wait for the next micro-batch with data.
    with setting(
        stream_df.sparkSession,
        "spark.sql.streaming.noDataMicroBatches.enabled",
        "false",
    ):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
