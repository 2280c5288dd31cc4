"""Replay of historical data through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_NUM_BATCHES = 3


def _assign_batch(
    history: DataFrame, arrival_order: Column, num_batches: int
) -> Column:
    min_arrival, max_arrival = (
        bound or 0
        for bound in history.agg(F.min(arrival_order), F.max(arrival_order)).first()
    )
    return F.floor(
        (F.coalesce(arrival_order, F.lit(min_arrival)) - min_arrival)
        / (max_arrival - min_arrival + 1)
        * num_batches
    )


def compute_max_lag(
    history: DataFrame,
    arrival_order: Column,
    time_col: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> timedelta:
    """Return the maximum lag of any replayed row behind the latest event time in the preceding batches."""
    event_time = F.unix_micros(time_col)
    batch_index = _assign_batch(history, arrival_order, num_batches)
    time_ranges = sorted(
        history.groupBy(batch_index).agg(F.min(event_time), F.max(event_time)).collect()
    )
    running_max = accumulate((max_time for _, _, max_time in time_ranges), max)
    return timedelta(
        microseconds=max(
            [
                0,
                *(
                    prev_max - min_time
                    for prev_max, (_, min_time, _) in zip(running_max, time_ranges[1:])
                ),
            ]
        )
    )


def replay(
    history: DataFrame,
    arrival_order: Column,
    input_path: str,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Append all rows to `input_path` in batches, running the stream to completion after each batch.

    Batches are equal-width ranges of the integer column `arrival_order`; rows where it is null go in the first batch.
    `start_query` starts the stream, which resumes from its checkpoint each time.
    """
    batch_index = _assign_batch(history, arrival_order, num_batches)
    for i in range(num_batches):
        history.filter(batch_index == i).write.mode("append").parquet(input_path)
        start_query().awaitTermination()
