"""Helpers for running vectorized kernels over a DataFrame's text column in cache-sized Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm import ragged
from wickline.llm.texts import TextBatch

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]

# Task memory scales with this size or the task's longest text, whichever is greater. Texts are never split or truncated.
BATCH_BYTES = 2**20
# Per-row overhead added to the text size, which bounds the row count of a batch of very short texts.
ROW_OVERHEAD_BYTES = 512

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value with its class definitions. Return a loader that gives a fresh copy per call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * BATCH_BYTES))


def slice_texts_by_bytes(
    strings: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return ragged.batch_slices(
        pc.binary_length(strings).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        batch_bytes,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `kernel` once per task. It takes the task's Arrow batches and yields lists of columns matching `schema`."""
    _limit_arrow_batch_bytes(df.sparkSession)
    load_kernel = broadcast_value(df.sparkSession, kernel)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in load_kernel()(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, TextBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call `kernel` on each batch of rows and their `text`. It returns columns of any length matching `schema`."""

    def run(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], batch_bytes):
                yield kernel(batch[row_slice], TextBatch(batch["text"][row_slice]))

    return map_batches(df, run, schema)


def apply_text_udf(
    spark: SparkSession, kernel: Callable[[TextBatch], pa.Array], result_type: str
) -> Column:
    """Return a column that applies `kernel` to `text` as an Arrow UDF. The other columns never leave the JVM."""
    _limit_arrow_batch_bytes(spark)
    load_kernel = broadcast_value(spark, kernel)

    @F.arrow_udf(result_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_kernel = load_kernel()
        for strings in batches:
            for row_slice in slice_texts_by_bytes(strings):
                yield task_kernel(TextBatch(strings[row_slice]))

    return run(F.col("text").cast("string"))
