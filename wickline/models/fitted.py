"""Shared base class, persistence and Arrow helpers for models stored as one row per series."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline import files
from wickline.sources.exports import safe_overwrite_writer

Records = Iterator[dict[str, Any]]

_METADATA_FILE = "_model.json"
# Approximate size in bytes of each output record batch.
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class FittedModels:
    """One fitted model per key. Saved as Parquet with JSON metadata, so loading never executes serialized code."""

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str]

    def save(self, path: str) -> None:
        safe_overwrite_writer(self.table, path).parquet(path)
        settings = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "table"
        }
        metadata = {
            "kind": type(self).__name__,
            "schema": self.table.schema.toDDL(),
            "settings": settings,
        }
        files.write_text(
            self.table.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        if metadata["kind"] != cls.__name__:
            raise ValueError(f"{path} holds {metadata['kind']}, not {cls.__name__}")
        return cls(
            spark.read.schema(metadata["schema"]).parquet(path), **metadata["settings"]
        )


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to an array of shape (rows, columns), with nulls as NaN."""
    return (
        np.array([table[name].to_numpy() for name in columns], float)
        .reshape(len(columns), table.num_rows)
        .T
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key to use every core. Spark sizes partitions by bytes, which underestimates the cost of fitting."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group and add the group key to every output record. Each group must fit in memory."""
    keys = list(keys)
    output_schema = StructType(
        df.select(*keys).schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        key = group.select(keys).slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist(
            [key | record for record in func(group)], arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)


def _values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Numeric lists become NumPy arrays, and null lists become empty."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values, end_offsets = (
        column.flatten(),
        np.cumsum(column.value_lengths().fill_null(0)).tolist(),
    )
    values = (
        _values(values)
        if pa.types.is_list(values.type)
        else values.to_numpy(zero_copy_only=False)
    )
    return [values[start:end] for start, end in zip([0, *end_offsets], end_offsets)]


def apply_per_partition(
    df: DataFrame, func: Callable[[Records], Records], schema: str
) -> DataFrame:
    """Stream each partition through `func`, for rows with large arrays. Input and output both need a `key` column."""
    output_schema = StructType([df.schema["key"], *StructType.fromDDL(schema).fields])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_records = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*map(_values, batch.columns))
        )
        buffer, buffered_bytes = [], 0
        for record in func(input_records):
            buffer.append(record)
            buffered_bytes += sum(
                getattr(value, "nbytes", 8) for value in record.values()
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)
