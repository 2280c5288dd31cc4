"""A merge-on-read table for streaming upserts, where each micro-batch writes only its changed rows.

Batches are written round-robin to a fixed number of delta slots, so a replayed batch overwrites only its own output.
Before the slots are reused, the deltas are compacted into the base table, rewriting only the affected partitions.
A read therefore deduplicates a bounded number of deltas, no matter how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.operators.rows import first_row_per_key
from wickline.schemas import Schema, conform, to_ddl, empty
from wickline.sources.replacement import BucketedTable

DEFAULT_DELTA_SLOTS = 16


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per key, stored as a base table (`settled`) plus deltas.

    `shelf` is the base table's partition expression. `shelf` and `slots` must not change once the table exists.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    shelf: Column
    slots: int = DEFAULT_DELTA_SLOTS

    @property
    def settled(self) -> BucketedTable:
        return BucketedTable(
            self.spark,
            f"{self.path}/settled",
            f"{self.path}/staging",
            self.schema,
            self.shelf,
        )

    def _slot(self, batch: int) -> str:
        return f"/revisions/{batch % self.slots}"

    def _recent(self, without: int | None = None) -> DataFrame:
        delta_paths = files.matches(self.spark, f"{self.path}/revisions/*")
        if not (
            delta_paths := [
                path
                for path in delta_paths
                if without is None or not path.endswith(self._slot(without))
            ]
        ):
            return empty(self.spark, self.schema)
        deltas = self.spark.read.schema(
            to_ddl({**self.schema, "batch": "bigint"})
        ).parquet(*delta_paths)
        return first_row_per_key(deltas, self.keys, [F.desc("batch")]).drop("batch")

    def _revised(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        return deltas.unionByName(base.join(deltas, list(self.keys), "anti"))

    def read(self) -> DataFrame:
        return self._revised(self.settled.rows(), self._recent())

    def read_for(self, batch: int) -> DataFrame:
        """Read the table as input to `batch`. If the batch is a replay, some rows may already include its updates."""
        self.settled.undo_unfinished()
        return self._revised(self.settled.rows(), self._recent(without=batch))

    def write(self, updates: DataFrame, batch: int) -> None:
        batch_delta = conform(updates, self.schema).withColumn(
            "batch", F.lit(batch).cast("bigint")
        )
        batch_delta.write.mode("overwrite").parquet(self.path + self._slot(batch))
        if (batch + 1) % self.slots == 0:
            deltas = self._recent()
            self.settled.rewrite(deltas, lambda base: self._revised(base, deltas))
