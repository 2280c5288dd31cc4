"""Split a corpus into ordered shards of nearly equal size, using only built-in Spark functions.

A global running total would send every row through a single task. Instead, rows are range-partitioned by id. Prefix
sums of the partition totals give each partition's starting byte offset, and a window within the partition adds the
local running total. A row's partition depends only on its id, so recomputing any stage gives the same shards.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.scratch import materialize

# Bytes per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16
# These two bound the data collected to the driver. Past the limit, partitions grow and their windows spill to disk.
MAX_PARTITIONS = 2**15
IDS_PER_BOUNDARY = 32


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements less than or equal to `value` using binary search. Returns 0 for null."""
    values_col = _array_literal(sorted_values)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        _array_literal(steps).cast("array<int>"),
        F.lit(0),
        lambda count, step: F.when(
            F.get(values_col, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


@dataclass(frozen=True)
class PrefixSums:
    """Id range partitions, with the row and byte counts preceding each one. The last entries are the grand totals."""

    boundaries: list[int]
    rows_before: list[int]
    bytes_before: list[int]

    @classmethod
    def measure(cls, sizes_df: DataFrame, rows_per_partition: int) -> PrefixSums:
        """Compute exact prefix sums per partition. Boundaries come from an id sample and only affect load balancing."""
        num_rows = sizes_df.count()
        min_partitions = int(
            sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = IDS_PER_BOUNDARY * min(
            max(min_partitions, math.ceil(num_rows / rows_per_partition)),
            MAX_PARTITIONS,
        )
        sample_df = (
            sizes_df.select("doc_id")
            .dropna()
            .filter(
                F.pmod(F.xxhash64("doc_id"), max(math.ceil(num_rows / sample_size), 1))
                == 0
            )
        )
        sampled_ids = sorted(
            row.doc_id for row in sample_df.distinct().limit(2 * sample_size).collect()
        )
        boundaries = sampled_ids[IDS_PER_BOUNDARY::IDS_PER_BOUNDARY]

        row_counts = [0] * (len(boundaries) + 1)
        byte_counts = [0] * (len(boundaries) + 1)
        totals_df = sizes_df.groupBy(_bisect_right(boundaries, F.col("doc_id"))).agg(
            F.count("*"), F.sum("size")
        )
        for partition, row_count, byte_count in totals_df.collect():
            row_counts[partition], byte_counts[partition] = row_count, byte_count
        return cls(
            boundaries, [0, *accumulate(row_counts)], [0, *accumulate(byte_counts)]
        )

    def cut(self, df: DataFrame, num_shards: int, *tie_breakers: str) -> DataFrame:
        """Add a `shard` column, and a `slot` column holding the zero-based global row number."""
        partition_col = f"partition_{uuid.uuid4().hex}"
        partition = F.col(partition_col)
        size = F.col("size")
        window = (
            Window.partitionBy(partition_col)
            .orderBy("doc_id", "size", *tie_breakers)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end_offset = _array_literal(self.bytes_before)[partition] + F.sum(size).over(
            window
        )
        # Assign each row to the shard containing its midpoint byte. Decimals keep the product exact at any size.
        twice_midpoint = (2 * end_offset - size).cast("decimal(20, 0)")
        shard = F.call_function(
            "div", twice_midpoint * num_shards, F.lit(2 * max(self.bytes_before[-1], 1))
        )
        slot = (
            _array_literal(self.rows_before)[partition]
            + F.row_number().over(window)
            - 1
        )
        partitioned_df = df.withColumn(
            partition_col, _bisect_right(self.boundaries, F.col("doc_id"))
        )
        return partitioned_df.withColumns(
            {"shard": shard.cast("int"), "slot": slot}
        ).drop(partition_col)


def assign_shards(
    docs: DataFrame, num_shards: int, rows_per_partition: int = 100_000
) -> DataFrame:
    """Add `size`, `text_crc32`, `shard` and `slot` to every document, replacing any columns with those names.

    Shards are numbered from 0 in `doc_id` order, and slots are numbered from 0 within each shard. `size` is the UTF-8
    length of the text plus `RECORD_OVERHEAD`. A shard's size differs from the mean by at most the size of the largest
    document, so a document larger than a shard can leave an adjacent shard empty. The documents are shuffled once.

    A null text has zero bytes and checksum 0. Null ids sort first. Duplicate rows each get their own slot, and rows
    with the same id are ordered by size and checksum. Identical texts with different ids are not co-located. Empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    sized_docs = docs.withColumns(
        {
            "size": F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD,
            "text_crc32": F.crc32(text_bytes),
        }
    )
    sizes_df = materialize(
        sized_docs.select(F.col("doc_id").cast("long"), "size"), "sizes"
    )
    prefix_sums = PrefixSums.measure(sizes_df, rows_per_partition)

    shard_offsets = dict(
        prefix_sums.cut(sizes_df, num_shards)
        .groupBy("shard")
        .agg(F.min("slot"))
        .collect()
    )
    shard_offset = _array_literal(
        [shard_offsets.get(shard, 0) for shard in range(num_shards)]
    )[F.col("shard")]
    return prefix_sums.cut(sized_docs, num_shards, "text_crc32").withColumn(
        "slot", F.col("slot") - shard_offset
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write `assign_shards` output to a new Parquet table partitioned by shard. Many tasks can write to one shard."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
