"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.layout import (
    BROADCAST_ROWS,
    MAX_TASK_BLOCKS,
    LayoutOrKeys,
    Layout,
    configured_block_rows,
    estimated_bytes,
)
from wickline.scratch import materialize

# Tables with an estimated size up to this threshold are broadcast without a row count.
BROADCAST_BYTES = 2**20
# A materialized table within the row limit is broadcast if its size on disk is at most this multiple of the threshold.
MEASURED_SIZE_MULTIPLIER = 32
TILES_PER_TASK = 4


def lookup_join(
    rows: DataFrame, lookup: DataFrame, by: LayoutOrKeys, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table with a few rows per key to a large table.

    A lookup of unknown size is materialized and measured. It is broadcast if it is within the row and byte limits;
    otherwise, hot keys are detected and salted.
    """
    if estimated_bytes(lookup) > BROADCAST_BYTES:
        size_bytes = estimated_bytes(lookup := materialize(lookup, "lookup"))
        if (
            size_bytes > MEASURED_SIZE_MULTIPLIER * BROADCAST_BYTES
            or size_bytes > BROADCAST_BYTES
            and lookup.count() > BROADCAST_ROWS
        ):
            return Layout.of(rows, by).salted_join(rows, lookup, how)
    return rows.join(
        F.broadcast(lookup), list(by.keys if isinstance(by, Layout) else by), how
    )


def filter_new_keys(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `stored`. Expects `rows` to have just been deduplicated by key.

    A left join lets both sides drop duplicates before the shuffle. An anti join would not, because Spark pushes
    it down below the deduplication.
    """
    existing_keys = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return (
        rows.join(existing_keys, list(keys), "left")
        .filter("_stored IS NULL")
        .select(rows.columns)
    )


def fan_out_join(
    rows: DataFrame, recipients: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `rows` to `recipients` when the output may be much larger than both inputs.

    Spark balances joins by input size, which does not reflect the output size here. Each key's output is therefore
    split into tiles, each pairing a chunk of rows with a group of recipients. A chunk is shuffled once per group rather
    than once per recipient, and each tile lands in one task, ready to be written. Both inputs are read twice and
    should be materialized.
    """
    spark, keys = rows.sparkSession, list(keys)
    sides = {"_row": rows, "_recipient": recipients}
    row_counts, recipient_counts = (
        side.groupBy(*keys).agg(F.count("*").alias(name))
        for name, side in sides.items()
    )
    key_counts = materialize(row_counts.join(recipient_counts, keys), "join-sizes")
    output_rows = (
        key_counts.selectExpr("sum(double(_row) * _recipient)").first()[0] or 0
    )

    block_rows = configured_block_rows(spark)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(output_rows / (block_rows * MAX_TASK_BLOCKS)),
    )
    tile_rows = max(block_rows, output_rows // (num_tasks * TILES_PER_TASK))
    chunk_rows = math.ceil(block_rows / TILES_PER_TASK)
    salt_counts = key_counts.selectExpr(
        *keys,
        f"ceil(_row / {chunk_rows}) AS _row_parts",
        f"ceil(least(_row, {chunk_rows}) * _recipient / {tile_rows}D) AS _recipient_parts",
    )

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        hash_salt = F.pmod(F.xxhash64(*columns), f"{side}_parts").alias(side)
        exploded_salt = F.expr(
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}"
        )
        return (
            lookup_join(sides[side], salt_counts, keys)
            .select(*columns, hash_salt, exploded_salt)
            .repartition(num_tasks, *keys, *sides)
        )

    return (
        partition_by_tile("_recipient", "_row")
        .hint("merge")
        .join(partition_by_tile("_row", "_recipient"), [*keys, *sides])
        .drop(*sides)
    )
