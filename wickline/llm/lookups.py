"""Helpers for joining narrow, materialized lookup tables to a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.scratch import materialize

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width columns if it has at most `BROADCAST_ROWS` rows.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup_df) if lookup_df.count() <= BROADCAST_ROWS else lookup_df


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded_df`, with all columns. The join is null-safe."""
    excluded_ids = broadcast_if_small(
        materialize(excluded_df.select("doc_id"), "unwanted")
    )
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
