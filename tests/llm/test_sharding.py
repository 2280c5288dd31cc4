"""Test shard assignment against a single-process cumulative sum reference."""

import re
import zlib
from collections import Counter

import pytest
from made_up import documents, prose, stored
from support import assert_same_rows, physical_plan, run_sql, collect_tuples

from wickline.llm import plans
from wickline.llm.sharding import assign_shards, write_shards

COLUMNS = ("doc_id", "size", "text_crc32", "shard", "slot")


def expected(rows, num_shards):
    doc_stats = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, text in rows
        for data in [(text or "").encode()]
    ]
    total_bytes = sum(row[1] for row in doc_stats)
    byte_offset = 0
    shard_counts = Counter()
    result = []
    for row in sorted(
        doc_stats, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        shard = (2 * byte_offset + row[1]) * num_shards // (2 * total_bytes)
        result.append((*row, shard, shard_counts[shard]))
        byte_offset, shard_counts[shard] = byte_offset + row[1], shard_counts[shard] + 1
    return Counter(result)


@pytest.mark.parametrize("partition_rows", [40, 10**6])
def test_shard_assignment_is_independent_of_partitioning(spark, partition_rows):
    rows = [(n**3 - 10**7, prose(n, n % 50)) for n in range(900)]
    result_df = assign_shards(documents(spark, rows).repartition(7), 13, partition_rows)
    assert Counter(collect_tuples(result_df, *COLUMNS)) == expected(rows, 13)


def test_assign_shards_edge_cases(spark):
    rows = [
        (None, "b"),
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "é" * 1_000_000),
        (4, "x"),
        (4, "x"),
        (4, "y"),
    ]
    docs_df = documents(spark, rows)
    result_df = assign_shards(docs_df, 40)
    assert Counter(collect_tuples(result_df, *COLUMNS)) == expected(rows, 40)
    assert set(result_df.columns) == {*docs_df.columns, "text_crc32"} and set(
        collect_tuples(result_df, "rank")
    ) == {("own",)}
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(docs_df, 0)


def test_write_shards_partitions_texts_by_shard(spark, tmp_path):
    write_shards(documents(spark, enumerate("abcdef")), str(tmp_path / "shards"), 3)
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards/shard=1"), "slot", "text"
    ) == [(0, "c"), (1, "d")]


def test_plan_matches_reference_sql_without_python_udfs_or_single_partition(
    spark, tables
):
    result_df = plans.byte_balanced_shards(spark, tables)
    assert not re.search("Python|Arrow|SinglePartition", physical_plan(result_df))
    assert_same_rows(
        result_df.drop("text_crc32"),
        run_sql(plans.read_reference_sql("byte_balanced_shards"), tables),
    )
    assert Counter(collect_tuples(result_df, *COLUMNS)) == expected(
        stored(tables, "documents", "doc_id", "text").items(), 40
    )
