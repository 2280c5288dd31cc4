"""Task count scales with the number of series while task size stays bounded. The test bars are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from support import bar_time, physical_plan, silver_bar, table, collect_tuples

from wickline.jobs import maintenance
from wickline.operators import quality
from wickline.operators.layout import BLOCK_ROWS_SETTING, Layout
from wickline.schemas import SERIES_KEYS, SILVER
from wickline.session import setting


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with setting(spark, BLOCK_ROWS_SETTING, "10"):
        yield


def bars(spark, num_symbols):
    return table(
        spark,
        SILVER,
        [
            silver_bar(f"S{s}", bar_time(i), float(i))
            for s in range(num_symbols)
            for i in range(9)
        ],
    )


def max_partition_rows(df):
    return max(
        size
        for (size,) in collect_tuples(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    )


@pytest.mark.parametrize("symbols", [60, 240])
def test_gather_keeps_partition_size_bounded(spark, symbols):
    df = bars(spark, symbols)
    assert max_partition_rows(Layout.measure(df, SERIES_KEYS).gather(df)) <= 100


def test_profile_partition_count_scales_with_column_count(spark):
    def count_partitions(*columns):
        plan = physical_plan(quality.profile(bars(spark, 60), SERIES_KEYS, columns))
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert count_partitions("open", "high", "close") == 3 * count_partitions("close")


def test_duplicate_report_filters_to_duplicate_timestamps_before_aggregating(spark):
    duplicates = [
        silver_bar("S1", bar_time(2), close)
        for close in (2.0, None, None, float("nan"), float("nan"))
    ]
    df = bars(spark, 60).union(table(spark, SILVER, duplicates))
    report = quality.duplicates(df, SERIES_KEYS)
    assert (
        re.findall(
            r"^\(\d+\) (Filter|HashAggregate)", physical_plan(report), re.MULTILINE
        )[0]
        == "Filter"
    )
    assert collect_tuples(report, "symbol", "datetime", "copies", "versions") == [
        ("S1", bar_time(2), 6, 3)
    ]


def test_purge_batch_deduplicates_with_bounded_partition_size(spark, lake, monkeypatch):
    original_purge = maintenance.purge
    partition_sizes = []

    def purge_spy(df, condition):
        partition_sizes.append(max_partition_rows(df))
        return original_purge(df, condition)

    monkeypatch.setattr(maintenance, "purge", purge_spy)
    lake.append_silver(bars(spark, 60).union(bars(spark, 2)))
    result = maintenance.purge_batch(
        lake, "silver_t_cryptos", date(2024, 9, 21), date(2024, 1, 1)
    )
    assert (
        result.counts == {"before": 558, "matched": 0, "after": 540}
        and max(partition_sizes) <= 100
    )
