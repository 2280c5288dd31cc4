import math
from datetime import date

import pytest
from support import (
    at,
    bar_time,
    collect_column,
    series,
    silver_bar,
    table,
    collect_tuples,
)

from wickline.operators import bars, calendars, panels, quality, rows
from wickline.schemas import MEASURE_COLUMNS, SERIES_KEYS, SILVER

NAN, INF = math.nan, math.inf


def test_aggregates_trades_into_bars(spark):
    trade_rows = [
        (2, "00:00:00", 10.5, 1.0),
        (1, "00:00:00", 10.0, 1.0),
        (3, "00:05:00", 12.0, 2.0),
        (3, "00:05:00", 12.0, 2.0),
        (4, "00:14:59", 9.0, NAN),
        (5, "00:14:59", NAN, 5.0),
        (6, "00:15:00", 11.0, None),
        (7, "00:31:00", 0.0, 1.0),
        (8, "00:50:00", 8.0, 1.0),
        (9, "01:00:00", 7.0, 1.0),
    ]
    trades_df = table(
        spark,
        "symbol string, trade_id bigint, time timestamp, price double, volume double",
        [
            ("A", trade_id, at(f"2024-01-01 {time_str}"), price, volume)
            for trade_id, time_str, price, volume in trade_rows
        ],
    )
    assert collect_tuples(
        bars.build_bars(trades_df, before="2024-01-01 00:46"),
        "datetime",
        *MEASURE_COLUMNS,
    ) == [
        (bar_time(0), 10, 12, 9, 9, 4, 4),
        (bar_time(1), 11, 11, 11, 11, 0, 1),
        (bar_time(3), 8, 8, 8, 8, 1, 1),
    ]
    assert collect_column(bars.build_bar_closes(trades_df), "close") == [9, 11, 8, 7]


@pytest.fixture(scope="module")
def copies(spark):
    earlier_date = date(2024, 2, 1)
    later_date = date(2024, 3, 1)
    bar_rows = [
        (0, 5.0, later_date),
        (0, 7.0, earlier_date),
        (0, 6.0, earlier_date),
        (0, NAN, earlier_date),
        (1, INF, earlier_date),
        (1, 0.0, later_date),
        (2, None, later_date),
    ]
    return table(
        spark,
        SILVER,
        [
            silver_bar("A", bar_time(index), close, audit_time=audit_date)
            for index, close, audit_date in bar_rows
        ],
    )


def test_deduplication_precedence(copies):
    assert collect_tuples(
        bars.close_series(copies, SERIES_KEYS), "datetime", "close"
    ) == [(bar_time(0), 6)]
    assert collect_tuples(bars.bucket_closes(copies, SERIES_KEYS), "close") == [(5,)]
    assert collect_tuples(bars.daily_closes(copies), "close") == [(6,)]
    assert collect_tuples(bars.last_bar_of_day(copies), "datetime", "close") == [
        (bar_time(2), None)
    ]


def test_profile_and_duplicates_handle_null_and_non_finite_values(copies):
    stat_columns = (
        "row_count",
        "missing",
        "infinite",
        "minimum",
        "q25",
        "q50",
        "maximum",
    )
    assert collect_tuples(
        quality.profile(copies, columns=["close", "open"]), *stat_columns
    ) == [
        (7, 2, 1, 0, 3.75, 5.5, 7),
        (7, 7, 0, None, None, None, None),
    ]
    assert collect_tuples(
        quality.duplicates(copies.union(copies), SERIES_KEYS), "copies", "versions"
    ) == [(2, 1), (4, 2), (8, 4)]
    assert collect_tuples(quality.series_counts(copies, ["symbol"])) == [("A", 7)]


def test_resample_takes_last_valid_value_per_column(spark):
    bar_rows = [("00:01", 1.0, 2.0), ("00:07", NAN, 3.0), ("00:20", None, 4.0)]
    silver_df = table(
        spark,
        SILVER,
        [
            silver_bar("A", at(f"2024-01-01 {time_str}"), close, open=open_price)
            for time_str, open_price, close in bar_rows
        ],
    )
    assert collect_tuples(
        bars.resample_last(silver_df, ["symbol"], ["open", "close"])
    ) == [("A", bar_time(0), 1, 3)]


@pytest.mark.parametrize(
    "closed, expected",
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("neither", [2])],
)
def test_filter_bars_respects_interval_bounds(spark, closed, expected):
    bars_df = series(spark, A=[0, 1, 2, 3, 4], B=[9, 9, 9])
    assert (
        collect_column(
            bars.filter_bars(bars_df, bar_time(1), bar_time(3), ["A"], closed=closed),
            "close",
        )
        == expected
    )


def test_fills_missing_dates(spark):
    daily_rows = [
        ("A", date(2024, 2, 28), 1.0),
        ("A", date(2024, 3, 1), 4.0),
        ("B", date(2024, 3, 5), 9.0),
    ]
    filled_df = calendars.fill_missing_dates(
        table(spark, "symbol string, date date, close double", daily_rows),
        ["symbol"],
        ["close"],
    )
    assert [row[2:] for row in collect_tuples(filled_df)] == [
        (1, 1, 1),
        (None, 1, 4),
        (4, 4, 4),
        (9, 9, 9),
    ]


def test_align_does_not_forward_fill_from_unmatched_predictor_timestamps(spark):
    target_df = series(spark, A=[1, 2, None, 3]).dropna()
    index_df = table(
        spark,
        SILVER,
        [silver_bar("Oak", bar_time(1), 5.0), silver_bar("Oak", bar_time(2), 7.0)],
    )
    predictors_df = panels.pivot_closes(index_df, ["Oak", "Elm"])
    assert collect_column(
        panels.align(target_df, ["symbol"], predictors_df), "oak_close"
    ) == [None, 5, 5]
    labelled_df = panels.align(
        target_df, ["symbol"], predictors_df, ("forward", "backward"), horizon=1
    )
    assert collect_tuples(labelled_df, "label", "oak_close", "elm_close") == [
        (2, 5, None),
        (3, 5, None),
    ]


def test_purge_deduplicates_and_keeps_rows_with_null_condition(spark):
    letters_df = table(spark, "letter string", [("a",), ("a",), ("b",), (None,)])
    assert collect_tuples(rows.purge(letters_df, letters_df.letter == "b")) == [
        ("a",),
        (None,),
    ]
    assert rows.distinct_values(letters_df, ["letter"]).count() == 3


def test_paginate_adds_no_empty_page_after_full_last_page(spark):
    assert collect_tuples(rows.paginate(spark.range(10), ["id"], page=2)) == [
        (n, n + 1, 2, 2) for n in range(5, 10)
    ]
    assert rows.paginate(spark.range(0), ["id"]).isEmpty()


def test_random_and_time_based_train_test_splits(spark):
    closes_df = series(spark, A=[1.0] * 2000)
    split_df = rows.random_split(closes_df, 30, rows.draw(["symbol"]))
    assert split_df.filter("split = 'test'").count() == pytest.approx(600, abs=60)
    assert collect_tuples(split_df) == collect_tuples(
        rows.random_split(closes_df.repartition(7), 30, rows.draw(["symbol"]))
    )
    assert collect_tuples(split_df) != collect_tuples(
        rows.random_split(closes_df, 30, rows.draw(["symbol"], seed=1))
    )
    assert (
        rows.split_at_time(closes_df, bar_time(9)).filter("split = 'train'").count()
        == 10
    )
