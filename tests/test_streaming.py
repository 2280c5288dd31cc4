"""Streaming results match their batch equivalents across restarts and replayed micro-batches."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from support import (
    assert_same_rows,
    bar_time,
    bronze_bar,
    silver_bar,
    table,
    collect_tuples,
)

from wickline.jobs.maintenance import import_tables
from wickline.operators.bars import build_bars
from wickline.schemas import BRONZE_BARS, MODEL_KEYS, MODEL_SIGNALS, SILVER, TRADES
from wickline.session import setting
from wickline.streaming.bars import read_current_bars, stream_bars
from wickline.streaming.equity import read_current_accounts, stream_accounts
from wickline.streaming.promotion import stream_promotion


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("inbox", "table", "checkpoint")]


def run_batches_with_replay(spark, schema, batches, folders, start_query):
    """Run the query after each batch, then delete its last commit to simulate a crash just before committing."""
    inbox, _, checkpoint = folders
    for rows in batches:
        table(spark, schema, rows).write.mode("append").parquet(inbox)
        start_query().awaitTermination()
        last_commit = max(Path(checkpoint, "commits").glob("[0-9]"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()
    start_query().awaitTermination()


def make_trade(trade_id, bar_index, price):
    return {
        "symbol": "A",
        "trade_id": trade_id,
        "time": bar_time(bar_index) + timedelta(seconds=trade_id),
        "price": price,
        "volume": 1.0,
    }


def test_stream_bars_handles_duplicate_and_late_trades(spark, folders):
    batches = [
        [make_trade(5, 0, 10.0), make_trade(9, 3, 12.0)],
        [
            make_trade(5, 0, 10.0),
            make_trade(1, 0, 8.0),
            make_trade(2, 0, 0.0),
            make_trade(10, 3, 13.0),
        ],
    ]
    run_batches_with_replay(
        spark,
        TRADES,
        batches,
        folders,
        lambda: stream_bars(spark, *folders, lateness=timedelta(hours=1)),
    )
    assert_same_rows(
        read_current_bars(spark, folders[1]),
        build_bars(table(spark, TRADES, batches[0] + batches[1])),
    )


def test_compaction_limits_revisions_and_does_not_rewrite_other_days(spark, folders):
    def start_query():
        return stream_bars(
            spark,
            *folders,
            lateness=timedelta(hours=1),
            state_partitions=2,
            compact_every=2,
        )

    trades = [
        make_trade(1, 0, 10.0),
        make_trade(2, 0, 11.0),
        make_trade(3, 200, 12.0),
        make_trade(4, 200, 13.0),
        make_trade(5, 200, 9.0),
    ]
    run_batches_with_replay(
        spark, TRADES, [[row] for row in trades[:2]], folders, start_query
    )
    first_day_files = set(Path(folders[1]).glob("settled/*/*.parquet"))
    run_batches_with_replay(
        spark, TRADES, [[row] for row in trades[2:]], folders, start_query
    )
    assert first_day_files and first_day_files < set(
        Path(folders[1]).glob("settled/*/*.parquet")
    )
    assert len(list(Path(folders[1]).glob("revisions/*"))) == 2
    assert_same_rows(
        read_current_bars(spark, folders[1]), build_bars(table(spark, TRADES, trades))
    )


def test_promotion_inserts_new_bars_once_and_updates_gold(spark, lake, folders):
    inbox, _, checkpoint = folders
    import_tables(lake, silver=table(spark, SILVER, [silver_bar("A", bar_time(1))]))
    batches = [
        [
            bronze_bar("A", bar_time(0)),
            bronze_bar("A", bar_time(5), 5.0),
            bronze_bar("A", None),
        ],
        [
            bronze_bar("A", bar_time(5), 4.0),
            bronze_bar("A", bar_time(3), 3.0),
            bronze_bar("B", bar_time(0), 7.0),
        ],
    ]
    run_batches_with_replay(
        spark,
        BRONZE_BARS,
        batches,
        folders,
        lambda: stream_promotion(lake, inbox, checkpoint, date(2024, 9, 23)),
    )
    assert collect_tuples(lake.silver(), "symbol", "close") == [
        ("A", 1),
        ("A", 3),
        ("A", 5),
        ("B", 7),
    ]
    time_ranges = collect_tuples(lake.gold(), "symbol", "init_datetime", "end_datetime")
    assert time_ranges == [
        ("A", bar_time(1), bar_time(5)),
        ("B", bar_time(0), bar_time(0)),
    ]


@pytest.mark.parametrize("slots", [1, 16])
def test_accounts_preserve_position_and_peak_across_batches(spark, folders, slots):
    def make_signal(name, bar_index, close, position):
        return dict.fromkeys(MODEL_KEYS, name) | {
            "datetime": bar_time(bar_index),
            "close": close,
            "signal": position,
        }

    batches = [
        [
            make_signal("a", 1, 120.0, 1),
            make_signal("a", 0, 100.0, 1),
            make_signal("a", 2, 108.0, -1),
            make_signal("idle", 0, 5.0, 2),
        ],
        [
            make_signal("a", 4, 150.0, 0),
            make_signal("a", 3, 144.0, 1),
            make_signal("a", 2, 108.0, -1),
        ],
    ]
    run_batches_with_replay(
        spark,
        MODEL_SIGNALS,
        batches,
        folders,
        lambda: stream_accounts(spark, *folders, compact_every=slots),
    )
    assert collect_tuples(
        spark.read.parquet(f"{folders[1]}/revisions/{1 % slots}"), "username"
    ) == [("a",)]
    idle, active = collect_tuples(
        read_current_accounts(spark, folders[1]),
        "bars",
        "last_signal",
        "balance",
        "peak",
        "max_drawdown",
    )
    assert idle == (1, 0, 10000, 10000, 0)
    assert active == pytest.approx((5, 0, 8437.5, 12000, -0.325))


def test_promotion_lists_silver_files_without_one_task_per_symbol(spark, lake, folders):
    inbox, _, checkpoint = folders
    tracker = spark.sparkContext.statusTracker()
    symbols = [f"S{i}" for i in range(70)]
    import_tables(
        lake,
        silver=table(
            spark, SILVER, [silver_bar(symbol, bar_time(0)) for symbol in symbols]
        ),
    )
    table(spark, BRONZE_BARS, [bronze_bar("S1", bar_time(1))]).write.parquet(inbox)
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "32"):
        query = stream_promotion(lake, inbox, checkpoint, date(2024, 9, 23))
        query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(symbols) / 2
    assert lake.silver().count() == len(symbols) + 1
