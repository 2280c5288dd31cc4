"""Test lake jobs on small datasets, with a focus on restarts. API responses and failures are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from support import at, bar_time, bronze_bar, page, silver_bar, table, collect_tuples

from wickline.jobs import loads, maintenance, promotion, workflows
from wickline.jobs.reader import read_bars
from wickline.operators import coverage
from wickline.operators.layout import BLOCK_ROWS_SETTING
from wickline.schemas import BRONZE_BARS, BRONZE_RATES, FEED_PAGES, SILVER, TRADES
from wickline.session import setting
from wickline.sources import lake as lake_module

RUN_DATE = date(2024, 9, 23)


class SimulatedFailure(Exception):
    pass


def interrupt(*_, **__):
    raise SimulatedFailure


def run_with_failure_at(monkeypatch, target, attr_name, run_job):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(target, attr_name, interrupt)
        run_job()


def rate_page(page_id, *times, **overrides):
    return page(
        page_id,
        "intraday",
        json.dumps([{"date": time, "close": 1.5, "volume": 7.9} for time in times]),
        **overrides,
    )


def rate_bar(time, close=1.0, **overrides):
    defaults = {
        "symbol": "AAA",
        "base_currency": "USD",
        "frequency": "15min",
        "source": "provider",
        "type": "FOREX",
    }
    return (
        defaults
        | {"datetime": time, "close": close, "load_date": date(2024, 9, 20)}
        | overrides
    )


def test_backfill_is_idempotent_after_failure(spark, lake, tmp_path, monkeypatch):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "A_B_15.csv").write_text(
        "1704067200,1,1,1,1,1,1\n1704067200,1,1,1,1,1,1\nfaulty\n"
    )
    pages_df = table(
        spark,
        FEED_PAGES,
        [
            rate_page(
                1,
                "2024-01-31 10:00:00",
                "2024-02-01 00:00:00",
                asset_type="commodities",
            )
        ],
    )

    def run_backfill(run_date=RUN_DATE):
        return workflows.historic_backfill(
            lake,
            {"cryptos": str(tmp_path / "files")},
            pages_df,
            date(2024, 1, 5),
            date(2024, 1, 6),
            run_date,
        )

    run_with_failure_at(monkeypatch, promotion, "promote_all", run_backfill)
    assert (
        lake.loaded().count() == 4 and lake.silver().isEmpty() and lake.gold().isEmpty()
    )
    run_with_failure_at(monkeypatch, workflows, "rebuild_gold", run_backfill)
    coverage_df = run_backfill(date(2024, 9, 24))
    assert collect_tuples(coverage_df, "stage", "symbol", "row_count") == [
        ("bronze", "AAA", 1),
        ("bronze", "A_B", 2),
        ("silver", "AAA", 1),
        ("silver", "A_B", 1),
    ]
    assert lake.loaded().count() == 4 and lake.gold().count() == 4
    assert collect_tuples(
        spark.read.csv(f"{lake.root}/backups/commodities/{RUN_DATE}", header=True),
        "volume",
    ) == [("7",)]


def test_daily_crypto_load_recovers_from_stale_gold_and_is_idempotent(
    spark, lake, monkeypatch
):
    watermarks = {"RECENT": at("2024-09-17"), "BEHIND": at("2024-09-16 23:45")}
    maintenance.import_tables(
        lake,
        bronze_bars=table(
            spark,
            BRONZE_BARS,
            [bronze_bar(*watermark) for watermark in watermarks.items()],
        ),
    )
    candles = [
        [int(at(time).timestamp()), 1, 1, 1, 1, 1, 1, 1]
        for time in ("2024-09-17", "2024-09-23")
    ]
    body = json.dumps({"error": [], "result": {"X": candles}})
    pages_df = table(
        spark,
        FEED_PAGES,
        [page(i, "candles", body, symbol) for i, symbol in enumerate(watermarks)],
    )
    trades_df = table(
        spark,
        TRADES,
        [
            {
                "symbol": symbol,
                "trade_id": 1,
                "time": at("2024-09-22 10:07"),
                "price": 2.0,
            }
            for symbol in watermarks
        ],
    )

    def run_daily():
        return workflows.run_daily_crypto_load(lake, pages_df, trades_df, RUN_DATE)

    run_with_failure_at(monkeypatch, lake_module.Lake, "replace_gold", run_daily)
    for _ in range(2):
        assert collect_tuples(run_daily(), "row_count", "rows_added") == [(2, 0)] * 4
    assert collect_tuples(
        loads.plan_backfill(lake, RUN_DATE), "days_behind", "origin"
    ) == [(6, "ApiOHLC"), (7, "ApiTrades")]
    assert collect_tuples(lake.marks("silver"), "symbol", "mark") == [
        ("BEHIND", at("2024-09-22 10:00")),
        ("RECENT", at("2024-09-23")),
    ]


def test_incremental_run_skips_existing_files_and_matches_full_rebuild(
    spark, lake, monkeypatch
):
    def run_daily(day):
        trade = {
            "symbol": "A",
            "trade_id": day,
            "time": at(f"2024-10-{day - 1} 10:07"),
            "price": 2.0,
        }
        pages_df = table(spark, FEED_PAGES, [])
        trades_df = table(spark, TRADES, [trade])
        return collect_tuples(
            workflows.run_daily_crypto_load(
                lake, pages_df, trades_df, date(2024, 10, day)
            ),
            *coverage.COVERAGE_SCHEMA,
        )

    silver_df = table(
        spark,
        SILVER,
        [silver_bar("A", at("2024-09-01")), silver_bar("OLD", at("2019-01-01"))],
    )
    bronze_df = table(spark, BRONZE_BARS, [bronze_bar("A", at("2024-09-20"))])
    maintenance.import_tables(lake, bronze_bars=bronze_df, silver=silver_df)
    run_daily(11)
    # Corrupt the existing files so that the next runs succeed only if they never read them.
    original_contents = {
        file: file.read_bytes() for file in Path(lake.root).glob("[bs]*/**/*.parquet")
    }
    for file in original_contents:
        file.write_text("not Parquet")
    run_with_failure_at(
        monkeypatch, lake_module.Lake, "replace_gold", lambda: run_daily(21)
    )
    coverage_rows = run_daily(21)
    gold_rows = collect_tuples(lake.gold())
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert [row[-1] for row in coverage_rows] == [3, 4, 1]
    assert coverage_rows == collect_tuples(
        maintenance.rebuild_gold(lake)
    ) and gold_rows == collect_tuples(lake.gold())

    lake.rewrite_silver("cryptos", lambda df: df.filter("symbol = 'A'"))
    assert [row[-1] for row in run_daily(21)] == [3, 4]


def test_daily_rates_recovers_from_stale_gold_and_preserves_other_asset_types(
    spark, lake, monkeypatch
):
    bronze_df = table(spark, BRONZE_RATES, [rate_bar("20-09-2024")])
    maintenance.import_tables(
        lake,
        bronze_rates=bronze_df,
        archived_silver=table(spark, SILVER, [silver_bar("COIN", bar_time(0))]),
    )
    times = (
        "2024-09-06 23:45:00",
        "2024-09-20 00:00:00",
        "2024-09-23 23:45:00",
        "2024-09-24 00:00:00",
    )
    pages_df = table(
        spark, FEED_PAGES, [rate_page(1, *times), rate_page(2, *times, symbol="NEW")]
    )
    run_with_failure_at(
        monkeypatch,
        lake_module.Lake,
        "replace_gold",
        lambda: workflows.daily_rates(lake, pages_df, RUN_DATE),
    )
    files_before = sorted(Path(lake.root).glob("[bs]*/**/*.parquet"))
    for _ in range(2):
        assert (
            collect_tuples(
                workflows.daily_rates(lake, pages_df, RUN_DATE),
                "row_count",
                "rows_added",
            )
            == [(2, 0)] * 4
        )
    assert files_before == sorted(Path(lake.root).glob("[bs]*/**/*.parquet"))
    assert collect_tuples(lake.gold(["cryptos"]), "symbol") == [("COIN",)]


def test_promotion_parses_timestamps_before_deduplicating(spark, lake):
    bronze_rows = [
        rate_bar("2024-09-19", 3.0),
        rate_bar("19-09-2024", 2.0),
        rate_bar("2024-09-19T00:00:00", float("-inf")),
        rate_bar("2024-09-18"),
        rate_bar("2024-09-31"),
        rate_bar("2024-09-21", load_date=date(2024, 9, 6)),
    ]
    silver_df = table(
        spark, SILVER, [silver_bar("AAA", at("2024-09-18"), type="forex")]
    )
    maintenance.import_tables(
        lake, bronze_rates=table(spark, BRONZE_RATES, bronze_rows), silver=silver_df
    )
    result = promotion.promote_recent_rates(lake, RUN_DATE)
    assert result.counts == {"read": 5, "rejected": 1, "new": 3, "stored": 1}
    assert collect_tuples(lake.silver(["forex"]), "day", "close") == [(18, 1), (19, 2)]


def test_late_bars_fill_gaps_idempotently(spark, lake):
    silver_df = table(
        spark,
        SILVER,
        [silver_bar("A", bar_time(0), None), silver_bar("A", bar_time(2))],
    )
    bronze_df = table(
        spark,
        BRONZE_BARS,
        [bronze_bar(symbol, bar_time(index)) for symbol in "AB" for index in range(4)],
    )
    maintenance.import_tables(lake, bronze_bars=bronze_df, silver=silver_df)
    assert collect_tuples(
        promotion.promote_late_bars(lake, RUN_DATE).rows, "symbol", "datetime"
    ) == [("A", bar_time(1))]
    assert promotion.promote_late_bars(lake, RUN_DATE).counts["stored"] == 0


def test_latest_load_is_selected_per_asset_type_before_validation(spark, lake):
    earlier_load = {"load_date": date(2024, 9, 1)}
    bronze_rows = [
        bronze_bar("A", None),
        bronze_bar("B", bar_time(0), **earlier_load),
        bronze_bar("Oak", bar_time(0), asset_type="indices", **earlier_load),
    ]
    lake.append_bronze_bars(table(spark, BRONZE_BARS, bronze_rows))
    assert promotion.promote_newest_load(lake, RUN_DATE).counts == {
        "rejected": 1,
        "stored": 1,
    }
    assert collect_tuples(lake.silver(), "symbol") == [("Oak",)]


def test_chart_load_reports_time_ranges_and_skips_duplicates(spark, lake):
    times = [
        int(at(day).timestamp()) for day in ("2024-09-21", "2024-09-22", "2024-09-23")
    ]
    pages_df = table(
        spark,
        FEED_PAGES,
        [page(1, "chart", json.dumps({"t": times})), page(2, "chart", "{")],
    )
    assert [
        loads.load_charts(lake, pages_df, RUN_DATE, mode).counts["stored"]
        for mode in ("daily", "historic")
    ] == [2, 1]
    summary_df, problem_pages_df = (
        spark.read.csv(f"{lake.root}/reports/chart_{name}", header=True)
        for name in ("summary", "problem_pages")
    )
    assert collect_tuples(summary_df, "first_timestamp", "last_timestamp") == [
        (str(times[0]), str(times[2]))
    ]
    assert collect_tuples(problem_pages_df, "page_id", "status") == [
        ("2", "unreadable")
    ]


def test_unusual_symbols_round_trip_as_partition_values(spark, lake):
    symbols = ["", " A", "007", "7", "EUR/USD", "a=b%20", "null"]
    lake.append_silver(
        table(spark, SILVER, [silver_bar(symbol, bar_time(0)) for symbol in symbols])
    )
    assert collect_tuples(lake.silver(), "symbol") == [(symbol,) for symbol in symbols]


def test_each_symbol_is_written_by_one_task_unless_skewed(spark, lake):
    year_starts = [at(f"{year}-01-01") for year in range(2019, 2025)]
    bars = [
        silver_bar(symbol, timestamp)
        for symbol in ["A", "B", "C", *["HOT"] * 20]
        for timestamp in year_starts
    ]
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with setting(spark, BLOCK_ROWS_SETTING, "10"), setting(
        spark, partition_size_key, "1"
    ):
        lake.append_silver(table(spark, SILVER, bars))

    def get_task_ids(symbol):
        return {
            path.name.split("-")[1]
            for path in Path(lake.root).glob(f"silver/*/symbol={symbol}/*/part-*")
        }

    assert [len(get_task_ids(symbol)) for symbol in "ABC"] == [1, 1, 1] and len(
        get_task_ids("HOT")
    ) > 1
    assert collect_tuples(lake.silver(), "symbol", "datetime") == sorted(
        (bar["symbol"], bar["datetime"]) for bar in bars
    )


def test_purge_drops_empty_partitions_and_recovers_from_failed_overwrite(
    spark, lake, monkeypatch
):
    bad_batch = {"audit_time": date(2024, 9, 21)}
    retained_rows = [
        silver_bar("A", bar_time(0), float("nan")),
        silver_bar("A", at("2024-01-02"), **bad_batch),
    ]
    lake.append_silver(
        table(
            spark,
            SILVER,
            [
                *retained_rows,
                retained_rows[0],
                silver_bar("GONE", bar_time(0), **bad_batch),
            ],
        )
    )

    def run_purge():
        return maintenance.purge_batch(
            lake, "silver_t_cryptos", date(2024, 9, 21), date(2024, 1, 1)
        )

    original_by_folder = lake_module.by_folder
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            lake_module,
            "by_folder",
            lambda df, *args: original_by_folder(
                df.filter("raise_error('made-up failure')"), *args
            ),
        )
        run_purge()
    with pytest.raises(RuntimeError, match="stopped half-way"):
        lake.silver()
    assert run_purge().counts == {"before": 4, "matched": 1, "after": 2}
    assert not list(Path(lake.root).glob("silver/**/symbol=GONE"))
    lake.append_silver(
        table(
            spark,
            SILVER,
            [
                silver_bar("LATER", bar_time(0)),
                silver_bar("GONE", bar_time(0), **bad_batch),
            ],
        )
    )
    assert run_purge().counts == {"before": 4, "matched": 1, "after": 3}


def test_gold_rebuild_removes_entries_for_empty_table(spark, lake):
    silver_df = table(
        spark,
        SILVER,
        [silver_bar("A", bar_time(0)), silver_bar("Oak", bar_time(0), type="indices")],
    )
    maintenance.import_tables(
        lake,
        bronze_bars=table(spark, BRONZE_BARS, [bronze_bar("A", bar_time(0))]),
        silver=silver_df,
    )
    lake.rewrite_silver("cryptos", lambda df: df.limit(0))
    maintenance.rebuild_gold(lake, ["cryptos"])
    assert collect_tuples(lake.gold(), "table_name") == [
        ("bronze_t_cryptos",),
        ("silver_t_indices",),
    ]


@pytest.fixture
def stocked(spark, lake):
    symbol_dates = [("A", "2019-05-01"), ("A", "2021-05-01"), ("B", "2024-05-01")]
    return maintenance.import_tables(
        lake,
        silver=table(
            spark, SILVER, [silver_bar(symbol, at(day)) for symbol, day in symbol_dates]
        ),
    )


def test_reader_validates_requests_and_prunes_partitions(stocked):
    assert read_bars(stocked, "silver_t_cryptos").count() == 3
    empty_df = read_bars(stocked, "silver_t_cryptos", "A", 2020, 2020)
    assert empty_df.isEmpty() and empty_df.columns == list(SILVER)
    for message, request in {
        "reversed": ("silver_t_cryptos", "A", 2022, 2021),
        "unknown table": ("Silver_t_cryptos",),
        "unknown symbol": ("silver_t_cryptos", "A "),
        "outside": ("silver_t_cryptos", "A", 2022),
    }.items():
        with pytest.raises(ValueError, match=message):
            read_bars(stocked, *request)
    # Corrupt the files outside the requested partitions so that the read succeeds only if they are pruned.
    for file in Path(stocked.root).glob("silver/**/*.parquet"):
        if "year=2021" not in file.parts:
            file.write_text("not Parquet")
    assert collect_tuples(
        read_bars(stocked, "silver_t_cryptos", "A", 2020), "year", "close"
    ) == [(2021, 1)]


def test_requests_are_clamped_to_symbol_coverage(spark, stocked):
    table_name = "silver_t_cryptos"
    null_stats = (None,) * 4
    cases = {
        (table_name, None, None, None): ("ok", 2, 4, 2019, 2024),
        (table_name, "A", 2020, 2030): ("ok", 1, 2, 2020, 2021),
        (table_name, "ALL_SYMBOLS", 2022, 2023): ("ok", 0, 0, None, None),
        (table_name, None, 2025, None): ("outside_coverage", *null_stats),
        (table_name, "a", None, None): ("unknown_symbol", *null_stats),
        (None, "A", None, None): ("unknown_table", *null_stats),
        (None, None, 2022, 2021): ("reversed_years", *null_stats),
    }
    schema = "id int, table_name string, symbol string, from_year int, to_year int"
    requests_df = table(
        spark,
        schema,
        [(request_id, *request) for request_id, request in enumerate(cases)],
    )
    assert [
        row[5:]
        for row in collect_tuples(
            coverage.resolve_requests(requests_df, stocked.gold())
        )
    ] == list(cases.values())
