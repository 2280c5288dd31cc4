"""Tests for decoders and file formats. All response bodies and CSV lines, including malformed ones, are synthetic."""

import json
import math
from datetime import date

import pytest
from support import assert_same_rows, at, bar_time, page, series, table, collect_tuples

from wickline.operators.catalog import published_models
from wickline.schemas import CSV_LINES, FEED_PAGES, MODEL_KEYS, MODEL_SIGNALS
from wickline.sources import bar_files, exports, feeds
from wickline.sources.model_store import scan_model_folder
from wickline.sources.replacement import VersionedTable

T0 = int(bar_time(0).timestamp())
MALFORMED_BODIES = [
    None,
    "",
    "<html>resting</html>",
    '{"error":[],"result":{"A":[[1704067200,"1","1","1","1","1","1",1],[17',
]


def make_pages_df(spark, feed, *bodies):
    raw_bodies = [json.dumps(body, indent=1) for body in bodies] + MALFORMED_BODIES
    return table(
        spark,
        FEED_PAGES,
        [page(page_id, feed, raw_body) for page_id, raw_body in enumerate(raw_bodies)],
    )


def make_candle(time, close):
    return [time, "1", 2, "0.5", close, "1", "7", 4]


def test_body_must_be_exactly_one_json_value(spark):
    body = '{"error": [], "result": {"A": [[1.7040672e9, 1, 1, 1, 1, 1, 1, 1], [1704067200.5, 1, 1, 1, 1, 1, 1, 1]]}}'
    suffixes = [" \n", "}", "]", body, f",{body}", " <html>]", ',"0"]']
    pages = table(
        spark,
        FEED_PAGES,
        [
            page(n, "candles", body + suffix, f"S{n}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    assert collect_tuples(
        feeds.decode_candles(pages, "2025-01-01"), "symbol", "datetime"
    ) == [("S0", bar_time(0))]
    statuses = collect_tuples(feeds.classify_pages(pages), "page_id", "status")
    assert [status for _, status in statuses] == ["ok"] + ["unreadable"] * 6


def test_decode_candles(spark):
    pages = make_pages_df(
        spark,
        "candles",
        {
            "error": [],
            "result": {
                "A": [
                    make_candle(T0, "1"),
                    make_candle(T0 + 900, "n/a"),
                    make_candle(T0 + 1800, "3"),
                ]
            },
        },
        {
            "error": [],
            "result": {
                "last": 5,
                "Z": [make_candle(T0, "8"), make_candle(T0, "9"), [T0, "1"], 3],
                "B": [make_candle(T0, "4")],
            },
        },
        {
            "error": [],
            "result": {
                "A": [
                    make_candle(None, "1"),
                    make_candle(T0 + 0.5, "1"),
                    make_candle(str(T0), "1"),
                    make_candle(10**17, "1"),
                ]
            },
        },
        {"error": ["partial answer"], "result": {"A": [make_candle(T0, "5")]}},
    )
    decoded = feeds.decode_candles(pages, end=bar_time(1))
    assert collect_tuples(decoded, "datetime", "high", "close", "trades") == [
        (bar_time(0), 2, 9, 4),
        (bar_time(1), 2, None, 4),
    ]
    assert collect_tuples(feeds.problem_pages(pages, "candles"), "status") == [
        ("error",)
    ] + [("unreadable",)] * len(MALFORMED_BODIES)


def test_decode_trades_deduplicates_overlapping_pages(spark):
    first_page = [
        ["1", "2", T0 + 0.25, "b", "m", "", 1],
        ["1", "x", T0 + 1, "s", "l", "", 2],
    ]
    second_page = [
        ["3", "NaN", T0 + 1.000001, "s", "l", None, 2],
        ["1", "1", "soon", "b", "m", "", 3],
        ["1", "1", T0, "b", "m", "", 4.5],
    ]
    decoded = feeds.decode_trades(
        make_pages_df(
            spark,
            "trades",
            *(
                {"error": [], "result": {"A": trades}}
                for trades in (first_page, second_page)
            ),
        )
    )
    assert collect_tuples(
        decoded, "trade_id", "time", "price", "volume", "miscellaneous"
    ) == [
        (1, at("2024-01-01 00:00:00.250"), 1, 2, ""),
        (2, at("2024-01-01 00:00:01.000001"), 3, None, None),
    ]


def test_decode_charts_handles_short_or_missing_arrays(spark):
    pages = make_pages_df(
        spark,
        "chart",
        {"t": [T0, None, T0 + 900], "c": [1, 2], "o": [3, 4, 5, 6], "v": ["n/a", 1, 2]},
        {"s": "no_data"},
    )
    decoded = feeds.decode_charts(pages, bar_time(0), bar_time(9))
    assert collect_tuples(decoded, "datetime", "open", "high", "close", "volume") == [
        (bar_time(0), 3, None, 1, None),
        (bar_time(1), 5, None, None, 2),
    ]


def test_decode_daily_supports_both_providers(spark):
    records = [
        {"date": day, "close": 2}
        for day in ("2024-01-02", "2024-02-30", "2023-12-31", "2024-01-03 00:00:00")
    ]
    rates = {"2024-01-02": {"EUR": 0.9, "JPY": None}, "2024-01-03": 7}
    pages = make_pages_df(spark, "daily", {"historical": records}, {}).union(
        make_pages_df(spark, "rate_history", {"response": rates}, {"response": []})
    )
    decoded = feeds.decode_daily(pages, date(2024, 1, 1), date(2024, 12, 31))
    assert collect_tuples(decoded, "symbol", "close") == [
        ("AAA", 2),
        ("USDEUR", 0.9),
        ("USDJPY", None),
    ]


def test_decode_quotes_keeps_latest_valid_quote(spark):
    rates = make_pages_df(
        spark, "rates", {"response": {"rates": {"EUR": 0.9, "JPY": 150}}}
    )
    quotes = make_pages_df(
        spark,
        "quotes",
        [],
        [
            {"symbol": "USDEUR", "price": None},
            {"symbol": "USDJPY", "price": 151},
            {"price": 1},
        ],
    )
    assert collect_tuples(
        feeds.decode_quotes(rates.union(quotes)), "symbol", "price"
    ) == [("USDEUR", 0.9), ("USDJPY", 151)]


LINES = [
    "timestamp,open,high,low,close",
    f" {T0} , 1 ,2,3, 4e-1 ,NaN, 6 \r",
    "",
    " \t\r",
    ",,,",
    f'{T0}000,"1,2",3,4,5,6.5,extra',
    "#1",
]


@pytest.mark.parametrize("landed", [False, True])
def test_read_bar_files_keeps_all_non_blank_lines(spark, tmp_path, landed):
    file_name = "A b+c%_15.csv"
    input_dir = tmp_path / "files"
    if landed:
        bar_files.write_lines_as_files(
            table(
                spark,
                CSV_LINES,
                [(file_name, "cryptos", n, line) for n, line in enumerate(LINES)],
            ),
            str(input_dir),
        )
    else:
        input_dir.mkdir()
        (input_dir / file_name).write_bytes("\n".join(LINES).encode())
    bars = bar_files.read_bar_files(spark, str(input_dir))
    assert collect_tuples(
        bars, "file_name", "timestamp", "datetime", "open", "close", "volume", "trades"
    ) == [
        (file_name, "#1", None, None, None, None, None),
        (file_name, str(T0), bar_time(0), 1, 0.4, None, 6),
        (file_name, f"{T0}000", None, None, 4, 5, None),
        (file_name, "timestamp", None, None, None, None, None),
        (file_name, None, None, None, None, None, None),
    ]


def test_samples_require_exactly_five_valid_fields(spark, tmp_path):
    lines = [
        "x1,x2,x3,x4,class",
        "1,2,3, 4 , Wild\r",
        "1,2,3,4,Calm,",
        "1,2,3,Calm",
        "1,2,3,NaN,Calm",
        "1,2,3,4,calm",
        "",
    ]
    (tmp_path / "samples.csv").write_bytes("\n".join(lines).encode())
    lines_df = table(
        spark,
        CSV_LINES,
        [("samples.csv", "samples", n, line) for n, line in enumerate(lines, start=1)],
    )
    assert collect_tuples(bar_files.read_samples(spark, str(tmp_path))) == [
        (1, 2, 3, 4, 2)
    ]
    assert collect_tuples(bar_files.decode_samples(lines_df)) == [
        ("samples.csv", 2, 1, 2, 3, 4, 2)
    ]


def test_run_csv_round_trips_and_overwrites_only_matching_partitions(spark, tmp_path):
    names = [
        "a",
        "A",
        " a ",
        "",
        'say "hi", twice',
        "two\nlines\r\n",
        "ñ/波\\",
        "#x",
        "null",
        "\\N",
        '""',
        "username",
        "x" * 400,
    ]
    closes = [0.1 + 0.2, math.nan, -math.inf, None, 5e-324]
    records = [
        dict.fromkeys(MODEL_KEYS, name)
        | {
            "symbol": name or None,
            "datetime": close and at("2024-01-01 00:00:00.000001"),
            "close": close,
        }
        for name in names
        for close in closes * 2
    ]
    signals = table(spark, MODEL_SIGNALS, records)
    path = str(tmp_path / "export")
    exports.write_run_csv(signals, path)
    assert len(list((tmp_path / "export").glob("run=*"))) == len(names)
    assert_same_rows(exports.read_csv(spark, path, MODEL_SIGNALS), signals, tolerance=0)
    exports.write_run_csv(signals.filter("username = 'a' AND close IS NULL"), path)
    assert_same_rows(
        exports.read_csv(spark, path, MODEL_SIGNALS),
        signals.filter("username != 'a' OR close IS NULL"),
    )


def test_snapshot_overwrites_matching_year_partitions_or_whole_table(spark, tmp_path):
    initial_df = table(
        spark,
        "symbol string, datetime timestamp, close double",
        [("A", at("2023-12-31 23:59"), 1.0), ("A", bar_time(0), 2.0)],
    )
    partitioned_dir = tmp_path / "yearly"
    unpartitioned_dir = tmp_path / "flat"
    exports.write_snapshot(initial_df, str(partitioned_dir), "datetime")
    exports.write_snapshot(initial_df, str(unpartitioned_dir))
    files_2023 = list(partitioned_dir.glob("year=2023/*.snappy.parquet"))
    exports.write_snapshot(series(spark, B=[3]), str(partitioned_dir), "datetime")
    exports.write_snapshot(series(spark, B=[3]), str(unpartitioned_dir))
    assert files_2023 and files_2023 == list(
        partitioned_dir.glob("year=2023/*.snappy.parquet")
    )
    assert collect_tuples(spark.read.parquet(str(partitioned_dir)), "close") == [
        (1,),
        (3,),
    ]
    assert collect_tuples(spark.read.parquet(str(unpartitioned_dir)), "close") == [(3,)]


@pytest.mark.parametrize(
    "write", [exports.write_csv, exports.write_json, exports.write_snapshot]
)
def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, tmp_path, write
):
    for _ in range(2):
        write(spark.range(3).coalesce(1), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 1
    (tmp_path / "parts.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(3), str(tmp_path))
    assert (tmp_path / "parts.txt").read_text() == "keep"


def test_scan_model_folder_builds_catalog(spark, tmp_path):
    for version, file_names in {
        "v2 beta": ["metadata.json", "run.py"],
        "3": ["metadata.json", "model.bin"],
    }.items():
        version_dir = tmp_path / "models" / "ana" / "Trend, slow" / version
        version_dir.mkdir(parents=True)
        for file_name in file_names:
            (version_dir / file_name).write_text(
                '{"frecuency": "1day", "ratings": [4, 5]}'
            )
    models = published_models(scan_model_folder(spark, str(tmp_path)))
    assert collect_tuples(models, *MODEL_KEYS, "frequency", "stars") == [
        ("ana", "Trend, slow", "v2 beta", "1day", 4)
    ]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    assert versioned_table.read().isEmpty()
    for version in range(2):
        versioned_table.write(spark.range(version + 1), version)
    with pytest.raises(Exception, match="made-up failure"):
        versioned_table.write(
            spark.range(1).selectExpr("raise_error('made-up failure') AS id"), 2
        )
    assert versioned_table.latest() == 1 and versioned_table.read().count() == 2
