"""Ingest landed files and API responses into bronze. Loads are idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import files
from wickline.functions.text import symbol_before_underscore, symbol_without_suffix
from wickline.functions.times import (
    DATE_TIME_PATTERN,
    lookback_start,
    parse_time_strict,
    parse_time,
    to_epoch,
)
from wickline.jobs import JobResult, store
from wickline.operators import coverage, refine
from wickline.operators.bars import build_bars
from wickline.operators.coverage import BRONZE, FROM_CANDLES, FROM_TRADES
from wickline.operators.joins import lookup_join, filter_new_keys
from wickline.operators.rows import union_all
from wickline.schemas import DAILY, INTRADAY, SERIES_KEYS, conform
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources import exports, feeds
from wickline.sources.bar_files import read_bar_files
from wickline.sources.lake import AssetTypes, Lake

# Per asset type: the origin tag for its historic files, and the function that parses the symbol from a file name.
FILE_SOURCES = {
    "cryptos": ("historic", symbol_without_suffix),
    "indices": ("scraping", symbol_before_underscore),
}
# Lookback window for each chart load mode.
CHART_MODES = {"historic": {"years": 3}, "daily": {"days": 1}}
RATE_LOOKBACK_HOURS = 384

BACKFILL_PLAN_SCHEMA = {
    "symbol": "string",
    "mark": "timestamp",
    "days_behind": "int",
    "origin": "string",
}


def _read_new_lines(
    lake: Lake, asset_type: str, folder: str, run_date: date
) -> DataFrame:
    origin, parse_symbol = FILE_SOURCES[asset_type]
    raw_df = read_bar_files(lake.spark, folder).withColumn(
        "symbol", parse_symbol("file_name")
    )
    incoming_df = refine.to_bronze_bars(raw_df, asset_type, origin, run_date)
    existing_df = lake.bronze_bars([asset_type]).filter(F.col("origin") == origin)
    return (
        incoming_df
        if existing_df.isEmpty()
        else incoming_df.exceptAll(existing_df.withColumn("load_date", F.lit(run_date)))
    )


def load_bar_files(lake: Lake, folders: Mapping[str, str], run_date: date) -> None:
    """Append one folder of historic CSV files per asset type to bronze, including malformed and duplicate lines.

    Lines are compared with earlier loads as a multiset, so only occurrences beyond those already stored are added.
    """
    if unsupported_types := set(folders) - set(FILE_SOURCES):
        raise ValueError(
            f"only {' and '.join(FILE_SOURCES)} come as files, not {', '.join(unsupported_types)}"
        )
    lake.append_bronze_bars(
        union_all(
            *(_read_new_lines(lake, *source, run_date) for source in folders.items())
        )
    )


def _time_range_by_symbol(bars: DataFrame) -> DataFrame:
    bounds = {"first": F.min("datetime"), "last": F.max("datetime")}
    return bars.groupBy("symbol").agg(
        *(bound.alias(f"{prefix}_datetime") for prefix, bound in bounds.items()),
        *(
            to_epoch(bound).alias(f"{prefix}_timestamp")
            for prefix, bound in bounds.items()
        ),
    )


def load_charts(
    lake: Lake, pages: DataFrame, run_date: date, mode: str = "daily"
) -> JobResult:
    """Append index bars from chart responses, and report each symbol's time range and any unusable pages."""
    bars = materialize(
        feeds.decode_charts(
            pages, lookback_start(run_date, **CHART_MODES[mode]), run_date
        ),
        "charts",
    )
    incoming_df = refine.to_bronze_bars(bars, "indices", FROM_CANDLES, run_date)
    loaded_today = lake.bronze_bars(["indices"]).filter(F.col("load_date") == run_date)
    new_df = filter_new_keys(
        incoming_df, loaded_today, ["symbol", "datetime", "origin"]
    )
    result, *_ = run_concurrently(
        lake.spark,
        lambda: store("chart-load", new_df, lake.append_bronze_bars),
        lambda: exports.write_report(
            _time_range_by_symbol(bars), lake.root, "chart_summary"
        ),
        lambda: exports.write_report(
            feeds.problem_pages(pages, "chart"), lake.root, "chart_problem_pages"
        ),
    )
    return result


def _filter_pages(
    pages: DataFrame, symbols: Sequence[str] | None, asset_types: AssetTypes = None
) -> DataFrame:
    pages = pages if symbols is None else pages.filter(F.col("symbol").isin(*symbols))
    return (
        pages
        if asset_types is None
        else pages.filter(F.lower("asset_type").isin(*asset_types))
    )


def _append_new_rates(
    job_name: str, lake: Lake, records: DataFrame, first_day: date, run_date: date
) -> JobResult:
    """Append the latest record of each bar not yet in bronze. Loads dated before a bar cannot contain it."""
    keys = [*SERIES_KEYS, "datetime"]
    existing_df = refine.from_bronze_rates(
        lake.bronze_rates().filter(F.col("load_date") >= min(first_day, run_date))
    )
    new_df = filter_new_keys(feeds.get_latest_records(records, keys), existing_df, keys)
    return store(
        job_name, refine.to_bronze_rates(new_df, run_date), lake.append_bronze_rates
    )


def load_historic_rates(
    lake: Lake,
    pages: DataFrame,
    start: date,
    end: date,
    run_date: date,
    symbols: Sequence[str] | None = None,
) -> JobResult:
    """Append the 15-minute rate bars of every month that overlaps the range, and back up the commodities as CSV."""
    first_day = start.replace(day=1)
    records = feeds.extract_bar_records(_filter_pages(pages, symbols), INTRADAY)
    records = records.withColumn(
        "datetime", parse_time_strict("time_text", DATE_TIME_PATTERN)
    )
    records_in_range = records.filter(
        F.trunc("datetime", "month").between(first_day, end)
    )
    result = _append_new_rates(
        "historic-rates", lake, records_in_range, first_day, run_date
    )
    commodities = lake.bronze_rates(["commodities"]).filter(
        F.col("load_date") == run_date
    )
    exports.write_csv(commodities, f"{lake.root}/backups/commodities/{run_date}")
    return result


def load_new_rates(
    lake: Lake,
    pages: DataFrame,
    run_date: date,
    hours: int = RATE_LOOKBACK_HOURS,
    frequencies: Sequence[str] = (INTRADAY, DAILY),
    symbols: Sequence[str] | None = None,
    asset_types: AssetTypes = None,
) -> JobResult:
    """Append the rate bars of the last `hours`, in whole days, that are newer than their series' watermark in gold.

    Bars are also deduplicated against recent loads, in case gold is stale.
    """
    first_day = lookback_start(run_date, hours=hours).date()
    selected_pages = _filter_pages(pages, symbols, asset_types)
    records = union_all(
        *(
            feeds.extract_bar_records(selected_pages, frequency)
            for frequency in frequencies
        )
    )
    records = records.withColumn("datetime", parse_time("time_text"))
    recent_records = records.filter(F.to_date("datetime").between(first_day, run_date))
    return _append_new_rates(
        "new-rates",
        lake,
        coverage.filter_after_watermark(recent_records, lake.marks(BRONZE)),
        first_day,
        run_date,
    )


def plan_backfill(lake: Lake, run_date: date) -> DataFrame:
    """Return each crypto's watermark, days behind and backfill source.

    The plan is saved as the run's report and reused on reruns. Recomputing it would find shorter gaps,
    switch sources and add bars that the first attempt excluded.
    """
    path = f"{lake.root}/reports/refill_plan/{run_date}"
    if not files.is_complete(lake.spark, path):
        exports.write_csv(
            conform(
                coverage.with_staleness(lake.marks(BRONZE, ["cryptos"]), run_date),
                BACKFILL_PLAN_SCHEMA,
            ),
            path,
        )
        files.mark_complete(lake.spark, path)
    return exports.read_csv(lake.spark, path, BACKFILL_PLAN_SCHEMA)


def backfill_cryptos(
    lake: Lake, pages: DataFrame, trades: DataFrame, run_date: date
) -> JobResult:
    """Backfill each crypto up to the run date, using candles for short gaps and raw trades for long ones."""
    plan = plan_backfill(lake, run_date)

    def join_watermarks(df: DataFrame, origin: str | None = None) -> DataFrame:
        filtered_plan = (
            plan if origin is None else plan.filter(F.col("origin") == origin)
        )
        return lookup_join(df, filtered_plan.select("symbol", "mark"), ["symbol"])

    bars_by_origin = {
        FROM_CANDLES: feeds.decode_candles(
            join_watermarks(pages, FROM_CANDLES), run_date
        ),
        FROM_TRADES: build_bars(
            join_watermarks(trades, FROM_TRADES).filter("time > mark"), before=run_date
        ),
    }
    bars = union_all(
        *(
            refine.to_bronze_bars(df, "cryptos", origin, run_date)
            for origin, df in bars_by_origin.items()
        )
    )
    candidates_df = materialize(
        join_watermarks(bars).filter("datetime > mark").select(bars.columns), "wanted"
    )
    # Loads dated before a bar cannot contain it, so older loads can be pruned.
    first_day = candidates_df.agg(F.to_date(F.min("datetime"))).first()[0] or run_date
    existing_df = lake.bronze_bars(["cryptos"]).filter(F.col("load_date") >= first_day)
    new_df = filter_new_keys(candidates_df, existing_df, ["symbol", "datetime"])
    return store("crypto-refill", new_df, lake.append_bronze_bars)
