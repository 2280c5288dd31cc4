"""Lake ingestion, promotion, catalog, maintenance and read plans. Each job runs against its own scratch lake."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import loads, maintenance, promotion, workflows
from wickline.jobs.coin_panel import select_coin_bars
from wickline.jobs.reader import read_bars
from wickline.operators import coverage, refine
from wickline.operators.calendars import monthly_inventory
from wickline.plans.settings import RATE_HISTORY, RUN_DATE
from wickline.schemas import (
    OHLCV_COLUMNS,
    BAR_TYPES,
    INTRADAY,
    RATE_TYPES,
    SERIES_KEYS,
    SILVER,
)
from wickline.scratch import scratch_path
from wickline.session import run_concurrently
from wickline.sources.bar_files import write_lines_as_files
from wickline.sources.exports import write_snapshot
from wickline.sources.lake import Lake
from wickline.sources.tables import read_or_empty, read_table

_COVERAGE_COLUMNS = ("init_datetime", "end_datetime", "row_count", "rows_added")


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_path(spark, "lake"))


def _prepare_landing_files(spark: SparkSession, tables: str, asset_type: str) -> str:
    landing_dir = scratch_path(spark, asset_type)
    write_lines_as_files(
        read_table(spark, tables, "csv_lines").filter(F.col("folder") == asset_type),
        landing_dir,
    )
    return landing_dir


def _load_files(spark: SparkSession, tables: str, asset_type: str) -> DataFrame:
    lake = _create_scratch_lake(spark)
    loads.load_bar_files(
        lake, {asset_type: _prepare_landing_files(spark, tables, asset_type)}, RUN_DATE
    )
    return lake.bronze_bars().drop("asset_type")


def _read_bronze(spark: SparkSession, tables: str) -> DataFrame:
    return refine.from_bronze(
        read_table(spark, tables, "bronze_bars"),
        read_table(spark, tables, "bronze_rates"),
    )


def _read_bronze_cryptos(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bronze_bars").filter("asset_type = 'cryptos'")


def _read_silver_cryptos(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_bars").filter("type = 'cryptos'")


def _read_silver_rates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_bars").filter(
        F.col("type").isin(*RATE_TYPES)
    )


def _read_bar_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    silver = read_table(spark, tables, "silver_bars").unionByName(
        read_table(spark, tables, "macro_bars")
    )
    bronze_timestamps = coverage.stage_timestamps(
        _read_bronze(spark, tables), coverage.BRONZE
    )
    return bronze_timestamps.unionByName(
        coverage.stage_timestamps(silver, coverage.SILVER)
    )


def historic_crypto_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load an exchange's historic bar files into bronze and read them back."""
    return _load_files(spark, tables, "cryptos")


def historic_index_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load scraped index bar files into bronze and read them back."""
    return _load_files(spark, tables, "indices")


def index_chart_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load three years of index bars from chart responses into bronze."""
    pages = read_table(spark, tables, "feed_pages")
    return loads.load_charts(
        _create_scratch_lake(spark), pages, RUN_DATE, "historic"
    ).rows.drop("asset_type")


def historic_rates_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load whole months of 15-minute currency and commodity bars into bronze and read them back."""
    lake = _create_scratch_lake(spark)
    loads.load_historic_rates(
        lake, read_table(spark, tables, "feed_pages"), *RATE_HISTORY, RUN_DATE
    )
    return lake.bronze_rates()


def incremental_rates_load(spark: SparkSession, tables: str) -> DataFrame:
    """Append currency and commodity bars newer than the bronze watermark and return the appended rows."""
    lake = maintenance.import_tables(
        _create_scratch_lake(spark),
        bronze_rates=read_table(spark, tables, "bronze_rates"),
    )
    return loads.load_new_rates(
        lake, read_table(spark, tables, "feed_pages"), RUN_DATE
    ).rows


def crypto_refill_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Report each crypto's bronze staleness in days and whether it can be backfilled from candles or trades."""
    timestamps = coverage.stage_timestamps(
        refine.from_bronze_bars(_read_bronze_cryptos(spark, tables)), coverage.BRONZE
    )
    watermarks = coverage.marks(
        coverage.to_gold(coverage.census(timestamps)), coverage.BRONZE
    )
    return coverage.with_staleness(watermarks, RUN_DATE).select(
        *loads.BACKFILL_PLAN_SCHEMA
    )


def crypto_gap_refill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill each crypto's gap in bronze and return the appended bars."""
    lake = maintenance.import_tables(
        _create_scratch_lake(spark), bronze_bars=_read_bronze_cryptos(spark, tables)
    )
    pages, trades = (
        read_table(spark, tables, name) for name in ("feed_pages", "trades")
    )
    return loads.backfill_cryptos(lake, pages, trades, RUN_DATE).rows.drop("asset_type")


def promote_latest_load(spark: SparkSession, tables: str) -> DataFrame:
    """Promote the latest crypto load and the latest index load to silver and read them back."""
    lake = maintenance.import_tables(
        _create_scratch_lake(spark),
        bronze_bars=read_table(spark, tables, "bronze_bars"),
    )
    promotion.promote_newest_load(lake, RUN_DATE)
    return lake.silver()


def promote_rates_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Append deduplicated recent currency and commodity bars to silver and return the appended rows."""
    bronze, silver = (
        read_table(spark, tables, name) for name in ("bronze_rates", "silver_bars")
    )
    is_rate = ~F.col("type").isin(*BAR_TYPES)
    silver_tables = {
        "silver": silver.filter(is_rate),
        "archived_silver": silver.filter(~is_rate),
    }
    lake = maintenance.import_tables(
        _create_scratch_lake(spark), bronze_rates=bronze, **silver_tables
    )
    return promotion.promote_recent_rates(lake, RUN_DATE).rows


def late_bar_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill gaps in silver with late-arriving bronze bars and return the inserted rows."""
    bronze, silver = (
        read_table(spark, tables, name) for name in ("bronze_bars", "silver_bars")
    )
    lake = maintenance.import_tables(
        _create_scratch_lake(spark), bronze_bars=bronze, silver=silver
    )
    return promotion.promote_late_bars(lake, RUN_DATE).rows


def gold_coverage_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Write the first and last timestamp of every bronze and silver series to gold and read it back."""
    lake = _create_scratch_lake(spark)
    maintenance.rebuild_gold(lake, archived=_read_bar_timestamps(spark, tables))
    return lake.gold()


def silver_batch_purge(spark: SparkSession, tables: str) -> DataFrame:
    """Purge the 2024-03-31 bars that were re-ingested on 2024-09-21 and return the resulting crypto table."""
    lake = maintenance.import_tables(
        _create_scratch_lake(spark), silver=_read_silver_cryptos(spark, tables)
    )
    audit_date = date(2024, 9, 21)
    bar_date = date(2024, 3, 31)
    return maintenance.purge_batch(lake, "silver_t_cryptos", audit_date, bar_date).rows


def historic_backfill_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill an empty lake and return the time range and row count of every bronze and silver series."""
    landing_dirs = run_concurrently(
        spark,
        *(
            partial(_prepare_landing_files, spark, tables, asset_type)
            for asset_type in BAR_TYPES
        ),
    )
    dirs_by_type = dict(zip(BAR_TYPES, landing_dirs))
    pages = read_table(spark, tables, "feed_pages")
    return workflows.historic_backfill(
        _create_scratch_lake(spark), dirs_by_type, pages, *RATE_HISTORY, RUN_DATE
    )


def crypto_daily_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily crypto load and return each symbol's time range, row count and rows added in bronze and silver."""
    silver = select_coin_bars(read_table(spark, tables, "silver_bars"))
    lake = maintenance.import_tables(
        _create_scratch_lake(spark),
        bronze_bars=_read_bronze_cryptos(spark, tables),
        silver=silver,
    )
    pages, trades = (
        read_table(spark, tables, name) for name in ("feed_pages", "trades")
    )
    return workflows.run_daily_crypto_load(lake, pages, trades, RUN_DATE).select(
        "stage", "symbol", *_COVERAGE_COLUMNS
    )


def rates_daily_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily currency and commodity load and return time range, row count and rows added per stage and series."""
    bronze = read_table(spark, tables, "bronze_rates")
    lake = maintenance.import_tables(
        _create_scratch_lake(spark),
        bronze_rates=bronze,
        silver=_read_silver_rates(spark, tables),
    )
    coverage_stats = workflows.daily_rates(
        lake, read_table(spark, tables, "feed_pages"), RUN_DATE, asset_types=None
    )
    agg_exprs = (
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.min, F.max, F.sum, F.sum), _COVERAGE_COLUMNS)
    )
    return coverage_stats.groupBy("stage", *SERIES_KEYS).agg(*agg_exprs)


def read_bars_checked(spark: SparkSession, tables: str) -> DataFrame:
    """Read all crypto bars for 2024 through the catalog."""
    lake = maintenance.import_tables(
        _create_scratch_lake(spark), silver=read_table(spark, tables, "silver_bars")
    )
    return read_bars(lake, "silver_t_cryptos", from_year=2024, to_year=2024)


def resolve_read_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every logged read request against the catalog and return its status."""
    requests = read_table(spark, tables, "sdk_calls").filter("endpoint = 'reader'")
    resolved = coverage.resolve_requests(
        requests, coverage.to_gold(coverage.census(_read_bar_timestamps(spark, tables)))
    )
    return resolved.select(
        "call_id", "status", "symbols", "symbol_years", "first_year", "last_year"
    )


def month_fetch_plan(spark: SparkSession, tables: str) -> DataFrame:
    """List the months of a historic load for each 15-minute rate series, with their existing bar coverage."""
    intraday = _read_silver_rates(spark, tables).filter(F.col("frequency") == INTRADAY)
    return monthly_inventory(intraday, ["symbol", "base_currency"], *RATE_HISTORY)


def yearly_snapshot_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot the silver rate bars by year, overwrite the partitions present in bronze, and read the result."""
    path = scratch_path(spark, "snapshot")
    columns = (*SERIES_KEYS, "datetime", *OHLCV_COLUMNS)
    bronze_rates = refine.from_bronze_rates(
        read_table(spark, tables, "bronze_rates")
    ).filter("datetime IS NOT NULL")
    for df in (_read_silver_rates(spark, tables), bronze_rates):
        write_snapshot(df.select(*columns), path, year_of="datetime")
    return read_or_empty(
        spark, path, {name: SILVER[name] for name in (*columns, "year")}
    )


def bronze_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count bronze rows per load, series and table."""
    return coverage.load_counts(_read_bronze(spark, tables))
