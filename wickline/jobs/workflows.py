"""End-to-end workflows that load data, promote it and refresh coverage.

Each stage reads the previous stage's output, and a failure stops the downstream stages. Every stage writes only
missing data, so a failed workflow is recovered by rerunning it. The daily workflows use a `WriteLedger`, so their
cost scales with the day's data rather than the full history.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from wickline.jobs import loads, promotion
from wickline.jobs.ledger import WriteLedger
from wickline.jobs.loads import RATE_LOOKBACK_HOURS
from wickline.jobs.maintenance import rebuild_gold
from wickline.operators import coverage, refine
from wickline.schemas import RATE_TYPES
from wickline.session import run_concurrently
from wickline.sources.lake import AssetTypes, Lake


def historic_backfill(
    lake: Lake,
    folders: Mapping[str, str],
    pages: DataFrame,
    start: date,
    end: date,
    run_date: date,
) -> DataFrame:
    """Backfill a lake from rate responses and one folder of bar files per asset type; return its coverage."""
    run_concurrently(
        lake.spark,
        lambda: loads.load_bar_files(lake, folders, run_date),
        lambda: loads.load_historic_rates(lake, pages, start, end, run_date),
    )
    promotion.promote_all(lake, run_date)
    return rebuild_gold(lake)


def _with_rows_added(
    coverage_df: DataFrame, loaded_df: DataFrame, promoted_df: DataFrame
) -> DataFrame:
    added_counts = coverage.compute_lake_coverage(loaded_df, promoted_df).selectExpr(
        *coverage.STAGE_SERIES_KEYS, "row_count AS rows_added"
    )
    return coverage_df.join(
        added_counts, list(coverage.STAGE_SERIES_KEYS), "left"
    ).fillna({"rows_added": 0})


def run_daily_crypto_load(
    lake: Lake, pages: DataFrame, trades: DataFrame, run_date: date
) -> DataFrame:
    """Backfill crypto bars, promote the new ones and return the refreshed coverage with `rows_added`."""
    ledger = WriteLedger.open(lake, ["cryptos"])
    backfill_result = loads.backfill_cryptos(lake, pages, trades, run_date)
    # A bar past the gold watermark can only be in a silver file that gold does not cover yet.
    incremental_lake = ledger.uncounted(coverage.BRONZE, coverage.SILVER)
    promotion_result = promotion.promote_new_bars(
        incremental_lake, incremental_lake.loaded(["cryptos"]), run_date, ["cryptos"]
    )
    return _with_rows_added(
        ledger.close(),
        refine.from_bronze_bars(backfill_result.rows),
        promotion_result.rows,
    )


def daily_rates(
    lake: Lake,
    pages: DataFrame,
    run_date: date,
    hours: int = RATE_LOOKBACK_HOURS,
    asset_types: AssetTypes = RATE_TYPES,
) -> DataFrame:
    """Load and promote new currency and commodity rates, and return the refreshed coverage with `rows_added`."""
    ledger = WriteLedger.open(lake, asset_types)
    load_result = loads.load_new_rates(
        lake, pages, run_date, hours, asset_types=asset_types
    )
    promotion_result = promotion.promote_recent_rates(
        ledger.uncounted(coverage.SILVER), run_date, hours, asset_types
    )
    return _with_rows_added(
        ledger.close(),
        refine.from_bronze_rates(load_result.rows),
        promotion_result.rows,
    )
