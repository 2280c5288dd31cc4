"""Promote bars from bronze to silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from wickline.jobs import JobResult, store
from wickline.jobs.loads import RATE_LOOKBACK_HOURS
from wickline.operators import coverage, refine
from wickline.operators.joins import filter_new_keys
from wickline.schemas import SERIES_KEYS
from wickline.sources.lake import AssetTypes, Lake


def _promote_to_silver(
    lake: Lake,
    bronze_df: DataFrame,
    predicate: str,
    run_date: date,
    asset_types: AssetTypes,
    keys: Sequence[str] = SERIES_KEYS,
) -> JobResult:
    """Deduplicate the bars matching `predicate`, keeping the first of each, and append those not yet in silver.

    Existing keys are read from silver itself, limited to the batch's date range. A repeated or resumed
    run therefore adds no duplicates, even if gold is stale.
    """
    stats = bronze_df.selectExpr(
        "count(*) AS read",
        "count_if(datetime IS NULL) AS rejected",
        f"count_if({predicate}) AS wanted",
        f"to_date(min(IF({predicate}, datetime, NULL))) AS first_day",
        f"to_date(max(IF({predicate}, datetime, NULL))) AS last_day",
    ).first()
    new_df = refine.deduplicate_bars(bronze_df.filter(predicate), keys)
    if stats.wanted:
        existing_df = lake.silver_between(
            stats.first_day, datetime.combine(stats.last_day, time.max), asset_types
        )
        new_df = filter_new_keys(new_df, existing_df, [*keys, "datetime"])
    counts = {"read": stats.read, "rejected": stats.rejected, "new": stats.wanted}
    return store(
        "promotion", refine.to_silver(new_df, run_date), lake.append_silver, **counts
    )


def promote_all(
    lake: Lake, run_date: date, asset_types: AssetTypes = None
) -> JobResult:
    """Promote every bronze bar not yet in silver, regardless of its age."""
    return _promote_to_silver(
        lake,
        lake.loaded(asset_types),
        "datetime IS NOT NULL",
        run_date,
        asset_types,
        ("type", *SERIES_KEYS),
    )


def promote_new_bars(
    lake: Lake,
    bronze_df: DataFrame,
    run_date: date,
    asset_types: AssetTypes = None,
    marks: DataFrame | None = None,
) -> JobResult:
    """Promote the bronze bars newer than their series' watermark. `marks` defaults to the silver watermarks in gold."""
    watermarked_df = coverage.with_watermarks(
        bronze_df, lake.marks(coverage.SILVER, asset_types) if marks is None else marks
    )
    return _promote_to_silver(
        lake, watermarked_df, coverage.IS_NEW, run_date, asset_types
    )


def promote_recent_rates(
    lake: Lake,
    run_date: date,
    hours: int = RATE_LOOKBACK_HOURS,
    asset_types: AssetTypes = None,
) -> JobResult:
    """Promote the new bars from the currency and commodity loads of the last `hours`."""
    recent_loads = refine.filter_recent_loads(
        lake.bronze_rates(asset_types), run_date, hours
    )
    return promote_new_bars(
        lake, refine.from_bronze_rates(recent_loads), run_date, asset_types
    )


def promote_late_bars(
    lake: Lake, run_date: date, asset_types: AssetTypes = None
) -> JobResult:
    """Fill gaps in silver with late-arriving bronze bars, which were loaded after newer bars had been promoted."""
    watermarked_df = coverage.with_watermarks(
        lake.loaded(asset_types), lake.marks(coverage.SILVER, asset_types)
    )
    return _promote_to_silver(
        lake, watermarked_df, coverage.IS_LATE, run_date, asset_types
    )


def promote_newest_load(
    lake: Lake, run_date: date, asset_types: AssetTypes = None
) -> JobResult:
    """Copy the latest crypto or index load to silver as is, rejecting only rows with a null `datetime`.

    This does not deduplicate against silver, so use it only for a load known to be new. Otherwise use `promote_new_bars`.
    """
    latest_load = refine.filter_latest_load(
        refine.from_bronze_bars(lake.bronze_bars(asset_types))
    )
    silver_df = refine.to_silver(latest_load.filter("datetime IS NOT NULL"), run_date)
    return store(
        "promote-newest-load",
        silver_df,
        lake.append_silver,
        rejected=latest_load.filter("datetime IS NULL").count(),
    )
