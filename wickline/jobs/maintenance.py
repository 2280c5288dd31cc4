"""Lake maintenance: catalog updates, imports and repairs."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.jobs import JobResult
from wickline.operators import coverage, refine
from wickline.operators.coverage import BRONZE, SILVER
from wickline.operators.layout import chain_operators
from wickline.operators.rows import purge, union_all
from wickline.schemas import SERIES_KEYS
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.lake import AssetTypes, Lake, split_table_name

log = logging.getLogger(__name__)


def rebuild_gold(
    lake: Lake, asset_types: AssetTypes = None, archived: DataFrame | None = None
) -> DataFrame:
    """Rebuild the gold coverage of the given asset types from a full table scan, and return it with row counts.

    `archived` holds the `stage_timestamps` of history that is catalogued but stored outside the lake.
    """
    bars_by_stage = {BRONZE: lake.loaded(asset_types), SILVER: lake.silver(asset_types)}
    timestamp_dfs = [
        coverage.stage_timestamps(bars, stage) for stage, bars in bars_by_stage.items()
    ]
    if archived is not None:
        timestamp_dfs.append(
            archived
            if asset_types is None
            else archived.filter(F.col("type").isin(*asset_types))
        )
    coverage_df = materialize(coverage.census(union_all(*timestamp_dfs)), "census")
    lake.replace_gold(coverage.to_gold(coverage_df), asset_types)
    return coverage_df


def extend_gold_coverage(lake: Lake, bars: DataFrame, stage: str) -> None:
    """Extend the gold coverage to include newly written bars. This is idempotent."""
    lake.write_gold(coverage.extend_coverage(lake.gold(), bars, stage))


def import_tables(
    lake: Lake,
    bronze_bars: DataFrame | None = None,
    bronze_rates: DataFrame | None = None,
    silver: DataFrame | None = None,
    archived_silver: DataFrame | None = None,
) -> Lake:
    """Bootstrap an empty lake from existing tables. Archived history is added to the catalog but not copied."""
    copy_tasks, timestamp_dfs = [], []
    if bronze_bars is not None:
        copy_tasks.append(
            partial(lake.append_bronze_bars, bronze_bars.hint("rebalance", "load_date"))
        )
        timestamp_dfs.append(
            coverage.stage_timestamps(refine.from_bronze_bars(bronze_bars), BRONZE)
        )
    if bronze_rates is not None:
        copy_tasks.append(
            partial(
                lake.append_bronze_rates, bronze_rates.hint("rebalance", "load_date")
            )
        )
        timestamp_dfs.append(
            coverage.stage_timestamps(refine.from_bronze_rates(bronze_rates), BRONZE)
        )
    if silver is not None:
        copy_tasks.append(partial(lake.append_silver, silver))
    timestamp_dfs += [
        coverage.stage_timestamps(df, SILVER)
        for df in (silver, archived_silver)
        if df is not None
    ]
    run_concurrently(
        lake.spark,
        *copy_tasks,
        lambda: lake.write_gold(
            coverage.to_gold(coverage.census(union_all(*timestamp_dfs)))
        ),
    )
    return lake


def purge_batch(lake: Lake, table: str, audit_date: date, bar_date: date) -> JobResult:
    """Delete the bars for `bar_date` written on `audit_date` from a silver table, and drop all exact duplicates.

    Returns the repaired table. Rebuild gold afterwards if the batch was at the start or end of a series.
    """
    stage, asset_type = split_table_name(table)
    if stage != SILVER:
        raise ValueError(f"{table} is not a silver table")
    in_batch = (F.col("audit_time") == audit_date) & (F.col("date") == bar_date)
    counts = {}

    def repair(existing_df: DataFrame) -> DataFrame:
        counts.update(
            existing_df.agg(
                F.count("*").alias("before"), F.count_if(in_batch).alias("matched")
            )
            .first()
            .asDict()
        )
        return chain_operators(
            existing_df,
            SERIES_KEYS,
            lambda bars, layout: purge(layout.gather(bars), in_batch),
        )

    lake.rewrite_silver(asset_type, repair)
    repaired_df = lake.silver([asset_type])
    counts["after"] = repaired_df.count()
    log.info("purge-batch: %s", counts)
    return JobResult(repaired_df, counts)
