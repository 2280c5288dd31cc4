"""Transformations of bars from source to bronze and from bronze to silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import (
    calendar_parts,
    lookback_start,
    parse_time,
    to_epoch,
)
from wickline.operators.joins import lookup_join
from wickline.operators.rows import first_row_per_key, nullify_non_finite
from wickline.schemas import (
    OHLCV_COLUMNS,
    BAR_CURRENCY,
    BRONZE_BARS,
    BRONZE_RATES,
    INTRADAY,
    SERIES_KEYS,
    SILVER,
    conform,
)

# Common schema of the bronze bars and rates tables after timestamp parsing.
LOADED_BARS_SCHEMA = {
    name: SILVER[name]
    for name in (*SERIES_KEYS, "type", "datetime", *OHLCV_COLUMNS, "trades")
} | {"load_date": "date"}

# Deduplication keeps the earliest load. The other columns are tie-breakers that make the result deterministic.
DEDUP_ORDER = ("load_date", "close", "open", "high", "low", "volume", "trades", "type")


def to_bronze_bars(
    bars: DataFrame, asset_type: str, origin: str | Column, load_date: date
) -> DataFrame:
    """Convert crypto or index bars to the bronze schema, preserving the source's `timestamp` string if present."""
    if dict(bars.dtypes).get("timestamp") != "string":
        bars = bars.withColumn("timestamp", to_epoch("datetime"))
    metadata_columns = {
        "origin": F.lit(origin),
        "load_date": F.lit(load_date),
        "asset_type": F.lit(asset_type),
    }
    return conform(
        bars.withColumns({**metadata_columns, "year": F.year("datetime")}), BRONZE_BARS
    )


def to_bronze_rates(records: DataFrame, load_date: date) -> DataFrame:
    """Convert decoded currency or commodity records to the bronze schema, keeping the provider's raw time string."""
    derived_columns = {
        "type": F.upper("asset_type"),
        "datetime": F.col("time_text"),
        "load_date": F.lit(load_date),
    }
    return conform(
        records.withColumns(
            {**derived_columns, "volume": F.col("volume").try_cast("bigint")}
        ),
        BRONZE_RATES,
    )


def from_bronze_bars(bronze: DataFrame) -> DataFrame:
    derived_columns = {
        "base_currency": F.lit(BAR_CURRENCY),
        "frequency": F.lit(INTRADAY),
        "type": F.col("asset_type"),
    }
    return conform(bronze.withColumns(derived_columns), LOADED_BARS_SCHEMA)


def from_bronze_rates(bronze: DataFrame) -> DataFrame:
    """Normalize bronze rates by parsing timestamps (null if unparseable) and lowercasing `type`."""
    derived_columns = {
        "datetime": parse_time("datetime"),
        "type": F.lower("type"),
        "trades": F.lit(None),
    }
    return conform(bronze.withColumns(derived_columns), LOADED_BARS_SCHEMA)


def from_bronze(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Union the bronze bars and rates tables under a common schema."""
    return from_bronze_bars(bars).unionByName(from_bronze_rates(rates))


def to_silver(bars: DataFrame, audit_date: date) -> DataFrame:
    return conform(
        bars.withColumns(
            {**calendar_parts("datetime"), "audit_time": F.lit(audit_date)}
        ),
        SILVER,
    )


def filter_latest_load(bars: DataFrame) -> DataFrame:
    """Keep the rows from the latest load date of each asset type."""
    latest_load_dates = bars.groupBy("type").agg(F.max("load_date").alias("load_date"))
    return lookup_join(bars, latest_load_dates, ["type", "load_date"], "semi")


def filter_recent_loads(bars: DataFrame, run_date: date, hours: int) -> DataFrame:
    """Keep the rows loaded from the first day of the `hours` lookback window through `run_date`, inclusive."""
    return bars.filter(
        F.col("load_date").between(
            lookback_start(run_date, hours=hours).date(), run_date
        )
    )


def deduplicate_bars(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Replace non-finite values with null and keep one row per series and timestamp."""
    order = [F.asc_nulls_last(name) for name in DEDUP_ORDER]
    return first_row_per_key(
        nullify_non_finite(bars, OHLCV_COLUMNS), [*keys, "datetime"], order
    )
