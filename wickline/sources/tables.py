"""Readers for a directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline import files, schemas
from wickline.session import configure_session

TABLE_SCHEMAS = {
    "trades": schemas.TRADES,
    "csv_lines": schemas.CSV_LINES,
    "feed_pages": schemas.FEED_PAGES,
    "bronze_bars": schemas.BRONZE_BARS,
    "bronze_rates": schemas.BRONZE_RATES,
    "silver_bars": schemas.SILVER,
    "macro_bars": schemas.SILVER,
    "model_files": schemas.MODEL_FILES,
    "model_actions": schemas.MODEL_ACTIONS,
    "model_signals": schemas.MODEL_SIGNALS,
    "model_forecasts": schemas.MODEL_FORECASTS,
    "sdk_calls": schemas.SDK_CALLS,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Configure the session for the library and read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(schemas.to_ddl(TABLE_SCHEMAS[name]))
        .parquet(f"{input_dir}/{name}.parquet")
    )


def read_or_empty(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return schemas.empty(spark, schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)
