"""Table schemas, as mappings of column name to SQL type, and their key columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

SERIES_KEYS = ("symbol", "base_currency", "frequency")
MODEL_KEYS = ("username", "model_name", "model_version")
SCORING_RUN_KEYS = ("run_id", "symbol")

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
MEASURE_COLUMNS = (*OHLCV_COLUMNS, "trades")

# Bronze stores BAR_TYPES with epoch timestamps in a single currency and frequency, and RATE_TYPES with string timestamps.
BAR_TYPES = ("cryptos", "indices")
RATE_TYPES = ("forex", "commodities")
BAR_CURRENCY = "USD"
INTRADAY = "15min"
DAILY = "1day"


def _fields_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


TRADES = {
    "symbol": "string",
    "trade_id": "bigint",
    "time": "timestamp",
    **_fields_of_type("double", "price", "volume"),
    **_fields_of_type("string", "buy_sell", "market_limit", "miscellaneous"),
}

CSV_LINES = {
    **_fields_of_type("string", "file_name", "folder"),
    "line_no": "bigint",
    "line": "string",
}

FEED_PAGES = {
    "page_id": "bigint",
    **_fields_of_type(
        "string", "feed", "source", "asset_type", "symbol", "base_currency"
    ),
    "fetched_at": "timestamp",
    "body": "string",
}

BRONZE_BARS = {
    "timestamp": "string",
    **_fields_of_type("double", *OHLCV_COLUMNS),
    "trades": "int",
    "origin": "string",
    "load_date": "date",
    "symbol": "string",
    "datetime": "timestamp",
    "year": "int",
    "asset_type": "string",
}

BRONZE_RATES = {
    **_fields_of_type("string", *SERIES_KEYS, "source", "type", "datetime"),
    **_fields_of_type("double", *PRICE_COLUMNS),
    "volume": "bigint",
    "load_date": "date",
}

SILVER = {
    **_fields_of_type("string", "symbol", "base_currency", "type"),
    "datetime": "timestamp",
    "date": "date",
    **_fields_of_type("string", "time", "frequency"),
    **_fields_of_type("int", "year", "month", "day"),
    **_fields_of_type("double", *OHLCV_COLUMNS),
    "trades": "int",
    "audit_time": "date",
}

GOLD = {
    **_fields_of_type(
        "string", "stage", "table_name", "symbol", "base_currency", "type"
    ),
    **_fields_of_type("timestamp", "init_datetime", "end_datetime"),
    "frequencies": "string",
}

MODEL_FILES = {"path": "string", "modified_at": "timestamp", "content": "string"}

MODEL_ACTIONS = {
    "action_id": "bigint",
    "acted_at": "timestamp",
    **_fields_of_type("string", "kind", *MODEL_KEYS),
    "rating": "int",
    **_fields_of_type(
        "string",
        "description",
        "model_type",
        *SERIES_KEYS,
        "requirements",
        "script_file",
        "model_file",
    ),
}

MODEL_SIGNALS = {
    **_fields_of_type(
        "string", *MODEL_KEYS, "model_type", "symbol", "frequency", "base_currency"
    ),
    "datetime": "timestamp",
    "close": "double",
    "signal": "int",
}

MODEL_FORECASTS = {
    "run_id": "bigint",
    "symbol": "string",
    "datetime": "timestamp",
    "predicted": "double",
}

SDK_CALLS = {
    "call_id": "bigint",
    "called_at": "timestamp",
    **_fields_of_type("string", "username", "endpoint", "table_name", "symbol"),
    **_fields_of_type("int", "from_year", "to_year"),
    "body": "string",
}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def extend_schema(df: DataFrame, extra_fields: Schema) -> str:
    """Return the DDL of `df` with `extra_fields` appended, for use as the output schema of a grouped function."""
    return f"{df.schema.toDDL()}, {to_ddl(extra_fields)}"


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return (
        spark.range(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in schema.items()
            )
        )
        .limit(0)
    )
