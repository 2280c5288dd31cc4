"""Decoders for a table of raw provider responses, with one row per page.

Pages can overlap or be refetched, so every decoder deduplicates by key, keeping the last record of the
latest page. Unparseable pages produce no rows; `classify_pages` reports them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import json_values as js
from wickline.functions.times import (
    DATE_PATTERN,
    Instant,
    from_epoch,
    to_utc_datetime,
    parse_time_strict,
)
from wickline.operators.rows import first_row_per_key
from wickline.schemas import OHLCV_COLUMNS, DAILY, INTRADAY

# Top-level schema of each feed's response body.
EXCHANGE_RESPONSE_SCHEMA = "error variant, result map<string, variant>"
RESPONSE_SCHEMAS = {
    "candles": EXCHANGE_RESPONSE_SCHEMA,
    "trades": EXCHANGE_RESPONSE_SCHEMA,
    "chart": "t variant, o variant, h variant, l variant, c variant, v variant",
    "intraday": "array<variant>",
    "daily": "historical array<variant>",
    "rate_history": "response map<string, string>",
    "rates": "response struct<rates: map<string, variant>>",
    "quotes": "array<variant>",
}

# Positional fields of the exchange's records, and the chart response key for each bar column.
CANDLE_FIELDS = ("time", "open", "high", "low", "close", "vwap", "volume", "count")
TRADE_FIELDS = (
    "price",
    "volume",
    "time",
    "buy_sell",
    "market_limit",
    "miscellaneous",
    "trade_id",
)
CHART_ARRAYS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}

_PAGE_COLUMNS = (
    "page_id",
    "feed",
    "source",
    "asset_type",
    "symbol",
    "base_currency",
    "fetched_at",
)


def _parse_documents(pages_df: DataFrame, feed: str) -> DataFrame:
    return pages_df.filter(F.col("feed") == feed).select(
        *_PAGE_COLUMNS,
        js.parse_with_pushdown_barrier("body", RESPONSE_SCHEMAS[feed]).alias(
            "document"
        ),
    )


def _explode_entries(pages_df: DataFrame, entries: Column, *aliases: str) -> DataFrame:
    return pages_df.select(
        *_PAGE_COLUMNS, F.posexplode(entries).alias("position", *aliases)
    )


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("page_id", "position"),
) -> DataFrame:
    return first_row_per_key(df, keys, [F.desc(name) for name in order_by])


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Replace each page's body with a `status`: unreadable (invalid JSON), error (reported by the provider) or ok."""
    document = js.parse_strict(
        "body", "array<struct<error: variant, message: variant>>"
    )
    response_expr = "get(document, 0)"
    status_expr = f"""CASE
        WHEN document IS NULL THEN 'unreadable'
        WHEN size(try_cast({response_expr}.error AS array<variant>)) > 0 OR {response_expr}.message IS NOT NULL THEN 'error'
        ELSE 'ok'
    END AS status"""
    return pages_df.withColumn("document", document).selectExpr(
        *_PAGE_COLUMNS, status_expr
    )


def problem_pages(pages_df: DataFrame, *feeds: str) -> DataFrame:
    """Return the pages of the given feeds whose status is error or unreadable."""
    return classify_pages(pages_df.filter(F.col("feed").isin(*feeds))).filter(
        "status != 'ok'"
    )


def _extract_exchange_records(
    pages_df: DataFrame, feed: str, fields: Sequence[str]
) -> DataFrame:
    """Extract complete records from error-free pages, using the first array under `result` regardless of its key."""
    arrays_expr = "array_compact(transform(map_values(document.result), entry -> try_cast(entry AS array<variant>)))"
    records = F.expr(
        f"IF(size(try_cast(document.error AS array<variant>)) > 0, NULL, get({arrays_expr}, 0))"
    )
    records_df = _explode_entries(
        _parse_documents(pages_df, feed), F.transform(records, js.as_list), "record"
    )
    field_exprs = (
        f"get(record, {index}) AS `{name}`" for index, name in enumerate(fields)
    )
    return records_df.filter(f"size(record) = {len(fields)}").selectExpr(
        "page_id", "position", "symbol", *field_exprs
    )


def decode_candles(pages_df: DataFrame, end: Instant) -> DataFrame:
    """Decode exchange candles up to and including `end`, deduplicated by symbol and datetime."""
    bars_df = _extract_exchange_records(pages_df, "candles", CANDLE_FIELDS).select(
        "page_id",
        "position",
        "symbol",
        from_epoch(js.as_number("time", "bigint")).alias("datetime"),
        *(js.coerce_number(name).alias(name) for name in OHLCV_COLUMNS),
        js.to_exact_integer(js.coerce_number("count"), "int").alias("trades"),
    )
    in_range_df = bars_df.filter(F.col("datetime") <= to_utc_datetime(end))
    return get_latest_records(in_range_df, ["symbol", "datetime"]).drop(
        "page_id", "position"
    )


def decode_trades(pages_df: DataFrame) -> DataFrame:
    """Decode exchange trades with microsecond timestamps, deduplicated by symbol and trade_id."""
    trades_df = _extract_exchange_records(pages_df, "trades", TRADE_FIELDS).select(
        "page_id",
        "position",
        "symbol",
        js.as_number("trade_id", "bigint").alias("trade_id"),
        from_epoch(js.as_number("time", "decimal(18, 6)")).alias("time"),
        *(js.coerce_number(name).alias(name) for name in ("price", "volume")),
        *(
            js.as_text(name).alias(name)
            for name in ("buy_sell", "market_limit", "miscellaneous")
        ),
    )
    valid_df = trades_df.dropna(subset=["trade_id", "time"])
    return get_latest_records(valid_df, ["symbol", "trade_id"]).drop(
        "page_id", "position"
    )


def decode_charts(pages_df: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Decode bars in the inclusive range from parallel-array responses, deduplicated by symbol and datetime."""
    array_cols = (
        js.as_list(f"document.{key}").alias(name)
        for name, key in {"time": "t", **CHART_ARRAYS}.items()
    )
    arrays_df = _parse_documents(pages_df, "chart").select(*_PAGE_COLUMNS, *array_cols)
    zipped_bars = F.arrays_zip(
        "time", *(F.coalesce(name, F.array()).alias(name) for name in CHART_ARRAYS)
    )
    bars_df = _explode_entries(arrays_df, zipped_bars, "bar").select(
        "page_id",
        "position",
        "symbol",
        from_epoch(js.as_number("bar.time", "bigint")).alias("datetime"),
        *(js.as_number(f"bar.{name}").alias(name) for name in OHLCV_COLUMNS),
        F.lit(None).cast("int").alias("trades"),
    )
    in_range_df = bars_df.filter(
        F.col("datetime").between(to_utc_datetime(start), to_utc_datetime(end))
    )
    return get_latest_records(in_range_df, ["symbol", "datetime"]).drop(
        "page_id", "position"
    )


def extract_bar_records(pages_df: DataFrame, frequency: str) -> DataFrame:
    """Extract all intraday or daily records, including duplicates, with the unparsed timestamp in `time_text`."""
    feed, records_col = {
        INTRADAY: ("intraday", "document"),
        DAILY: ("daily", "document.historical"),
    }[frequency]
    return _explode_entries(
        _parse_documents(pages_df, feed), F.col(records_col), "record"
    ).select(
        *_PAGE_COLUMNS,
        "position",
        F.lit(frequency).alias("frequency"),
        js.as_text(js.get_field("record", "date")).alias("time_text"),
        *(
            js.as_number(js.get_field("record", name)).alias(name)
            for name in OHLCV_COLUMNS
        ),
    )


def _extract_rate_history_records(pages_df: DataFrame) -> DataFrame:
    days_df = _explode_entries(
        _parse_documents(pages_df, "rate_history"),
        F.col("document.response"),
        "time_text",
        "rates",
    )
    rates_df = days_df.select(
        "*",
        F.posexplode(js.parse_strict("rates", "map<string, variant>")).alias(
            "place", "code", "rate"
        ),
    )
    derived_cols = {
        "symbol": F.concat("base_currency", "code"),
        "close": js.as_number("rate"),
        "frequency": F.lit(DAILY),
    }
    return rates_df.withColumns(derived_cols).drop("rates", "code", "rate")


def decode_daily(pages_df: DataFrame, start: date, end: date) -> DataFrame:
    """Decode both providers' daily history in the inclusive range, deduplicated by feed, symbol, base currency and date."""
    records_df = extract_bar_records(pages_df, DAILY).unionByName(
        _extract_rate_history_records(pages_df), allowMissingColumns=True
    )
    dated_df = records_df.withColumn(
        "date", F.to_date(parse_time_strict("time_text", DATE_PATTERN))
    )
    in_range_df = dated_df.filter(F.col("date").between(start, end))
    keys = ["feed", "symbol", "base_currency", "frequency", "date"]
    return get_latest_records(
        in_range_df, keys, ("page_id", "position", "place")
    ).select(*keys, *OHLCV_COLUMNS)


def decode_quotes(pages_df: DataFrame) -> DataFrame:
    """Return the most recently fetched valid price for each symbol and base currency, from either provider."""
    rates_df = _explode_entries(
        _parse_documents(pages_df, "rates"),
        F.col("document.response.rates"),
        "code",
        "rate",
    )
    rates_df = rates_df.withColumns(
        {"symbol": F.concat("base_currency", "code"), "price": js.as_number("rate")}
    )
    quotes_df = _explode_entries(
        _parse_documents(pages_df, "quotes"), F.col("document"), "record"
    ).withColumns(
        {
            "symbol": js.as_text(js.get_field("record", "symbol")),
            "price": js.as_number(js.get_field("record", "price")),
        }
    )
    prices_df = (
        rates_df.drop("code", "rate")
        .unionByName(quotes_df.drop("record"))
        .dropna(subset=["symbol", "price"])
    )
    latest_df = get_latest_records(
        prices_df, ["symbol", "base_currency"], ("fetched_at", "page_id", "position")
    )
    return latest_df.select(
        "symbol", "base_currency", "price", "source", "page_id", "fetched_at"
    )
