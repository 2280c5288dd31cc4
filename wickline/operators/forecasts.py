"""Join price forecasts to actual closes and compute forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null
from wickline.operators.bars import first_stored_closes
from wickline.operators.joins import lookup_join
from wickline.schemas import BAR_CURRENCY, INTRADAY, SCORING_RUN_KEYS


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate by run and datetime, keeping the lowest finite prediction, or null if there is none."""
    return forecasts.groupBy(*SCORING_RUN_KEYS, "datetime").agg(
        F.min(finite_or_null("predicted")).alias("predicted")
    )


def actual_closes(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the 15-minute closes of the forecast symbols.

    Bars outside each symbol's forecast time range are filtered out before the shuffle.
    """
    time_ranges = forecasts.groupBy("symbol").agg(
        F.min("datetime").alias("opens"), F.max("datetime").alias("ends")
    )
    intraday_bars = bars.filter(
        f"base_currency = '{BAR_CURRENCY}' AND frequency = '{INTRADAY}'"
    )
    bars_in_range = lookup_join(intraday_bars, time_ranges, ["symbol"]).filter(
        "datetime BETWEEN opens AND ends"
    )
    return first_stored_closes(bars_in_range, ["symbol"])


def with_actuals(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join the actual `close` to each forecast on symbol and exact datetime."""
    return forecasts.join(closes, ["symbol", "datetime"], "left").select(
        *forecasts.columns, "close"
    )


def forecast_errors(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the forecasts that have both a prediction and a close, with `error` (predicted minus actual)."""
    matched = with_actuals(forecasts, closes).filter(
        "predicted IS NOT NULL AND close IS NOT NULL"
    )
    return matched.withColumn("error", F.expr("predicted - close"))


def compare_forecast(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Return every close in a run's time range with its prediction and `difference` (actual minus predicted).

    Ranges are exploded into dates, which turns the range join into an equi-join and reduces skew from hot symbols.
    """
    time_ranges = forecasts.groupBy(*SCORING_RUN_KEYS).agg(
        F.min("datetime").alias("opens"), F.max("datetime").alias("ends")
    )
    run_dates = time_ranges.withColumn(
        "date", F.expr("explode(sequence(to_date(opens), to_date(ends)))")
    )
    run_closes = closes.withColumn("date", F.to_date("datetime")).join(
        run_dates, ["symbol", "date"]
    )
    joined = run_closes.filter("datetime BETWEEN opens AND ends").join(
        forecasts, [*SCORING_RUN_KEYS, "datetime"], "left"
    )
    return joined.selectExpr(
        *SCORING_RUN_KEYS,
        "datetime",
        "close",
        "predicted",
        "close - predicted AS difference",
    )
