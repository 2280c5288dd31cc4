"""Hold-out forecasts of daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.models import stationarity
from wickline.models.arima import ORDER_COLUMNS, ArimaModels, ArimaOrder, fit_arima
from wickline.operators import seasonality
from wickline.operators.calendars import daily_layout
from wickline.operators.diagnostics import regression_metrics
from wickline.operators.rows import drop_incomplete, split_at_row
from wickline.scratch import materialize
from wickline.sources.exports import write_report


def forecast_holdout(
    daily_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    order: ArimaOrder | None,
    train_rows: int,
    output_dir: str,
    features: Sequence[str] = (),
) -> DataFrame:
    """Fit each series on its first `train_rows` complete rows and return forecasts and `actual` values for the rest.

    If `order` is None, each series' order is read from the columns p, d and q. The models are saved under
    `<output_dir>/models` and reloaded for forecasting. Error metrics are written to a report.
    """
    order_cols = () if order else ORDER_COLUMNS
    complete_df = drop_incomplete(daily_df, [label_col, *features]).withColumnRenamed(
        label_col, "actual"
    )
    complete_df = complete_df.select(*keys, "date", *order_cols, "actual", *features)
    split_df = materialize(
        split_at_row(complete_df, daily_layout(daily_df, keys), train_rows, "date"),
        "days",
    )
    fit_arima(
        split_df.filter("split = 'train'"),
        keys,
        "actual",
        order,
        features,
        centred=True,
    ).save(f"{output_dir}/models")
    models = ArimaModels.load(daily_df.sparkSession, f"{output_dir}/models")
    forecasts = materialize(
        models.forecast(split_df.filter("split = 'test'").drop("split")), "forecasts"
    )
    write_report(
        regression_metrics(forecasts, [*keys, *order_cols], "actual", "forecast"),
        output_dir,
        "errors",
    )
    return forecasts


def select_arima_orders(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select p, d and q for each series from the stationarity tests and autocorrelations of its trend."""
    trends = materialize(seasonality.with_trend(daily_df, keys), "trends")
    adf_results = stationarity.adf_test(trends, keys, ["trend", "trend_diff"])
    return stationarity.suggest_arima_order(
        seasonality.autocorrelation(trends, keys, "trend_diff"), adf_results, keys
    )


def analyze_and_forecast_series(
    daily_df: DataFrame, keys: Sequence[str], train_rows: int, output_dir: str
) -> DataFrame:
    """Decompose and test each daily series, select its ARIMA order, fit the model and forecast the hold-out days."""
    daily_df = materialize(daily_df, "daily")
    return forecast_holdout(
        daily_df.join(select_arima_orders(daily_df, keys), list(keys)),
        keys,
        "value",
        None,
        train_rows,
        output_dir,
    )
