"""The two trading strategies based on fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.jobs.coin_panel import COIN, Panel, Period, select_coin_bars
from wickline.models.linear import LinearModels
from wickline.models.network import NetworkModels
from wickline.operators.bars import filter_bars
from wickline.operators.bracket import bracket_positions
from wickline.operators.calendars import daily_layout
from wickline.operators.signals import direction
from wickline.operators.strategies import MarketData, Strategy
from wickline.schemas import BAR_CURRENCY, INTRADAY
from wickline.scratch import materialize


def trade_predictions(panel: Panel, models: LinearModels | NetworkModels) -> DataFrame:
    """Score a panel and trade the predicted closes with a stop-loss and a take-profit."""
    predictions = models.predict(panel.rows, panel.layout).select(
        *COIN, "datetime", "close", "predicted"
    )
    if not panel.layout.all_short:
        predictions = materialize(predictions, "predictions")
    return bracket_positions(predictions, panel.layout)


def price_model_strategy(
    predictor_bars: DataFrame, predictors: Sequence[str]
) -> Strategy:
    """Wrap `trade_predictions` as a strategy for the evaluation job, which supplies the fitted models."""

    def strategy(market: MarketData, models: LinearModels | NetworkModels) -> DataFrame:
        panel = Panel.build(
            select_coin_bars(market.bars),
            predictor_bars,
            predictors,
            (market.start, market.end),
            labelled=False,
        )
        series_key_cols = {
            "base_currency": F.lit(BAR_CURRENCY),
            "frequency": F.lit(INTRADAY),
        }
        return trade_predictions(panel, models).withColumns(series_key_cols)

    return strategy


def trade_forecasts(forecasts: DataFrame, period: Period) -> DataFrame:
    """Go long on each day in the period whose forecast is higher than the previous day's."""
    forecast_bars = forecasts.selectExpr(
        *COIN, "timestamp(date) AS datetime", "actual AS close", "forecast"
    )
    return direction(
        filter_bars(forecast_bars, *period),
        daily_layout(forecast_bars, COIN),
        "forecast",
    )
