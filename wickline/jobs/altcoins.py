"""Altcoin models and trading strategies that use the leading coin's close, `leader_close`, as a predictor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import Instant
from wickline.jobs.coin_panel import COIN, Panel, Period
from wickline.jobs.forecasting import forecast_holdout
from wickline.jobs.model_strategies import trade_forecasts
from wickline.models.arima import ArimaOrder
from wickline.models.network import NetworkModels, Trainer
from wickline.operators import diagnostics, panels
from wickline.operators.bars import daily_closes, filter_bars
from wickline.operators.bracket import bracket_positions
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources import exports

LEADER = "leader"


@dataclass(frozen=True)
class AltcoinInputs:
    """Bars for all coins except the leader, plus the predictor bars and symbols, with the leader listed first."""

    coins: DataFrame
    others: DataFrame
    predictors: Sequence[str]

    @classmethod
    def of(
        cls,
        leader_symbol: str,
        coin_bars: DataFrame,
        macro_bars: DataFrame,
        predictors: Sequence[str],
    ) -> AltcoinInputs:
        leader_bars = filter_bars(coin_bars, symbols=[leader_symbol]).withColumn(
            "symbol", F.lit(LEADER)
        )
        predictor_bars = filter_bars(macro_bars, symbols=predictors).unionByName(
            leader_bars
        )
        return cls(
            coin_bars.filter(F.col("symbol") != leader_symbol),
            predictor_bars,
            (LEADER, *predictors),
        )

    def panel(self, period: Period, labelled: bool = True) -> Panel:
        return Panel.build(self.coins, self.others, self.predictors, period, labelled)

    def daily_panel(self, after_date: date) -> DataFrame:
        predictor_closes = panels.pivot_daily_closes(
            self.others, self.predictors
        ).filter(F.col("date") > after_date)
        return panels.align_daily(
            daily_closes(self.coins, COIN), COIN, predictor_closes
        )


def arimax_strategy(
    daily_panel: DataFrame,
    predictors: Sequence[str],
    order: ArimaOrder,
    train_rows: int,
    trading_period: Period,
    output_dir: str,
) -> DataFrame:
    """Forecast an `AltcoinInputs` daily panel by regression on the leader and `predictors`, with ARIMA errors.

    Returns every day after the training window, with `signal` set within the trading period. Models, error metrics
    and signals are written under `output_dir`.
    """
    features = [panels.close_column(name) for name in (LEADER, *predictors)]
    forecasts = forecast_holdout(
        daily_panel, COIN, "label", order, train_rows, output_dir, features
    ).drop(*features[1:])
    signals = exports.materialize_as_csv(
        trade_forecasts(forecasts, trading_period), f"{output_dir}/signals"
    )
    return forecasts.join(
        signals.selectExpr(*COIN, "to_date(datetime) AS date", "signal"),
        [*COIN, "date"],
        "left",
    )


def network_strategy(
    inputs: AltcoinInputs,
    training_period: Period,
    forward_period: Period,
    trading_end: Instant,
    output_dir: str,
) -> DataFrame:
    """Tune, train and save a network per coin, score all rows with the reloaded models, and trade the forward period.

    `split` is train, test or forward. `actual` is the next close for train and test rows, and the bar's own close
    for forward rows. Models, reports and signals are written under `output_dir`.
    """
    spark = inputs.coins.sparkSession
    training_panel = inputs.panel(training_period).for_training(varied_features=False)
    trainer = Trainer(
        training_panel.train, training_panel.layout, training_panel.features
    )
    search_results, forward_panel = run_concurrently(
        spark, trainer.search, lambda: inputs.panel(forward_period, labelled=False)
    )
    trainer.fit(search_results.filter("chosen")).save(f"{output_dir}/models")
    networks = NetworkModels.load(spark, f"{output_dir}/models")

    def score_panel(panel: Panel, split_expr: str, actual_col: str) -> DataFrame:
        columns = (
            "datetime",
            f"{split_expr} AS split",
            f"{actual_col} AS actual",
            panels.close_column(LEADER),
            "layers",
        )
        predictions = networks.predict(panel.rows, panel.layout)
        return materialize(
            predictions.selectExpr(*COIN, *columns, "predicted"), "scored"
        )

    train_test_df, forward_df = run_concurrently(
        spark,
        lambda: score_panel(training_panel, "split", "label"),
        lambda: score_panel(forward_panel, "'forward'", "close"),
    )
    forward_closes = forward_df.selectExpr(
        *COIN, "datetime", "actual AS close", "predicted"
    )
    reports = {
        "shapes": search_results,
        "errors": diagnostics.holdout_metrics(
            train_test_df.withColumnRenamed("actual", "label"), COIN
        ),
        "forward_test": forward_closes.withColumn(
            "difference", F.expr("close - predicted")
        ),
    }
    for name, report in reports.items():
        exports.write_report(report, output_dir, name)
    positions = bracket_positions(
        filter_bars(forward_closes, end=trading_end), forward_panel.layout
    )
    signals = exports.materialize_as_csv(positions, f"{output_dir}/signals").select(
        *COIN, "datetime", "signal"
    )
    return forward_df.join(signals, [*COIN, "datetime"], "left").unionByName(
        train_test_df, allowMissingColumns=True
    )
