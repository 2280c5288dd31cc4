"""Daily time series plans: panels, decomposition, stationarity tests and ARIMA forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import altcoins
from wickline.jobs.coin_panel import COIN, select_coin_bars
from wickline.jobs.forecasting import (
    select_arima_orders,
    forecast_holdout,
    analyze_and_forecast_series,
)
from wickline.jobs.model_strategies import trade_forecasts
from wickline.models import stationarity
from wickline.operators import association, bars, diagnostics, panels, seasonality
from wickline.operators.calendars import daily_layout, daily_values
from wickline.operators.rows import drop_incomplete, union_all
from wickline.plans.settings import (
    ALTCOIN_ARIMA_ORDER,
    ARIMA_ORDER,
    ARIMAX_PREDICTORS,
    COMMODITIES,
    CURRENCIES,
    DAILY_PANEL_AFTER,
    EVALUATION_PERIOD,
    INDICES,
    LEADING_COIN,
    TRAINING_DAYS,
)
from wickline.schemas import SERIES_KEYS
from wickline.scratch import materialize, scratch_path
from wickline.session import run_concurrently
from wickline.sources import exports
from wickline.sources.tables import read_table

# Series with fewer distinct values have too little variation to be worth testing.
MIN_DISTINCT_VALUES = 100
ARIMAX_FEATURES = [panels.close_column(name) for name in ARIMAX_PREDICTORS]


def _read_daily_values(spark: SparkSession, tables: str) -> DataFrame:
    return daily_values(read_table(spark, tables, "silver_bars"))


def _testable(spark: SparkSession, tables: str) -> DataFrame:
    return seasonality.filter_by_min_distinct(
        _read_daily_values(spark, tables), SERIES_KEYS, MIN_DISTINCT_VALUES
    )


def _read_predictor_bars(spark: SparkSession, tables: str) -> DataFrame:
    return bars.drop_intraday_commodities(read_table(spark, tables, "macro_bars"))


def _run_holdout_forecast(
    daily: DataFrame, keys: Sequence[str], label: str, features: Sequence[str] = ()
) -> DataFrame:
    output_path = scratch_path(daily.sparkSession, "arima")
    return forecast_holdout(
        daily, keys, label, ARIMA_ORDER, TRAINING_DAYS, output_path, features
    ).drop(*features)


def daily_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Join each coin's daily close (the label) with the closes of 15 indices, currencies and commodities."""
    closes = bars.daily_closes(
        select_coin_bars(read_table(spark, tables, "silver_bars")), COIN
    )
    predictors = panels.pivot_daily_closes(
        _read_predictor_bars(spark, tables), (*INDICES, *CURRENCIES, *COMMODITIES)
    )
    return panels.align_daily(
        closes, COIN, predictors.filter(F.col("date") > DAILY_PANEL_AFTER)
    )


def daily_panel_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of each coin's daily panel, for choosing non-redundant forecast predictors."""
    panel = daily_panel(spark, tables)
    return association.pairwise_correlations(
        panel, COIN, panel.drop(*COIN, "date").columns
    )


def cross_asset_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate every series' daily close with each predictor's daily close."""
    closes = bars.daily_closes(read_table(spark, tables, "silver_bars"))
    return association.predictor_correlations(
        closes,
        SERIES_KEYS,
        bars.daily_closes(_read_predictor_bars(spark, tables), ["symbol"]),
    )


def daily_close_qq(spark: SparkSession, tables: str) -> DataFrame:
    """Return normal Q-Q points for each series' daily closes."""
    daily = _read_daily_values(spark, tables)
    return diagnostics.qq_points(
        daily, daily_layout(daily, SERIES_KEYS), "value", "date", "filliben"
    ).drop("n")


def seasonal_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each daily series spanning at least two weeks into trend, weekly seasonality and residual."""
    return seasonality.decompose(_read_daily_values(spark, tables), SERIES_KEYS).drop(
        "trend_diff"
    )


def stationarity_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run augmented Dickey-Fuller tests on each series' trend, differenced trend and residual."""
    components = seasonality.decompose(_testable(spark, tables), SERIES_KEYS)
    return stationarity.adf_test(
        components, SERIES_KEYS, ["trend", "trend_diff", "residual"]
    )


def stationarity_significance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each ADF test's p-value, critical values and strictest significance level at which it rejects the null."""
    adf_results = stationarity_tests(spark, tables).select(
        *SERIES_KEYS, "component", "observations", "statistic"
    )
    return stationarity.with_significance(adf_results)


def trend_autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ACF and PACF of each series' differenced trend, with confidence bands."""
    return seasonality.autocorrelation(
        seasonality.with_trend(_testable(spark, tables), SERIES_KEYS),
        SERIES_KEYS,
        "trend_diff",
    )


def arima_order_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Select each series' ARIMA order from its stationarity tests and autocorrelations."""
    return select_arima_orders(_testable(spark, tables), SERIES_KEYS)


def arima_series_study(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each sufficiently long daily series using the ARIMA order selected for it."""
    return analyze_and_forecast_series(
        _testable(spark, tables),
        SERIES_KEYS,
        TRAINING_DAYS,
        scratch_path(spark, "arima"),
    ).drop("beta")


def arima_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the hold-out period of each sufficiently long daily series with ARIMA."""
    return _run_holdout_forecast(
        _read_daily_values(spark, tables), SERIES_KEYS, "value"
    ).drop("beta")


def arimax_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each coin's daily close by regression on four exogenous closes with ARIMA errors."""
    return _run_holdout_forecast(
        daily_panel(spark, tables), COIN, "label", ARIMAX_FEATURES
    )


def arima_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each coin's hold-out metrics with and without exogenous predictors, on the same days."""
    panel = daily_panel(spark, tables).select(*COIN, "date", "label", *ARIMAX_FEATURES)
    complete_df = materialize(drop_incomplete(panel, ARIMAX_FEATURES), "days")

    def evaluate(model: str, features: Sequence[str]) -> DataFrame:
        forecasts = _run_holdout_forecast(
            complete_df, COIN, "label", features
        ).withColumn("model", F.lit(model))
        return diagnostics.regression_metrics(
            forecasts, [*COIN, "model"], "actual", "forecast"
        )

    return union_all(
        *run_concurrently(
            spark,
            partial(evaluate, "arima", ()),
            partial(evaluate, "arimax", ARIMAX_FEATURES),
        )
    )


def arimax_strategy_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Go long whenever the ARIMAX forecast rises during the evaluation period, and save the signals as CSV."""
    positions = trade_forecasts(arimax_forecast(spark, tables), EVALUATION_PERIOD)
    return exports.materialize_as_csv(positions, scratch_path(spark, "arimax-signals"))


def altcoin_arimax_strategy(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each altcoin's daily close from the leading coin and four market closes, going long when the forecast rises."""
    coin_bars = select_coin_bars(read_table(spark, tables, "silver_bars"))
    market_symbols = (*INDICES, *CURRENCIES, *COMMODITIES)
    altcoin_inputs = altcoins.AltcoinInputs.of(
        LEADING_COIN, coin_bars, _read_predictor_bars(spark, tables), market_symbols
    )
    daily = altcoin_inputs.daily_panel(DAILY_PANEL_AFTER)
    output_path = scratch_path(spark, "arima")
    return altcoins.arimax_strategy(
        daily,
        ARIMAX_PREDICTORS,
        ALTCOIN_ARIMA_ORDER,
        TRAINING_DAYS,
        EVALUATION_PERIOD,
        output_path,
    )
