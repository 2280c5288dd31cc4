"""Trading signals, backtests and error analysis for user-supplied price forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import diagnostics, forecasts, performance, signals
from wickline.operators.bracket import bracket_positions
from wickline.operators.layout import Layout
from wickline.operators.rows import union_all
from wickline.schemas import SCORING_RUN_KEYS
from wickline.scratch import materialize
from wickline.sources.tables import read_table


def _load_predictions_and_closes(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_forecasts = read_table(spark, tables_dir, "model_forecasts")
    return forecasts.clean_forecasts(raw_forecasts), forecasts.actual_closes(
        read_table(spark, tables_dir, "silver_bars"), raw_forecasts
    )


def _measure_run_layout(spark: SparkSession, tables_dir: str) -> Layout:
    return Layout.measure(
        read_table(spark, tables_dir, "model_forecasts"), SCORING_RUN_KEYS
    )


def _load_forecasts_with_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.with_actuals(*_load_predictions_and_closes(spark, tables_dir))


def _load_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_errors(*_load_predictions_and_closes(spark, tables_dir))


def bracket_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return positions that open on a predicted rise and close at a 5% stop-loss or a 10% take-profit."""
    return bracket_positions(
        _load_forecasts_with_actuals(spark, tables_dir),
        _measure_run_layout(spark, tables_dir),
    )


def direction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return positions that are long whenever the forecast rises."""
    return signals.direction(
        _load_forecasts_with_actuals(spark, tables_dir),
        _measure_run_layout(spark, tables_dir),
    )


def _backtest_both_rules(paired: DataFrame, runs: Layout) -> DataFrame:
    rules = {"bracket": bracket_positions, "direction": signals.direction}
    positions = union_all(
        *(
            rule(paired, runs).withColumn("rule", F.lit(name))
            for name, rule in rules.items()
        )
    )
    return performance.backtest(
        positions.filter("close IS NOT NULL"), runs.within("rule")
    )


def forecast_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the bracket and direction rules against actual closes for each scoring run."""
    results = _measure_run_layout(spark, tables_dir).apply(
        materialize(_load_forecasts_with_actuals(spark, tables_dir), "paired"),
        _backtest_both_rules,
    )
    metric_columns = (
        "bars",
        "long_bars",
        "final_balance",
        "total_return_pct",
        "max_drawdown_pct",
    )
    return results.select(*SCORING_RUN_KEYS, "rule", *metric_columns)


def forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join every actual close in a run's time range to its prediction."""
    return forecasts.compare_forecast(*_load_predictions_and_closes(spark, tables_dir))


def forecast_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MSE, RMSE, R2 and WAPE for each run."""
    return diagnostics.regression_metrics(
        _load_forecast_errors(spark, tables_dir), SCORING_RUN_KEYS, label="close"
    )


def forecast_error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of each run's errors with 30 equal-width bins."""
    bins = diagnostics.histogram(
        _load_forecast_errors(spark, tables_dir),
        _measure_run_layout(spark, tables_dir),
        "error",
    )
    return bins.withColumnRenamed("rows", "errors")


def forecast_error_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the Durbin-Watson, Jarque-Bera and Kolmogorov-Smirnov tests to each run's errors."""
    return diagnostics.error_tests(
        _load_forecast_errors(spark, tables_dir), _measure_run_layout(spark, tables_dir)
    )


def forecast_error_shapiro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the Shapiro-Wilk normality test to each run's errors."""
    return diagnostics.shapiro_wilk(
        _load_forecast_errors(spark, tables_dir), _measure_run_layout(spark, tables_dir)
    )
