"""Recurring evaluation of published models, and the marketplace overview of the results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import Instant
from wickline.operators import catalog, performance, strategies
from wickline.operators.joins import fan_out_join, lookup_join
from wickline.operators.layout import chain_operators
from wickline.operators.rows import first_row_per_key, union_all
from wickline.operators.strategies import MarketData, Strategy
from wickline.schemas import MODEL_KEYS, MODEL_SIGNALS, SERIES_KEYS, conform
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources import exports

EVALUATION_START = date(2024, 1, 1)
EVALUATION_END = date(2024, 9, 1)

# Uploaded code is never executed. The script name selects a built-in strategy; the first entry that matches is used.
STRATEGIES: Mapping[str, Strategy] = {
    "rsi_trend.py": strategies.rsi_trend,
    "trix_wave.py": strategies.trix_wave,
}


def with_scripts(files: DataFrame, scripts: list[str]) -> DataFrame:
    """Return each published model with its type, series and `script`: the first of `scripts` in its files, or null."""
    matching_scripts = (
        catalog.with_version_columns(files)
        .filter(F.col("file").isin(scripts))
        .select(*MODEL_KEYS, F.col("file").alias("script"))
    )
    selected_scripts = first_row_per_key(
        matching_scripts,
        MODEL_KEYS,
        [F.array_position(F.lit(scripts), F.col("script"))],
    )
    return (
        catalog.published_models(files)
        .select(*MODEL_KEYS, "model_type", *SERIES_KEYS)
        .join(selected_scripts, list(MODEL_KEYS), "left")
    )


def evaluate_models(
    files: DataFrame,
    bars: DataFrame,
    output_dir: str,
    start: Instant = EVALUATION_START,
    end: Instant = EVALUATION_END,
    known: Mapping[str, Strategy] = STRATEGIES,
    fitted: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run each published model's strategy on its series and overwrite its CSV export under `<output_dir>/signals`.

    `known` maps script names to strategies, and `fitted` maps them to the fitted models those strategies need. A
    strategy runs once per series, however many models share it. Models that produce no signals are listed in a report
    with the reason. Their previous exports are truncated, as are those of models that no longer exist.
    """
    models = materialize(with_scripts(files, list(known)), "models")
    return evaluate_stored_models(models, bars, output_dir, start, end, known, fitted)


def evaluate_stored_models(
    models: DataFrame,
    bars: DataFrame,
    output_dir: str,
    start: Instant,
    end: Instant,
    known: Mapping[str, Strategy] = STRATEGIES,
    fitted: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Like `evaluate_models`, but take a materialized table with the schema returned by `with_scripts`."""

    def run_strategy(script: str) -> DataFrame:
        series = (
            models.filter(F.col("script") == script).select(*SERIES_KEYS).distinct()
        )
        market = MarketData.between(
            lookup_join(bars, series, SERIES_KEYS, "semi"), start, end
        )
        signals = market.run(known[script], (fitted or {}).get(script))
        return signals.select(
            *SERIES_KEYS, F.lit(script).alias("script"), "datetime", "close", "signal"
        )

    spark = bars.sparkSession
    signals = materialize(
        union_all(
            *run_concurrently(
                spark, *(partial(run_strategy, script) for script in known)
            )
        ),
        "signals",
    )
    join_keys = [*SERIES_KEYS, "script"]
    model_signals = fan_out_join(signals, exports.with_run_folder(models), join_keys)
    model_signals = conform(model_signals, {**MODEL_SIGNALS, "run": "string"})
    evaluated_models, skipped_models = (
        models.join(signals.select(join_keys).distinct(), join_keys, how)
        for how in ("semi", "anti")
    )
    exports.truncate_stale_runs(
        exports.with_run_folder(evaluated_models),
        f"{output_dir}/signals",
        MODEL_SIGNALS,
    )
    reason_expr = (
        "IF(script IS NULL, 'no known strategy', 'no bars in the period') AS reason"
    )
    run_concurrently(
        spark,
        lambda: exports.write_run_partitions(model_signals, f"{output_dir}/signals"),
        lambda: exports.write_report(
            skipped_models.selectExpr(*MODEL_KEYS, reason_expr),
            output_dir,
            "not_evaluated",
        ),
    )
    return model_signals.drop("run")


def backtest_runs(signals: DataFrame) -> DataFrame:
    """Compute backtest metrics for each run in a table of stored signals."""
    return chain_operators(
        signals, MODEL_KEYS, performance.clean_signals, performance.backtest
    )


def with_backtests(models: DataFrame, signals: DataFrame) -> DataFrame:
    """Add each model's backtest metrics. Models without signals get zero `bars` and null metrics."""
    metric_cols = (
        "bars",
        "final_balance",
        "total_return_pct",
        "sharpe",
        "sortino",
        "win_ratio_pct",
        "max_drawdown_pct",
    )
    return models.join(
        backtest_runs(signals).select(*MODEL_KEYS, *metric_cols),
        list(MODEL_KEYS),
        "left",
    ).fillna({"bars": 0})


def build_model_overview(files: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each published model with its rating and the backtest metrics of its stored signals."""
    return with_backtests(
        catalog.published_models(files).select(*MODEL_KEYS, "symbol", "mean_rating"),
        signals,
    )
