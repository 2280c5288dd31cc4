"""Model selection and evaluation pipeline, run for all coins at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.jobs.coin_panel import COIN, Panel, Period
from wickline.models.forest import rank_predictors
from wickline.models.linear import LinearModels, fit_linear
from wickline.models.network import NetworkModels, Trainer
from wickline.models.selection import cross_validate, backward_elimination
from wickline.operators import diagnostics, quality
from wickline.operators.bars import filter_bars
from wickline.operators.joins import lookup_join
from wickline.operators.layout import Layout
from wickline.operators.rows import distinct_values, union_all
from wickline.scratch import materialize
from wickline.session import run_concurrently

Models = LinearModels | NetworkModels

FAMILIES = ("linear", "polynomial", "network")
COIN_MODEL_KEYS = [*COIN, "model"]
DIAGNOSTIC_COLUMNS = (
    "durbin_watson",
    "jarque_bera_p",
    "ks_statistic",
    "ks_p",
    "shapiro_w",
    "shapiro_p",
    "histogram",
)

# Each coin has its own predictors, so the models read them from these generic input columns.
INPUT_COLUMNS = {
    "regression": ("regression_1", "regression_2", "regression_3"),
    "network": ("network_1", "network_2", "network_3", "network_4", "network_5"),
}


def _run_data_checks(coins: DataFrame, layout: Layout) -> DataFrame:
    duplicate_counts = (
        quality.duplicates(coins, layout, ())
        .groupBy(*COIN)
        .agg(F.count("*").alias("repeated_times"))
    )
    cadence = quality.cadence(coins, layout).select(*COIN, "bars", "long_gaps")
    return materialize(
        cadence.join(duplicate_counts, list(COIN), "left").fillna(
            {"repeated_times": 0}
        ),
        "checks",
    )


def _select_predictors(panel: Panel) -> DataFrame:
    """Select each coin's predictors: by backward elimination for regression, by forest ranking for the network."""
    subsets = backward_elimination(panel.rows, panel.layout, panel.features)
    regression_predictors = subsets.filter(
        f"subset_size = {len(INPUT_COLUMNS['regression'])}"
    )
    top_ranked = rank_predictors(panel.train, panel.layout, panel.features).filter(
        f"place <= {len(INPUT_COLUMNS['network'])}"
    )
    network_predictors = top_ranked.groupBy(*COIN).agg(
        F.sort_array(F.collect_list("predictor")).alias("network")
    )
    choices = regression_predictors.select(
        *COIN, F.split("predictors", ",").alias("regression")
    ).join(network_predictors, list(COIN))
    return materialize(choices, "choices")


def _with_inputs(panel: Panel, choices: DataFrame) -> Panel:
    feature_map = F.map_from_arrays(
        F.lit(list(panel.features)), F.array(*panel.features)
    )
    inputs = {
        name: feature_map[F.col(model_type)[i]]
        for model_type, names in INPUT_COLUMNS.items()
        for i, name in enumerate(names)
    }
    inputs_df = (
        lookup_join(panel.rows, choices, panel.layout)
        .withColumns(inputs)
        .drop(*INPUT_COLUMNS, *panel.features)
    )
    return replace(panel, rows=materialize(inputs_df, "inputs"), features=list(inputs))


def _fit_model_family(family: str, panel: Panel) -> tuple[Models, DataFrame]:
    """Return the family's fitted models and their `cv_r2` on the training set. Networks use the best-scoring `layers`."""
    if family == "network":
        trainer = Trainer(panel.train, panel.layout, INPUT_COLUMNS["network"])
        scores = trainer.search().filter("chosen")
        models = trainer.fit(scores)
    else:
        fit_args = (
            panel.train,
            panel.layout,
            INPUT_COLUMNS["regression"],
            "label",
            2 if family == "polynomial" else 1,
        )
        models = fit_linear(*fit_args)
        scores = cross_validate(*fit_args).withColumn(
            "layers", F.lit(None).cast("string")
        )
    scores = models.table.select(*COIN).join(scores, list(COIN), "left")
    return models, materialize(
        scores.select(*COIN, F.lit(family).alias("model"), "layers", "cv_r2"), "scores"
    )


def predictions(
    family: str, models: Models, panel: Panel, *extra_columns: str
) -> DataFrame:
    """Return the panel's labels and predictions, with the family name in the `model` column."""
    predictions_df = models.predict(panel.rows, panel.layout).withColumn(
        "model", F.lit(family)
    )
    return predictions_df.select(*COIN_MODEL_KEYS, *extra_columns, "label", "predicted")


def diagnose_residuals(predictions_df: DataFrame, layout: Layout) -> DataFrame:
    """Run `error_report` on materialized `predictions` for each coin, model and split."""
    residuals = predictions_df.withColumn("error", F.expr("predicted - label"))
    return diagnostics.error_report(residuals, layout.within("model", "split"))


def _compute_diagnostics(fitted_models: Sequence[Models], panel: Panel) -> DataFrame:
    """Compute error metrics and residual tests on the train and test splits for each coin and model."""
    predictions_df = union_all(
        *(
            predictions(*fit, panel, "datetime", "split")
            for fit in zip(FAMILIES, fitted_models)
        )
    )
    predictions_df = materialize(predictions_df, "scored")
    by_split = (
        diagnose_residuals(predictions_df, panel.layout)
        .groupBy(*COIN_MODEL_KEYS)
        .pivot("split", ["train", "test"])
    )
    residual_tests = by_split.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in DIAGNOSTIC_COLUMNS)
    )
    return (
        diagnostics.holdout_metrics(predictions_df, COIN_MODEL_KEYS)
        .drop("train_mse", "test_mse")
        .join(residual_tests, COIN_MODEL_KEYS, "left")
    )


def _build_coin_statuses(
    coins: DataFrame, checks: DataFrame, trainable_df: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return every coin with its data quality checks and the rejection reason, if any, in `rejected`."""
    statuses = distinct_values(coins, COIN).join(checks, list(COIN), "left")
    statuses = statuses.join(
        quality.series_counts(trainable_df, COIN), list(COIN), "left"
    ).join(choices, list(COIN), "left")
    rejection_reason = """CASE
        WHEN regression IS NOT NULL THEN NULL
        WHEN row_count > 0 THEN 'predictors cannot be told apart'
        WHEN bars > 0 THEN 'too few rows or different values'
        ELSE 'no bars in the training period'
    END AS rejected"""
    return statuses.selectExpr(*COIN, rejection_reason, *checks.drop(*COIN).columns)


def _save_selected_models(
    family: str, models: Models, verdicts: DataFrame, output: str
) -> Models:
    selected = verdicts.filter(F.col("chosen") & (F.col("model") == family))
    replace(models, table=models.table.join(selected, list(COIN), "semi")).save(
        f"{output}/{family}"
    )
    return type(models).load(verdicts.sparkSession, f"{output}/{family}")


def run_coin_model_selection(
    coins: DataFrame,
    macro: DataFrame,
    indices: Sequence[str],
    training_period: Period,
    forward_period: Period,
    output: str,
) -> DataFrame:
    """Check each coin's data, select its predictors, and fit and evaluate linear, polynomial and network models.

    The model with the best cross-validation score on the training set is marked `chosen`, so the holdout set does not
    leak into model selection. That model is saved under `output`, reloaded and evaluated on the forward period.

    Returns one row per coin and model; forward metrics are null for models that were not chosen. A coin that cannot be
    modelled has a single row with the reason in `rejected`.
    """
    spark = coins.sparkSession
    panel = Panel.build(coins, macro, indices, training_period).for_training()
    checks, choices, forward_panel = run_concurrently(
        spark,
        partial(_run_data_checks, filter_bars(coins, *training_period), panel.layout),
        partial(_select_predictors, panel),
        partial(Panel.build, coins, macro, indices, forward_period),
    )
    statuses, panel = _build_coin_statuses(
        coins, checks, panel.rows, choices
    ), _with_inputs(panel, choices)
    fit_tasks = (partial(_fit_model_family, family, panel) for family in FAMILIES)
    forward_panel, *fit_results = run_concurrently(
        spark, partial(_with_inputs, forward_panel, choices), *fit_tasks
    )
    fitted_models, scores = zip(*fit_results)
    cv_rank = F.row_number().over(
        Window.partitionBy(*COIN).orderBy(F.desc("cv_r2"), "model")
    )
    verdicts = (
        union_all(*scores)
        .withColumn("chosen", cv_rank == 1)
        .join(_compute_diagnostics(fitted_models, panel), COIN_MODEL_KEYS)
    )
    verdicts = materialize(verdicts, "verdicts")
    saved_models = run_concurrently(
        spark,
        *(
            partial(_save_selected_models, *fit, verdicts, output)
            for fit in zip(FAMILIES, fitted_models)
        ),
    )
    forward_predictions = union_all(
        *(predictions(*fit, forward_panel) for fit in zip(FAMILIES, saved_models))
    )
    forward_metrics = diagnostics.regression_metrics(
        forward_predictions, COIN_MODEL_KEYS
    )
    forward_metrics = forward_metrics.selectExpr(
        *COIN_MODEL_KEYS,
        "n AS forward_rows",
        "rmse AS forward_rmse",
        "wape_pct AS forward_wape_pct",
    )

    predictors_expr = (
        "array_join(IF(model = 'network', network, regression), ',') AS predictors"
    )
    model_summary = verdicts.join(choices, list(COIN)).selectExpr(
        *COIN_MODEL_KEYS, predictors_expr, *verdicts.drop(*COIN_MODEL_KEYS).columns
    )
    return statuses.join(model_summary, list(COIN), "left").join(
        forward_metrics, COIN_MODEL_KEYS, "left"
    )
