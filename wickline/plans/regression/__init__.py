"""Regression models that predict each coin's next close from stock-index closes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import altcoins
from wickline.jobs.coin_panel import COIN, Panel, Period, select_coin_bars
from wickline.jobs.model_strategies import trade_predictions
from wickline.jobs.study import (
    FAMILIES,
    diagnose_residuals,
    predictions,
    run_coin_model_selection,
)
from wickline.models.forest import rank_predictors
from wickline.models.linear import LinearModels, fit_linear
from wickline.models.network import NetworkModels, Trainer
from wickline.models.scaling import fit_scalers, compute_moments
from wickline.models.selection import backward_elimination
from wickline.operators import association, diagnostics
from wickline.operators.panels import close_column
from wickline.operators.rows import (
    to_long_format,
    random_split,
    split_at_time,
    top_k,
    union_all,
)
from wickline.plans.settings import (
    ALTCOIN_NETWORK_INDICES,
    ALTCOIN_PREDICTORS,
    EVALUATION_PERIOD,
    FORWARD_PERIOD,
    INDICES,
    LAST_TRAINING_TIME,
    LEADING_COIN,
    LINEAR_INDICES,
    NETWORK_INDICES,
    TRAINING_PERIOD,
)
from wickline.scratch import materialize, scratch_path
from wickline.session import run_concurrently
from wickline.sources import exports
from wickline.sources.tables import read_table

POLYNOMIAL_TEST_PERCENT = 20


def _read_bars(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return select_coin_bars(read_table(spark, tables, "silver_bars")), read_table(
        spark, tables, "macro_bars"
    )


def _build_training_panel(
    spark: SparkSession, tables: str, indices: Sequence[str] = INDICES
) -> Panel:
    return Panel.build(*_read_bars(spark, tables), indices, TRAINING_PERIOD)


def _build_scoring_panel(
    spark: SparkSession, tables: str, indices: Sequence[str], period: Period
) -> Panel:
    return Panel.build(*_read_bars(spark, tables), indices, period, labelled=False)


def _fit_and_reload_linear_models(panel: Panel) -> LinearModels:
    spark = panel.rows.sparkSession
    path = scratch_path(spark, "linear")
    fit_linear(panel.train, panel.layout, panel.features).save(path)
    return LinearModels.load(spark, path)


def _train_networks(panel: Panel) -> NetworkModels:
    return Trainer(panel.train.drop("fold"), panel.layout, panel.features).fit()


def _train_and_reload_networks(panel: Panel, path: str) -> NetworkModels:
    _train_networks(panel).save(path)
    return NetworkModels.load(panel.rows.sparkSession, path)


def _build_linear_report(panel: Panel) -> DataFrame:
    models = _fit_and_reload_linear_models(panel)
    coefficient_names = (
        "intercept",
        *(name.replace("_close", "_coef") for name in panel.features),
    )
    coefficients = (
        F.col("coefficients")[index].alias(name)
        for index, name in enumerate(coefficient_names)
    )
    metric_columns = (
        f"{split}_{name}"
        for split in ("train", "test")
        for name in ("mse", "rmse", "r2")
    )
    metrics = diagnostics.holdout_metrics(
        models.predict(panel.rows, panel.layout), COIN
    )
    return metrics.join(models.table, list(COIN)).select(
        *COIN, "train_rows", "test_rows", *coefficients, *metric_columns
    )


def training_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Align seven index closes to each coin's bars, with the next close as label and a random draw for splitting."""
    panel = _build_training_panel(spark, tables)
    return panel.rows.select(*COIN, "datetime", "label", *panel.features, "draw")


def holdout_standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Split each panel 70/30 and standardise three predictors with the saved statistics of the training rows."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES)
    split_df = materialize(
        random_split(panel.rows).select(*COIN, "datetime", "split", *panel.features),
        "panel",
    )
    scalers = fit_scalers(split_df.filter("split = 'train'"), COIN, panel.features)
    scalers.save(scratch_path(spark, "scalers"))
    return scalers.transform(
        split_df, [f"{name.lower()}_z" for name in LINEAR_INDICES]
    ).drop(*panel.features)


def panel_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among each panel's label and predictors to detect collinearity."""
    panel = _build_training_panel(spark, tables)
    return association.pairwise_correlations(
        panel.rows, COIN, ["label", *panel.features]
    )


def hexbin_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hexbin counts of each coin's price against each linear predictor."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES)
    points = to_long_format(panel.rows, [*COIN, "label"], panel.features, "predictor")
    return association.hex_counts(
        points, panel.layout.within("predictor"), "value", "label"
    )


def backward_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Select each coin's best subsets of one to six predictors by backward elimination, ranked on the hold-out."""
    panel = _build_training_panel(spark, tables).for_training()
    return backward_elimination(panel.rows, panel.layout, panel.features)


def forest_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each coin's seven predictors by random-forest feature importance."""
    panel = _build_training_panel(spark, tables).for_training()
    return rank_predictors(panel.rows, panel.layout, panel.features)


def linear_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a linear model per coin, and return its coefficients and train and test metrics."""
    return _build_linear_report(
        _build_training_panel(spark, tables, LINEAR_INDICES).for_training()
    )


def linear_split_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare linear model metrics under random and time-based splits to show the random split's optimistic bias."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES).for_training()
    splits = {
        "random": panel.rows,
        "time": split_at_time(panel.rows, LAST_TRAINING_TIME),
    }
    combined_df = union_all(
        *(
            split_df.withColumn("method", F.lit(method))
            for method, split_df in splits.items()
        )
    )
    method_layout = panel.layout.within("method")
    models = fit_linear(
        combined_df.filter("split = 'train'"), method_layout, panel.features
    )
    return diagnostics.holdout_metrics(
        models.predict(combined_df, method_layout), method_layout.keys
    )


def altcoin_linear_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear model per altcoin on the leading coin and two indices, and return its coefficients and metrics."""
    coin_bars, macro_bars = _read_bars(spark, tables)
    altcoin_bars = coin_bars.filter(F.col("symbol") != LEADING_COIN)
    panel = Panel.build(
        altcoin_bars,
        macro_bars.unionByName(coin_bars),
        ALTCOIN_PREDICTORS,
        TRAINING_PERIOD,
    )
    return _build_linear_report(panel.for_training())


def polynomial_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a quadratic model per coin on an 80/20 split, and return its metrics and test Durbin-Watson statistic."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES).for_training(
        POLYNOMIAL_TEST_PERCENT
    )
    scored = fit_linear(panel.train, panel.layout, panel.features, degree=2).predict(
        panel.rows
    )
    errors = scored.filter("split = 'test'").withColumn(
        "error", F.expr("predicted - label")
    )
    dw_stats = diagnostics.durbin_watson(errors, panel.layout).withColumnRenamed(
        "durbin_watson", "test_durbin_watson"
    )
    metric_columns = (
        "train_rows",
        "test_rows",
        "train_r2",
        "test_mse",
        "test_rmse",
        "test_r2",
    )
    return (
        diagnostics.holdout_metrics(scored, COIN)
        .select(*COIN, *metric_columns)
        .join(dw_stats, list(COIN), "left")
    )


def polynomial_regression_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return regression summaries for each coin's quadratic model, fitted separately on the train and test splits."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES).for_training(
        POLYNOMIAL_TEST_PERCENT
    )
    scales = materialize(
        compute_moments(panel.train, COIN, [*panel.features, "label"]), "scales"
    )
    models = fit_linear(
        panel.rows,
        panel.layout,
        panel.features,
        degree=2,
        scales=scales,
        parts=["split"],
    )
    summary = models.summary().join(
        models.table.filter("split = 'train'"), list(COIN), "semi"
    )
    term = F.regexp_replace(
        F.regexp_replace("term", "_close| ", ""), r"^(\w+)\*\1$", "$1^2"
    )
    return summary.filter("r2 <= 1 - 1e-9").withColumn("term", term)


def ols_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the regression summary of each coin's linear model, fitted on all its rows."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES).for_training()
    return fit_linear(panel.rows, panel.layout, panel.features).summary()


def studentized_residual_qq(spark: SparkSession, tables: str) -> DataFrame:
    """Return normal Q-Q points for the linear model's studentized residuals, flagging each coin's top three outliers."""
    panel = _build_training_panel(spark, tables, LINEAR_INDICES).for_training()
    residuals = fit_linear(panel.rows, panel.layout, panel.features).residuals(
        panel.rows
    )
    residuals = residuals.select(*COIN, "datetime", "fitted", "leverage", "studentized")
    outliers = top_k(residuals, COIN, [F.abs("studentized").desc(), "datetime"], 3)
    points = diagnostics.qq_points(residuals, panel.layout, "studentized").drop("n")
    flagged = points.join(
        outliers.selectExpr(*COIN, "datetime", "true AS worst"),
        [*COIN, "datetime"],
        "left",
    )
    return flagged.fillna({"worst": False})


def linear_forward_test(spark: SparkSession, tables: str) -> DataFrame:
    """Score the forward period with the reloaded linear models and compare predictions with actual closes."""
    models, scoring_panel = run_concurrently(
        spark,
        lambda: _fit_and_reload_linear_models(
            _build_training_panel(spark, tables, LINEAR_INDICES).for_training()
        ),
        lambda: _build_scoring_panel(spark, tables, LINEAR_INDICES, FORWARD_PERIOD),
    )
    scored = models.predict(scoring_panel.rows, scoring_panel.layout)
    return scored.selectExpr(
        *COIN, "datetime", "close", "predicted", "close - predicted AS difference"
    )


def network_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validate four network architectures per coin, then refit and save the best."""
    panel = _build_training_panel(spark, tables, NETWORK_INDICES).for_training()
    trainer = Trainer(panel.train, panel.layout, panel.features)
    scores = trainer.search()
    trainer.fit(scores.filter("chosen")).save(scratch_path(spark, "networks"))
    return scores


def network_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a network per coin, write its error metrics, and return its hold-out predictions."""
    panel = _build_training_panel(spark, tables, NETWORK_INDICES).for_training()
    output_path = scratch_path(spark, "networks")
    scored = _train_and_reload_networks(panel, f"{output_path}/models").predict(
        panel.rows, panel.layout
    )
    scored = materialize(
        scored.select(*COIN, "datetime", "label", "predicted", "split"), "scored"
    )
    exports.write_report(
        diagnostics.holdout_metrics(scored, COIN), output_path, "errors"
    )
    return scored.filter("split = 'test'").drop("split")


def network_strategy_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Score the evaluation period with the reloaded networks and save the bracket strategy's signals as CSV."""
    output_path = scratch_path(spark, "network-strategy")
    networks, scoring_panel = run_concurrently(
        spark,
        lambda: _train_and_reload_networks(
            _build_training_panel(spark, tables, NETWORK_INDICES).for_training(),
            f"{output_path}/models",
        ),
        lambda: _build_scoring_panel(spark, tables, NETWORK_INDICES, EVALUATION_PERIOD),
    )
    return exports.materialize_as_csv(
        trade_predictions(scoring_panel, networks), f"{output_path}/signals"
    )


def altcoin_network_strategy(spark: SparkSession, tables: str) -> DataFrame:
    """Fit each altcoin's best network on the leading coin and three indices, test it, and generate trading signals."""
    altcoin_inputs = altcoins.AltcoinInputs.of(
        LEADING_COIN, *_read_bars(spark, tables), ALTCOIN_NETWORK_INDICES
    )
    output_path = scratch_path(spark, "networks")
    return altcoins.network_strategy(
        altcoin_inputs,
        TRAINING_PERIOD,
        FORWARD_PERIOD,
        EVALUATION_PERIOD[1],
        output_path,
    )


def model_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute residual histograms, normality and autocorrelation for each coin's three price models, per split."""
    full_panel = _build_training_panel(
        spark, tables, list(dict.fromkeys(NETWORK_INDICES + LINEAR_INDICES))
    )
    full_panel = replace(full_panel, rows=materialize(full_panel.rows, "panel"))

    def fit_and_score(family: str) -> DataFrame:
        indices = NETWORK_INDICES if family == "network" else LINEAR_INDICES
        is_polynomial = family == "polynomial"
        panel = replace(full_panel, features=[close_column(name) for name in indices])
        panel = (
            panel.for_training(POLYNOMIAL_TEST_PERCENT)
            if is_polynomial
            else panel.for_training()
        )
        if family == "network":
            models = _train_networks(panel)
        else:
            models = fit_linear(
                panel.train,
                panel.layout,
                panel.features,
                degree=2 if is_polynomial else 1,
            )
        return materialize(
            predictions(family, models, panel, "datetime", "split"), "scored"
        )

    scored_dfs = run_concurrently(
        spark, *(partial(fit_and_score, family) for family in FAMILIES)
    )
    return diagnose_residuals(union_all(*scored_dfs), full_panel.layout)


def coin_model_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run model selection per coin: data checks, feature selection, three models with diagnostics and a forward test."""
    return run_coin_model_selection(
        *_read_bars(spark, tables),
        INDICES,
        TRAINING_PERIOD,
        FORWARD_PERIOD,
        scratch_path(spark, "study"),
    )
