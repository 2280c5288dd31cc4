"""Test that models recover known parameters from synthetic data, save and load, and skip degenerate series."""

from datetime import date, timedelta

import brute_force as bf
import numpy as np
import pytest
from pyspark.sql import functions as F
from support import (
    assert_same_rows,
    bar_time,
    collect_column,
    to_sorted_pandas,
    series,
    table,
    collect_tuples,
)

from wickline.models import classifier, scoring
from wickline.models.arima import ArimaModels, fit_arima
from wickline.models.forest import ForestConfig, rank_predictors
from wickline.models.linear import LinearModels, fit_linear
from wickline.models.network import NetworkModels, Trainer, TrainingConfig
from wickline.models.scaling import Scalers, fit_scalers
from wickline.models.selection import cross_validate, backward_elimination
from wickline.models.stationarity import adf_test
from wickline.operators import association, diagnostics, seasonality
from wickline.operators.layout import Layout

KEYS, FEATURES = ["symbol"], ["a", "b", "c"]


def panel(spark, label_fn, size=600, symbol="A", noise=0.05):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(size, 3))
    label = label_fn(*x.T) + rng.normal(0, noise, size)
    rows = [
        (symbol, bar_time(i), *x[i], label[i], i % 5, "test" if i % 7 < 2 else "train")
        for i in range(size)
    ]
    return table(
        spark,
        "symbol string, datetime timestamp, a double, b double, c double, label double, fold int, split string",
        rows,
    )


def days(spark, **columns):
    rows = [
        ("A", date(2020, 1, 1) + timedelta(i), *map(float, values))
        for i, values in enumerate(zip(*columns.values()))
    ]
    return table(
        spark,
        "symbol string, date date, " + ", ".join(f"{name} double" for name in columns),
        rows,
    )


def test_linear_fit_is_stable_with_large_feature_offset(spark, tmp_path):
    df = panel(spark, lambda a, b, c: 5 + 2 * a - 3 * b).withColumn(
        "a", F.col("a") + 1e7
    )
    fit_linear(df, KEYS, FEATURES).save(str(tmp_path))
    models = LinearModels.load(spark, str(tmp_path))
    summary_pdf = to_sorted_pandas(models.summary(), "term")
    assert list(summary_pdf.coefficient[:3]) == pytest.approx(
        [2, -3, 0], abs=0.01
    ) and list(summary_pdf.p_value[:2]) == [0, 0]
    assert models.residuals(df).agg(F.sum("leverage")).first()[0] == pytest.approx(4)
    assert set(
        collect_column(
            models.predict(df.withColumn("b", F.lit(None).cast("double"))), "predicted"
        )
    ) == {None}
    with pytest.raises(ValueError, match="LinearModels"):
        NetworkModels.load(spark, str(tmp_path))


def test_degenerate_series_produce_no_model_or_no_summary(spark):
    exact_df = panel(spark, lambda a, b, c: a + b, symbol="perfect", noise=0)
    collinear_df = exact_df.withColumns(
        {"symbol": F.lit("collinear"), "c": F.expr("a - 2 * b")}
    )
    constant_df = exact_df.withColumns({"symbol": F.lit("constant"), "c": F.lit(0.1)})
    df = exact_df.union(collinear_df).union(constant_df)
    models = fit_linear(df, KEYS, FEATURES)
    assert (
        collect_tuples(models.table, "symbol") == [("perfect",)]
        and models.summary().isEmpty()
    )
    assert collect_tuples(
        backward_elimination(df, KEYS, FEATURES).where("place = 1"),
        "symbol",
        "predictors",
    ) == [("perfect", "a,b")]


def test_accumulated_rounding_error_does_not_mask_collinearity(spark):
    def build_step_expr(seed):
        return f"5000 + pmod(hash(id DIV 4000, {seed}), 1000) / 7"

    df = spark.range(0, 1_600_000, numPartitions=4).selectExpr(
        "string(id DIV 200000) AS symbol",
        f"{build_step_expr(1)} AS a",
        f"{build_step_expr(2)} AS b",
        "a - 2 * b AS c",
        "sin(id) AS label",
    )
    assert fit_linear(df, KEYS, FEATURES).table.isEmpty()
    assert fit_linear(df, KEYS, ["a", "b"]).table.count() == 8


def test_polynomial_fit_recovers_interaction_and_squared_terms(spark):
    df = panel(spark, lambda a, b, c: a * b + c * c, noise=0)
    scored_pdf = to_sorted_pandas(
        fit_linear(df.where("split = 'train'"), KEYS, FEATURES, degree=2).predict(df)
    )
    np.testing.assert_allclose(scored_pdf.predicted, scored_pdf.label, atol=1e-10)
    summary_df = fit_linear(
        panel(spark, lambda a, b, c: a * b + c * c), KEYS, FEATURES, degree=2
    ).summary()
    assert collect_tuples(summary_df.where("coefficient > 0.5"), "term") == [
        ("a * b",),
        ("c * c",),
    ]


def test_scalers_persist_training_statistics(spark, tmp_path):
    fit_scalers(series(spark, A=[1, 3, None], flat=[0.1] * 3), KEYS, ["close"]).save(
        str(tmp_path)
    )
    scaled_df = Scalers.load(spark, str(tmp_path)).transform(
        series(spark, A=[2, 5], flat=[1], unseen=[1]), ["z"]
    )
    assert collect_tuples(scaled_df, "symbol", "z") == [
        ("A", 0),
        ("A", 3),
        ("flat", None),
        ("unseen", None),
    ]


def test_ill_conditioned_design_fits_regardless_of_row_count(spark):
    df = panel(spark, lambda a, b, c: a + c, size=400).withColumn(
        "c", F.expr("a + 1e-6 * c")
    )
    pdf = to_sorted_pandas(df)
    design = bf.add_intercept(
        (pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std(ddof=0)
    )
    assert 1e6 < np.linalg.cond(design) < 3e6
    long_df = df.withColumns(
        {"symbol": F.lit("long"), "fold": F.expr("explode(sequence(1, 200))")}
    ).repartition(7)
    near_singular_df = df.withColumns(
        {"symbol": F.lit("beyond"), "c": F.expr("a + (c - a) / 10")}
    )
    fitted = collect_tuples(
        fit_linear(df.union(long_df).union(near_singular_df), KEYS, FEATURES).table,
        "n",
        "coefficients",
    )
    assert fitted == [
        (n, pytest.approx(np.linalg.lstsq(design, pdf.label)[0], 1e-6, 1e-8))
        for n in (400, 80_000)
    ]


def test_cross_validation_matches_separate_fits_with_two_stage_factor_merge(
    spark, monkeypatch
):
    monkeypatch.setattr("wickline.models.linear.MERGE_GROUPS", 2)
    pdf = to_sorted_pandas(df := panel(spark, lambda a, b, c: a * b + c))
    expected = bf.cross_validated_r2(
        pdf[FEATURES].to_numpy(), pdf.label.to_numpy(), pdf.fold
    )
    assert collect_tuples(
        cross_validate(df, Layout.measure(df, KEYS, 50), FEATURES)
    ) == [("A", pytest.approx(expected))]


def test_forest_is_robust_to_outliers_and_independent_of_partitioning(spark):
    clean_df = panel(spark, lambda a, b, c: 3 * np.abs(b) + c, size=3000)
    time_col = F.col("datetime")
    outlier_cols = {
        name: F.when(time_col == bar_time(i), 1e6).otherwise(F.col(name))
        for i, name in enumerate(FEATURES)
    }
    df = clean_df.withColumns(outlier_cols)
    ranked_df = rank_predictors(df, KEYS, FEATURES, forest=ForestConfig(trees=20))
    result = to_sorted_pandas(ranked_df, "place")
    assert list(result.predictor) == ["b", "c", "a"] and result.importance[2] < 0.02
    assert (
        set(result.n) == {3000}
        and result.train_r2[0] > 0.9
        and result.importance.sum() == pytest.approx(1)
    )
    split_layout = Layout.measure(df, KEYS, block_rows=200)
    sharded_config = ForestConfig(trees=20, shard_rows=400)
    assert_same_rows(
        rank_predictors(
            df.repartition(5), split_layout, FEATURES, forest=sharded_config
        ),
        ranked_df,
        1e-11,
    )


def test_single_shard_forest_matches_sharded_without_materializing_each_level(
    spark, scratch
):
    df = panel(spark, lambda a, b, c: a * b, 90).union(
        panel(spark, lambda a, b, c: b + c, 200, "B")
    )
    df = df.withColumns({name: F.round(name) for name in FEATURES})
    ranked_df = rank_predictors(
        df, KEYS, FEATURES, forest=ForestConfig(trees=4, most_depth=7)
    )
    assert len(list(scratch.glob("trees-*"))) == 1
    partly_sharded_df = rank_predictors(
        df, KEYS, FEATURES, forest=ForestConfig(trees=4, most_depth=7, shard_rows=90)
    )
    assert_same_rows(partly_sharded_df, ranked_df, 1e-11)
    assert ranked_df.count() == 6


def test_forest_fits_linear_target_with_many_independent_predictors(spark):
    features = [f"x{index}" for index in range(7)]
    df = spark.range(120_000).selectExpr(
        "'A' AS symbol", *(f"hash(id, '{name}') / 1e9 AS {name}" for name in features)
    )
    labelled_df = df.withColumn("label", F.expr(" + ".join(features)))
    result = to_sorted_pandas(
        rank_predictors(labelled_df, KEYS, features, forest=ForestConfig(trees=8))
    )
    assert result.train_r2[0] >= 0.95 and list(result.importance) == pytest.approx(
        [1 / 7] * 7, abs=0.01
    )


def test_network_fits_nonlinear_target_independently_of_other_series(spark, tmp_path):
    df = panel(spark, lambda a, b, c: 1000 + 50 * np.abs(a) + 20 * b * b, size=2000)
    train_df = df.where("split = 'train'")
    test_df = df.where("split = 'test'")
    Trainer(train_df, KEYS, FEATURES).fit().save(str(tmp_path))
    scored_df = NetworkModels.load(spark, str(tmp_path)).predict(test_df)
    assert diagnostics.regression_metrics(scored_df, KEYS).first().r2 > 0.97
    retrained = Trainer(
        train_df.union(panel(spark, lambda a, b, c: c, 5000, "B")).repartition(5),
        KEYS,
        FEATURES,
    ).fit()
    assert_same_rows(
        retrained.predict(test_df, Layout.measure(test_df, KEYS, block_rows=50)),
        scored_df,
    )


def test_network_weights_match_for_single_task_and_distributed_training(spark):
    df = panel(spark, lambda a, b, c: a * b).union(
        panel(spark, lambda a, b, c: c, 40, "B")
    )
    single_task, distributed = (
        Trainer(
            df, KEYS, FEATURES, training=TrainingConfig(4, block_rows=50, task_blocks=n)
        )
        for n in (99, 2)
    )
    assert single_task.tasks.all_short and not distributed.tasks.all_short
    assert collect_tuples(
        single_task.fit().table, "symbol", "weights"
    ) == collect_tuples(distributed.fit().table, "symbol", "weights")


def test_network_predicts_null_for_missing_features_and_drops_unknown_series(spark):
    df = panel(spark, lambda a, b, c: a, size=50)
    networks = Trainer(df, KEYS, FEATURES).fit("4,4,4")
    edge_cases_df = df.withColumn("a", F.expr("IF(fold = 0, NULL, a)")).union(
        df.withColumn("symbol", F.lit("unknown"))
    )
    scored_pdf = to_sorted_pandas(networks.predict(edge_cases_df))
    assert set(scored_pdf.symbol) == {"A"} and list(
        scored_pdf.predicted.isna()
    ) == list(scored_pdf.fold == 0)


def test_arima_recovers_known_coefficients(spark, tmp_path):
    rng = np.random.default_rng(4)
    shocks = rng.normal(size=3000)
    x = np.cumsum(rng.normal(size=3000))
    diffs = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(0.6 * diffs[-1] + 0.4 * prev_shock + shock)
    fit_arima(
        days(spark, y=np.cumsum(diffs) + 2 * x, x=x), KEYS, "y", (1, 1, 1), ["x"]
    ).save(str(tmp_path))
    model = ArimaModels.load(spark, str(tmp_path)).table.first()
    assert model.beta + model.ar + model.ma == pytest.approx([2, 0.6, 0.4], abs=0.05)


@pytest.mark.parametrize(
    "order, curve",
    [
        ((0, 2, 0), lambda t: 3 * t),
        ((1, 0, 0), lambda t: 0.9**t),
        ((1, 2, 0), lambda t: t * t),
        ((2, 1, 6), lambda t: 5 + t),
    ],
)
def test_arima_extrapolates_noise_free_curves(spark, order, curve):
    df = days(spark, y=curve(np.arange(50.0)))
    forecast_df = fit_arima(df.where("date < '2020-02-10'"), KEYS, "y", order).forecast(
        df.where("date >= '2020-02-10'")
    )
    assert collect_column(forecast_df, "forecast", "date") == pytest.approx(
        curve(np.arange(40.0, 50))
    )


def test_adf_detects_stationarity(spark):
    noise = np.random.default_rng(1).normal(size=400)
    df = days(spark, flat=np.ones(400), noise=noise, walk=np.cumsum(noise))
    for lags in (None, 2):
        results = collect_tuples(
            adf_test(df, KEYS, ["flat", "noise", "walk"], lags),
            "component",
            "stationary",
        )
        assert results == [("flat", None), ("noise", True), ("walk", False)]


@pytest.mark.parametrize("season", [[3, -1, 0, 2, -4, 1, -1], [1, -2, 3, -2]])
def test_decomposition_recovers_known_seasonality(spark, season):
    true_seasonal = np.tile(season, 5)
    components = to_sorted_pandas(
        seasonality.decompose(
            days(spark, value=50 + np.arange(len(true_seasonal)) + true_seasonal),
            KEYS,
            len(season),
        ),
        "date",
    )
    np.testing.assert_allclose(components.seasonal, true_seasonal, atol=1e-12)
    assert (
        set(components.residual.dropna()) == {0}
        and components.trend.isna().sum() == len(season) // 2 * 2
    )


def test_statistics_handle_constant_errors(spark):
    errors_df = series(spark, "error", A=[0.1] * 20).withColumns(
        {"label": F.lit(1.0), "predicted": F.lit(1.5)}
    )
    assert (
        diagnostics.error_tests(errors_df, KEYS).isEmpty()
        and diagnostics.shapiro_wilk(errors_df, KEYS).isEmpty()
    )
    assert collect_tuples(diagnostics.histogram(errors_df, KEYS, "error")) == [
        ("A", 0, 0.1, 0.1, 20)
    ]
    assert collect_tuples(diagnostics.regression_metrics(errors_df, KEYS)) == [
        ("A", 20, 0.25, 0.5, None, 50)
    ]
    assert collect_tuples(
        association.pairwise_correlations(errors_df, KEYS, ["label", "error"])
    ) == [("A", "error", "label", 20, None)]


def test_residual_diagnostics_match_known_values(spark):
    errors_df = series(spark, "error", A=[1, -1, None, 1, -1])
    assert collect_tuples(diagnostics.durbin_watson(errors_df, KEYS)) == [("A", 3)]
    assert diagnostics.jarque_bera(
        errors_df, KEYS
    ).first().jarque_bera == pytest.approx(4 / 6)
    assert diagnostics.ks_normal(errors_df, KEYS).first().ks_statistic == pytest.approx(
        bf.NORMAL.cdf(1) - 0.5
    )


def test_requests_are_scored_by_functions_and_fitted_models(spark):
    # The truncated and malformed request bodies are synthetic.
    bodies = [
        '{"inputs": [[10, 20, 30], [20, 10, 30, 0], [1, null, 3], [1, "2", 3], 7]}',
        '{"inputs": []}',
        '{"inputs": [[1,',
        "[]",
        None,
    ]
    inputs_df = scoring.explode_requests(
        table(spark, "id int, body string", enumerate(bodies)), FEATURES
    ).withColumn("symbol", F.lit("A"))
    assert collect_column(inputs_df, "status", "id", "row_no") == [200] * 5 + [400] * 4
    train_df = panel(spark, lambda a, b, c: a - b, noise=0)
    scorers = [
        (scoring.starter_rule, [60, 90]),
        (scoring.make_numpy_scorer(lambda x: x[:, 0] * x[:, 2]), [300, 600]),
        (fit_linear(train_df, KEYS, FEATURES), [-10, 10]),
        (
            classifier.fit_classifier(
                train_df.withColumn("label", F.expr("int(label > 0)")), FEATURES
            ),
            [0, 1],
        ),
    ]
    for scorer, expected in scorers:
        assert collect_column(
            scoring.score(inputs_df, scorer, FEATURES), "prediction", "id", "row_no"
        ) == pytest.approx(expected + [None] * 7)
