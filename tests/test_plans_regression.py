"""Check the per-coin models against NumPy references computed on the SQL-defined training panel."""

from itertools import combinations_with_replacement

import brute_force as bf
import numpy as np
import pandas as pd
import pytest
from support import run_reference_sql, to_sorted_pandas, read_csv_output

from wickline.models.network import ARCHITECTURES, NetworkModels
from wickline.models.scaling import Scalers
from wickline.plans import regression

LINEAR_FEATURES = ["rowan_close", "birch_close", "alder_close"]
NETWORK_FEATURES = [*LINEAR_FEATURES, "larch_close", "hazel_close"]
ALL_FEATURES = [*NETWORK_FEATURES, "cedar_close", "maple_close"]


def close_to(expected):
    return pytest.approx(expected, rel=1e-6, abs=1e-12)


def trainable(tables, features):
    coins = (
        run_reference_sql("training_panel", tables)
        .sort_values("datetime")
        .groupby("symbol")
    )
    return {
        symbol: rows
        for symbol, rows in coins
        if len(rows) >= 100 and rows[["label", *features]].nunique().min() >= 20
    }


def pair_results_by_coin(result, tables, features):
    """Return (panel rows, result rows) per coin, asserting that the result covers exactly the trainable coins."""
    coins = trainable(tables, features)
    assert coins and set(result.symbol) == set(coins)
    return [(rows, result[result.symbol == symbol]) for symbol, rows in coins.items()]


def forward_rows(tables, symbol, end):
    rows = run_reference_sql("index_panels", tables)
    return rows[
        (rows.period == "forward") & (rows.symbol == symbol) & (rows.datetime <= end)
    ].sort_values("datetime")


def standardise_features(rows, train):
    return (
        (rows[LINEAR_FEATURES] - train[LINEAR_FEATURES].mean())
        / train[LINEAR_FEATURES].std(ddof=0)
    ).to_numpy()


def quadratic(z):
    return np.column_stack(
        [z, *(a * b for a, b in combinations_with_replacement(z.T, 2))]
    )


def test_linear_price_model(spark, tables):
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.linear_price_model(spark, tables)),
        tables,
        LINEAR_FEATURES,
    ):
        splits = {"train": rows[rows.draw >= 30], "test": rows[rows.draw < 30]}
        coefficients = bf.fit_least_squares(
            standardise_features(splits["train"], splits["train"]),
            splits["train"].label,
        )
        assert actual[
            ["intercept", "rowan_coef", "birch_coef", "alder_coef"]
        ].to_numpy()[0] == close_to(coefficients)
        for split, split_rows in splits.items():
            predicted = (
                bf.add_intercept(standardise_features(split_rows, splits["train"]))
                @ coefficients
            )
            rmse = bf.rmse(split_rows.label, predicted)
            metrics = [
                actual[f"{split}_{metric}"].item()
                for metric in ("rows", "mse", "rmse", "r2")
            ]
            assert metrics == close_to(
                [len(split_rows), rmse**2, rmse, bf.r2(split_rows.label, predicted)]
            )


def test_linear_split_comparison(spark, tables):
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.linear_split_comparison(spark, tables)),
        tables,
        LINEAR_FEATURES,
    ):
        expected = {}
        for method, is_train in {
            "random": rows.draw >= 30,
            "time": rows.datetime < "2023-05-01",
        }.items():
            train, test = rows[is_train], rows[~is_train]
            if (
                len(test)
                and len(train)
                and np.linalg.matrix_rank(bf.add_intercept(train[LINEAR_FEATURES])) == 4
            ):
                predicted = bf.add_intercept(
                    test[LINEAR_FEATURES]
                ) @ bf.fit_least_squares(train[LINEAR_FEATURES], train.label)
                expected[method] = bf.rmse(test.label, predicted)
        assert actual.set_index("method").test_rmse.dropna().to_dict() == close_to(
            expected
        )


def with_leader_close(tables, period):
    closes = (
        run_reference_sql("index_panels", tables)
        .query("period == @period")
        .sort_values("datetime")
    )
    closes["leader"] = closes.datetime.map(
        closes[closes.symbol == "KVXUSD"].set_index("datetime").close
    )
    return closes.assign(
        leader=closes.groupby("symbol").leader.transform(
            lambda values: values.ffill().bfill()
        )
    )


def test_holdout_standardize_saves_training_means(spark, tables, scratch):
    regression.holdout_standardize(spark, tables)
    saved = to_sorted_pandas(
        Scalers.load(spark, str(next(scratch.glob("*/_model.json")).parent)).table,
        "symbol",
    )
    means = (
        run_reference_sql("training_panel", tables)
        .query("draw >= 30")
        .groupby("symbol")[LINEAR_FEATURES]
        .mean()
    )
    np.testing.assert_allclose(np.stack(saved.means), means)


def test_altcoin_linear_model(spark, tables):
    panel = run_reference_sql("training_panel", tables).merge(
        with_leader_close(tables, "training")[["symbol", "datetime", "leader"]]
    )
    features = ["leader", "larch_close", "alder_close"]
    expected = {}
    for symbol, rows in panel[panel.symbol != "KVXUSD"].groupby("symbol"):
        if len(rows) >= 100 and rows[["label", *features]].nunique().min() >= 20:
            train = rows[rows.draw >= 30]
            test = rows[rows.draw < 30]
            predicted = bf.add_intercept(test[features]) @ bf.fit_least_squares(
                train[features], train.label
            )
            expected[symbol] = bf.rmse(test.label, predicted)
    result = to_sorted_pandas(regression.altcoin_linear_model(spark, tables))
    assert expected and dict(zip(result.symbol, result.test_rmse)) == close_to(expected)


def test_polynomial_price_model(spark, tables):
    result = to_sorted_pandas(regression.polynomial_price_model(spark, tables))
    coins = trainable(tables, LINEAR_FEATURES)
    assert len(result) and set(result.symbol) <= set(coins)
    for symbol, rows in coins.items():
        actual = result[result.symbol == symbol]
        is_train = (rows.draw >= 20).to_numpy()
        y = rows.label.to_numpy()
        terms = quadratic(standardise_features(rows, rows[is_train]))
        assert len(actual) == (np.linalg.cond(bf.add_intercept(terms[is_train])) <= 1e7)
        if actual.empty:
            continue
        predicted = bf.add_intercept(terms) @ bf.fit_least_squares(
            terms[is_train], y[is_train]
        )
        rmse = bf.rmse(y[~is_train], predicted[~is_train])
        expected = [
            is_train.sum(),
            (~is_train).sum(),
            bf.r2(y[is_train], predicted[is_train]),
            rmse**2,
            rmse,
        ]
        expected += [
            bf.r2(y[~is_train], predicted[~is_train]),
            bf.durbin_watson((predicted - y)[~is_train]),
        ]
        assert list(actual.iloc[0, 1:]) == close_to(expected)


def test_polynomial_regression_table(spark, tables):
    result = to_sorted_pandas(regression.polynomial_regression_table(spark, tables))
    checked_count = 0
    term_names = "intercept rowan birch alder rowan^2 rowan*birch rowan*alder birch^2 birch*alder alder^2".split()
    for symbol, rows in trainable(tables, LINEAR_FEATURES).items():
        for split, split_rows in {
            "train": rows[rows.draw >= 20],
            "test": rows[rows.draw < 20],
        }.items():
            design, n = bf.add_intercept(
                quadratic(standardise_features(split_rows, rows[rows.draw >= 20]))
            ), len(split_rows)
            coefficients = np.linalg.lstsq(design, split_rows.label)[0]
            r2 = bf.r2(split_rows.label, design @ coefficients)
            if n < 11 or np.linalg.cond(design) > 1e7 or not r2 <= 1 - 1e-9:
                continue
            actual = (
                result[(result.symbol == symbol) & (result.split == split)]
                .set_index("term")
                .loc[term_names]
            )
            checked_count += len(actual)
            residual_std = bf.rmse(split_rows.label, design @ coefficients) * np.sqrt(
                n / (n - 10)
            )
            std_errors = residual_std * np.linalg.norm(np.linalg.pinv(design), axis=1)
            assert actual.iloc[:, 2:5].to_numpy().T == close_to(
                np.array([coefficients, std_errors, coefficients / std_errors])
            )
            assert list(actual.p_value) == pytest.approx(
                [bf.student_t_p_value(t, n - 10) for t in actual.t_value], 1e-5, 1e-9
            )
            fit_stats = [
                n,
                r2,
                1 - (1 - r2) * (n - 1) / (n - 10),
                r2 / 9 / (1 - r2) * (n - 10),
            ]
            assert list(actual.iloc[0, 6:]) == close_to(fit_stats)
    assert len(result) == checked_count > 0


def test_ols_summary(spark, tables):
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.ols_summary(spark, tables)), tables, LINEAR_FEATURES
    ):
        actual, n, design = (
            actual.set_index("term").loc[["intercept", *LINEAR_FEATURES]],
            len(rows),
            bf.add_intercept(rows[LINEAR_FEATURES]),
        )
        coefficients = bf.fit_least_squares(rows[LINEAR_FEATURES], rows.label)
        residual_std = bf.rmse(rows.label, design @ coefficients) * np.sqrt(n / (n - 4))
        std_errors = residual_std * np.linalg.norm(np.linalg.pinv(design), axis=1)
        r2 = bf.r2(rows.label, design @ coefficients)
        assert actual.coefficient.to_numpy() == close_to(coefficients)
        assert actual.std_error.to_numpy() == close_to(std_errors)
        assert actual.t_value.to_numpy() == close_to(coefficients / std_errors)
        assert list(actual.p_value) == pytest.approx(
            [bf.student_t_p_value(t, n - 4) for t in actual.t_value], rel=1e-5, abs=1e-9
        )
        fit_stats = [
            n,
            r2,
            1 - (1 - r2) * (n - 1) / (n - 4),
            r2 / 3 / ((1 - r2) / (n - 4)),
        ]
        assert actual[
            ["n", "r2", "adj_r2", "f_value"]
        ].drop_duplicates().to_numpy().ravel() == close_to(fit_stats)


def test_studentized_residual_qq(spark, tables):
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.studentized_residual_qq(spark, tables), "datetime"),
        tables,
        LINEAR_FEATURES,
    ):
        basis, y, n = (
            np.linalg.qr(bf.add_intercept(rows[LINEAR_FEATURES])).Q,
            rows.label.to_numpy(),
            len(rows),
        )
        fitted = basis @ (basis.T @ y)
        leverage = (basis**2).sum(axis=1)
        studentized = (y - fitted) / np.sqrt(
            np.sum((y - fitted) ** 2) / (n - 4) * (1 - leverage)
        )
        np.testing.assert_allclose(
            actual[["fitted", "leverage", "studentized"]].T,
            [fitted, leverage, studentized],
            1e-6,
            1e-10,
        )
        ranked = actual.sort_values(["studentized", "datetime"])
        assert list(ranked.position) == list(range(1, n + 1))
        np.testing.assert_allclose(
            ranked.normal_quantile,
            [bf.NORMAL.inv_cdf(i / (n + 1)) for i in ranked.position],
            1e-12,
        )
        assert set(np.flatnonzero(actual.worst)) == set(
            np.argsort(-np.abs(actual.studentized.to_numpy()), kind="stable")[:3]
        )


def test_backward_selection(spark, tables):
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.backward_selection(spark, tables)),
        tables,
        ALL_FEATURES,
    ):
        train, test, subset = (
            rows[rows.draw >= 30],
            rows[rows.draw < 30],
            sorted(ALL_FEATURES),
        )
        for step in actual.sort_values("subset_size", ascending=False).itertuples():
            candidates = [
                [name for name in subset if name != dropped] for dropped in subset
            ]
            scores = [
                bf.cross_validated_r2(
                    train[c].to_numpy(), train.label.to_numpy(), train.draw % 5
                )
                for c in candidates
            ]
            subset = candidates[np.argmax(scores)]
            holdout_r2 = bf.r2(
                test.label,
                bf.add_intercept(test[subset])
                @ bf.fit_least_squares(train[subset], train.label),
            )
            assert (step.subset_size, step.predictors) == (
                len(subset),
                ",".join(subset),
            )
            assert [step.cv_r2, step.test_r2] == close_to([max(scores), holdout_r2])
        assert list(actual.sort_values("test_r2", ascending=False).place) == [
            1,
            2,
            3,
            4,
            5,
            6,
        ]


def test_linear_forward_test(spark, tables):
    result = to_sorted_pandas(regression.linear_forward_test(spark, tables), "datetime")
    coins = trainable(tables, LINEAR_FEATURES)
    assert set(result.symbol) <= set(coins)
    for symbol, rows in coins.items():
        train = rows[rows.draw >= 30]
        forward = forward_rows(tables, symbol, "2024-09-02")
        actual = result[result.symbol == symbol]
        predicted = bf.add_intercept(forward[LINEAR_FEATURES]) @ bf.fit_least_squares(
            train[LINEAR_FEATURES], train.label
        )
        assert list(actual.datetime) == list(forward.datetime)
        np.testing.assert_allclose(actual.predicted, predicted, 1e-6)
        np.testing.assert_array_equal(
            actual.difference, forward.close.to_numpy() - actual.predicted
        )


def test_forest_importance_agrees_with_exact_trees(spark, tables):
    top_feature_matches = []
    for rows, actual in pair_results_by_coin(
        to_sorted_pandas(regression.forest_importance(spark, tables), "place"),
        tables,
        ALL_FEATURES,
    ):
        x = rows[ALL_FEATURES].to_numpy()
        y = rows.label.to_numpy()
        assert sorted(actual.predictor) == sorted(ALL_FEATURES) and set(actual.n) == {
            len(rows)
        }
        assert (
            actual.importance.is_monotonic_decreasing and actual.importance.min() >= 0
        )
        assert actual.importance.sum() == close_to(1)
        assert (
            bf.r2(y, bf.add_intercept(x) @ bf.fit_least_squares(x, y)) - 0.05
            <= actual.train_r2.min()
            <= 1
        )
        top_feature_matches.append(
            ALL_FEATURES.index(actual.predictor.iloc[0])
            in np.argsort(-bf.forest_importance(x, y, trees=20))[:3]
        )
    assert np.mean(top_feature_matches) >= 0.8


def test_network_grid_search_is_comparable_to_ols_baseline(spark, tables, scratch):
    result = to_sorted_pandas(regression.network_grid_search(spark, tables), "symbol")
    meets_baseline = []
    saved = to_sorted_pandas(
        NetworkModels.load(
            spark, str(next(scratch.glob("*/_model.json")).parent)
        ).table,
        "symbol",
    )
    assert list(saved.layers) == list(result[result.chosen].layers)
    for rows, actual in pair_results_by_coin(result, tables, NETWORK_FEATURES):
        train = rows[rows.draw >= 30]
        assert sorted(actual.layers) == sorted(ARCHITECTURES) and set(
            actual.train_rows
        ) == {len(train)}
        assert actual[actual.chosen].cv_r2.item() == actual.cv_r2.max()
        baseline_r2 = bf.cross_validated_r2(
            train[NETWORK_FEATURES].to_numpy(), train.label.to_numpy(), train.draw % 5
        )
        meets_baseline.append(actual.cv_r2.max() >= baseline_r2 - 0.05)
    assert np.mean(meets_baseline) >= 0.8


def test_network_price_model_is_comparable_to_ols_baseline(spark, tables, scratch):
    result = to_sorted_pandas(regression.network_price_model(spark, tables), "datetime")
    meets_baseline = []
    report = read_csv_output(scratch, "*/reports/errors").set_index("symbol")
    for rows, actual in pair_results_by_coin(result, tables, NETWORK_FEATURES):
        assert report.test_rmse[rows.symbol.iloc[0]] == close_to(
            bf.rmse(actual.label, actual.predicted)
        )
        train = rows[rows.draw >= 30]
        test = rows[rows.draw < 30]
        assert list(actual.datetime) == list(test.datetime) and list(
            actual.label
        ) == list(test.label)
        assert (
            test.assign(predicted=actual.predicted.to_numpy())
            .groupby(NETWORK_FEATURES)
            .predicted.nunique()
            .eq(1)
            .all()
        )
        baseline_predictions = bf.add_intercept(
            test[NETWORK_FEATURES]
        ) @ bf.fit_least_squares(train[NETWORK_FEATURES], train.label)
        meets_baseline.append(
            bf.rmse(actual.label, actual.predicted)
            <= 1.1 * bf.rmse(test.label, baseline_predictions)
        )
    assert np.mean(meets_baseline) >= 0.8


def test_network_strategy_signals_are_derived_from_predictions(spark, tables):
    result = to_sorted_pandas(
        regression.network_strategy_signals(spark, tables), "datetime"
    )
    coins = trainable(tables, NETWORK_FEATURES)
    assert set(result.symbol) <= set(coins)
    for symbol in coins:
        forward = forward_rows(tables, symbol, "2024-09-01")
        actual = result[result.symbol == symbol]
        assert list(actual.datetime) == list(forward.datetime) and list(
            actual.close
        ) == list(forward.close)
        assert list(actual.predicted.isna()) == list(
            forward[NETWORK_FEATURES].isna().any(axis=1)
        )
        assert (
            forward.assign(predicted=actual.predicted.to_numpy())
            .groupby(NETWORK_FEATURES)
            .predicted.nunique()
            .eq(1)
            .all()
        )
        assert list(actual.signal) == bf.bracket(list(actual.predicted))


def test_altcoin_network_strategy(spark, tables, scratch):
    result = to_sorted_pandas(
        regression.altcoin_network_strategy(spark, tables), "datetime"
    )
    meets_baseline = []
    panel = run_reference_sql("training_panel", tables).merge(
        with_leader_close(tables, "training")[["symbol", "datetime", "leader"]]
    )
    features = ["leader", "rowan_close", "hazel_close", "larch_close"]
    forward_panel = with_leader_close(tables, "forward")
    best_architectures = (
        read_csv_output(scratch, "*/reports/shapes")
        .sort_values("cv_r2")
        .groupby("symbol")
        .layers.last()
    )
    for symbol, rows in (
        panel[panel.symbol != "KVXUSD"].sort_values("datetime").groupby("symbol")
    ):
        if (
            len(rows) < 100
            or rows.label.nunique() < 20
            or rows[features].isna().any(axis=None)
        ):
            continue
        actual = result[result.symbol == symbol]
        forward = forward_panel[forward_panel.symbol == symbol]
        historical = rows.assign(
            split=np.where(rows.draw < 30, "test", "train"), actual=rows.label
        )
        expected = pd.concat(
            [historical, forward.assign(split="forward", actual=forward.close)]
        )
        for column in ("datetime", "split", "actual", "leader_close"):
            np.testing.assert_array_equal(
                actual[column], expected[column.removesuffix("_close")]
            )
        assert list(actual.predicted.isna()) == list(
            expected[features].isna().any(axis=1)
        )
        trading_rows = actual[
            (actual.split == "forward") & (actual.datetime <= "2024-09-01")
        ]
        assert (
            list(actual.signal.dropna())
            == list(trading_rows.signal)
            == bf.bracket(list(trading_rows.predicted))
        )
        assert set(actual.layers) == {best_architectures[symbol]}
        train = rows[rows.draw >= 30]
        test = rows[rows.draw < 30]
        baseline_predictions = bf.add_intercept(test[features]) @ bf.fit_least_squares(
            train[features], train.label
        )
        rmse = bf.rmse(test.label, actual[actual.split == "test"].predicted.to_numpy())
        meets_baseline.append(rmse <= 1.1 * bf.rmse(test.label, baseline_predictions))
    assert (
        np.mean(meets_baseline) >= 0.8
        and len(meets_baseline) == result.symbol.nunique()
    )
    row_counts = [
        len(read_csv_output(scratch, f"*/{name}"))
        for name in ("reports/errors", "reports/forward_test", "signals")
    ]
    assert row_counts == [
        len(meets_baseline),
        (result.split == "forward").sum(),
        result.signal.count(),
    ]


def test_model_residual_diagnostics(spark, tables):
    network_predictions = to_sorted_pandas(
        regression.network_price_model(spark, tables), "datetime"
    ).groupby("symbol")
    residuals_by_key = {
        (symbol, "network", "test"): (rows.predicted - rows.label).to_numpy()
        for symbol, rows in network_predictions
    }
    for symbol, rows in trainable(tables, LINEAR_FEATURES).items():
        for model, test_percent, expand_features in (
            ("linear", 30, np.array),
            ("polynomial", 20, quadratic),
        ):
            is_train = (rows.draw >= test_percent).to_numpy()
            y = rows.label.to_numpy()
            design = bf.add_intercept(
                expand_features(standardise_features(rows, rows[is_train]))
            )
            if np.linalg.cond(design[is_train]) <= 1e7:
                residuals = (
                    design @ np.linalg.lstsq(design[is_train], y[is_train])[0] - y
                )
                residuals_by_key |= {
                    (symbol, model, "train"): residuals[is_train],
                    (symbol, model, "test"): residuals[~is_train],
                }
    residuals_by_key = {
        key: residuals
        for key, residuals in residuals_by_key.items()
        if len(residuals) >= 12
    }
    result = to_sorted_pandas(
        regression.model_residual_diagnostics(spark, tables)
    ).set_index(["symbol", "model", "split"])
    assert set(result.index) == set(residuals_by_key) | {
        (symbol, "network", "train") for symbol, _ in network_predictions
    }
    for key, residuals in residuals_by_key.items():
        z, n, ks, (w, p) = (
            (residuals - residuals.mean()) / residuals.std(),
            len(residuals),
            bf.ks_statistic(residuals),
            bf.shapiro_wilk(residuals),
        )
        jarque_bera = n / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4)
        expected = [
            n,
            bf.rmse(residuals, 0),
            bf.durbin_watson(residuals),
            jarque_bera,
            np.exp(-jarque_bera / 2),
            ks,
        ]
        expected += [
            bf.kolmogorov_sf(ks * n**0.5),
            w,
            p * (p >= 1e-6) if n <= 5000 else np.nan,
        ]
        expected += [residuals.min(), residuals.max()]
        assert list(result.loc[key].iloc[:-1]) == pytest.approx(
            expected, rel=1e-6, abs=1e-9, nan_ok=True
        )
        bins = np.minimum(
            np.round(30 * (residuals - residuals.min()) / np.ptp(residuals), 9).astype(
                int
            ),
            29,
        )
        assert list(result.loc[key].histogram) == list(np.bincount(bins))


def test_coin_model_study(spark, tables):
    result = to_sorted_pandas(regression.coin_model_study(spark, tables), "model")
    silver = pd.read_parquet(f"{tables}/silver_bars.parquet")
    coins = silver.query(
        "type == 'cryptos' and base_currency == 'USD' and frequency == '15min'"
    )
    assert set(result.symbol) == set(coins.symbol) and list(
        result.rejected.isna()
    ) == list(result.model.notna())
    for rows, actual in pair_results_by_coin(
        result[result.rejected.isna()].astype({"chosen": bool}), tables, ALL_FEATURES
    ):
        assert list(actual.model) == ["linear", "network", "polynomial"]
        assert [len(predictors.split(",")) for predictors in actual.predictors] == [
            3,
            5,
            3,
        ]
        train = rows[rows.draw >= 30]
        test = rows[rows.draw < 30]
        features = actual.predictors.iloc[0].split(",")
        residuals = (
            bf.add_intercept(test[features])
            @ bf.fit_least_squares(train[features], train.label)
            - test.label
        )
        expected = [
            len(test),
            bf.rmse(residuals, 0),
            bf.durbin_watson(residuals),
            bf.ks_statistic(residuals),
        ]
        expected.append(
            bf.cross_validated_r2(
                train[features].to_numpy(), train.label.to_numpy(), train.draw % 5
            )
        )
        metric_columns = [
            "test_rows",
            "test_rmse",
            "test_durbin_watson",
            "test_ks_statistic",
            "cv_r2",
        ]
        assert (
            list(actual[metric_columns].iloc[0]) == close_to(expected)
            and actual.layers.iloc[1] in ARCHITECTURES
        )
        assert actual[actual.chosen].cv_r2.item() == actual.cv_r2.max() and set(
            actual.train_histogram.map(sum)
        ) == {len(train)}
        assert actual[~actual.chosen].forward_rmse.isna().all()
        forward = forward_rows(tables, rows.symbol.iloc[0], "2024-09-02").iloc[:-1]
        assert actual.forward_rows.sum() == len(
            forward.dropna(subset=actual[actual.chosen].predictors.item().split(","))
        )
