"""Check time-series tests, forecasts and error diagnostics against NumPy references on SQL-defined inputs."""

import brute_force as bf
import numpy as np
import pandas as pd
import pytest
from support import run_reference_sql, to_sorted_pandas, read_csv_output

from wickline.models.arima import ArimaModels
from wickline.plans import (
    forecasts,
    marketplace,
    quality,
    regression,
    timeseries,
    trading,
)
from wickline.schemas import SCORING_RUN_KEYS, SERIES_KEYS


def grouped(rows, keys):
    return dict(list(rows.groupby(list(keys))))


def pair_by_key(expected, result, keys):
    actual = grouped(result, keys)
    assert set(actual) == set(expected)
    return [(rows, actual[key]) for key, rows in expected.items()]


def daily(tables):
    return grouped(
        run_reference_sql("daily_calendar_fill", tables).sort_values("date"),
        SERIES_KEYS,
    )


def decomposition_components(tables):
    series = grouped(
        run_reference_sql("seasonal_decomposition", tables).sort_values("date"),
        SERIES_KEYS,
    )
    return {
        key: {
            "residual": rows.residual.dropna().to_numpy(),
            "trend": rows.trend.dropna().to_numpy(),
            "trend_diff": np.diff(rows.trend.dropna()),
        }
        for key, rows in series.items()
        if rows.value.nunique() >= 100
    }


def errors(tables, min_rows, min_distinct):
    runs = grouped(
        run_reference_sql("prediction_errors", tables).sort_values("datetime"),
        SCORING_RUN_KEYS,
    )
    return {
        key: run.miss.to_numpy()
        for key, run in runs.items()
        if len(run) >= min_rows and run.miss.nunique() >= min_distinct
    }


def test_daily_close_qq(spark, tables):
    for rows, actual in pair_by_key(
        daily(tables),
        to_sorted_pandas(timeseries.daily_close_qq(spark, tables), "position"),
        SERIES_KEYS,
    ):
        n = len(rows)
        plotting_positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        plotting_positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        assert list(actual.date) == list(
            rows.sort_values(["close_forward", "date"]).date
        )
        assert list(actual.position) == list(range(1, n + 1))
        np.testing.assert_allclose(
            actual.normal_quantile,
            list(map(bf.NORMAL.inv_cdf, plotting_positions)),
            1e-10,
            1e-14,
        )
        assert n % 2 == 0 or actual.normal_quantile.iloc[n // 2] == 0


def test_stationarity_tests(spark, tables):
    result = to_sorted_pandas(timeseries.stationarity_tests(spark, tables), "component")
    for components, actual in pair_by_key(
        decomposition_components(tables), result, SERIES_KEYS
    ):
        for (name, y), row in zip(components.items(), actual.itertuples(), strict=True):
            lags, statistic = bf.dickey_fuller(y)
            assert (row.component, row.n, row.lags, row.observations) == (
                name,
                len(y),
                lags,
                len(y) - 1 - lags,
            )
            assert row.statistic == pytest.approx(
                statistic, rel=1e-6
            ) and row.stationary == (statistic < -2.86)


def test_stationarity_significance(spark, tables):
    result = to_sorted_pandas(
        timeseries.stationarity_significance(spark, tables), "component"
    )
    for components, actual in pair_by_key(
        decomposition_components(tables), result, SERIES_KEYS
    ):
        for y, row in zip(components.values(), actual.itertuples(), strict=True):
            lags, t = bf.dickey_fuller(y)
            n_obs = len(y) - 1 - lags
            z = 2.1659 + 1.4412 * t + 0.038269 * t**2
            z = (
                z
                if t <= -1.61
                else 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
            )
            critical_values = {
                1: -3.43035 - 6.5393 / n_obs - 16.786 / n_obs**2 - 79.433 / n_obs**3,
                5: -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3,
                10: -2.56677 - 1.5384 / n_obs - 2.809 / n_obs**2,
            }
            significance_level = next(
                (level for level, value in critical_values.items() if value > t), np.nan
            )
            expected = [
                n_obs,
                t,
                1 if t > 2.74 else 0 if t < -18.83 else bf.NORMAL.cdf(z),
                *critical_values.values(),
                significance_level,
            ]
            assert list(row[5:]) == pytest.approx(
                expected, rel=1e-5, abs=1e-9, nan_ok=True
            )


def test_trend_autocorrelation(spark, tables):
    for components, actual in pair_by_key(
        decomposition_components(tables),
        to_sorted_pandas(timeseries.trend_autocorrelation(spark, tables), "lag"),
        SERIES_KEYS,
    ):
        for name, expected in bf.correlogram(components["trend_diff"]).items():
            np.testing.assert_allclose(
                actual[name], expected, 1e-6, 1e-10, err_msg=name
            )


def suggested_order(components):
    correlogram = bf.correlogram(components["trend_diff"])
    p, q = (
        np.argmin([*(np.abs(correlogram[name]) > correlogram[f"{name}_band"]), False])
        for name in ("pacf", "acf")
    )
    return [
        p,
        np.argmax(
            [
                *(
                    bf.dickey_fuller(components[name])[1] < -2.86
                    for name in ("trend", "trend_diff")
                ),
                True,
            ]
        ),
        q,
    ]


def test_arima_order_selection(spark, tables):
    for components, actual in pair_by_key(
        decomposition_components(tables),
        to_sorted_pandas(timeseries.arima_order_selection(spark, tables)),
        SERIES_KEYS,
    ):
        assert actual[["p", "d", "q"]].to_numpy().tolist() == [
            suggested_order(components)
        ]


def test_arima_series_study(spark, tables, scratch):
    closes = {key: rows.close_forward.to_numpy() for key, rows in daily(tables).items()}
    eligible_series = {
        key: y for key, y in closes.items() if len(y) > 592 and len(set(y[:592])) >= 30
    }
    expected = {
        key: (eligible_series[key], suggested_order(components))
        for key, components in decomposition_components(tables).items()
        if key in eligible_series
    }
    beats_baseline = []
    result = to_sorted_pandas(timeseries.arima_series_study(spark, tables), "date")
    for (y, (p, d, q)), actual in pair_by_key(expected, result, SERIES_KEYS):
        model = actual.iloc[0]
        mean = 0 if d else y[:592].mean()
        assert (model.p, model.d, model.q, len(model.ar), len(model.ma)) == (
            p,
            d,
            q,
            p,
            q,
        )
        residuals, forecast = bf.arma_residuals_and_forecast(
            differenced := np.diff(y[:592] - mean, d), model.ar, model.ma, len(y) - 592
        )
        for diff_order in reversed(range(d)):
            forecast = np.diff(y[:592], diff_order)[-1] + np.cumsum(forecast)
        np.testing.assert_allclose(
            actual[["actual", "forecast"]].T, [y[592:], forecast + mean], 1e-7
        )
        lag_matrix = (
            np.array(
                [
                    np.pad(differenced, (lag, 0))[: len(differenced)]
                    for lag in range(1, p + 1)
                ]
            )
            .reshape(p, len(differenced))
            .T
        )
        baseline_rss = np.sum(
            (differenced - lag_matrix @ np.linalg.lstsq(lag_matrix, differenced)[0])
            ** 2
        )
        assert residuals @ residuals <= baseline_rss * (1 + 1e-9)
        beats_baseline += [residuals @ residuals < baseline_rss * (1 - 1e-9)] * bool(q)
    saved = ArimaModels.load(spark, str(*scratch.glob("*/models"))).table
    orders = sorted(order for _, order in expected.values())
    assert np.mean(beats_baseline) > 0.5
    assert sorted(row.order for row in saved.collect() if row[:3] in expected) == orders
    assert (
        sorted(
            read_csv_output(scratch, "*/reports/errors")[["p", "d", "q"]]
            .to_numpy()
            .tolist()
        )
        == orders
    )


def check_forecast(y, x, result, baseline_design, lags=(2, 6)):
    """Check the forecast against the fitted coefficients and return the ratio of model RSS to OLS baseline RSS."""
    model = result.iloc[0]
    exog_effect = x @ model.beta if x.size else np.zeros(len(y))
    residuals, forecast_diffs = bf.arma_residuals_and_forecast(
        np.diff((y - exog_effect)[:592]), model.ar, model.ma, len(y) - 592
    )
    assert (len(model.ar), len(model.ma)) == lags and list(result.actual) == list(
        y[592:]
    )
    np.testing.assert_allclose(
        result.forecast,
        y[591] + exog_effect[592:] - exog_effect[591] + np.cumsum(forecast_diffs),
        1e-7,
    )
    differenced = np.diff(y[:592])
    return (
        residuals
        @ residuals
        / np.sum(
            (
                differenced
                - baseline_design @ np.linalg.lstsq(baseline_design, differenced)[0]
            )
            ** 2
        )
    )


def test_arima_forecast(spark, tables):
    eligible_series = {
        key: rows
        for key, rows in daily(tables).items()
        if len(rows) > 592 and rows.close_forward[:592].nunique() >= 30
    }
    rss_ratios = []
    for rows, actual in pair_by_key(
        eligible_series,
        to_sorted_pandas(timeseries.arima_forecast(spark, tables), "date"),
        SERIES_KEYS,
    ):
        y = rows.close_forward.to_numpy()
        padded = np.concatenate([[0, 0], np.diff(y[:592])])
        rss_ratios.append(
            check_forecast(
                y, np.empty(0), actual, np.column_stack([padded[1:-1], padded[:-2]])
            )
        )
    assert max(rss_ratios) <= 1 + 1e-9 and np.median(rss_ratios) < 1


def test_altcoin_arimax_strategy(spark, tables, scratch):
    coins = grouped(
        run_reference_sql("altcoin_daily_panel", tables).dropna().sort_values("date"),
        ["symbol"],
    )
    eligible_series = {
        key: rows
        for key, rows in coins.items()
        if len(rows) > 592 and rows.label[:592].nunique() >= 30
    }
    result = to_sorted_pandas(timeseries.altcoin_arimax_strategy(spark, tables), "date")
    rss_ratios = []
    report = read_csv_output(scratch, "*/reports/errors").set_index("symbol")
    for rows, coin_result in pair_by_key(eligible_series, result, ["symbol"]):
        x = rows.iloc[:, 3:].to_numpy()
        rss_ratios.append(
            check_forecast(
                rows.label.to_numpy(), x, coin_result, np.diff(x[:592], axis=0), (1, 5)
            )
        )
        forecast_diffs = (
            coin_result.forecast[
                pd.to_datetime(coin_result.date).between("2024-01-01", "2024-09-01")
            ]
            .diff()
            .dropna()
        )
        assert (
            list(coin_result.leader_close) == list(x[592:, 0])
            and coin_result.signal.dropna().to_dict() == (forecast_diffs > 0).to_dict()
        )
        assert report.rmse[rows.symbol.iloc[0]] == pytest.approx(
            bf.rmse(coin_result.actual, coin_result.forecast)
        )
    assert max(rss_ratios) <= 1 + 1e-9 and np.median(rss_ratios) < 1
    assert len(read_csv_output(scratch, "*/signals")) == result.signal.count()


def test_model_strategy_backtest(spark, tables):
    plans = {
        "network": regression.network_strategy_signals,
        "arimax": timeseries.arimax_strategy_signals,
    }
    signals = pd.concat(
        to_sorted_pandas(plan(spark, tables), "datetime").assign(strategy=name)
        for name, plan in plans.items()
    )
    keys = ["symbol", "strategy"]
    for rows, actual in pair_by_key(
        grouped(signals, keys),
        to_sorted_pandas(trading.model_strategy_backtest(spark, tables)),
        keys,
    ):
        growth = (rows.close / rows.close.shift())[rows.signal.shift() == 1].prod()
        assert [actual.bars.item(), actual.final_balance.item()] == pytest.approx(
            [len(rows), 10000 * growth], abs=0.006
        )


def test_forecast_error_tests(spark, tables):
    for residuals, actual in pair_by_key(
        errors(tables, 3, 3),
        to_sorted_pandas(forecasts.forecast_error_tests(spark, tables)),
        SCORING_RUN_KEYS,
    ):
        z = (residuals - residuals.mean()) / residuals.std()
        skewness = np.mean(z**3)
        kurtosis = np.mean(z**4) - 3
        jarque_bera = len(z) / 6 * (skewness**2 + kurtosis**2 / 4)
        expected = [
            len(z),
            bf.durbin_watson(residuals),
            skewness,
            kurtosis,
            jarque_bera,
            np.exp(-jarque_bera / 2),
            bf.ks_statistic(residuals),
        ]
        assert list(actual.iloc[0, 2:]) == pytest.approx(expected, rel=1e-8, abs=1e-9)


def test_forecast_error_shapiro(spark, tables):
    for residuals, actual in pair_by_key(
        errors(tables, 12, 2),
        to_sorted_pandas(forecasts.forecast_error_shapiro(spark, tables)),
        SCORING_RUN_KEYS,
    ):
        w, p_value = bf.shapiro_wilk(residuals)
        expected = [
            len(residuals),
            w,
            np.nan if len(residuals) > 5000 else p_value * (p_value >= 1e-6),
        ]
        assert list(actual.iloc[0, 2:]) == pytest.approx(
            expected, rel=1e-7, nan_ok=True
        )


def test_trade_profile_quartiles_are_within_one_percent_rank_error(spark, tables):
    trades = pd.read_parquet(f"{tables}/trades.parquet").melt(
        "symbol", ["price", "volume"], "column_name"
    )
    keys = ["symbol", "column_name"]
    for rows, actual in pair_by_key(
        grouped(trades, keys),
        to_sorted_pandas(quality.trade_profile_approx(spark, tables)),
        keys,
    ):
        values = rows.value[np.isfinite(rows.value)].to_numpy()
        actual = actual.iloc[0]
        assert (actual.n, actual.unusable, actual.minimum, actual.maximum) == (
            len(values),
            len(rows) - len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in (
            (0.25, actual.q25),
            (0.5, actual.q50),
            (0.75, actual.q75),
        ):
            assert (
                quartile in values
                and np.mean(values < quartile) <= probability + 0.01
                and np.mean(values <= quartile) >= probability - 0.01
            )


def test_starter_classifier_matches_reference_softmax_regression(spark, tables):
    lines = pd.read_parquet(f"{tables}/csv_lines.parquet").sort_values(
        ["file_name", "line_no"]
    )
    lines = lines[(lines.folder == "samples") & (lines.line.str.count(",") == 4)]
    fields = lines.line.str.split(",", expand=True).map(str.strip)
    samples = (
        fields.iloc[:, :4]
        .apply(pd.to_numeric, errors="coerce")
        .assign(label=fields[4].map({"Calm": 0, "Choppy": 1, "Wild": 2}))
    )
    is_valid = np.isfinite(samples).all(axis=1)
    x = bf.add_intercept(samples[is_valid].iloc[:, :4])
    label = samples.label[is_valid].to_numpy(int)
    is_test = (lines.line_no[is_valid] % 5 == 0).to_numpy()

    def predict_proba(features, weights):
        exp_logits = np.exp(features @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights, l2_penalty = np.zeros((5, 3)), np.repeat([1e-9, 1, 1, 1, 1], 3)
    for _ in range(30):
        p = predict_proba(x[~is_test], weights)
        gradient = (
            x[~is_test].T @ (p - np.eye(3)[label[~is_test]])
        ).ravel() + l2_penalty * weights.ravel()
        hessian = np.einsum(
            "ni,nj,nab->iajb",
            x[~is_test],
            x[~is_test],
            p[:, :, None] * (np.eye(3) - p[:, None]),
        )
        weights -= np.linalg.solve(
            hessian.reshape(15, 15) + np.diag(l2_penalty), gradient
        ).reshape(5, 3)

    actual = to_sorted_pandas(
        marketplace.starter_classifier(spark, tables), "file_name", "line_no"
    )
    assert list(actual.line_no) == list(lines.line_no[is_valid][is_test]) and list(
        actual.label
    ) == list(label[is_test])
    np.testing.assert_allclose(
        actual[["p0", "p1", "p2"]], predict_proba(x[is_test], weights), atol=0.005
    )
    assert list(actual.predicted) == list(
        actual[["p0", "p1", "p2"]].to_numpy().argmax(axis=1)
    )
