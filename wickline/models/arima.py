"""Regression with ARIMA errors for daily series, or plain ARIMA when there are no features.

Spark aggregates the bars to one row per series and date, so each series is small enough to fit in a single
task. Estimation minimises the conditional sum of squares (CSS): differences and residuals before the first
row are treated as zero. There is no intercept, but an undifferenced series can be mean-centred.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.models.fitted import FittedModels, to_matrix, apply_per_group, spread
from wickline.schemas import to_ddl, extend_schema
from wickline.scratch import materialize

ArimaOrder = tuple[int, int, int]
ORDER_COLUMNS = ("p", "d", "q")

MAX_ITERATIONS = 30
# Stop iterating once a step reduces the residual sum of squares by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-5

_COEFFICIENT_FIELDS = ("beta", "ar", "ma")
_STATE_FIELDS = ("changes", "shocks", "levels")


def lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return a matrix with one column per lag, starting at lag 1 and zero-padded before the first value."""
    padded = np.concatenate([np.zeros(lags), values])
    return np.lib.stride_tricks.sliding_window_view(padded, lags)[:-1, ::-1]


def _fft_convolve(kernel: np.ndarray, columns: np.ndarray) -> np.ndarray:
    fft_size = 1 << (2 * len(columns)).bit_length()
    return np.fft.irfft(
        np.fft.rfft(columns, fft_size, axis=0) * np.fft.rfft(kernel, fft_size)[:, None],
        axis=0,
    )[: len(columns)]


def _inverse_ma_kernel(ma: np.ndarray, length: int) -> np.ndarray:
    """Compute the inverse MA filter, which recovers the residuals. Each iteration doubles the kernel length."""
    kernel = np.ones(1)
    while len(ma) and len(kernel) < length:
        remainder = np.convolve(kernel, [1, *ma])[len(kernel) :]
        kernel = np.append(kernel, -np.convolve(kernel, remainder)[: len(kernel)])
    return kernel[:length]


def _spectral_radius(coefficients: np.ndarray) -> float:
    """Return the largest root modulus of the linear recurrence with these coefficients. It is stable below 1."""
    return np.abs(np.roots([1, *-coefficients])).max(initial=0)


def _estimate_coefficients(
    y: np.ndarray, x: np.ndarray, p: int, q: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Estimate the coefficients (beta, ar, ma) and residuals from differenced data.

    Runs damped Gauss-Newton from the least-squares fit without MA terms. A step is accepted only if it lowers the
    residual sum of squares and keeps the AR and MA recurrences stable, so the result is never worse than that fit.
    """
    split_indices = [x.shape[1], x.shape[1] + p]

    def compute_residuals_and_jacobian(
        parameters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        beta, ar, ma = np.split(parameters, split_indices)
        inverse_ma = _inverse_ma_kernel(ma, len(y))
        ma_filtered = _fft_convolve(inverse_ma, np.column_stack([y - x @ beta, x]))
        whitened = _fft_convolve(np.append(1, -ar), ma_filtered)
        filtered_residuals = _fft_convolve(inverse_ma, whitened[:, :1])[:, 0]
        return whitened[:, 0], np.column_stack(
            [
                whitened[:, 1:],
                lag_matrix(ma_filtered[:, 0], p),
                lag_matrix(filtered_residuals, q),
            ]
        )

    beta = np.linalg.lstsq(x, y)[0]
    ar = np.linalg.lstsq(lag_matrix(y - x @ beta, p), y - x @ beta)[0]
    parameters, max_ar_radius, damping = (
        np.concatenate([beta, ar, np.zeros(q)]),
        max(0.999, _spectral_radius(ar)),
        0.01,
    )
    residuals, jacobian = compute_residuals_and_jacobian(parameters)
    for _ in range(MAX_ITERATIONS):
        scale = np.linalg.norm(jacobian, axis=0).clip(1e-150)
        normalized = jacobian / scale
        trial = (
            parameters
            + np.linalg.solve(
                normalized.T @ normalized + damping * np.eye(len(scale)),
                normalized.T @ residuals,
            )
            / scale
        )
        _, ar, ma = np.split(trial, split_indices)
        trial_result = (
            compute_residuals_and_jacobian(trial)
            if _spectral_radius(ar) <= max_ar_radius and _spectral_radius(-ma) < 0.99
            else (residuals, jacobian)
        )
        improvement = residuals @ residuals - trial_result[0] @ trial_result[0]
        if improvement <= 0:
            damping *= 10
            continue
        parameters, (residuals, jacobian), damping = trial, trial_result, damping / 3
        if improvement < CONVERGENCE_TOLERANCE * (residuals @ residuals):
            break
    return np.split(parameters, split_indices), residuals


@dataclass(frozen=True)
class ArimaModels(FittedModels):
    """One row per series with `order`, `mean`, `beta`, `ar` and `ma` (lag 1 first), and the final training state."""

    def forecast(self, future_df: DataFrame) -> DataFrame:
        """Add `forecast` and coefficient columns to the rows after the training period, one step per row in date order.

        Only the features of these rows are used, never their labels. Series without a model are dropped.
        """
        features = self.features

        def forecast_series(rows: pa.Table, models: pa.Table) -> pa.Table:
            rows = rows.sort_by("date").slice(0, rows.num_rows * models.num_rows)
            forecasts = np.empty(0)
            for model in models.to_pylist():
                diffs, residuals, forecasts = model["changes"], model["shocks"], []
                for _ in range(rows.num_rows):
                    forecasts.append(
                        sum(
                            a * b
                            for a, b in zip(
                                model["ar"] + model["ma"], diffs + residuals
                            )
                        )
                    )
                    diffs, residuals = [forecasts[-1], *diffs][:-1], [0.0, *residuals][
                        :-1
                    ]
                for level in reversed(model["levels"]):
                    forecasts = level + np.cumsum(forecasts)
                forecasts = (
                    forecasts
                    + (to_matrix(rows, features) * model["beta"]).sum(axis=1)
                    + model["mean"]
                )
            rows = rows.append_column("forecast", pa.array(forecasts, pa.float64()))
            for name in _COEFFICIENT_FIELDS:
                rows = rows.append_column(
                    name, models[name].take(np.zeros(rows.num_rows, int))
                )
            return rows

        schema = extend_schema(
            future_df,
            {
                "forecast": "double",
                **dict.fromkeys(_COEFFICIENT_FIELDS, "array<double>"),
            },
        )
        return (
            future_df.groupBy(*self.keys)
            .cogroup(self.table.groupBy(*self.keys))
            .applyInArrow(forecast_series, schema)
        )


def fit_arima(
    train_df: DataFrame,
    keys: Sequence[str],
    label: str,
    order: ArimaOrder | None,
    features: Sequence[str] = (),
    min_distinct_labels: int = 30,
    centred: bool = False,
) -> ArimaModels:
    """Fit ARIMA(p, d, q) to daily rows without missing values. Series with too few rows or distinct labels are skipped.

    If `order` is None, each series reads its order from the p, d and q columns.
    """

    def fit_series(series: pa.Table) -> Iterator[dict]:
        series = series.sort_by("date")
        y = series[label].to_numpy()
        x = to_matrix(series, features)
        p, d, q = order or (series[name][0].as_py() for name in ORDER_COLUMNS)
        if len(np.unique(y)) >= min_distinct_labels and len(y) > p + d + q + len(
            features
        ):
            mean = y.mean() if centred and not d else 0.0
            coefficients, residuals = _estimate_coefficients(
                np.diff(y - mean, d), np.diff(x, d, axis=0), p, q
            )
            errors = y - mean - x @ coefficients[0]
            state = (
                np.diff(errors, d)[::-1][:p],
                residuals[::-1][:q],
                [np.diff(errors, diff_order)[-1] for diff_order in range(d)],
            )
            arrays = dict(
                zip(
                    _COEFFICIENT_FIELDS + _STATE_FIELDS,
                    map(list, (*coefficients, *state)),
                )
            )
            yield {"order": [p, d, q], "mean": mean, **arrays}

    schema = to_ddl(
        {
            "order": "array<int>",
            "mean": "double",
            **dict.fromkeys(_COEFFICIENT_FIELDS + _STATE_FIELDS, "array<double>"),
        }
    )
    daily_df = train_df.select(
        *keys, "date", label, *features, *(() if order else ORDER_COLUMNS)
    )
    return ArimaModels(
        materialize(
            apply_per_group(spread(daily_df, keys), keys, fit_series, schema),
            "arima-models",
        ),
        keys,
        features,
    )
