"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np

NORMAL = NormalDist()


def add_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(x, y) -> np.ndarray:
    return np.linalg.lstsq(add_intercept(x), y)[0]


def r2(y, predicted) -> float:
    return 1 - np.sum((y - predicted) ** 2) / np.sum((y - np.mean(y)) ** 2)


def rmse(y, predicted) -> float:
    return math.sqrt(np.mean((np.asarray(y) - np.asarray(predicted)) ** 2))


def cross_validated_r2(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> float:
    return np.mean(
        [
            r2(
                y[fold == k],
                add_intercept(x[fold == k])
                @ fit_least_squares(x[fold != k], y[fold != k]),
            )
            for k in range(5)
        ]
    )


def durbin_watson(residuals) -> float:
    return np.sum(np.diff(residuals) ** 2) / np.sum(np.square(residuals))


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value by integrating the density with the substitution t = sqrt(dof) * tan(angle)."""

    def tail_area(start: float) -> float:
        angles = np.linspace(start, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return tail_area(math.atan(abs(t) / math.sqrt(dof))) / tail_area(0)


def ks_statistic(values) -> float:
    normal_cdf = np.array(
        [NORMAL.cdf(z) for z in sorted((values - np.mean(values)) / np.std(values))]
    )
    ecdf = np.arange(len(values) + 1) / len(values)
    return max(np.max(ecdf[1:] - normal_cdf), np.max(normal_cdf - ecdf[:-1]))


def shapiro_wilk(values) -> tuple[float, float]:
    x, n = np.sort(values), len(values)
    m = np.array([NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    c = m / np.linalg.norm(m)
    u = n**-0.5
    log_n = math.log(n)
    a_n = (
        c[-1]
        + 0.221157 * u
        - 0.147981 * u**2
        - 2.071190 * u**3
        + 4.434685 * u**4
        - 2.706056 * u**5
    )
    a_n1 = (
        c[-2]
        + 0.042981 * u
        - 0.293762 * u**2
        - 1.752461 * u**3
        + 5.682633 * u**4
        - 3.582633 * u**5
    )
    weights = m / math.sqrt(
        (m @ m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n**2 - 2 * a_n1**2)
    )
    weights[[0, 1, -2, -1]] = -a_n, -a_n1, a_n1, a_n
    w = (weights @ x) ** 2 / (n * x.var())
    mean = 0.0038915 * log_n**3 - 0.083751 * log_n**2 - 0.31082 * log_n - 1.5861
    return w, 1 - NormalDist(
        mean, math.exp(0.0030302 * log_n**2 - 0.082676 * log_n - 0.4803)
    ).cdf(math.log(1 - w))


def bracket(predictions: Sequence[float | None]) -> list[int]:
    signals, entry_price = [], None
    for previous, current in zip([None, *predictions], predictions):
        if previous is None or current is None or math.isnan(previous + current):
            signals.append(0)
            continue
        if entry_price is None:
            entry_price = previous if current > previous else None
        elif previous <= 0.95 * entry_price or previous >= 1.1 * entry_price:
            entry_price = None
        signals.append(int(entry_price is not None))
    return signals


def dickey_fuller(y: np.ndarray) -> tuple[int, float]:
    diffs = np.diff(y)

    def fit(lags: int, start: int) -> tuple[np.ndarray, np.ndarray, float]:
        rows = np.arange(start, len(diffs))
        design = add_intercept(
            np.column_stack(
                [y[rows] - y.mean(), *(diffs[rows - k] for k in range(1, lags + 1))]
            )
            / y.std()
        )
        coefficients = np.linalg.lstsq(design, diffs[rows])[0]
        return design, coefficients, np.sum((diffs[rows] - design @ coefficients) ** 2)

    max_lags = math.ceil(12 * (len(y) / 100) ** 0.25)
    n_obs = len(diffs) - max_lags
    lags = min(
        range(max_lags + 1),
        key=lambda k: n_obs * math.log(fit(k, max_lags)[2] / n_obs) + 2 * k,
    )
    design, coefficients, rss = fit(lags, lags)
    variance = (
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[1, 1]
    )
    return lags, coefficients[1] / math.sqrt(variance)


def correlogram(y: np.ndarray) -> dict[str, np.ndarray]:
    y, lags = y - y.mean(), math.ceil(10 * math.log10(len(y)))
    acf = np.array([y[k:] @ y[: len(y) - k] for k in range(lags + 1)]) / (y @ y)
    toeplitz = acf[np.abs(np.subtract.outer(range(lags), range(lags)))]
    return {
        "acf": acf[1:],
        "acf_band": np.array(
            [
                1.96 * math.sqrt((1 + 2 * np.sum(acf[1:k] ** 2)) / len(y))
                for k in range(1, lags + 1)
            ]
        ),
        "pacf": np.array(
            [
                np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
                for k in range(1, lags + 1)
            ]
        ),
        "pacf_band": np.full(lags, 1.96 / math.sqrt(len(y))),
    }


def arma_residuals_and_forecast(
    diffs: Sequence[float], ar: Sequence[float], ma: Sequence[float], horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ARMA residuals of `diffs` and a `horizon`-step forecast that assumes zero future shocks."""
    values, shocks = [], []
    for step in range(len(diffs) + horizon):
        expected = sum(a * v for a, v in zip(ar, reversed(values))) + sum(
            b * e for b, e in zip(ma, reversed(shocks))
        )
        values.append(diffs[step] if step < len(diffs) else expected)
        shocks.append(values[-1] - expected)
    return np.array(shocks[: len(diffs)]), np.array(values[len(diffs) :])


def forest_importance(x: np.ndarray, y: np.ndarray, trees: int) -> np.ndarray:
    """Return feature importances from bagged trees with exact splits, grown until node impurity is negligible."""
    rng = np.random.default_rng(1)
    total = np.zeros(x.shape[1])
    y = (y - y.mean()) / y.std()
    for _ in range(trees):
        impurity_decrease = np.zeros(x.shape[1])
        nodes = [rng.integers(len(y), size=len(y))]
        while nodes:
            rows = nodes.pop()
            if len(rows) * y[rows].var() < 1e-4 * len(y):
                continue
            order = rows[np.argsort(x[rows], axis=0)]
            n_left = np.arange(1, len(rows))[:, None]
            gains = (
                np.cumsum(y[order] - y[rows].mean(), axis=0)[:-1] ** 2
                * len(rows)
                / (n_left * (len(rows) - n_left))
            )
            gains *= np.diff(np.take_along_axis(x, order, axis=0), axis=0) > 0
            split, feature = np.unravel_index(
                np.argmax(gains * rng.uniform(1, 1 + 1e-9, x.shape[1])), gains.shape
            )
            if gains[split, feature] > 0:
                impurity_decrease[feature] += gains[split, feature]
                nodes += np.split(order[:, feature], [split + 1])
        total += impurity_decrease / impurity_decrease.sum()
    return total / trees


def kolmogorov_sf(x: float) -> float:
    return 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 200)
    )
