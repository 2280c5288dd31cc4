"""Distributed least squares regression, with one model per series.

Each task reduces its rows of a series to the R factor of their QR decomposition, so only one small row per series
and task is shuffled. Factorising the stacked R factors gives the R factor of all rows (Demmel et al., 2012). Unlike
the normal equations, this does not square the condition number, and is as precise for long series as for short ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.numbers import zero_if_negligible
from wickline.models.fitted import FittedModels, to_matrix, apply_per_group
from wickline.models.scaling import compute_moments, z_score_expressions
from wickline.operators.joins import lookup_join
from wickline.operators.layout import LayoutOrKeys, Layout
from wickline.schemas import to_ddl, extend_schema
from wickline.scratch import materialize

# A design matrix with a higher condition number is treated as having no unique solution.
CONDITION_LIMIT = 1e7
# A fit counts as perfect if the unexplained fraction of the label's variance is below this.
PERFECT_FIT_TOLERANCE = 1e-12
# Number of factors a task buffers before flushing, and number of pre-merge groups used when there are more tasks than groups.
HELD_FACTORS, MERGE_GROUPS = 10_000, 1024

_FACTOR_SCHEMA = {
    "factor": "array<double>",
    "n": "bigint",
    "low": "double",
    "high": "double",
}


def _polynomial_terms(
    variables: Sequence[str], degree: int, constant: str
) -> list[str]:
    """Return the constant term followed by every product of up to `degree` variables."""
    products_by_degree = (
        combinations_with_replacement(variables, term_degree)
        for term_degree in range(degree + 1)
    )
    return [
        " * ".join(product) or constant
        for products in products_by_degree
        for product in products
    ]


def _term_expressions(features: Sequence[str], degree: int) -> list[str]:
    """Return SQL expressions for the model terms. They require the `means` and `deviations` columns."""
    return _polynomial_terms(z_score_expressions(features), degree, "1D")


@dataclass(frozen=True)
class QRFactor:
    """R factor of a design matrix with the label as its last column, plus the row count and the label's min and max."""

    triangle: np.ndarray
    n: int
    low: float
    high: float

    @classmethod
    def merged(cls, parts: Sequence[QRFactor]) -> QRFactor:
        num_columns = parts[0].triangle.shape[1]
        r_matrix = np.linalg.qr(
            np.vstack(
                [
                    *(part.triangle for part in parts),
                    np.zeros((num_columns, num_columns)),
                ]
            ),
            mode="r",
        )
        counts, minimums, maximums = zip(
            *((part.n, part.low, part.high) for part in parts)
        )
        return cls(r_matrix, sum(counts), min(minimums), max(maximums))

    @classmethod
    def of(cls, table: pa.Table) -> QRFactor:
        """Merge rows produced by `partial_qr_factors` into a single factor."""
        flat_factors = np.array(table["factor"].to_pylist())
        r_matrices = flat_factors.reshape(
            len(flat_factors), math.isqrt(flat_factors.shape[1]), -1
        )
        return cls.merged(
            list(
                map(
                    cls,
                    r_matrices,
                    *(table[name].to_pylist() for name in ("n", "low", "high")),
                )
            )
        )

    def record(self) -> dict:
        return {
            "factor": self.triangle.ravel(),
            "n": self.n,
            "low": self.low,
            "high": self.high,
        }

    @property
    def has_unique_fit(self) -> bool:
        return (
            np.isfinite(self.triangle).all()
            and np.linalg.cond(self.triangle[:-1, :-1]) <= CONDITION_LIMIT
        )

    @property
    def squared_spread(self) -> float:
        """Total sum of squares of the label about its mean. Assumes the first term is the intercept."""
        return (
            float(np.square(self.triangle[1:, -1]).sum())
            if self.low < self.high
            else 0.0
        )


def partial_qr_factors(
    df: DataFrame,
    layout: Layout,
    columns: Sequence[str],
    scales: DataFrame,
    degree: int,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Compute a `QRFactor` per series, part and task, using `scales` to standardise features and centre the label (last column)."""
    keys = [*layout.keys, *parts]
    terms = [
        *_term_expressions(columns[:-1], degree),
        f"`{columns[-1]}` - element_at(means, -1)",
    ]
    term_cols = [f"_term_{index}" for index in range(len(terms))]
    joined_df = layout.attach(df.select(*keys, *columns), scales.drop("n"))
    design_df = joined_df.selectExpr(
        *keys, *(f"{term} AS {name}" for term, name in zip(terms, term_cols))
    ).dropna(subset=term_cols)
    schema = StructType.fromDDL(extend_schema(design_df.select(keys), _FACTOR_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def flush_buffer() -> pa.RecordBatch:
            records = [
                dict(zip(keys, key)) | buffer.pop(key).record() for key in list(buffer)
            ]
            return pa.RecordBatch.from_pylist(records, arrow_schema)

        buffer: dict[tuple, QRFactor] = {}
        for batch in batches:
            values = to_matrix(batch, term_cols)
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for *key, row_indices in zip(
                *(groups[name].to_pylist() for name in keys), groups["_row_list"]
            ):
                block, previous_factor = values[
                    row_indices.values.to_numpy()
                ], buffer.get(key := tuple(key))
                block_factor = QRFactor(
                    block, len(block), block[:, -1].min(), block[:, -1].max()
                )
                buffer[key] = QRFactor.merged(
                    [previous_factor, block_factor]
                    if previous_factor
                    else [block_factor]
                )
            if len(buffer) >= HELD_FACTORS:
                yield flush_buffer()
        yield flush_buffer()

    # Sort so that each batch holds many rows of a few series rather than a few rows of every series.
    factors_df = design_df.sortWithinPartitions(*keys).mapInArrow(
        factorize_partition, schema
    )
    if layout.tasks <= MERGE_GROUPS:
        return factors_df
    salted_df = factors_df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
    return apply_per_group(
        salted_df,
        [*keys, "_group"],
        lambda group: [QRFactor.of(group).record()],
        to_ddl(_FACTOR_SCHEMA),
    ).drop("_group")


def _solve_least_squares(group: pa.Table) -> Iterator[dict]:
    factor = QRFactor.of(group)
    (*means, label_mean), (*deviations, _) = (
        group["means"][0].as_py(),
        group["deviations"][0].as_py(),
    )
    if factor.has_unique_fit:
        r_inverse = np.linalg.inv(factor.triangle[:-1, :-1])
        coefficients = np.linalg.solve(
            factor.triangle[:-1, :-1], factor.triangle[:-1, -1]
        )
        coefficients[0] += label_mean
        yield {
            "n": factor.n,
            "means": means,
            "deviations": deviations,
            "coefficients": coefficients,
            "inverse_factor": r_inverse.ravel(),
            "squared_error": min(factor.triangle[-1, -1] ** 2, factor.squared_spread),
            "squared_spread": factor.squared_spread,
        }


def student_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of Student's t, using the continued fraction of the incomplete beta function."""
    if t == 0 or dof > 1e8:
        return math.erfc(abs(t) / math.sqrt(2))
    a = dof / 2
    b = 0.5
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    prefactor = math.exp(
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log(one_minus_x)
    )
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        a, b, x = b, a, one_minus_x
    fraction = 1.0
    for m in range(200, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    incomplete_beta = prefactor / a / fraction
    return 1 - incomplete_beta if use_symmetry else incomplete_beta


@dataclass(frozen=True)
class LinearModels(FittedModels):
    """Per-series linear models. `coefficients` start with the intercept and apply to standardised features; the label is unscaled."""

    degree: int = 1

    def _prediction(self) -> str:
        terms = _term_expressions(self.features, self.degree)
        return " + ".join(
            f"coefficients[{index}] * {term}" for index, term in enumerate(terms)
        )

    def _imperfect(self) -> DataFrame:
        return self.table.where(
            f"squared_error > {PERFECT_FIT_TOLERANCE} * squared_spread AND n > size(coefficients)"
        )

    def predict(self, df: DataFrame, by: LayoutOrKeys | None = None) -> DataFrame:
        """Add `predicted`, which is null if any feature is null. Series without a model are dropped."""
        joined_df = lookup_join(df, self.table, by or self.keys)
        return joined_df.select(
            *df.columns, F.expr(self._prediction()).alias("predicted")
        )

    def residuals(self, df: DataFrame, label: str = "label") -> DataFrame:
        """Add `fitted`, `leverage` and the `studentized` residual to the training rows, excluding perfect fits."""
        terms = _term_expressions(self.features, self.degree)
        num_terms = len(terms)
        q_exprs = (
            " + ".join(
                f"_term_{i} * inverse_factor[{i * num_terms + j}]" for i in range(j + 1)
            )
            for j in range(num_terms)
        )
        leverage_terms = (f"pow({expr}, 2)" for expr in q_exprs)
        joined_df = lookup_join(df, self._imperfect(), self.keys)
        joined_df = joined_df.selectExpr(
            "*", *(f"{term} AS _term_{index}" for index, term in enumerate(terms))
        )
        fitted_df = joined_df.selectExpr(
            "*",
            f"{self._prediction()} AS fitted",
            f"{' + '.join(leverage_terms)} AS leverage",
        )
        residual_std = f"sqrt(squared_error / (n - {num_terms}) * (1 - leverage))"
        studentized = F.expr(
            f"IF(leverage > 1 - 1e-9, 0D, (`{label}` - fitted) / {residual_std})"
        )
        return fitted_df.select(
            *df.columns, "fitted", "leverage", studentized.alias("studentized")
        )

    def summary(self) -> DataFrame:
        """Return regression statistics with one row per model and term, excluding perfect fits.

        Coefficients are in the original feature units for degree 1, and apply to z-scores for higher degrees.
        """
        term_names = _polynomial_terms(self.features, self.degree, "intercept")
        is_linear = self.degree == 1

        def summarize_model(group: pa.Table) -> Iterator[dict]:
            (model,) = group.to_pylist()
            unscale_matrix = np.eye(len(term_names))
            if is_linear:
                unscale_matrix[0, 1:] = np.negative(model["means"])
                unscale_matrix[:, 1:] /= model["deviations"]
            n, dof = model["n"], model["n"] - len(term_names)
            std_error_factors = np.linalg.norm(
                unscale_matrix
                @ np.reshape(model["inverse_factor"], unscale_matrix.shape),
                axis=1,
            )
            std_errors = std_error_factors * math.sqrt(model["squared_error"] / dof)
            unexplained_ratio = model["squared_error"] / model["squared_spread"]
            for name, coefficient, std_error in zip(
                term_names, unscale_matrix @ model["coefficients"], std_errors
            ):
                yield {
                    "term": name,
                    "coefficient": coefficient,
                    "std_error": std_error,
                    "t_value": coefficient / std_error,
                    "p_value": student_p_value(coefficient / std_error, dof),
                    "n": n,
                    "r2": 1 - unexplained_ratio,
                    "adj_r2": 1 - unexplained_ratio * (n - 1) / dof,
                    "f_value": (1 - unexplained_ratio)
                    / (len(term_names) - 1)
                    / (unexplained_ratio / dof),
                }

        schema = """term string, coefficient double, std_error double, t_value double, p_value double,
            n bigint, r2 double, adj_r2 double, f_value double"""
        return apply_per_group(
            self._imperfect(), self.keys, summarize_model, schema
        ).withColumn("p_value", zero_if_negligible("p_value"))


def fit_linear(
    train: DataFrame,
    by: LayoutOrKeys,
    features: Sequence[str],
    label: str = "label",
    degree: int = 1,
    scales: DataFrame | None = None,
    parts: Sequence[str] = (),
) -> LinearModels:
    """Regress the label on polynomial features up to `degree`. Series without a unique solution get no model.

    `scales` is the `compute_moments` output used to standardise features and label; by default it is computed from `train`.
    `parts` lists extra grouping columns: a separate model is fitted for each of their values within a series.
    """
    layout = Layout.of(train, by)
    columns = [*features, label]
    if scales is None:
        scales = materialize(
            compute_moments(train.dropna(subset=columns), layout.keys, columns),
            "scales",
        )
    factors_df = layout.attach(
        partial_qr_factors(train, layout, columns, scales, degree, parts),
        scales.drop("n"),
    )
    schema = """n bigint, means array<double>, deviations array<double>, coefficients array<double>,
        inverse_factor array<double>, squared_error double, squared_spread double"""
    keys = [*layout.keys, *parts]
    return LinearModels(
        materialize(
            apply_per_group(factors_df, keys, _solve_least_squares, schema),
            "linear-models",
        ),
        keys,
        features,
        degree,
    )
