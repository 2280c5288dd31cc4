"""Cross-validation of least squares models, and feature selection by backward elimination.

Per-fold QR factors can be merged into the factor of any union of folds, and are sufficient to fit any subset of
predictors. A single pass over the data therefore fits and scores all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.models.fitted import apply_per_group
from wickline.models.linear import QRFactor, partial_qr_factors
from wickline.models.scaling import compute_moments
from wickline.operators.layout import LayoutOrKeys, Layout
from wickline.scratch import materialize

NUM_FOLDS = 5
# Scores within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def _mean_r2(
    splits: Sequence[tuple[QRFactor, QRFactor]], subset: Sequence[int]
) -> float:
    """Return the mean test R2 over (train, test) factor pairs, fitting the intercept and the terms in `subset`."""
    columns = [0, *(1 + index for index in subset), -1]
    scores = []
    for train_factor, test_factor in splits:
        r_matrix = np.linalg.qr(train_factor.triangle[:, columns], mode="r")
        errors = test_factor.triangle[:, columns] @ [
            *np.linalg.solve(r_matrix[:-1, :-1], r_matrix[:-1, -1]),
            -1,
        ]
        scores.append(1 - errors @ errors / test_factor.squared_spread)
    return float(np.mean(scores))


def _compute_part_factors(
    df: DataFrame,
    layout: Layout,
    columns: Sequence[str],
    part_expr: str,
    degree: int = 1,
) -> DataFrame:
    scales = materialize(
        compute_moments(df.dropna(subset=columns), layout.keys, columns), "scales"
    )
    return partial_qr_factors(
        df.withColumn("part", F.expr(part_expr)),
        layout,
        columns,
        scales,
        degree,
        ["part"],
    )


def _get_scorable_factors(group: pa.Table, num_parts: int) -> list[QRFactor]:
    """Return the factors of parts 0 to `num_parts` - 1, or an empty list if any is missing or has a constant label."""
    factors = [
        QRFactor.of(rows)
        for part in range(num_parts)
        if len(rows := group.filter(pc.equal(group["part"], part)))
    ]
    return (
        factors
        if len(factors) == num_parts
        and all(factor.squared_spread for factor in factors)
        else []
    )


def _train_test_factors(folds: Sequence[QRFactor]) -> list[tuple[QRFactor, QRFactor]]:
    """Return a (train, test) factor pair per held-out fold, or an empty list if any training set has no unique solution."""
    splits = [
        (QRFactor.merged([other for other in folds if other is not fold]), fold)
        for fold in folds
    ]
    return (
        splits if all(train_factor.has_unique_fit for train_factor, _ in splits) else []
    )


def cross_validate(
    train: DataFrame,
    by: LayoutOrKeys,
    features: Sequence[str],
    label: str = "label",
    degree: int = 1,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Compute `cv_r2` per series: the mean R2 with each `fold` held out in turn. Series that cannot be scored are omitted."""
    layout = Layout.of(train, by)

    def score_series(group: pa.Table) -> Iterator[dict]:
        if splits := _train_test_factors(
            factors := _get_scorable_factors(group, folds)
        ):
            yield {"cv_r2": _mean_r2(splits, range(len(factors[0].triangle) - 2))}

    factors_df = _compute_part_factors(
        train, layout, [*features, label], "fold", degree
    )
    return apply_per_group(factors_df, layout.keys, score_series, "cv_r2 double")


def backward_elimination(
    df: DataFrame,
    by: LayoutOrKeys,
    features: Sequence[str],
    label: str = "label",
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Repeatedly drop the predictor whose removal gives the best cross-validated R2.

    Requires a `split` column and, for training rows, a zero-based `fold`. Returns one row per series and subset
    size, with `predictors`, `cv_r2`, `test_r2` and `place` (the rank by `test_r2`). Series with a fold that cannot
    be fitted or scored are omitted.
    """
    layout = Layout.of(df, by)
    feature_names = sorted(features)

    def eliminate_predictors(group: pa.Table) -> Iterator[dict]:
        factors = _get_scorable_factors(group, folds + 1)
        if not (cv_splits := _train_test_factors(factors[:folds])):
            return
        holdout_split = [(QRFactor.merged(factors[:folds]), factors[folds])]
        subset = list(range(len(feature_names)))
        while len(subset) > 1:
            candidates = [
                [index for index in subset if index != dropped] for dropped in subset
            ]
            scores = np.array(
                [_mean_r2(cv_splits, candidate) for candidate in candidates]
            )
            best_index = np.flatnonzero(scores >= scores.max() - TIE_TOLERANCE)[-1]
            subset = candidates[best_index]
            yield {
                "subset_size": len(subset),
                "predictors": ",".join(feature_names[index] for index in subset),
                "cv_r2": scores[best_index],
                "test_r2": _mean_r2(holdout_split, subset),
            }

    factors_df = _compute_part_factors(
        df, layout, [*feature_names, label], f"IF(split = 'test', {folds}, fold)"
    )
    schema = "subset_size int, predictors string, cv_r2 double, test_r2 double"
    subsets_df = apply_per_group(factors_df, layout.keys, eliminate_predictors, schema)
    rank_window = Window.partitionBy(*layout.keys).orderBy(
        F.desc("test_r2"), "subset_size"
    )
    return subsets_df.withColumn("place", F.row_number().over(rank_window))
