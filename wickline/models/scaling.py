"""Z-score standardisation using statistics computed once on the training data and stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import zero_if_negligible
from wickline.models.fitted import FittedModels
from wickline.operators.joins import lookup_join
from wickline.scratch import materialize


def compute_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the row count `n` and the arrays `means` and `deviations` (population stddev, null if constant) per key."""
    means_sql = ", ".join(f"avg(`{name}`)" for name in columns)
    stddevs_sql = ", ".join(
        f"IF(min(`{name}`) < max(`{name}`), stddev_pop(`{name}`), NULL)"
        for name in columns
    )
    agg_exprs = (
        "count(*) AS n",
        f"array({means_sql}) AS means",
        f"array({stddevs_sql}) AS deviations",
    )
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def z_score_expressions(columns: Sequence[str]) -> list[str]:
    """Return a SQL expression for each column's z-score. They require the `means` and `deviations` columns."""
    return [
        f"try_divide(`{name}` - means[{index}], deviations[{index}])"
        for index, name in enumerate(columns)
    ]


@dataclass(frozen=True)
class Scalers(FittedModels):
    def transform(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add each feature's z-score as the matching output column; null where training produced no standard deviation."""
        z_scores = (
            zero_if_negligible(F.expr(expr)).alias(name)
            for name, expr in zip(output_cols, z_score_expressions(self.features))
        )
        return lookup_join(df, self.table, self.keys, "left").select(
            *df.columns, *z_scores
        )


def fit_scalers(
    train: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> Scalers:
    return Scalers(
        materialize(compute_moments(train, keys, features), "scalers"), keys, features
    )
