"""Batch scoring of feature rows and of logged prediction requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import json_values
from wickline.models.linear import LinearModels
from wickline.models.network import NetworkModels

OK, BAD_REQUEST = 200, 400

# A function mapping feature columns to a prediction column, an MLlib model, or a set of per-series models.
Scorer = Callable[..., Column] | Transformer | LinearModels | NetworkModels


def starter_rule(x0: Column, x1: Column, x2: Column) -> Column:
    """Example of a function-based scorer. Unlike `greatest`, it returns null if any input is null."""
    return x2 + F.when(x0.isNotNull() & x1.isNotNull(), F.greatest(3 * x0, x1 + 2))


def starter_line(x0: Column) -> Column:
    return 2 * x0 + 3


def make_numpy_scorer(
    predict: Callable[[np.ndarray], np.ndarray],
) -> Callable[..., Column]:
    """Wrap a function that predicts from a (rows, features) array in a pandas UDF. Rows with missing features score null."""

    @F.pandas_udf("double")
    def predict_udf(*columns: pd.Series) -> pd.Series:
        features_pdf = pd.concat(columns, axis=1).astype(float)
        complete_pdf = features_pdf.dropna()
        predictions = predict(complete_pdf.to_numpy()) if len(complete_pdf) else ()
        return pd.Series(predictions, complete_pdf.index, float).reindex(
            features_pdf.index
        )

    return predict_udf


def explode_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each request body's `inputs` into one row per entry, with a 1-based `row_no` and its leading numbers as features.

    A body without a non-empty `inputs` list produces one row with `row_no` 0 and `status` 400.
    """
    inputs = json_values.parse_strict("body", "inputs array<variant>")["inputs"]
    exploded_df = requests_df.select(
        "*", F.posexplode_outer(inputs).alias("_position", "_entry")
    )
    return exploded_df.withColumn("_entry", json_values.as_list("_entry")).select(
        *requests_df.drop("body").columns,
        F.expr("coalesce(_position + 1, 0) AS row_no"),
        F.expr(f"IF(_position IS NULL, {BAD_REQUEST}, {OK}) AS status"),
        *(
            json_values.as_number(F.get("_entry", index)).alias(name)
            for index, name in enumerate(features)
        ),
    )


def score(
    df: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    output_col: str = "prediction",
) -> DataFrame:
    """Add the scorer's prediction as `output_col`. Fitted models read features by the column names used in training."""
    if isinstance(scorer, LinearModels | NetworkModels):
        return scorer.predict(df).select(
            *df.columns, F.col("predicted").alias(output_col)
        )
    if isinstance(scorer, Transformer):
        all_not_null = " AND ".join(f"`{feature}` IS NOT NULL" for feature in features)
        return scorer.transform(df).select(
            *df.columns,
            F.expr(f"IF({all_not_null}, prediction, NULL)").alias(output_col),
        )
    return df.withColumn(output_col, scorer(*map(F.col, features)))
