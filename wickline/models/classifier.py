"""Baseline classifier: multinomial logistic regression with MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.scratch import materialize


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    l2_penalty: float = 1.0,
) -> PipelineModel:
    """Fit on unscaled features, minimising the total log loss plus `l2_penalty` / 2 times the squared weights."""
    samples_df = materialize(train_df.select(*features, label), "samples")
    row_count = samples_df.count()
    if not row_count:
        raise ValueError("there are no training rows")
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )
    # MLlib averages the loss over rows, so divide the penalty by the row count to match.
    regression = LogisticRegression(
        labelCol=label,
        family="multinomial",
        regParam=l2_penalty / row_count,
        standardization=False,
        tol=1e-7,
    )
    return PipelineModel([assembler, regression.fit(assembler.transform(samples_df))])


def classify(df: DataFrame, model: PipelineModel, num_classes: int) -> DataFrame:
    """Add the most probable class as `predicted` and the class probabilities as p0, p1, etc."""
    scored_df = model.transform(df).withColumn(
        "_chances", vector_to_array(F.col("probability"))
    )
    return scored_df.selectExpr(
        *df.columns,
        "int(array_position(_chances, array_max(_chances)) - 1) AS predicted",
        *(
            f"coalesce(get(_chances, {index}), 0D) AS p{index}"
            for index in range(num_classes)
        ),
    )


def accuracy(predictions_df: DataFrame, label: str = "label") -> float | None:
    return predictions_df.selectExpr(f"avg(int(predicted = `{label}`))").first()[0]
