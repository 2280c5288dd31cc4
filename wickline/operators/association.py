"""Bivariate statistics: correlations and two-dimensional density."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import varies
from wickline.operators.layout import Layout, by_series


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation, null if either column is constant. Expects complete pairs."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), coefficient)


def pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the correlation per key and column pair, over the `n` rows where both columns are non-null."""
    pairs = list(combinations(sorted(columns), 2))
    pair_exprs = (
        f"struct(IF(`{b}` IS NULL, NULL, `{a}`) AS x, IF(`{a}` IS NULL, NULL, `{b}`) AS y)"
        for a, b in pairs
    )
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({', '.join(pair_exprs)})) AS (pair, point)"
    )
    grouped = exploded_df.select(*keys, "pair", "point.*").groupBy(*keys, "pair")
    correlations_df = grouped.agg(
        F.count("x").alias("n"), pearson("x", "y").alias("correlation")
    )
    column_a, column_b = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    return correlations_df.select(
        *keys,
        column_a.alias("column_a"),
        column_b.alias("column_b"),
        "n",
        "correlation",
    )


def predictor_correlations(
    daily_df: DataFrame, keys: Sequence[str], predictors: DataFrame
) -> DataFrame:
    """Correlate each series' daily close with that of each predictor symbol. `days` counts the overlapping dates."""
    predictor_closes_df = predictors.selectExpr(
        "symbol AS predictor", "date", "close AS predictor_close"
    )
    grouped = daily_df.join(predictor_closes_df, "date").groupBy(*keys, "predictor")
    return grouped.agg(
        F.count("*").alias("days"),
        pearson("close", "predictor_close").alias("correlation"),
    )


@by_series
def hex_counts(
    points: DataFrame, by: Layout, x: str, y: str, width: int = 30, height: int = 17
) -> DataFrame:
    """Count points per hexagonal bin, min-max scaling each group. Groups with constant `x` or `y` are skipped.

    Bins are indexed in half steps, so `cell_x` and `cell_y` are both even or both odd. Each point lies in a half-step
    box with bin centres at two of its corners and is assigned to the nearer one. Ties go to the left.
    """
    points = points.select(*by.keys, F.col(x).alias("x"), F.col(y).alias("y")).dropna(
        subset=["x", "y"]
    )
    with_bounds_df = by.with_totals(
        points, x0=F.min("x"), x1=F.max("x"), y0=F.min("y"), y1=F.max("y")
    )
    grid_df = with_bounds_df.filter("x0 < x1 AND y0 < y1").selectExpr(
        *by.keys,
        f"{2 * width} * (x - x0) / (x1 - x0) AS u",
        f"{2 * height} * (y - y0) / (y1 - y0) AS v",
        "int(greatest(ceil(u - 1e-10) - 1, 0)) AS left_x",
        "int(greatest(ceil(v - 1e-10) - 1, 0)) AS low_y",
        "low_y + (left_x + low_y) % 2 AS left_y",
        "low_y + 1 - (left_x + low_y) % 2 AS right_y",
    )

    def squared_distance_sql(cell_x: str, cell_y: str) -> str:
        return f"rint(1e9 * (pow(u - {cell_x}, 2) + 3 * pow(v - {cell_y}, 2)) / 4)"

    binned_df = grid_df.selectExpr(
        *by.keys,
        f"{squared_distance_sql('left_x', 'left_y')} <= {squared_distance_sql('(left_x + 1)', 'right_y')} AS goes_left",
        "IF(goes_left, left_x, left_x + 1) AS cell_x",
        "IF(goes_left, left_y, right_y) AS cell_y",
    )
    return binned_df.groupBy(*by.keys, "cell_x", "cell_y").agg(
        F.count("*").alias("points")
    )
