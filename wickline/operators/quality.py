"""Data quality checks for stored bars: duplicates, missing values, distributions and time gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import is_finite
from wickline.functions.times import ONE_DAY, QUARTER_HOUR, microseconds
from wickline.operators.layout import LayoutOrKeys, Layout, by_series
from wickline.operators.rows import to_long_format
from wickline.schemas import DAILY, MEASURE_COLUMNS, SERIES_KEYS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def series_counts(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"))


@by_series
def duplicates(
    bars: DataFrame, by: Layout, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return each series' duplicate timestamps with their row count, distinct `versions` and audit time range."""
    candidates = by.gather(bars.select(*by.keys, "datetime", "audit_time", *columns))
    if by.all_short:
        # Find duplicate timestamps with a single sort, so the aggregations hold no state for unique bars.
        timestamp_count = F.count("*").over(Window.partitionBy("datetime", *by.keys))
        candidates = candidates.withColumn("_stored", timestamp_count).filter(
            "_stored > 1"
        )
    version_stats = candidates.groupBy(*by.keys, "datetime", *columns).agg(
        F.count("*").alias("copies"),
        F.min("audit_time").alias("first_audit"),
        F.max("audit_time").alias("last_audit"),
    )
    timestamp_stats = version_stats.groupBy(*by.keys, "datetime").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_audit").alias("first_audit"),
        F.max("last_audit").alias("last_audit"),
    )
    return timestamp_stats.filter("copies > 1")


def _describe(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    metrics: Mapping[str, str],
) -> DataFrame:
    """Compute `metrics` for each group and column, returning one row per combination.

    Each metric is a SQL template where `{raw}` is the column cast to double and `{value}` is the same with
    non-finite values set to null. All columns are aggregated in one pass, and only the results are unpivoted.
    """
    structs = []
    for name in columns:
        raw_sql = f"double(`{name}`)"
        finite_sql = f"IF(abs({raw_sql}) < double('inf'), {raw_sql}, NULL)"
        fields = (
            f"{template.format(raw=raw_sql, value=finite_sql)} AS {alias}"
            for alias, template in metrics.items()
        )
        structs.append(F.struct(F.lit(name).alias("column_name"), *map(F.expr, fields)))
    return (
        rows.groupBy(*keys)
        .agg(F.array(*structs).alias("_columns"))
        .select(*keys, F.inline("_columns"))
    )


def column_summary(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    columns: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Summarize each series and column: time range, missing and infinite counts, and statistics of finite values."""
    metrics = {
        "row_count": "count(*)",
        "first_datetime": "min(datetime)",
        "last_datetime": "max(datetime)",
        "missing": "count_if({raw} IS NULL OR isnan({raw}))",
        "infinite": "count_if(abs({raw}) = double('inf'))",
        "mean": "avg({value})",
        "sd": "stddev_samp({value}) * int(min({value}) < max({value}))",
        "minimum": "min({value})",
        "maximum": "max({value})",
    }
    return _describe(bars, keys, columns, metrics)


@by_series
def exact_quartiles(rows: DataFrame, by: Layout, columns: Sequence[str]) -> DataFrame:
    """Compute linearly interpolated quartiles of the finite values, per series and column.

    Uses cumulative counts of the distinct values. Unlike `percentile`, this never holds a series in memory.
    """
    layout = by.within("column_name")
    partitioned = by.gather(rows.select(*by.keys, *columns))
    finite_values = to_long_format(partitioned, by.keys, columns, "column_name").filter(
        is_finite("value")
    )
    value_counts = finite_values.groupBy(*layout.keys, "value").agg(
        F.count("*").alias("copies")
    )
    ranked = (
        layout.split(value_counts, ["value"]).numbered("reach", copies="copies").merge()
    )

    def quantile(q: float) -> Column:
        lower, upper = (
            f"min(IF(reach > {round_fn}({q}D * (n - 1)), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * ({q}D * (max(n) - 1) % 1)")

    return ranked.groupBy(*layout.keys).agg(
        *(quantile(q).alias(name) for name, q in QUARTILES.items())
    )


def profile(
    bars: DataFrame,
    by: LayoutOrKeys = SERIES_KEYS,
    columns: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return `column_summary` with exact quartiles added."""
    layout = Layout.of(bars, by, fan_out=len(columns))
    summary = column_summary(bars, layout.keys, columns)
    with_quartiles = summary.join(
        exact_quartiles(bars, layout, columns), [*layout.keys, "column_name"], "left"
    )
    return with_quartiles.select(
        *summary.drop("maximum").columns, *QUARTILES, "maximum"
    )


def quick_profile(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute counts, exact min/max and approximate quartiles (relative rank error <= 1 / `accuracy`) in one pass."""
    quartiles_sql = (
        f"percentile_approx({{value}}, array{tuple(QUARTILES.values())}, {accuracy})"
    )
    metrics = {
        "n": "count({value})",
        "unusable": "count_if({value} IS NULL)",
        "minimum": "min({value})",
        **{name: f"{quartiles_sql}[{index}]" for index, name in enumerate(QUARTILES)},
        "maximum": "max({value})",
    }
    return _describe(rows, keys, columns, metrics)


@by_series
def cadence(bars: DataFrame, by: Layout) -> DataFrame:
    """Compare the gaps between each series' distinct timestamps with the expected interval for its frequency."""
    expected_step = F.expr(
        f"IF(frequency = '{DAILY}', {microseconds(ONE_DAY)}, {microseconds(QUARTER_HOUR)}) AS step"
    )
    blocks = by.split(
        by.gather(bars.select(*by.keys, "datetime", expected_step)).distinct(), before=1
    )
    epoch_micros = F.unix_micros("datetime")
    metrics = (
        "count(*) AS bars",
        "count_if(gap = step) AS regular_gaps",
        "count_if(gap > step) AS long_gaps",
        "count_if(gap < step) AS short_gaps",
        "min(IF(gap = step, datetime, NULL)) AS first_regular",
        "max(gap) DIV 1000000 AS max_gap_seconds",
    )
    gaps = blocks.add(
        gap=epoch_micros - F.lag(epoch_micros).over(blocks.window)
    ).merge()
    return gaps.groupBy(*by.keys).agg(*map(F.expr, metrics))
