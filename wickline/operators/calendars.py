"""Calendar densification and gap filling.

A daily series has at most 366 rows a year regardless of the source data volume, so daily operators here
and elsewhere use plain windows partitioned by series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.times import month_starts
from wickline.operators.bars import daily_closes
from wickline.operators.blocks import BACKWARD, FORWARD
from wickline.operators.layout import Layout, by_series
from wickline.schemas import SERIES_KEYS


def date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def daily_layout(daily: DataFrame, keys: Sequence[str]) -> Layout:
    """Return the layout of a table with one row per series and date. Series size is bounded, so no count is needed."""
    return Layout.bounded(daily, keys, date.max.toordinal())


@by_series
def fill_forward(
    rows: DataFrame, by: Layout, columns: Sequence[str], order: str = "datetime"
) -> DataFrame:
    """Replace nulls with the nearest earlier value of the same series."""
    return by.split(rows, [order]).filled(columns, [FORWARD]).merge()


@by_series
def fill_backward(
    rows: DataFrame, by: Layout, columns: Sequence[str], order: str = "datetime"
) -> DataFrame:
    """Replace nulls with the nearest later value of the same series."""
    return by.split(rows, [order]).filled(columns, [BACKWARD]).merge()


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add rows for the missing dates in a table with one row per series and date.

    Added rows are null in each column. `<column>_forward` and `<column>_backward` hold the value of the nearest
    preceding and following row. Each row is exploded into the dates up to the next one, which avoids a join.
    """
    with_next = daily.withColumn(
        "_next", F.lead(F.struct("date", *columns)).over(date_window(keys))
    )
    exploded = with_next.withColumn(
        "_day",
        F.expr("explode(sequence(date, coalesce(date_sub(_next.date, 1), date)))"),
    )
    return exploded.selectExpr(
        *keys,
        "_day AS date",
        *(f"IF(_day = date, `{name}`, NULL) AS `{name}`" for name in columns),
        *(f"`{name}` AS `{name}_forward`" for name in columns),
        *(
            f"IF(_day = date, `{name}`, _next.`{name}`) AS `{name}_backward`"
            for name in columns
        ),
    )


def daily_values(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return each date's last close as `value`, forward-filled between the series' first and last date."""
    filled = fill_missing_dates(daily_closes(bars, keys), keys, ["close"])
    return filled.select(*keys, "date", F.col("close_forward").alias("value"))


def monthly_inventory(
    bars: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Count the distinct timestamps per key and month overlapping the range, with the month's first and last day."""
    month = F.trunc("datetime", "month")
    # Out-of-range timestamps collapse into one null per key, which keeps the key in the output at no extra cost.
    timestamps = bars.select(
        *keys,
        F.when(month.between(start.replace(day=1), end), F.col("datetime")).alias(
            "datetime"
        ),
    )
    monthly_counts = timestamps.distinct().groupBy(*keys, month.alias("month")).count()
    count_map = F.expr(
        "map_from_entries(collect_list(struct(month, `count`)) FILTER (WHERE month IS NOT NULL))"
    )
    counts_by_key = monthly_counts.groupBy(*keys).agg(count_map.alias("counts"))
    return counts_by_key.withColumn(
        "month_start", F.explode(month_starts(start, end))
    ).selectExpr(
        *keys,
        "month_start",
        "last_day(month_start) AS month_end",
        "coalesce(counts[month_start], 0) AS stored_bars",
    )
