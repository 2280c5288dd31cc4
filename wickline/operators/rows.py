"""Row filtering, ranking and train/test splitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, column
from wickline.functions.numbers import finite_or_null
from wickline.functions.times import Instant, to_utc_datetime, to_epoch
from wickline.operators.blocks import add_row_numbers
from wickline.operators.layout import Layout, by_series

PAGE_SIZE = 5


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_column`.

    For `k` up to 1000, Spark applies the limit before the shuffle, so a large group shuffles only `k` rows per task.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= k)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order`."""
    return top_k(rows, keys, order, 1, "_copy").drop("_copy")


def preview(
    rows: DataFrame,
    keys: Sequence[str],
    n: int,
    tail: bool = False,
    order: str = "datetime",
) -> DataFrame:
    """Return the first `n` rows of each series, or the last `n` if `tail` is set; `position` counts from that end."""
    return top_k(rows, keys, [F.desc(order) if tail else order], n, "position")


def paginate(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Add 1-based `position` and `page` columns and `total_pages`. If `page` is given, return only that page."""
    numbered, row_count = add_row_numbers(rows, order, "position")
    paginated = numbered.withColumns(
        {
            "position": F.col("position") + 1,
            "page": F.expr(f"position DIV {page_size} + 1"),
            "total_pages": F.lit(-(-row_count // page_size)).cast("bigint"),
        }
    )
    return paginated if page is None else paginated.filter(F.col("page") == page)


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def to_long_format(
    rows: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    variable_column: str,
) -> DataFrame:
    """Unpivot numeric columns into (`variable_column`, `value`) rows. Unlike `unpivot`, this preserves partitioning."""
    structs = (
        F.struct(
            F.lit(name).alias(variable_column),
            F.col(name).cast("double").alias("value"),
        )
        for name in value_columns
    )
    return rows.select(*id_columns, F.inline(F.array(*structs)))


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*columns).distinct()


def purge(rows: DataFrame, unwanted: Column) -> DataFrame:
    """Drop the rows where `unwanted` is true and deduplicate the rest. Rows where it is null are kept."""
    return rows.filter(~F.coalesce(unwanted, F.lit(False))).distinct()


def nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: finite_or_null(name) for name in columns})


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null or NaN in any of `columns`."""
    return rows.dropna(subset=list(columns))


def draw(
    keys: Sequence[str], time_column: ColumnOrName = "datetime", seed: int | None = None
) -> Column:
    """Return a deterministic hash bucket from 0 to 99, computed from the row's keys, timestamp and `seed`."""
    hash_inputs = [*keys, to_epoch(time_column)] + (
        [] if seed is None else [F.lit(seed)]
    )
    return (
        F.conv(F.substring(F.md5(F.concat_ws("|", *hash_inputs)), 1, 8), 16, 10).cast(
            "bigint"
        )
        % 100
    ).cast("int")


def random_split(
    rows: DataFrame, test_percent: int = 30, hash_bucket: ColumnOrName = "draw"
) -> DataFrame:
    """Add `split`: test where `hash_bucket` is below `test_percent`, otherwise train."""
    return rows.withColumn(
        "split", F.when(column(hash_bucket) < test_percent, "test").otherwise("train")
    )


def split_at_time(
    rows: DataFrame, cutoff: Instant, order: str = "datetime"
) -> DataFrame:
    """Add `split`: train up to and including the cutoff, test after it."""
    return rows.withColumn(
        "split",
        F.when(F.col(order) <= to_utc_datetime(cutoff), "train").otherwise("test"),
    )


@by_series
def split_at_row(
    rows: DataFrame, by: Layout, train_rows: int, order: str = "datetime"
) -> DataFrame:
    """Add `split`: train for the first `train_rows` rows of each series, test for the rest."""
    numbered = by.split(rows, [order]).numbered("_position", "_size").merge()
    split_label = F.when(F.col("_position") <= train_rows, "train").otherwise("test")
    return numbered.withColumn("split", split_label).drop("_position", "_size")
