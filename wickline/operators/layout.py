"""Skew-aware partitioning for per-series operators.

A window partitioned by series processes each series in one task. That is the cheapest plan for short series,
but does not scale to very long ones. `Layout.measure` counts rows per series once. Operators then process
short series with plain windows and long (skewed) series in blocks (see `blocks`), with identical results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce, wraps
from operator import and_, or_
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from wickline.operators.blocks import Blocks
from wickline.scratch import materialize

BLOCK_ROWS_SETTING = "spark.wickline.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
# Maximum average partition size, in blocks.
MAX_TASK_BLOCKS = 20
# Lower limit for `Layout.gather`, because each downstream sort and aggregation in the task holds a copy of its rows.
MAX_GATHERED_BLOCKS = 3

# Maximum row count and size in bytes of a broadcast table.
BROADCAST_ROWS = 200_000
MOST_BROADCAST_BYTES = 2**25
# Maximum number of series keys to inline as literals in a filter predicate.
NAMED_SERIES = 32

SALT_COLUMN = "_salt"
_NUM_SPLITS_COLUMN = "_pieces"
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)

Options = ParamSpec("Options")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table it is based on the file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def configured_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class SkewedSeries:
    """The keys of the skewed series and the number of blocks each one needs.

    If there are few, `condition` matches them with a literal predicate. Unlike a join, this can be pushed down to the
    scan to skip the files of other series.
    """

    table: DataFrame
    condition: Column | None

    @classmethod
    def of(cls, skewed_keys: DataFrame, at_most: int) -> SkewedSeries:
        if at_most > NAMED_SERIES:
            skewed_keys = materialize(skewed_keys, "long-series")
            at_most = skewed_keys.count()
        if at_most > NAMED_SERIES:
            return cls(
                F.broadcast(skewed_keys) if at_most <= BROADCAST_ROWS else skewed_keys,
                None,
            )
        arrow_table = skewed_keys.toArrow()
        key_rows = arrow_table.drop_columns(_NUM_SPLITS_COLUMN).to_pylist()
        predicates = (
            reduce(and_, (F.col(key).eqNullSafe(value) for key, value in row.items()))
            for row in key_rows
        )
        return cls(
            F.broadcast(skewed_keys.sparkSession.createDataFrame(arrow_table)),
            reduce(or_, predicates),
        )

    def match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.table, self.table.drop(_NUM_SPLITS_COLUMN).columns, how)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into a (non-skewed, skewed) pair of DataFrames."""
        if self.condition is not None:
            return rows.filter(~self.condition), rows.filter(self.condition)
        return self.match(rows, "anti").select(rows.columns), self.match(
            rows, "semi"
        ).select(rows.columns)


@dataclass(frozen=True)
class Layout:
    """Partitioning statistics for a table: how many series it has and which are too long for one task.

    A layout remains valid for any DataFrame derived from the measured table that has no more rows per
    series, so a job measures its raw input once and passes the layout to every step.
    """

    keys: tuple[str, ...]
    series: float
    longest: int
    tasks: int
    block_rows: int
    long_series: SkewedSeries | None = None
    all_long: bool = False
    key_bytes: int = 0
    total_rows: int = 0

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        block_rows: int | None = None,
        fan_out: int = 1,
    ) -> Layout:
        """Count rows per series. A series is skewed if it exceeds both the block size and the average partition size.

        The task count assumes that each input row produces `fan_out` rows.
        """
        spark = rows.sparkSession
        block_rows = block_rows or configured_block_rows(spark)
        # Rows with a null key are not counted, which keeps them out of the joins used for skewed series.
        row_counts = rows.groupBy(*keys).agg(
            F.expr(f"count(`{'`, `'.join(keys)}`) AS _rows")
        )
        key_bytes_expr = F.sum(
            F.octet_length(
                F.concat_ws("", *(F.col(key).cast("string") for key in keys))
            )
        )
        stats = row_counts.agg(
            F.count("*"), F.sum("_rows"), F.min("_rows"), F.max("_rows"), key_bytes_expr
        ).first()
        num_series, total_rows, min_rows, max_rows, key_bytes = (
            stat or 0 for stat in stats
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_rows * fan_out / (block_rows * MAX_TASK_BLOCKS)),
        )
        layout = cls(
            tuple(keys),
            num_series,
            max_rows,
            num_tasks,
            block_rows,
            key_bytes=key_bytes,
            total_rows=total_rows * fan_out,
        )
        skew_threshold = max(block_rows, total_rows // num_tasks)
        if max_rows <= skew_threshold:
            return layout
        skewed_keys = row_counts.filter(f"_rows > {skew_threshold}").selectExpr(
            *keys, f"ceil(_rows / {block_rows}) AS {_NUM_SPLITS_COLUMN}"
        )
        # Each skewed series exceeds the average partition size, so there are at most `num_tasks` of them.
        return replace(
            layout,
            long_series=SkewedSeries.of(skewed_keys, at_most=num_tasks),
            all_long=min_rows > skew_threshold,
        )

    @classmethod
    def bounded(cls, rows: DataFrame, keys: Sequence[str], max_rows: int) -> Layout:
        """Create a layout, without measuring, for any number of series that are each known to fit in one task."""
        return cls(
            tuple(keys),
            math.inf,
            max_rows,
            rows.sparkSession.sparkContext.defaultParallelism,
            max_rows,
        )

    @classmethod
    def of(cls, rows: DataFrame, by: LayoutOrKeys, fan_out: int = 1) -> Layout:
        """Return `by` if it is already a layout; otherwise measure `rows` using `by` as the key columns."""
        return by if isinstance(by, Layout) else cls.measure(rows, by, fan_out=fan_out)

    @property
    def all_short(self) -> bool:
        return self.long_series is None

    def within(self, *columns: str) -> Layout:
        """Return a layout with extra key columns, which should split each series into only a few subgroups."""
        return replace(self, keys=(*self.keys, *columns))

    def parts(self, rows: DataFrame) -> list[tuple[DataFrame, Layout]]:
        """Return a (DataFrame, layout) pair for the non-skewed series and one for the skewed series, where present."""
        if self.all_short or self.all_long:
            return [(rows, self)]
        non_skewed, skewed = self.long_series.separate(rows)
        return [
            (non_skewed, replace(self, long_series=None)),
            (skewed, replace(self, all_long=True)),
        ]

    def apply(
        self, rows: DataFrame, *steps: Callable[[DataFrame, Layout], DataFrame]
    ) -> DataFrame:
        """Run a chain of operators. Non-skewed series are processed separately so they need only one shuffle."""
        results = []
        for part, layout in self.parts(rows):
            for step in steps:
                part = step(part, layout)
            results.append(part)
        return reduce(DataFrame.unionByName, results)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by series key if no series is skewed, so that later per-series steps reuse this shuffle."""
        num_tasks = max(
            self.tasks,
            math.ceil(self.total_rows / max(self.block_rows * MAX_GATHERED_BLOCKS, 1)),
        )
        return rows.repartition(num_tasks, *self.keys) if self.all_short else rows

    def split(
        self,
        rows: DataFrame,
        order: Sequence[str] = ("datetime",),
        before: int = 0,
        after: int = 0,
    ) -> Blocks:
        """Build blocks for windows with `before` preceding and `after` following rows. `order` must be unique."""
        blocks = Blocks(rows, self.keys, tuple(order))
        return (
            blocks
            if self.all_short
            else blocks.cut(self.block_rows, self.tasks, before, after)
        )

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.all_short:
            return rows.withColumn(SALT_COLUMN, F.expr("0L"))
        num_splits = F.coalesce(_NUM_SPLITS_COLUMN, F.lit(1))
        return self.long_series.match(rows, "left").select(
            *rows.columns, salt_fn(num_splits).alias(SALT_COLUMN)
        )

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that hashes the rows of each skewed series into buckets of about one block."""
        return self._with_salt(
            rows, lambda num_splits: F.pmod(F.xxhash64(*rows.columns), num_splits)
        )

    def replicated(self, per_series: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its series."""
        return self._with_salt(
            per_series,
            lambda num_splits: F.explode(F.sequence(F.lit(0), num_splits - 1)),
        )

    def salted_join(
        self, rows: DataFrame, per_series: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Shuffle join on the series keys, salting skewed series to spread them across tasks."""
        if self.all_short:
            return rows.join(per_series, list(self.keys), how)
        return (
            self.salted(rows)
            .join(self.replicated(per_series), [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _bytes_of(self, totals: DataFrame) -> float:
        """Estimate the size of a table with one row per series.

        Uses the layout's statistics, plus Spark's estimate if any non-key column is variable-width.
        """
        base_bytes = self.key_bytes + self.series * 8 * len(totals.columns)
        is_fixed_width = all(
            field.name in self.keys or isinstance(field.dataType, _FIXED_WIDTH_TYPES)
            for field in totals.schema
        )
        return base_bytes if is_fixed_width else base_bytes + estimated_bytes(totals)

    def attach(
        self, rows: DataFrame, totals: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-series aggregates back to their rows, broadcasting them if within the row and byte limits."""
        if (
            self.series <= BROADCAST_ROWS
            and self._bytes_of(totals) <= MOST_BROADCAST_BYTES
        ):
            return rows.join(F.broadcast(totals), list(self.keys), how)
        return self.salted_join(rows, totals, how)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates of the whole series to each of its rows."""
        if self.all_short:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: aggregate.over(window) for name, aggregate in aggregates.items()}
            )
        rows = materialize(rows, "long-rows")
        return self.attach(
            rows,
            rows.groupBy(*self.keys).agg(
                *(aggregates[name].alias(name) for name in aggregates)
            ),
        )


LayoutOrKeys = Layout | Sequence[str]


def by_series(
    operator: Callable[Concatenate[DataFrame, Layout, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, LayoutOrKeys, Options], DataFrame]:
    """Decorate an operator to accept key columns or a layout, and to run separately on skewed and non-skewed series."""

    @wraps(operator)
    def wrapper(
        rows: DataFrame, by: LayoutOrKeys, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        return Layout.of(rows, by).apply(
            rows, lambda part, layout: operator(part, layout, *args, **kwargs)
        )

    return wrapper


def chain_operators(
    rows: DataFrame,
    keys: Sequence[str],
    *steps: Callable[[DataFrame, Layout], DataFrame],
) -> DataFrame:
    """Measure a table's layout once and apply the operators in order."""
    return Layout.measure(rows, keys).apply(rows, *steps)
