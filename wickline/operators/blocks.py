"""Ordered operations on series that are split into blocks of equal row count.

Blocks are assigned by row number rather than by time or value, so they stay balanced under data skew. For
sliding windows, each block includes overlap rows from its neighbours. Cumulative values propagate between
blocks through a summary table with one row per block. An unsplit series is treated as a single block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.scratch import materialize

BLOCK_COLUMN = "_block"
_ROW_COLUMN = "_row"
_OVERLAP_COLUMN = "_borrowed"

# Hash partitioning only balances tasks if there are many blocks, but each should be much larger than its overlap.
BLOCKS_PER_TASK = 16
BLOCK_TO_OVERLAP_RATIO = 8

FORWARD, BACKWARD = "forward", "backward"
# Per fill direction: SQL for the nearest non-null value, and the aggregate that finds a block's boundary value.
# Looking ahead with `lead` takes linear time, whereas an unbounded following frame is quadratic.
_FILL_EXPRESSIONS = {
    FORWARD: ("lag({}) IGNORE NULLS", "max_by"),
    BACKWARD: ("lead({}) IGNORE NULLS", "min_by"),
}
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add global zero-based row numbers without a single-partition sort; also return the total row count.

    The data is range-partitioned, sorted and materialized, which fixes each row's partition and position
    within it. Only the per-partition row counts are collected to the driver.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    id_cols = {
        "_task": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(id_cols), "sorted"
    )
    sizes = sorted_df.groupBy("_task").count().toArrow().sort_by("_task")
    counts = sizes["count"].to_numpy()
    offsets = df.sparkSession.createDataFrame(
        pa.table({"_task": sizes["_task"], "_start": counts.cumsum() - counts})
    )
    # The generated ids hold the partition id in the upper bits and the position within it in the lower 33 bits.
    row_number = F.expr(f"_start + (`{output_col}` & {2**33 - 1})")
    return sorted_df.join(F.broadcast(offsets), "_task").withColumn(
        output_col, row_number
    ).drop("_task", "_start"), int(counts.sum())


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with an ordering within each series, optionally split into blocks.

    Apply sliding expressions over `window` first, while blocks still contain their overlap rows. The
    cumulative operations (`numbered`, `compounded`, `filled`) drop those rows before they run.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool = False

    def cut(self, max_rows: int, num_tasks: int, before: int, after: int) -> Blocks:
        """Split into blocks of up to `max_rows`, each with an overlap of `before` preceding and `after` following rows."""
        numbered, row_count = add_row_numbers(
            self.rows, [*self.keys, *self.order], _ROW_COLUMN, num_tasks
        )
        block_size = min(
            max_rows,
            max(
                1,
                row_count // (num_tasks * BLOCKS_PER_TASK),
                BLOCK_TO_OVERLAP_RATIO * (before + after),
            ),
        )
        block_ids = F.expr(
            f"sequence(greatest({_ROW_COLUMN} - {after}, 0) DIV {block_size}, ({_ROW_COLUMN} + {before}) DIV {block_size})"
        )
        exploded = numbered.withColumn(BLOCK_COLUMN, F.explode(block_ids))
        exploded = exploded.withColumn(
            _OVERLAP_COLUMN, F.expr(f"{BLOCK_COLUMN} != {_ROW_COLUMN} DIV {block_size}")
        )
        return replace(self, rows=exploded.drop(_ROW_COLUMN), is_cut=True)

    @property
    def group(self) -> list[str]:
        """The columns that identify a block."""
        return [BLOCK_COLUMN, *self.keys] if self.is_cut else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Blocks:
        return replace(self, rows=func(self.rows))

    def per_block(self, func: Callable[[GroupedData], DataFrame]) -> Blocks:
        """Apply a grouped function to each block. The function must preserve its input columns."""
        return replace(self, rows=func(self.rows.groupBy(*self.group)))

    def add(self, **columns: Column) -> Blocks:
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *columns: str) -> Blocks:
        return replace(self, rows=self.rows.drop(*columns))

    def owned(self) -> Blocks:
        """Drop the overlap rows copied from neighbouring blocks."""
        if self.is_cut and _OVERLAP_COLUMN in self.rows.columns:
            return replace(
                self,
                rows=self.rows.filter(f"NOT {_OVERLAP_COLUMN}").drop(_OVERLAP_COLUMN),
            )
        return self

    def merge(self) -> DataFrame:
        """Return a plain DataFrame without overlap rows or block columns."""
        return self.owned().rows.drop(BLOCK_COLUMN) if self.is_cut else self.rows

    @property
    def _across(self) -> WindowSpec:
        """The window over the blocks of a series."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _summaries(self, **aggregates: Column) -> DataFrame:
        return self.rows.groupBy(*self.group).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def _corrected(self, summaries: DataFrame, **columns: Column) -> Blocks:
        """Join the per-block summaries and use them to recompute the given columns."""
        return replace(
            self,
            rows=self.rows.join(summaries, self.group)
            .withColumns(columns)
            .select(self.rows.columns),
        )

    def numbered(
        self,
        position_col: str = "position",
        size_col: str = "n",
        copies: str | None = None,
    ) -> Blocks:
        """Add each row's one-based position in its series, and the series' row count.

        If `copies` names a frequency weight column, each row counts that many times and gets its last position.
        """
        count = F.sum(copies) if copies else F.count("*")
        window = self.window
        running_count, total_count = (
            count.over(window.rowsBetween(_FIRST, end)) for end in (0, _LAST)
        )
        local = self.owned().add(**{position_col: running_count, size_col: total_count})
        if not self.is_cut:
            return local
        running_count, total_count = (
            F.sum(count).over(self._across.rowsBetween(_FIRST, end))
            for end in (0, _LAST)
        )
        summaries = self.owned()._summaries(
            _before=running_count - count, _overall=total_count
        )
        return local._corrected(
            summaries,
            **{
                position_col: F.col(position_col) + F.col("_before"),
                size_col: F.col("_overall"),
            },
        )

    def compounded(
        self, factor_col: str, growth_col: str = "growth", peak_col: str = "peak"
    ) -> Blocks:
        """Add the cumulative product of a positive factor, and the running maximum of that product."""
        cumulative = self.window.rowsBetween(_FIRST, 0)
        local = (
            self.owned()
            .add(**{growth_col: F.product(factor_col).over(cumulative)})
            .add(**{peak_col: F.max(growth_col).over(cumulative)})
        )
        if not self.is_cut:
            return local
        prior_blocks = self._across.rowsBetween(_FIRST, -1)
        start_growth = F.col("_start")
        summaries = local._summaries(
            _gain=F.product(factor_col), _high=F.max(growth_col)
        )
        summaries = summaries.withColumn(
            "_start", F.coalesce(F.product("_gain").over(prior_blocks), F.lit(1.0))
        )
        summaries = summaries.withColumn(
            "_record", F.max(start_growth * F.col("_high")).over(prior_blocks)
        )
        scaled_cols = {
            growth_col: start_growth * F.col(growth_col),
            peak_col: F.greatest("_record", start_growth * F.col(peak_col)),
        }
        return local._corrected(summaries, **scaled_cols)

    def filled(
        self, columns: Sequence[str], directions: Sequence[str] = (FORWARD,)
    ) -> Blocks:
        """Fill nulls with the nearest non-null value in the series, trying each of `directions` in order."""
        (order,), window = self.order, self.window
        local_fills = {}
        cross_block_fills = {}
        fill_sources = {name: [name] for name in columns}
        for name, direction in product(columns, directions):
            nearest_sql, boundary_agg = _FILL_EXPRESSIONS[direction]
            local_fills[f"_{name}_{direction}"] = F.expr(
                nearest_sql.format(f"`{name}`")
            ).over(window)
            fill_sources[name].append(f"_{name}_{direction}")
            if self.is_cut:
                boundary_sql = (
                    f"{boundary_agg}(`{name}`, IF(`{name}` IS NULL, NULL, `{order}`))"
                )
                cross_block_fills[f"_{name}_far_{direction}"] = F.expr(
                    nearest_sql.format(boundary_sql)
                ).over(self._across)
                fill_sources[name].append(f"_{name}_far_{direction}")
        filled_cols = {
            name: F.coalesce(*candidates) for name, candidates in fill_sources.items()
        }
        blocks = self.owned().add(**local_fills)
        blocks = (
            blocks._corrected(
                self.owned()._summaries(**cross_block_fills), **filled_cols
            )
            if cross_block_fills
            else blocks.add(**filled_cols)
        )
        return blocks.drop(*local_fills)
