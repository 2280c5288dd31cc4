"""Simulate positions with a stop-loss and a take-profit.

Whether a position closes depends on its entry price, so the rule cannot be expressed as a window function.
A short run is simulated in one task. A long run is simulated block by block in parallel, in three steps:

1. Each block lists the rows at which a carried-over position could exit. Only a new high or low of
   the block can trigger an exit, and only while the block's prices still fit within one bracket. For
   each candidate row, it computes the position that would then be open at the end of the block.
2. A sequential pass over these lists resolves the position actually carried into each block.
3. Each block is simulated from that initial position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import BLOCK_COLUMN, Blocks
from wickline.operators.layout import Layout, by_series
from wickline.schemas import extend_schema


@dataclass(frozen=True)
class Bracket:
    """Inclusive stop-loss (`floor`) and take-profit (`ceiling`) thresholds, as multiples of the entry price."""

    floor: float = 0.95
    ceiling: float = 1.1

    def exits(
        self, prices: np.ndarray, start_rows: np.ndarray, entry_prices: np.ndarray
    ) -> np.ndarray:
        """Return each position's first exit row at or after its start row, or len(prices) if it never exits.

        Uses vectorized binary lifting over min/max sparse tables to skip ranges that stay inside the bracket.
        """
        lows = [np.append(prices, -np.inf)]
        highs = [np.append(prices, np.inf)]
        for level in range(len(prices).bit_length() - 1):
            jump_rows = np.minimum(
                np.arange(len(prices) + 1) + (1 << level), len(prices)
            )
            lows.append(np.minimum(lows[-1], lows[-1][jump_rows]))
            highs.append(np.maximum(highs[-1], highs[-1][jump_rows]))
        rows = start_rows.copy()
        for level in reversed(range(len(lows))):
            in_bracket = (lows[level][rows] > self.floor * entry_prices) & (
                highs[level][rows] < self.ceiling * entry_prices
            )
            rows += in_bracket * (1 << level)
        return rows

    def exit(self, prices: np.ndarray, entry_price: float) -> int:
        """Return the first exit row of a single position, or len(prices) if it never exits."""
        is_exit = (prices <= self.floor * entry_price) | (
            prices >= self.ceiling * entry_price
        )
        return int(np.argmax(np.append(is_exit, True)))

    def possible_exits(self, prices: np.ndarray) -> np.ndarray:
        """Return the candidate exit rows for any entry price: new highs and lows, until their range exceeds any bracket."""
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        # The tolerance prevents floating-point error from truncating the candidates early.
        exceeds_bracket = self.floor * highs - self.ceiling * lows > 1e-9 * np.abs(
            highs
        )
        end = int(np.argmax(np.append(exceeds_bracket, True))) + 1
        return np.union1d(
            *(
                np.unique(extreme[:end], return_index=True)[1]
                for extreme in (highs, lows)
            )
        )


class _CandidateTrades:
    """All trades that could open in a block, each with its entry row, exit row and next trade."""

    def __init__(self, block: pa.Table, bracket: Bracket):
        predicted = block["predicted"].to_numpy()
        previous = block["_previous"].to_numpy()
        self.bracket = bracket
        self.active = ~(np.isnan(predicted) | np.isnan(previous))
        self.prices = previous[self.active]
        self.opens = np.flatnonzero(predicted[self.active] > self.prices)
        self.closes = bracket.exits(
            self.prices, self.opens + 1, self.prices[self.opens]
        )
        self.following = self.first_after(self.closes)

    def first_after(self, row: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.opens, row, side="right")

    def run(self, entry_price: float) -> tuple[np.ndarray, float]:
        """Return the block's signals and final entry price, given its initial entry price (NaN when flat)."""
        exit_row = (
            -1 if np.isnan(entry_price) else self.bracket.exit(self.prices, entry_price)
        )
        in_position = np.arange(len(self.prices)) < exit_row
        trade_idx = self.first_after(exit_row)
        while trade_idx < len(self.opens):
            entry_price = self.prices[self.opens[trade_idx]]
            exit_row = self.closes[trade_idx]
            in_position[self.opens[trade_idx] : exit_row] = True
            trade_idx = self.following[trade_idx]
        signals = np.zeros(len(self.active), np.int32)
        signals[self.active] = in_position
        return signals, entry_price if exit_row == len(self.prices) else np.nan

    def final_entries(self, exit_rows: np.ndarray) -> np.ndarray:
        """Return the block's final entry price (NaN when flat), assuming a flat position after each of `exit_rows`."""
        num_trades = len(self.opens)
        last_trade = np.append(
            np.where(
                self.closes == len(self.prices), np.arange(num_trades), self.following
            ),
            num_trades,
        )
        for _ in range(num_trades.bit_length()):
            last_trade = last_trade[last_trade]
        return np.append(self.prices[self.opens], np.nan)[
            last_trade[self.first_after(exit_rows)]
        ]


def _propagate_entry_prices(blocks: Blocks, bracket: Bracket) -> DataFrame:
    """Compute `_entry` for each block of a long run: the entry price of the position open at its start, or NaN."""
    block_keys, keys = blocks.group, list(blocks.keys)

    def summarize_block(block: pa.Table) -> pa.Table:
        trades = _CandidateTrades(block.sort_by("datetime"), bracket)
        exit_rows = bracket.possible_exits(trades.prices)
        summary = (
            block.select(block_keys)
            .slice(0, 1)
            .append_column("records", pa.array([trades.prices[exit_rows]]))
        )
        return summary.append_column(
            "ends", pa.array([trades.final_entries(np.append(exit_rows, -1))])
        )

    def resolve_entry_prices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, entry_price = None, np.nan
        for batch in batches:
            initial_entries = []
            for key, exit_prices, final_entries in zip(
                batch.select(keys).to_pylist(), batch["records"], batch["ends"]
            ):
                if key != current_key:
                    current_key, entry_price = key, np.nan
                initial_entries.append(entry_price)
                if np.isnan(entry_price):
                    entry_price = final_entries[len(exit_prices)].as_py()
                elif (
                    exit_idx := bracket.exit(exit_prices.values.to_numpy(), entry_price)
                ) < len(exit_prices):
                    entry_price = final_entries[exit_idx].as_py()
            yield batch.select(block_keys).append_column(
                "_entry", pa.array(initial_entries, pa.float64())
            )

    predictions = blocks.rows.select(*block_keys, "datetime", "predicted", "_previous")
    key_ddl = predictions.select(*block_keys).schema.toDDL()
    summaries = predictions.groupBy(*block_keys).applyInArrow(
        summarize_block, f"{key_ddl}, records array<double>, ends array<double>"
    )
    sorted_summaries = summaries.repartition(*keys).sortWithinPartitions(
        *keys, BLOCK_COLUMN
    )
    return sorted_summaries.mapInArrow(
        resolve_entry_prices, f"{key_ddl}, _entry double"
    )


@by_series
def bracket_positions(
    forecasts: DataFrame, by: Layout, bracket: Bracket = Bracket()
) -> DataFrame:
    """Add `signal` to a table with one `predicted` price per run and datetime.

    When flat, a prediction above the previous one opens a position at the previous predicted price. The
    position closes once the previous prediction leaves the bracket. A row missing either prediction gets
    signal 0 and leaves the position unchanged. Actual prices are not used.
    """
    chunk_size = by.block_rows

    def simulate_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("datetime")
        entry_price = block["_entry"][0].as_py()
        signals = []
        # The exit search needs memory on top of the rows themselves, so process the block in chunks.
        for start in range(0, block.num_rows, chunk_size):
            chunk_signals, entry_price = _CandidateTrades(
                block.slice(start, chunk_size), bracket
            ).run(entry_price)
            signals.append(chunk_signals)
        return block.drop_columns(["_previous", "_entry"]).append_column(
            "signal", pa.chunked_array(signals)
        )

    blocks = by.split(forecasts, before=1)
    blocks = blocks.add(_previous=F.lag("predicted").over(blocks.window)).owned()
    schema = extend_schema(blocks.rows.drop("_previous"), {"signal": "int"})
    if blocks.is_cut:
        entry_prices = _propagate_entry_prices(blocks, bracket)
        initialized = blocks.transform(lambda df: df.join(entry_prices, blocks.group))
    else:
        initialized = blocks.add(_entry=F.lit(np.nan))
    return initialized.per_block(
        lambda grouped: grouped.applyInArrow(simulate_block, schema)
    ).merge()
