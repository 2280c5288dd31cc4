"""Column expressions for finding text spans with their offsets, and for replacing them.

All operations are row-local. A text can contain hundreds of thousands of matches, so these expressions avoid
rescanning the text or copying the array for each match.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 128
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

ScanFunction = Callable[[Column, Column], Column]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def _scan_block(values: Column, initial: Column, merge: ScanFunction) -> Column:
    running_totals = F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.concat(acc, F.array(merge(F.element_at(acc, -1), x))),
    )
    return F.slice(running_totals, 1, F.size(values))


def exclusive_scan(values: Column, merge: ScanFunction) -> Column:
    """Compute the exclusive prefix scan of an integer array with `merge`, starting from 0.

    The scan runs in blocks to keep the accumulator arrays short.
    """

    def split_into_blocks(array: Column) -> Column:
        block_indices = F.sequence(
            F.lit(0), ((F.size(array) - 1) / _SCAN_BLOCK_SIZE).cast("int")
        )
        return F.transform(
            block_indices,
            lambda index: F.slice(
                array, index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: merge(acc, x)),
        )
        initial_values = bind_once(
            totals, lambda bound_totals: _scan_block(bound_totals, F.lit(0), merge)
        )
        return F.flatten(
            F.zip_with(
                blocks,
                initial_values,
                lambda block, initial: _scan_block(block, initial, merge),
            )
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, as structs of `start`, `end`, `value`, `before` and `after`.

    The `before` and `after` context stops at the adjacent match. The pattern must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(gap_start: Column, index: Column) -> Column:
            start = gap_start + F.length(gaps[index])
            return F.struct(
                start.alias("start"),
                (start + F.length(values[index])).alias("end"),
                values[index].alias("value"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(exclusive_scan(strides, operator.add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        spans = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def transform_with_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(span, max_end)` to each span, where `max_end` is the largest `end` among the preceding spans.

    `spans` must be sorted by `start` and already bound (see `bind_once`).
    """
    return F.zip_with(spans, exclusive_scan(spans["end"], F.greatest), func)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, sorted by `start`, in `text`. A span that overlaps an earlier one is merged into it."""

    def rebuild_text(bound_spans: Column, utf32_text: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan to find an offset. The decoder strips one leading BOM.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_span(span: Column, max_end: Column) -> Column:
            return F.when(
                span["start"] >= max_end,
                F.concat(slice_text(max_end, span["start"]), replacement(span)),
            )

        return F.concat_ws(
            "",
            transform_with_max_end(bound_spans, render_span),
            slice_text(F.array_max(bound_spans["end"]), F.length(text)),
        )

    def replace_if_nonempty(bound_spans: Column) -> Column:
        replaced_text = bind_once(
            F.encode(text, "UTF-32"),
            lambda utf32_text: rebuild_text(bound_spans, utf32_text),
        )
        return F.when(F.size(bound_spans) > 0, replaced_text).otherwise(text)

    return bind_once(spans, replace_if_nonempty)
