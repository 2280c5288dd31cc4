"""Utilities for ragged arrays stored as flat NumPy arrays: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at `starts[i]` and contain `counts[i]` values spaced by `step`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def pad_lists(
    values: np.ndarray, offsets: np.ndarray, pad_width: int, fill_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad each list by `pad_width` so sliding windows never span two lists. Return the new values and offsets."""
    run_lengths = np.column_stack(
        (np.diff(offsets), np.full(len(offsets) - 1, pad_width))
    ).ravel()
    is_value = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    padded = np.full(len(is_value), fill_value, values.dtype)
    padded[is_value] = values
    return padded, offsets + pad_width * np.arange(len(offsets))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values in `mask`. Runs never cross list boundaries."""
    previous = np.concatenate(([False], mask))
    current = np.concatenate((mask, [False]))
    is_boundary = previous != current
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & current), np.flatnonzero(is_boundary & previous)


def subdivide_gaps(boundaries: np.ndarray, max_gap: int) -> np.ndarray:
    """Return the extra split points needed so that no gap between ascending `boundaries` exceeds `max_gap`."""
    gaps = np.diff(boundaries)
    oversized = np.flatnonzero(gaps > max_gap)
    return concat_ranges(
        boundaries[oversized] + max_gap, (gaps[oversized] - 1) // max_gap, max_gap
    )


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An element over the limit gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists are treated as empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(counts)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
