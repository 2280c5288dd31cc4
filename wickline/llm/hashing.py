"""Vectorized 64-bit hashing. The hashes are well distributed but not cryptographically secure."""

from __future__ import annotations

import numpy as np

from wickline.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def salted(values: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each value with a small integer salt, such as its position."""
    return mix64(values + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_RATIO_64)


def random_odd_multipliers(
    rng: np.random.Generator, shape: int | tuple[int, ...], dtype: type = np.uint64
) -> np.ndarray:
    """Draw random odd multipliers. Multiplying by an odd number is a bijection on the values of `dtype`."""
    return rng.integers(np.iinfo(dtype).max, size=shape, dtype=dtype) | 1


def to_nonzero_hash32(hashes: np.ndarray) -> np.ndarray:
    """Reduce 64-bit hashes to nonzero 32-bit hashes."""
    return (hashes >> 32).astype(np.uint32) | 1


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range `data[start:end]`, reading eight bytes at a time."""
    lanes = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_ranges] - 1) >> 3
    lane_offsets = ragged.concat_ranges(starts[long_ranges] + 8, extra_lane_counts, 8)
    remaining_bytes = np.repeat(ends[long_ranges], extra_lane_counts) - lane_offsets
    extra_lane_hashes = salted(
        lanes[lane_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
        remaining_bytes,
    )
    hashes[long_ranges] += ragged.sums(
        extra_lane_hashes, ragged.counts_to_offsets(extra_lane_counts)
    )
    return salted(hashes, lengths)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per band of `rows_per_band` consecutive signature values. Keys differ across bands."""
    salted_hashes = salted(signatures.astype(np.uint64), np.arange(signatures.shape[1]))
    return salted_hashes.reshape(
        len(signatures), signatures.shape[1] // rows_per_band, rows_per_band
    ).sum(axis=2)


class KeyIndex:
    """A multimap from hashes to values, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.values = values[order]
        prefix_bits = min(len(keys).bit_length() + 6, 25)
        self.shift = 64 - prefix_bits
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[keys >> self.shift] = True

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as two parallel arrays: indices into `keys` and the stored values."""
        candidates = np.flatnonzero(self.occupied[(keys >> self.shift).view(np.int64)])
        starts, ends = (
            np.searchsorted(self.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self.values[ragged.concat_ranges(starts, ends - starts)],
        )
