"""MinHash LSH bands and odd sketches for the shingle sets of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two texts cancel
out in the XOR of their sketches, so its population count measures only their difference. The estimate gets more
precise as similarity increases, and the sketch is a small fraction of the size of the MinHash signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from wickline.llm import ragged
from wickline.llm.hashing import (
    band_keys,
    mix64,
    to_nonzero_hash32,
    random_odd_multipliers,
    salted,
)
from wickline.llm.texts import TextBatch, WordBatch

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, sketch binary"

# Sized so that a batch of shingles stays in the CPU cache while all permutations are applied.
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`
    percent. Words are split on ASCII whitespace, with A to Z lowercased. LSH banding and the subsequent sketch filter
    each have a false negative rate of `miss_rate` for a pair exactly at the threshold, and a much lower rate for more
    similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-6
    samples: int = 512
    band_rows: int = 5
    sketch_bits: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100 or self.sketch_bits % 64:
            raise ValueError(
                "percent must lie between 0 and 100, and sketch_bits be a multiple of 64"
            )
        if self.bands * self.band_rows > self.samples:
            raise ValueError(
                f"this miss rate takes {self.bands} bands; use more samples or fewer band_rows"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    @property
    def least_estimate(self) -> float:
        """The cutoff for estimated similarity. A pair at the threshold falls below it with probability `miss_rate`."""
        num_bits = self.sketch_bits
        similarity = self.percent / 100

        def expected_sign(subset_size: int) -> float:
            """Return the mean of (-1) ** flips over `subset_size` bits. Each differing sample causes two flips."""
            return (
                similarity + (1 - similarity) * (1 - 2 * subset_size / num_bits) ** 2
            ) ** self.samples

        variance = (
            num_bits
            + num_bits * (num_bits - 1) * expected_sign(2)
            - (num_bits * expected_sign(1)) ** 2
        ) / 4
        distribution = NormalDist(
            num_bits * (1 - expected_sign(1)) / 2, math.sqrt(variance)
        )
        return float(self.estimate(np.ceil(distribution.inv_cdf(1 - self.miss_rate))))

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
        shingles, offsets = WordBatch.between_spaces(texts).shingles(self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def _minhashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        multipliers = random_odd_multipliers(
            np.random.default_rng(self.seed), self.samples, np.uint32
        )
        sizes = np.diff(offsets)
        minhashes = np.zeros((len(offsets) - 1, self.samples), np.uint32)
        nonempty_rows = np.flatnonzero(sizes)
        for batch_slice in ragged.batch_slices(
            sizes[nonempty_rows], _SHINGLE_BATCH_SIZE
        ):
            rows = nonempty_rows[batch_slice]
            hashes = to_nonzero_hash32(
                shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]
            )
            starts, permuted = offsets[rows] - offsets[rows[0]], np.empty_like(hashes)
            minima = [
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            minhashes[rows] = np.transpose(minima)
        return minhashes

    def _odd_sketches(self, minhashes: np.ndarray) -> np.ndarray:
        bit_indices = (
            salted(minhashes.astype(np.uint64), np.arange(self.samples)) >> 32
        ) * self.sketch_bits >> 32
        flip_counts = np.zeros((len(minhashes), self.sketch_bits), np.uint8)
        flat_indices = (
            bit_indices.view(np.int64)
            + self.sketch_bits * np.arange(len(minhashes))[:, None]
        )
        np.add.at(flip_counts.ravel(), flat_indices.ravel(), np.uint8(1))
        return np.packbits(flip_counts & 1, axis=1)

    def signatures(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        """Compute the columns of `SIGNATURE_SCHEMA`. The two digests together identify the full shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        minhashes = self._minhashes(shingles, offsets)
        row_offsets = np.arange(len(texts) + 1)
        digests = [
            ragged.sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        keys = band_keys(minhashes[:, : self.bands * self.band_rows], self.band_rows)
        bands = ragged.to_list_array(
            keys.view(np.int64).ravel(), row_offsets * self.bands
        )
        sketches = ragged.to_binary_array(
            self._odd_sketches(minhashes).ravel(), row_offsets * (self.sketch_bits // 8)
        )
        return [batch["doc_id"], np.diff(offsets), *digests, bands, sketches]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        num_shared = len(np.intersect1d(left, right, assume_unique=True))
        return num_shared > 0 and 100 * num_shared >= self.percent * (
            len(left) + len(right) - num_shared
        )
