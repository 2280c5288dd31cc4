"""Batches of texts represented as flat arrays of bytes, words and shingles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm import ragged
from wickline.llm.hashing import GOLDEN_RATIO_64, hash_ranges, mix64


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - ord("a") < 26


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


class TextBatch:
    """Concatenated UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`. Nulls are treated as empty."""

    def __init__(self, strings: pa.Array | Sequence[str | None]) -> None:
        self.strings = (
            strings if isinstance(strings, pa.Array) else pa.array(strings, pa.string())
        ).fill_null("")
        self.data, self.offsets = ragged.from_binary_array(self.strings)

    def __len__(self) -> int:
        return len(self.strings)

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets within the texts at `rows`."""
        continuations = np.flatnonzero(is_utf8_continuation(self.data))
        starts = self.offsets[rows]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch: their byte ranges in the lowercased `texts`, their hashes, and the per-text offsets."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _marked(cls, texts: TextBatch, word_mask: np.ndarray) -> WordBatch:
        starts, ends = ragged.find_runs(word_mask, texts.offsets)
        return cls(
            texts,
            starts,
            ends,
            hash_ranges(texts.data, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )

    @classmethod
    def between_spaces(cls, texts: TextBatch) -> WordBatch:
        """Split texts on ASCII whitespace, lowercasing A to Z."""
        lowercased = TextBatch(pc.ascii_lower(texts.strings))
        return cls._marked(lowercased, ~is_space(lowercased.data))

    @classmethod
    def without_punctuation(cls, texts: TextBatch) -> WordBatch:
        """Split texts into lowercase alphanumeric runs, so line wrapping, quoting and comment markers are ignored.

        Outside ASCII, only Latin-1 symbols, general punctuation and CJK punctuation are treated as separators.
        """
        try:
            lowercased = TextBatch(pc.utf8_lower(texts.strings))
        except pa.ArrowInvalid:
            sanitized = [
                text.decode(errors="replace")
                for text in texts.strings.cast(pa.large_binary()).to_pylist()
            ]
            return cls.without_punctuation(TextBatch(sanitized))
        data = lowercased.data
        word_mask = is_letter(data) | (data - ord("0") < 10) | (data >= 0x80)
        symbols = np.flatnonzero(data[:-1] == 0xC2)
        punctuation = np.flatnonzero(
            ((data[:-2] == 0xE2) | (data[:-2] == 0xE3)) & (data[1:-1] == 0x80)
        )
        word_mask[
            np.concatenate(
                (symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2)
            )
        ] = False
        return cls._marked(lowercased, word_mask)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every `size` consecutive words, and the per-text offsets.

        A text with fewer than `size` words yields one shingle of all its words, and a text with no words yields none.
        """
        hashes, offsets = ragged.pad_lists(self.hashes, self.offsets, size - 1)
        rolling_hashes = hashes[: max(len(hashes) - size + 1, 0)].copy()
        for shift in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        return mix64(
            rolling_hashes[ragged.concat_ranges(offsets[:-1], shingle_counts)]
        ), ragged.counts_to_offsets(shingle_counts)

    def span(
        self, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offsets of the spans from word `first` through word `last` in the texts at `rows`."""
        return self.texts.code_points(rows, self.starts[first]), self.texts.code_points(
            rows, self.ends[last]
        )
