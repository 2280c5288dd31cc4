"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby bytes, so a passage produces the same chunks at any position, and an insertion only
affects the chunks it touches. Chunks are compared by digest. Finding duplicates shuffles only digests and ids; the
texts are shuffled once, to join them with their lists of duplicate digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import select_id_and_text, map_texts
from wickline.llm.hashing import hash_ranges, mix64, salted
from wickline.llm.texts import TextBatch, is_utf8_continuation, is_space
from wickline.scratch import materialize
from wickline.session import shuffle_cleanup

RESULT_SCHEMA = "doc_id long, text string, removed_bytes long, shared_bytes long, removed array<struct<start long, end long>>"

# The hash is 16 bits wide and shifts by one bit per byte, so it depends on the last 16 bytes.
_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
_GEAR_WINDOW = 16
# Limits how far each end of a removed span can move inwards to reach a word boundary.
_MAX_WORD_BYTES = 32


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, vectorized as four window-doubling passes."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    covered = 1
    while step := min(covered, width - covered):
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking and duplicate passage detection.

    Every `window` bytes contain a candidate boundary, which is dropped if it is fewer than `min_chunk` bytes after the
    previous candidate.

    A run of duplicate chunks counts as a passage only if it spans at least `min_run` bytes; shorter runs are treated as
    common phrases. The chunks at either end of a duplicate passage extend past it and are retained, typically 90 bytes
    in total. The defaults therefore remove nothing shorter than 128 bytes, and reliably detect passages of about 300
    bytes (50 words) or more.
    """

    window: int = 56
    min_chunk: int = 12
    max_chunk: int = 112
    min_run: int = 128

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the sorted chunk boundaries as offsets into `texts.data`, including the text boundaries."""
        gap = max(self.window, _GEAR_WINDOW, self.min_chunk)
        data, padded_offsets = ragged.pad_lists(
            texts.data, np.concatenate(([0], texts.offsets)), gap
        )
        hashes = gear_hash(data) | 1
        pad_indices = ragged.concat_ranges(
            padded_offsets[1:] - gap, np.full(len(texts) + 1, gap)
        )
        # Padding is the minimum of any window that overlaps it, so only windows entirely within a text add boundaries.
        hashes[pad_indices] = 0
        window_minima = np.pad(
            _sliding_reduce(np.minimum, hashes, self.window), self.window - 1
        )
        is_candidate = hashes == _sliding_reduce(np.maximum, window_minima, self.window)
        is_candidate[pad_indices] = False

        candidates = np.flatnonzero(is_candidate)
        padded_cuts = candidates[
            np.diff(candidates, prepend=-self.min_chunk) >= self.min_chunk
        ]
        unpadded_cuts = (
            padded_cuts
            + 1
            - gap * np.searchsorted(padded_offsets[1:], padded_cuts, "right")
        )
        cuts = np.sort(np.concatenate((unpadded_cuts, texts.offsets)))
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        return np.sort(
            np.concatenate((cuts, ragged.subdivide_gaps(cuts, self.max_chunk)))
        )

    def distinct_digests(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        chunks = _Chunks(texts, self)
        first_indices = np.flatnonzero(chunks.is_first)
        digests = ragged.to_list_array(
            chunks.digests[first_indices].view(np.int64),
            first_indices.searchsorted(chunks.offsets),
        )
        return [batch["doc_id"], digests]

    def remove(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        chunks = _Chunks(texts, self)
        in_earlier_doc = chunks.listed_in(batch["borrowed"])
        in_later_doc = chunks.listed_in(batch["lent"])
        starts, ends = _snap_to_word_boundaries(
            texts, *chunks.passages(in_earlier_doc | ~chunks.is_first)
        )
        shared_starts, shared_ends = chunks.passages(in_earlier_doc | in_later_doc)
        shared_bytes = ragged.sums(
            shared_ends - shared_starts, shared_starts.searchsorted(texts.offsets)
        )

        offsets = starts.searchsorted(texts.offsets)
        removed_bytes = ragged.sums(ends - starts, offsets)
        run_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.data)
        )
        retained_data = texts.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        text = ragged.to_binary_array(
            retained_data, texts.offsets - ragged.counts_to_offsets(removed_bytes)
        ).view(pa.large_string())
        char_offsets = texts.code_points(
            ragged.parent_indices(offsets), np.stack((starts, ends))
        )
        spans = ragged.to_list_array(
            pa.StructArray.from_arrays(list(char_offsets), ["start", "end"]), offsets
        )
        return [batch["doc_id"], text, removed_bytes, shared_bytes, spans]


class _Chunks:
    """The chunks of a text batch. `is_first` marks the first occurrence of each digest within its text."""

    def __init__(self, texts: TextBatch, config: ChunkingConfig) -> None:
        self.min_run = config.min_run
        self.cuts = config.cuts(texts)
        self.offsets = self.cuts.searchsorted(texts.offsets)
        self.digests = hash_ranges(texts.data, self.cuts[:-1], self.cuts[1:])
        self.keys, first_indices, self.key_numbers = np.unique(
            salted(self.digests, ragged.parent_indices(self.offsets)),
            return_index=True,
            return_inverse=True,
        )
        self.is_first = first_indices[self.key_numbers] == np.arange(len(self.digests))

    def listed_in(self, digest_lists: pa.Array) -> np.ndarray:
        """Return a mask of the chunks whose digest appears in the digest list for their text."""
        digests, offsets = ragged.from_list_array(digest_lists)
        lookup_keys = np.sort(
            salted(digests.view(np.uint64), ragged.parent_indices(offsets))
        )
        return (
            lookup_keys.searchsorted(self.keys, "right")
            > lookup_keys.searchsorted(self.keys)
        )[self.key_numbers]

    def passages(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = (
            self.cuts[chunk_indices]
            for chunk_indices in ragged.find_runs(mask, self.offsets)
        )
        is_long_enough = ends - starts >= self.min_run
        return starts[is_long_enough], ends[is_long_enough]


def _snap_to_word_boundaries(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to start and end after whitespace, falling back to character boundaries if there is none nearby."""
    boundary_scores = np.full(len(texts.data) + 1, 2, np.uint8)
    boundary_scores[1:-1] = ~is_utf8_continuation(texts.data[1:]) * (
        1 + is_space(texts.data[:-1]).view(np.uint8)
    )
    boundary_scores[texts.offsets] = 2
    shifts = np.minimum(np.arange(_MAX_WORD_BYTES), (ends - starts)[:, None])
    starts = starts + boundary_scores[starts[:, None] + shifts].argmax(axis=1)
    ends = ends - boundary_scores[ends[:, None] - shifts].argmax(axis=1)
    return starts[starts < ends], ends[starts < ends]


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id, or earlier in the same text.

    `removed` lists the offsets of the removed passages in the original text, and `removed_bytes` is their total size.
    `shared_bytes` is the size of all passages shared with other documents, including those this document retains.

    The first occurrence of each chunk is retained. A null text is returned as an empty string. Rows with the same id
    are not deduplicated against each other, and a row with a null id is only deduplicated against itself. Long texts
    are chunked in full. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_id_and_text(docs)
    digests_df = map_texts(
        texts_df.dropna(), config.distinct_digests, "doc_id long, digests array<long>"
    )
    chunks_df = materialize(digests_df, "chunks").select(
        "doc_id", F.explode("digests").alias("digest")
    )
    id_ranges_df = chunks_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with shuffle_cleanup(docs.sparkSession):
        shared_df = materialize(
            id_ranges_df.filter("first < last").drop("last"), "shared-chunks"
        )

    # Shared digests grow with the corpus, so they are never broadcast. Adaptive query execution handles skewed keys.
    duplicates_df = (
        chunks_df.join(shared_df, "digest")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(digest) FILTER (WHERE doc_id > first) AS borrowed"),
            F.expr("collect_list(digest) FILTER (WHERE doc_id = first) AS lent"),
        )
    )
    return map_texts(
        texts_df.join(duplicates_df, "doc_id", "left"), config.remove, RESULT_SCHEMA
    )
