"""Benchmark decontamination: find benchmark items in a corpus despite word substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current word, and a random bit derived from that word and step decides whether to advance. Walks over two sequences a
few edits apart resynchronize after each edit, so their embeddings have a small Hamming distance. Sampling positions of
the embedding is therefore a locality-sensitive hash (LSH) for edit distance. Every item-sized window of every text is
hashed this way, and each collision with an item is verified using the exact edit distance.

The items are broadcast and the corpus is scanned, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import select_id_and_text, map_texts, apply_text_udf
from wickline.llm.hashing import KeyIndex, to_nonzero_hash32, random_odd_multipliers
from wickline.llm.texts import TextBatch, WordBatch
from wickline.scratch import materialize

MATCHES_SCHEMA = (
    "doc_id long, item_id long, item_words int, edits int, start long, end long"
)

# Longer items are indexed in equal parts. By the pigeonhole principle, some part has at most its share of the edits.
MAX_WINDOW_WORDS = 64
SAMPLED_POSITIONS = 6
TABLES_PER_WALK = 8
CALIBRATION_TRIALS = 1000
MAX_WALKS = 1000
BLOCK_CHARS = 4_000_000

_VOCABULARY_BITS = 20
_MAX_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds. A text matches an item if some span of it is within `edit_rate` word edits per item word.

    Case and punctuation are ignored. Items shorter than `min_words` words occur by chance and are not evidence of a
    leak. Exact matches are always found. `target_recall` is the recall for items with the maximum allowed edits.
    """

    edit_rate: float = 0.15
    min_words: int = 8
    target_recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.target_recall < 1
            and self.min_words >= 3
        ):
            raise ValueError(
                "edit_rate must lie in [0, 0.5), target_recall in (0, 1), and min_words be at least 3"
            )

    def allowed_edits(self, num_words: int) -> int:
        return int(self.edit_rate * num_words + 1e-9)

    def window_for(self, num_words: int) -> int:
        """Round a word count down to a window size. Sizes grow by about 25%, which limits the number of distinct sizes."""
        width = min(self.min_words, num_words)
        while (next_width := width + max(width // 4, 1)) <= num_words:
            width = next_width
        return width


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute CGK embeddings, indexed by walk, step and window. `multipliers[walk, step]` hashes a word to a random bit.

    Word 0 never advances a walk, so it serves as both the end-of-text sentinel and the padding of a finished walk.
    """
    num_windows, width = windows.shape
    padded_words = np.column_stack((windows, np.zeros(num_windows, np.uint32))).ravel()
    cursors = np.tile(np.arange(num_windows) * (width + 1), (len(multipliers), 1))
    embeddings = np.empty((*multipliers.shape, num_windows), np.uint32)
    for step in range(multipliers.shape[1]):
        embeddings[:, step] = words = padded_words.take(cursors)
        words *= multipliers[:, step, None]
        cursors += words >> 31
    return embeddings


@dataclass(frozen=True)
class WalkHashes:
    """LSH functions for independent CGK walks, each with several hash tables of sampled positions."""

    coins: np.ndarray
    positions: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, width: int, num_walks: int) -> WalkHashes:
        # A word takes two steps on average. Stratified sampling keeps a table's positions from covering too few words.
        num_steps = 2 * width
        shape = (num_walks, TABLES_PER_WALK, SAMPLED_POSITIONS)
        positions = (
            (np.arange(SAMPLED_POSITIONS) + rng.random(shape))
            * num_steps
            / SAMPLED_POSITIONS
        )
        return cls(
            random_odd_multipliers(rng, (num_walks, num_steps), np.uint32),
            positions.astype(int),
            random_odd_multipliers(rng, shape),
        )

    def __getitem__(self, walks: slice) -> WalkHashes:
        return WalkHashes(self.coins[walks], self.positions[walks], self.weights[walks])

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one row per hash table and one column per window."""
        embeddings = embed(windows, self.coins)
        walk_indices = np.arange(len(self.coins))[:, None]
        keys = sum(
            embeddings[walk_indices, self.positions[:, :, sample]]
            * self.weights[:, :, sample, None]
            for sample in range(SAMPLED_POSITIONS)
        )
        return keys.reshape(len(self.coins) * TABLES_PER_WALK, len(windows))


def _apply_random_edits(
    rng: np.random.Generator, part: np.ndarray, num_edits: int
) -> list[int]:
    """Return `part` with random substitutions, insertions and deletions, padded with random words."""
    words = part.tolist()
    random_words = random_odd_multipliers(rng, 2 * num_edits, np.uint32).tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=num_edits), rng.random(num_edits)
    ):
        position = int(relative_position * len(words))
        words[position : position + (edit_type != 1)] = (
            [random_words.pop()] if edit_type != 2 else []
        )
    return words + random_words


def _calibrate_walk_hashes(
    parts: Sequence[np.ndarray], width: int, rule: MatchRule
) -> WalkHashes:
    """Return hashes with just enough walks to reach the target recall on randomly edited copies of `parts`."""
    rng = np.random.default_rng((rule.seed, width))
    sampled_parts = [
        parts[index] for index in rng.integers(len(parts), size=CALIBRATION_TRIALS)
    ]
    edited_parts = [
        _apply_random_edits(rng, part, rule.allowed_edits(len(part)))
        for part in sampled_parts
    ]
    windows = np.array(
        [words[:width] for words in (*sampled_parts, *edited_parts)], np.uint32
    )

    hashes = WalkHashes.draw(rng, width, MAX_WALKS)
    collided = np.zeros(CALIBRATION_TRIALS, bool)
    for walk in range(MAX_WALKS):
        original_keys, edited_keys = np.hsplit(hashes[walk : walk + 1].keys(windows), 2)
        collided |= (original_keys == edited_keys).any(axis=0)
        if (
            collided.mean() - 2 * collided.std() / math.sqrt(CALIBRATION_TRIALS)
            >= rule.target_recall
        ):
            return hashes[: walk + 1]
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {rule.target_recall}; lower edit_rate"
    )


class WindowIndex:
    """LSH index over all item parts that share a window size."""

    def __init__(
        self, width: int, parts: dict[int, np.ndarray], rule: MatchRule
    ) -> None:
        part_words = list(parts.values())
        self.width = width
        self.hashes = _calibrate_walk_hashes(part_words, width, rule)
        self.at_once = max(_MAX_CELLS_PER_BATCH // self.hashes.coins.size, 1)
        self.least_known = width - max(
            rule.allowed_edits(len(part)) for part in part_words
        )
        self.vocabulary = np.zeros(1 << _VOCABULARY_BITS, np.uint8)
        self.vocabulary[self.slots(np.concatenate(part_words))] = 1

        windows = np.array([part[:width] for part in part_words])
        keys = np.hstack(
            [
                self.hashes.keys(windows[i : i + self.at_once])
                for i in range(0, len(parts), self.at_once)
            ]
        )
        self.tables = KeyIndex(
            keys.ravel(), np.tile(np.array(list(parts), np.int32), len(keys))
        )

    @staticmethod
    def slots(words: np.ndarray) -> np.ndarray:
        """Map word hashes to vocabulary slots. Word hashes are odd, so slot 0 is reserved for padding."""
        return (words & (2**_VOCABULARY_BITS - 1)).astype(np.intp)

    def collisions(
        self, words: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, part id) for each hash collision between a window and a part.

        Every out-of-vocabulary word costs an edit, so windows with too many of them are pruned before embedding.
        """
        in_vocab_cumsum = np.cumsum(
            np.concatenate((np.zeros(1, np.uint8), self.vocabulary[slots])),
            dtype=np.uint8,
        )
        candidate_starts = np.flatnonzero(
            in_vocab_cumsum[self.width :] - in_vocab_cumsum[: -self.width]
            >= self.least_known
        )
        for batch_start in range(0, len(candidate_starts), self.at_once):
            starts = candidate_starts[batch_start : batch_start + self.at_once]
            hits, parts = self.tables.lookup(
                self.hashes.keys(sliding_window_view(words, self.width)[starts]).ravel()
            )
            yield from set(zip(starts[hits % len(starts)].tolist(), parts.tolist()))


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the minimum edit distance between `item` and any span of `text`, with that span's start and end."""
    # Each DP cell packs edits * edit_cost + start, so a single minimum tracks both.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in item:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (text != word), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = len(text) - int(row[::-1].argmin())
    return (*divmod(int(row[end]), edit_cost), end)


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str | None]], rule: MatchRule
    ) -> None:
        words = WordBatch.without_punctuation(TextBatch([text for _, text in items]))
        self.rule = rule
        self.ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.words = words.hashes
        self.offsets = words.offsets
        self.parts: list[tuple[int, int]] = []

        parts_by_width: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for item in np.flatnonzero(np.diff(self.offsets) >= rule.min_words).tolist():
            item_words = to_nonzero_hash32(self._item(item))
            part_offset = 0
            for part in np.array_split(
                item_words, math.ceil(len(item_words) / MAX_WINDOW_WORDS)
            ):
                parts_by_width[rule.window_for(len(part))][len(self.parts)] = part
                self.parts.append((item, part_offset))
                part_offset += len(part)
        self.indexes = [
            WindowIndex(width, parts, rule) for width, parts in parts_by_width.items()
        ]

    def _item(self, item: int) -> np.ndarray:
        return self.words[self.offsets[item] : self.offsets[item + 1]]

    def _candidates(
        self, words: WordBatch
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each (text row, item) pair to the candidate word spans around its hash collisions."""
        padded_words, padded_offsets = ragged.pad_lists(
            to_nonzero_hash32(words.hashes), words.offsets, MAX_WINDOW_WORDS
        )
        slots = WindowIndex.slots(padded_words)
        spans = defaultdict(list)
        for index in self.indexes:
            for window_start, part_id in index.collisions(padded_words, slots):
                item, part_offset = self.parts[part_id]
                row = int(padded_offsets.searchsorted(window_start, "right")) - 1
                item_length = len(self._item(item))
                text_start, text_end = words.offsets[row : row + 2].tolist()
                start = (
                    text_start + window_start - int(padded_offsets[row]) - part_offset
                )
                spans[row, item].append(
                    (
                        max(start - item_length, text_start),
                        min(start + 2 * item_length, text_end),
                    )
                )
        return spans

    def _verified(self, words: WordBatch) -> np.ndarray:
        """Return verified matches as six arrays: text row, item, item length, edits, first word and last word."""
        matches = []
        for (row, item), spans in self._candidates(words).items():
            item_words = self._item(item)
            edits, start, end = min(
                (edits, span_start + start, span_start + end)
                for span_start, span_end in _merge_intervals(spans)
                for edits, start, end in [
                    best_alignment(item_words, words.hashes[span_start:span_end])
                ]
            )
            if edits <= self.rule.allowed_edits(len(item_words)):
                matches.append((row, item, len(item_words), edits, start, end - 1))
        return np.array(matches, np.int64).reshape(-1, 6).T

    def are_clean(self, texts: TextBatch) -> pa.Array:
        matched_rows, *_ = self._verified(WordBatch.without_punctuation(texts))
        return pa.array(np.bincount(matched_rows, minlength=len(texts)) == 0)

    def matches(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        words = WordBatch.without_punctuation(texts)
        row, item, item_length, edits, first_word, last_word = self._verified(words)
        return [
            batch["doc_id"].take(row),
            self.ids.take(item),
            item_length,
            edits,
            *words.span(row, first_word, last_word),
        ]


def _build_block_indexes(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[BenchmarkIndex]:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).filter("text IS NOT NULL")
    block, num_chars = [], 0
    for item_id, text in items.distinct().orderBy("item_id", "text").toLocalIterator():
        if block and num_chars + len(text) > block_chars:
            yield BenchmarkIndex(block, rule)
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    yield BenchmarkIndex(block, rule)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and matching `benchmark` item (`item_id`, `text`), with the best-matching span.

    Items are broadcast in blocks of at most `block_chars` characters, and each block costs one scan of the corpus.
    Words are compared by their 64-bit hashes.

    Null and empty texts never match, on either side, and an empty benchmark produces no matches. Null ids are reported
    as null. Duplicate items are deduplicated, while duplicate document rows produce duplicate matches. Ties go to the
    first span. Long texts and items are not truncated. Other columns are ignored, and empty input produces an empty
    result.
    """
    texts = select_id_and_text(docs)
    block_matches = (
        map_texts(texts, index.matches, MATCHES_SCHEMA)
        for index in _build_block_indexes(benchmark, rule, block_chars)
    )
    return reduce(DataFrame.unionByName, block_matches)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the documents that `find_leaks` would match, preserving all columns.

    The result is materialized between blocks of items, so a task never holds two blocks in memory.
    """
    for block_number, index in enumerate(
        _build_block_indexes(benchmark, rule, block_chars)
    ):
        docs = materialize(docs, "decontaminated") if block_number else docs
        docs = docs.filter(
            apply_text_udf(docs.sparkSession, index.are_clean, "boolean")
        )
    return docs
