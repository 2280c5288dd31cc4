"""Detect license notices at any position in a text.

Templates range from three words to full licenses, so they are grouped by size. Each group uses its own sliding window,
with enough overlap that every possible match is fully contained in one window. MinHash LSH retrieves candidate
templates for each window, and candidates are verified by exact shingle containment. A group's band count is derived
from the minimum Jaccard similarity between a template and a window that contains a match.

The templates are broadcast and the corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import select_id_and_text, map_texts
from wickline.llm.hashing import (
    KeyIndex,
    band_keys,
    to_nonzero_hash32,
    random_odd_multipliers,
)
from wickline.llm.license_templates import DEFAULT_TEMPLATES
from wickline.llm.texts import TextBatch, WordBatch

MATCHES_SCHEMA = "doc_id long, matches array<struct<license string, containment double, start long, end long>>"

SHINGLE_WORDS = 2
BAND_ROWS = 2
# Caps the broadcast size. This is several times the size of all published license texts.
MAX_TEMPLATE_CHARS = 20_000_000

_SHINGLE_FILTER_BITS = 20
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ScanRule:
    """Thresholds for matching a license template.

    A match is a span of at most `stretch` times the template's length that contains at least a `containment` fraction
    of its word bigrams. Case and punctuation are ignored. `miss_rate` is the LSH false negative probability for the
    weakest possible match. By default, templates of up to seven words must match in full, so a version number cannot
    be skipped.
    """

    containment: float = 0.85
    stretch: float = 1.2
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 <= self.stretch and 0 < self.miss_rate < 1):
            raise ValueError(
                "containment must lie in (0, 1], miss_rate in (0, 1), and stretch be at least 1"
            )


class Template:
    def __init__(self, name: str, shingles: np.ndarray, rule: ScanRule) -> None:
        self.name = name
        self.shingles = frozenset(shingles.tolist())
        self.needed = math.ceil(rule.containment * len(self.shingles) - 1e-9)
        self.reach = int(rule.stretch * len(shingles))
        self.window = 1 << math.ceil(math.log2(self.reach * 4 / 3))

    def least_similarity(self) -> float:
        """Return the Jaccard similarity with a window that has a minimal match and otherwise unrelated shingles."""
        return self.needed / (self.window + len(self.shingles) - self.needed)

    def best_stretch(self, window: list[int]) -> tuple[int, int, int]:
        """Find the shortest span with the most distinct template shingles. Return (count, first index, last index)."""
        positions = deque()
        counts = Counter()
        best = (0, 0, 0)
        for position, shingle in enumerate(window):
            if shingle in self.shingles:
                positions.append(position)
                counts[shingle] += 1
                while (
                    position - positions[0] >= self.reach
                    or counts[window[positions[0]]] > 1
                ):
                    counts[evicted := window[positions.popleft()]] -= 1
                    if not counts[evicted]:
                        del counts[evicted]
                if (len(counts), positions[0] - position) > (
                    best[0],
                    best[1] - best[2],
                ):
                    best = (len(counts), positions[0], position)
        return best


class WindowBands:
    """MinHash LSH index for templates that share a window size."""

    def __init__(self, templates: Sequence[Template], rule: ScanRule) -> None:
        self.templates = templates
        self.width = templates[0].window
        self.stride = self.width - max(template.reach for template in templates) + 1
        self.needed = min(template.needed for template in templates)
        collision_prob = (
            min(template.least_similarity() for template in templates) ** BAND_ROWS
        )
        self.bands = math.ceil(math.log(rule.miss_rate) / math.log1p(-collision_prob))
        self.multipliers = random_odd_multipliers(
            np.random.default_rng(rule.seed), self.bands * BAND_ROWS, np.uint32
        )
        keys = [
            self._keys(np.array([list(template.shingles)], np.uint64))
            for template in templates
        ]
        self.tables = KeyIndex(
            np.concatenate(keys), np.repeat(np.arange(len(templates)), self.bands)
        )

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = np.full(
            (len(windows), len(self.multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles in to_nonzero_hash32(windows).T:
            np.minimum(signatures, shingles[:, None] * self.multipliers, out=signatures)
        return band_keys(signatures, BAND_ROWS).ravel()

    def retrieve(
        self, shingles: np.ndarray, offsets: np.ndarray, known_prefix_sums: np.ndarray
    ) -> Iterator[tuple[Template, int, int]]:
        """Yield each template that shares a band with a window, along with that window's shingle range.

        `known_prefix_sums` is the cumulative count of shingles that occur in any template. Windows with too few of
        them cannot contain a match and are skipped before hashing.
        """
        window_counts = -(-np.diff(offsets) // self.stride)
        starts = ragged.concat_ranges(offsets[:-1], window_counts, self.stride)
        ends = np.minimum(starts + self.width, np.repeat(offsets[1:], window_counts))
        candidates = np.flatnonzero(
            known_prefix_sums.take(ends) - known_prefix_sums.take(starts) >= self.needed
        )
        for batch_slice in ragged.batch_slices(
            np.full(len(candidates), len(self.multipliers)), _SHINGLE_BATCH_SIZE
        ):
            batch_starts = starts[candidates[batch_slice]]
            batch_ends = ends[candidates[batch_slice]]
            windows = shingles[
                np.minimum(
                    batch_starts[:, None] + np.arange(self.width),
                    batch_ends[:, None] - 1,
                )
            ]
            hits, template_indices = self.tables.lookup(self._keys(windows))
            for window_idx, template_idx in set(
                zip((hits // self.bands).tolist(), template_indices.tolist())
            ):
                yield self.templates[template_idx], int(batch_starts[window_idx]), int(
                    batch_ends[window_idx]
                )


class LicenseIndex:
    def __init__(self, templates: Mapping[str, Sequence[str]], rule: ScanRule) -> None:
        named_texts = [
            (name, text) for name, texts in templates.items() for text in texts if text
        ]
        if sum(len(text) for _, text in named_texts) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in parts"
            )
        words = WordBatch.without_punctuation(
            TextBatch([text for _, text in named_texts])
        )
        (shingles, offsets), templates_by_window = words.shingles(
            SHINGLE_WORDS
        ), defaultdict(list)
        for index in np.flatnonzero(np.diff(words.offsets) >= SHINGLE_WORDS):
            template = Template(
                named_texts[index][0],
                shingles[offsets[index] : offsets[index + 1]],
                rule,
            )
            templates_by_window[template.window].append(template)
        self.groups = [
            WindowBands(group, rule) for group in templates_by_window.values()
        ]
        self.is_known = np.zeros(1 << _SHINGLE_FILTER_BITS, bool)
        self.is_known[shingles >> (64 - _SHINGLE_FILTER_BITS)] = True

    def _verified(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, str, float]]:
        """Return verified matches by position. Overlaps are resolved by most matched and fewest missing shingles."""
        known_prefix_sums = ragged.counts_to_offsets(
            self.is_known.take((shingles >> (64 - _SHINGLE_FILTER_BITS)).view(np.int64))
        )
        scored_matches = set()
        for group in self.groups:
            for template, start, end in group.retrieve(
                shingles, offsets, known_prefix_sums
            ):
                window = shingles[start:end].tolist()
                size = len(template.shingles)
                if len(template.shingles.intersection(window)) >= template.needed:
                    matched, first, last = template.best_stretch(window)
                    if matched >= template.needed:
                        scored_matches.add(
                            (
                                2 * (size - matched) - matched,
                                start + first,
                                start + last,
                                template.name,
                                matched / size,
                            )
                        )

        is_covered = np.zeros(len(shingles), bool)
        matches = []
        for _, first, last, name, containment in sorted(scored_matches):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                matches.append((first, last, name, containment))
        return sorted(matches)

    def matches(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        words = WordBatch.without_punctuation(texts)
        shingles, offsets = words.shingles(SHINGLE_WORDS)
        verified = self._verified(shingles, offsets)
        first, last = np.array([match[:2] for match in verified], int).reshape(-1, 2).T
        row_indices = offsets.searchsorted(first, "right") - 1
        word_shift = words.offsets[row_indices] - offsets[row_indices]
        fields = [
            pa.array([name for _, _, name, _ in verified], pa.string()),
            pa.array([containment for *_, containment in verified], pa.float64()),
            *words.span(
                row_indices, first + word_shift, last + word_shift + SHINGLE_WORDS - 1
            ),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["license", "containment", "start", "end"]
        )
        return [
            batch["doc_id"],
            ragged.to_list_array(matches, first.searchsorted(offsets)),
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = DEFAULT_TEMPLATES,
    rule: ScanRule = ScanRule(),
) -> DataFrame:
    """Return each row's `doc_id`, its sorted `licenses` names, and all its `matches` in text order.

    `templates` maps each license name to its text variants; variants under two words are ignored. Ties for the same
    span go to the name that sorts first. Null or empty text, or an empty template mapping, produces empty arrays.
    Each row is scanned independently and in full, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    matches_df = map_texts(
        select_id_and_text(docs), LicenseIndex(templates, rule).matches, MATCHES_SCHEMA
    )
    return matches_df.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
