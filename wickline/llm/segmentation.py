"""SentencePiece encoding that samples several distinct segmentations per text, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down: each search node represents a set of
segmentations and stores their best perturbed score. This is an exact heuristic, so A* finds the segmentations in
score order without enumerating the rest.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import select_id_and_text, map_texts, broadcast_value
from wickline.llm.hashing import mix64, salted
from wickline.llm.pieces import Lattice, Vocabulary, read_vocabulary
from wickline.llm.texts import TextBatch

SEGMENTATION_SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


class _Path(NamedTuple):
    pieces: np.ndarray
    log_prob: float


class _SearchNode(NamedTuple):
    """The set of segmentations whose prefix is the first `depth` pieces of `path` followed by `turn`.

    `chance` is the probability of that prefix. If `turn` is None, the node covers every segmentation that starts with
    those `depth` pieces, except `path` itself. The search resumes at lattice position `place`, in the unit with index
    `unit`.
    """

    path: _Path
    depth: int
    turn: list[int] | None
    unit: int
    place: int
    chance: float

    def mass(self) -> float:
        # Clamp the result so that rounding error cannot prune a branch that still contains segmentations.
        remaining_mass = self.chance - (
            math.exp(self.path.log_prob) if self.turn is None else 0
        )
        return max(remaining_mass, 1e-15 * self.chance, 1e-300)


class _AStarSearch:
    """Gumbel-perturbed A* search over the lattice of a batch, one text at a time.

    A perturbed score g is stored as the arrival time exp(-g). Gumbel noise then becomes an exponential waiting time
    whose rate is the node's probability, and the best node is the one with the earliest arrival time.
    """

    def __init__(self, lattice: Lattice, seeds: np.ndarray, num_samples: int) -> None:
        self.lattice, self.seeds = lattice, seeds.tolist()
        (
            self.longest,
            self.shorter,
            self.sizes,
            self.scores,
            self.remaining,
            self.entries,
        ) = map(
            memoryview,
            (
                lattice.longest,
                lattice.shorter,
                lattice.sizes,
                lattice.scores,
                lattice.remaining,
                lattice.entries,
            ),
        )
        # The best leaf under an unvisited node is an ordinary random path, so presample those for the whole batch.
        unit_counts = np.diff(lattice.unit_offsets)
        unit_seeds = salted(
            np.repeat(seeds, unit_counts),
            ragged.concat_ranges(np.zeros_like(unit_counts), unit_counts),
        )
        self.descents = [
            lattice.draw(salted(unit_seeds, sample)) for sample in range(num_samples)
        ]

    def _edges(self, position: int) -> Iterator[tuple[int, int, float]]:
        piece = self.longest[position]
        while piece >= 0:
            end = position + self.sizes[piece]
            yield piece, end, math.exp(
                self.scores[piece] + self.remaining[end] - self.remaining[position]
            )
            piece = self.shorter[piece]

    def _descend(
        self, node: _SearchNode, row: int, sample: int, rng: random.Random
    ) -> _Path:
        unit_pieces = list(node.turn)
        position = node.place
        while self.longest[position] >= 0:
            remaining_mass = rng.random()
            for piece, end, edge_prob in self._edges(position):
                if (remaining_mass := remaining_mass - edge_prob) < 0:
                    break
            unit_pieces.append(piece)
            position = end
        presampled, offsets = self.descents[sample]
        suffix = presampled[
            offsets[node.unit + 1] : offsets[self.lattice.unit_offsets[row + 1]]
        ]
        pieces = np.concatenate(
            (node.path.pieces[: node.depth], unit_pieces, suffix), dtype=np.int32
        )
        return _Path(
            pieces,
            min(
                float(
                    self.lattice.scores.take(pieces).sum()
                    - self.lattice.log_totals[row]
                ),
                0.0,
            ),
        )

    def _children(self, node: _SearchNode) -> Iterator[_SearchNode]:
        path, depth, _, unit, position, prefix_prob = node
        if self.longest[position] < 0:
            unit, position = unit + 1, self.entries[unit + 1]
        path_piece = path.pieces.item(depth)
        for piece, end, edge_prob in self._edges(position):
            if piece != path_piece:
                yield _SearchNode(
                    path, depth, [piece], unit, end, prefix_prob * edge_prob
                )
            elif depth + 1 < len(path.pieces):
                yield _SearchNode(
                    path, depth + 1, None, unit, end, prefix_prob * edge_prob
                )

    def best(self, row: int) -> tuple[list[_Path], float]:
        """Return the sampled segmentations of one text and the arrival time of the best unsampled one."""
        empty_path = _Path(np.empty(0, np.int32), 0.0)
        unit = int(self.lattice.unit_offsets[row])
        if unit == self.lattice.unit_offsets[row + 1]:
            return [empty_path], math.inf
        rng = random.Random(self.seeds[row])
        tie_breaker = count()
        paths = []
        queue = [
            (
                rng.expovariate(1),
                next(tie_breaker),
                _SearchNode(empty_path, 0, [], unit, self.entries[unit], 1.0),
            )
        ]
        while queue and len(paths) < len(self.descents):
            arrival_time, _, node = heapq.heappop(queue)
            if node.turn is None:
                children = list(self._children(node))
                wait_times = [rng.expovariate(child.mass()) for child in children]
                min_wait = min(wait_times, default=0)
                for child, wait_time in zip(children, wait_times):
                    heapq.heappush(
                        queue,
                        (
                            arrival_time + (wait_time - min_wait),
                            next(tie_breaker),
                            child,
                        ),
                    )
            else:
                paths.append(path := self._descend(node, row, len(paths), rng))
                residual = _SearchNode(
                    path,
                    node.depth + len(node.turn),
                    None,
                    node.unit,
                    node.place,
                    node.chance,
                )
                if residual.depth < len(path.pieces):
                    heapq.heappush(
                        queue,
                        (
                            arrival_time + rng.expovariate(residual.mass()),
                            next(tie_breaker),
                            residual,
                        ),
                    )
        return paths, queue[0][0] if queue else math.inf


def _log_inclusion_prob(log_prob: float, threshold: float) -> float:
    """Return log(1 - exp(-p * threshold)), the log probability that a segmentation arrives before the threshold."""
    log_hazard = log_prob + math.log(threshold)
    return (
        log_hazard
        if log_hazard < -30
        else math.log(-math.expm1(-math.exp(min(log_hazard, 30))))
    )


@dataclass(frozen=True)
class SegmentationSampler:
    vocabulary: Vocabulary
    samples: int
    alpha: float
    seed: int

    def segment(self, batch: pa.RecordBatch, texts: TextBatch) -> list:
        seeds = salted(
            mix64(batch["doc_id"].fill_null(-1).to_numpy().view(np.uint64)), self.seed
        )
        search = _AStarSearch(
            Lattice(self.vocabulary, texts, self.alpha), seeds, self.samples
        )
        records = [
            (
                row,
                sample,
                path.pieces,
                path.log_prob,
                _log_inclusion_prob(path.log_prob, threshold),
            )
            for row, (paths, threshold) in enumerate(
                map(search.best, range(len(texts)))
            )
            for sample, path in enumerate(paths)
        ]
        row, sample, pieces, log_prob, log_inclusion = map(list, zip(*records))
        ids = np.concatenate(pieces)
        offsets = ragged.counts_to_offsets([len(path) for path in pieces])
        round_trip = pc.equal(
            self.vocabulary.decode(ids, offsets),
            texts.strings.cast(pa.large_binary()).take(row),
        )
        return [
            batch["doc_id"].take(row),
            sample,
            ragged.to_list_array(ids, offsets),
            log_prob,
            log_inclusion,
            round_trip,
        ]


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each full text, or all of them if there are fewer.

    Returns one row per segmentation and requires no shuffle. `sample` is the zero-based sampling order, and `ids` are
    the model's piece ids. `log_prob` is the segmentation's log probability; a higher `alpha` favours the most likely
    segmentations more strongly. Weighting each row by exp(`log_prob` - `log_inclusion`) gives unbiased estimates over
    all segmentations. `round_trip` is true if the ids decode to the original text.

    Sampling depends only on `seed`, `doc_id` and the text, so duplicate rows and reruns give the same result. A null
    id is seeded as -1. A null or empty text has a single segmentation with no ids. The noise breaks ties between
    equally likely segmentations. Other columns are ignored, and empty input returns no rows.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1 and alpha not negative")
    sampler = SegmentationSampler(read_vocabulary(model_file), num_samples, alpha, seed)
    return map_texts(select_id_and_text(docs), sampler.segment, SEGMENTATION_SCHEMA)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing one.

    Null lists, empty lists and control ids decode to the empty string. Unknown ids, null ids and invalid UTF-8 bytes
    decode to U+FFFD.
    """
    get_vocabulary = broadcast_value(df.sparkSession, read_vocabulary(model_file))

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = get_vocabulary()
        for id_lists in batches:
            ids, offsets = ragged.from_list_array(id_lists)
            valid_ids = np.where(
                (ids >= 0) & (ids < len(vocabulary.sizes)), ids, vocabulary.unknown
            ).astype(np.int32)
            yield vocabulary.decode(valid_ids, offsets).cast(pa.binary())

    return df.withColumn(
        "text",
        F.make_valid_utf8(decode_ids(F.col("ids").cast("array<int>")).cast("string")),
    )
