"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted on a bounded sample and broadcast. Each vector is assigned to a leaf, and adjacent leaves are
packed into cells of bounded size; an oversized leaf is split across several cells. Each query traverses the tree in
best-bin-first order and is routed to the cells of the leaves it probes. The number of probes is calibrated by finding
the exact neighbours of sample queries by brute force, then probing more leaves until the target recall is reached.

Both the data and the queries may be heavily skewed towards a single vector. Only the few duplicates that can win a
tie-break are searched, and queries for a hot cell are salted across lanes, each with its own replica of the cell.
A tile is one (cell, lane) pair and is the unit of work.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import Batches, map_batches
from wickline.llm.hashing import mix64
from wickline.llm.kmeans_tree import KMeansTree, squared_distances
from wickline.llm.lookups import broadcast_if_small
from wickline.scratch import materialize

# A cell is replicated to each of its lanes, so a lane should have many more queries than a cell has vectors.
QUERIES_PER_LANE = 2**16

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_QUERY_BATCH_SIZE = 256


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and a finite, non-zero vector without nulls."""
    non_null_df = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").dropna()
    return non_null_df.filter(
        """abs(array_max(embedding)) < double('inf') AND abs(array_min(embedding)) < double('inf')
        AND (array_max(embedding) != 0 OR array_min(embedding) != 0) AND NOT exists(embedding, x -> x IS NULL)"""
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return (
        ragged.from_list_array(embeddings)[0]
        .astype(float)
        .reshape(len(embeddings), dimensions)
    )


def _sample_vectors(
    vectors: DataFrame, total_rows: int, max_rows: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `max_rows` vectors deterministically by id hash, and return their ids and embedding matrix."""
    sampled_df = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), max(total_rows, 1)) < 2 * max_rows
    )
    rows = (
        sampled_df.orderBy(F.hash("vec_id"), "vec_id", "embedding")
        .limit(max_rows)
        .toArrow()
    )
    return rows["vec_id"].to_numpy(), _to_matrix(
        rows["embedding"].combine_chunks(), dimensions
    )


class _VectorBlock:
    """An in-memory block of indexed vectors."""

    def __init__(self, rows: pa.RecordBatch, dimensions: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.points = _to_matrix(rows["embedding"], dimensions)
        self.largest = np.square(self.points).sum(axis=1).max()

    def distances_in_leaves(
        self, queries: np.ndarray, probed_leaves: pa.Array
    ) -> np.ndarray:
        """Return squared distances to the vectors in each query's probed leaves, and infinity for all others."""
        distances = np.full((len(queries), len(self.ids)), np.inf)
        leaves, offsets = ragged.from_list_array(probed_leaves)
        query_indices = ragged.parent_indices(offsets)
        for leaf in np.unique(leaves):
            rows = query_indices[leaves == leaf]
            leaf_slice = slice(*self.leaves.searchsorted([leaf, leaf + 1]))
            distances[rows, leaf_slice] = squared_distances(
                queries[rows], self.points[leaf_slice]
            )
        return distances

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, distances: np.ndarray, k: int
    ) -> list:
        """Return each query's `k` nearest vectors as `_CANDIDATES_SCHEMA` columns.

        Candidates up to the k-th distance, plus a rounding tolerance, are re-ranked by exact distance.
        """
        distances[query_ids[:, None] == self.ids] = np.inf
        kth = min(k, len(self.ids)) - 1
        tolerance = 1e-12 * (np.square(queries).sum(axis=1) + self.largest)
        bounds = np.partition(distances, kth, axis=1)[:, kth] + tolerance
        rows, scores = [], []
        for query, approx_distances, bound in zip(
            queries, distances, np.minimum(bounds, np.finfo(float).max)
        ):
            candidates = np.flatnonzero(approx_distances <= bound)
            exact_distances = np.sqrt(
                np.square(self.points[candidates] - query).sum(axis=1)
            )
            top_k = np.lexsort((self.ids[candidates], exact_distances))[:k]
            rows.append(candidates[top_k])
            scores.append(exact_distances[top_k])
        result_query_ids = np.repeat(query_ids, [len(top_k) for top_k in rows])
        neighbour_indices = np.concatenate(rows)
        return [
            result_query_ids,
            self.ids[neighbour_indices],
            np.concatenate(scores),
            self.leaves[neighbour_indices],
        ]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(F.col("rank") <= k)


def _pack_leaves_into_cells(
    leaf_sizes: dict[int, int], cell_rows: int
) -> dict[int, range]:
    """Map each non-empty leaf to its range of cells."""
    cells, num_cells, free_rows = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        if size > free_rows:
            cells_needed = math.ceil(size / cell_rows)
            cells[leaf], num_cells, free_rows = (
                range(num_cells, num_cells + cells_needed),
                num_cells + cells_needed,
                max(cell_rows - size, 0),
            )
        else:
            cells[leaf], free_rows = range(num_cells - 1, num_cells), free_rows - size
    return cells


def _count_rows_per_leaf(rows: DataFrame) -> dict[int, int]:
    """Count rows per `leaf`. The result is safe to collect because the tree bounds the number of leaves."""
    return dict(rows.groupBy("leaf").count().collect())


def _split_query_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE)
        )


def _hash_vector_ids(rows: pa.RecordBatch) -> list[int]:
    return mix64(rows["vec_id"].to_numpy().view(np.uint64)).tolist()


class _PartitionGrid:
    """Routes each vector to all lanes of one cell of its leaf, and each query to one lane of every cell it probes."""

    def __init__(
        self,
        vector_counts: dict[int, int],
        query_counts: dict[int, int],
        cell_rows: int,
        lane_queries: int,
    ) -> None:
        self.cells = _pack_leaves_into_cells(vector_counts, cell_rows)
        self.lanes = dict.fromkeys(self.cells.values(), 0)
        for leaf, cells in self.cells.items():
            self.lanes[cells] = max(
                self.lanes[cells], math.ceil(query_counts.get(leaf, 0) / lane_queries)
            )
        self.width = max(self.lanes.values(), default=0)

    def deal(self, batches: Batches) -> Iterator[list]:
        for vectors in _split_query_batches(batches):
            cell_ranges = [self.cells[leaf] for leaf in vectors["leaf"].to_pylist()]
            assigned_cells = np.array(
                [
                    cells[id_hash % len(cells)]
                    for cells, id_hash in zip(cell_ranges, _hash_vector_ids(vectors))
                ]
            )
            lane_counts = np.array([self.lanes[cells] for cells in cell_ranges])
            replicas = vectors.take(np.repeat(np.arange(len(vectors)), lane_counts))
            yield [
                *replicas.columns,
                ragged.concat_ranges(assigned_cells * self.width, lane_counts),
            ]

    def send(self, batches: Batches) -> Iterator[list]:
        for routes in _split_query_batches(batches):
            queries = routes.drop_columns(["visits"])
            for row, (probed_leaves, id_hash) in enumerate(
                zip(routes["visits"].to_pylist(), _hash_vector_ids(routes))
            ):
                leaves_by_tile = defaultdict(list)
                for leaf in probed_leaves:
                    cells = self.cells.get(leaf, ())
                    for cell in cells:
                        leaves_by_tile[
                            cell * self.width + id_hash % self.lanes[cells]
                        ].append(leaf)
                yield [
                    *queries.take(np.full(len(leaves_by_tile), row)).columns,
                    list(leaves_by_tile.values()),
                    list(leaves_by_tile),
                ]


def _search_tiles(dimensions: int, k: int, batches: Batches) -> Iterator[list]:
    """Search one tile at a time, buffering its vectors in memory and streaming its queries."""
    vector_batches = []
    block = None
    current_tile = None
    for batch in batches:
        tile = batch["tile"].to_numpy()
        is_query = batch["leaf"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(2 * tile + is_query, prepend=-1)), len(tile)]
        ):
            if tile[start] != current_tile:
                vector_batches = []
                block = None
                current_tile = tile[start]
            if not is_query[start]:
                vector_batches.append(batch[start:end])
            elif vector_batches:
                block = block or _VectorBlock(
                    pa.concat_batches(vector_batches), dimensions
                )
                for query_batch in _split_query_batches([batch[start:end]]):
                    points = _to_matrix(query_batch["embedding"], dimensions)
                    distances = block.distances_in_leaves(points, query_batch["visits"])
                    yield block.nearest(
                        query_batch["vec_id"].to_numpy(), points, distances, k
                    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and a materialized table of all valid vectors with their assigned `leaf`."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: dict[int, int]
    cell_rows: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        sample_values: int = 2**22,
        branching: int = 16,
        leaf_points: int = 32,
        cell_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Index all valid `vec_id` and `embedding` rows, fitting the tree on at most `sample_values` scalar values.

        Only vectors of the most common dimension are indexed, with ties going to the larger dimension.
        """
        valid_df = filter_valid_vectors(rows)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, total_rows = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dimensions)
        _, sample = _sample_vectors(
            valid_df, total_rows, max(sample_values // dimensions, 1), dimensions
        )
        tree = KMeansTree.grow(sample, branching, leaf_points, seed)

        def assign_leaves(batches: Batches) -> Iterator[list]:
            for batch in batches:
                yield [
                    *batch.columns,
                    tree.leaves_of(_to_matrix(batch["embedding"], dimensions)),
                ]

        schema = (
            f"vec_id long, embedding {dict(valid_df.dtypes)['embedding']}, leaf int"
        )
        vectors = materialize(map_batches(valid_df, assign_leaves, schema), "vectors")
        return cls(tree, vectors, _count_rows_per_leaf(vectors), cell_rows)

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    def queries_from(self, rows: DataFrame) -> DataFrame:
        """Materialize the valid queries of the index's dimension, keeping the minimum embedding for duplicate ids."""
        valid_df = filter_valid_vectors(rows).filter(
            F.size("embedding") == self.dimensions
        )
        return materialize(
            valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            "queries",
        )

    def _brute_force(self, ids: np.ndarray, points: np.ndarray, k: int) -> DataFrame:
        def search_batches(batches: Batches) -> Iterator[list]:
            for block in (_VectorBlock(batch, points.shape[1]) for batch in batches):
                for chunk in ragged.batch_slices(
                    np.ones(len(ids), int), _QUERY_BATCH_SIZE
                ):
                    yield block.nearest(
                        ids[chunk],
                        points[chunk],
                        squared_distances(points[chunk], block.points),
                        k,
                    )

        return _top_k_per_query(
            map_batches(self.vectors, search_batches, _CANDIDATES_SCHEMA), k
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_queries: int = 256,
    ) -> Calibration:
        """Find the fewest probes at which recall on a query sample exceeds the target by two standard errors."""
        ids, points = _sample_vectors(
            queries, queries.count(), sample_queries, self.dimensions
        )
        true_leaves = defaultdict(list)
        required_probes = []
        for query_id, leaf in (
            self._brute_force(ids, points, k).select("query_id", "leaf").collect()
        ):
            true_leaves[query_id].append(leaf)
        for query_id, point in zip(ids.tolist(), points):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(point), 1)
            }
            required_probes += [rank_by_leaf[leaf] for leaf in true_leaves[query_id]]
        if not required_probes:
            return Calibration(1, 1.0)
        recall = np.cumsum(np.bincount(required_probes)) / len(required_probes)
        num_probes = int(
            np.argmax(
                recall - 2 * np.sqrt(recall * (1 - recall) / len(required_probes))
                >= target_recall
            )
        )
        return Calibration(num_probes, float(recall[num_probes]))

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed vectors, excluding duplicates that cannot appear in any query's top `k`.

        Ties go to the smaller id and a query excludes only its own id, so only the `k + 1` smallest ids are needed
        among identical vectors. Vectors are compared by a 128-bit digest, and each task ranks its ids locally first.
        """
        digest_columns = {
            f"digest_{salt}": F.xxhash64(F.lit(salt), "leaf", "embedding")
            for salt in range(2)
        }
        hashed_df = self.vectors.withColumns(digest_columns)
        ids = hashed_df.select(
            *digest_columns, F.col("vec_id").alias("surplus")
        ).distinct()
        ranked_ids = ids.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*digest_columns).orderBy("surplus")),
        )
        cutoff_ids = materialize(
            ranked_ids.filter(F.col("place") == k + 2).drop("place"), "surplus"
        )
        joined_df = hashed_df.join(
            broadcast_if_small(cutoff_ids), list(digest_columns), "left"
        )
        return joined_df.filter("surplus IS NULL OR vec_id < surplus").select(
            self.vectors.columns
        )

    def _routes(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Materialize the queries with a `visits` column listing the non-empty leaves each must probe."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        dimensions = self.dimensions

        def select_leaves(point: np.ndarray) -> Iterator[int]:
            num_candidates = 0
            for rank, leaf in enumerate(tree.best_bins(point), 1):
                if leaf in leaf_sizes:
                    num_candidates += leaf_sizes[leaf]
                    yield leaf
                if rank >= num_probes and num_candidates > k:
                    return

        def route_queries(batches: Batches) -> Iterator[list]:
            for batch in _split_query_batches(batches):
                yield [
                    *batch.columns,
                    [
                        list(select_leaves(point))
                        for point in _to_matrix(batch["embedding"], dimensions)
                    ],
                ]

        return materialize(
            map_batches(
                queries, route_queries, f"{queries.schema.toDDL()}, visits array<int>"
            ),
            "routes",
        )

    def tiles(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        lane_queries: int = QUERIES_PER_LANE,
    ) -> DataFrame:
        """Return the union of vector rows (with `leaf`) and query rows (with `visits`), each keyed by `tile`."""
        candidates = self.contenders(k)
        routes = self._routes(queries, k, num_probes)
        probed_leaves = routes.select(F.explode("visits").alias("leaf"))
        grid = _PartitionGrid(
            _count_rows_per_leaf(candidates),
            _count_rows_per_leaf(probed_leaves),
            self.cell_rows,
            lane_queries,
        )
        tiled_vectors = map_batches(
            candidates, grid.deal, f"{candidates.schema.toDDL()}, tile long"
        )
        tiled_queries = map_batches(
            routes, grid.send, f"{routes.schema.toDDL()}, tile long"
        )
        return tiled_vectors.unionByName(tiled_queries, allowMissingColumns=True)

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        lane_queries: int = QUERIES_PER_LANE,
    ) -> DataFrame:
        """Return the `k` nearest vectors in each query's first `num_probes` leaves, probing more if they have too few.

        `lane_queries` roughly caps how many queries each vector in a tile is compared with. It does not affect the
        result.
        """
        tiles = self.tiles(queries, k, num_probes, lane_queries).repartition("tile")
        sorted_df = tiles.sortWithinPartitions("tile", F.asc_nulls_last("leaf"))
        return _top_k_per_query(
            map_batches(
                sorted_df,
                partial(_search_tiles, self.dimensions, k),
                _CANDIDATES_SCHEMA,
            ),
            k,
        ).drop("leaf")


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.95
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact distance in double precision).

    Both inputs must have `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    Vectors are skipped if they are null or all zero, differ from the most common dimension, have a null id, or contain
    null or non-finite values. Duplicate rows are separate candidates, but queries are deduplicated by id. If either
    input is empty, so is the result. Other columns are ignored.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be at least 1 and target_recall lie in (0, 1]")
    index = VectorIndex.build(rows)
    valid_queries = index.queries_from(queries)
    return index.search(
        valid_queries, k, index.calibrate(valid_queries, k, target_recall).visits
    )
