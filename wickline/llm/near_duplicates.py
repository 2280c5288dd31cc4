"""Group near-duplicate documents using MinHash LSH.

Identical shingle sets are deduplicated first. Distinct sets that share a MinHash band fall into the same bucket.
Candidate pairs in a bucket are screened with odd sketches, then verified against the full shingle sets. Groups are
the connected components of the resulting edges.

A component only needs enough edges to stay connected, so candidate pairs are never materialized as rows. There are
two passes:

1. Each document is verified against the most similar of a few anchor documents from its buckets. This connects most
   of each component.
2. Documents outside a bucket's largest component are screened against the entire bucket. A document that passes for
   any member of another component is verified against that component's members until one matches, so no candidate
   edge is skipped.

Buckets and components are partitioned into tiles of bounded size, so even a component holding a third of the corpus
is distributed across the cluster. Within a tile, each probe row (`seeks`) is compared with the reference rows
(`offers`) that precede it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import ragged
from wickline.llm.batches import Batches, select_id_and_text, map_batches, map_texts
from wickline.llm.components import EDGES_PER_TASK, connected_components
from wickline.llm.lookups import broadcast_if_small, exclude_documents
from wickline.llm.sketches import SIGNATURE_SCHEMA, SimilarityConfig
from wickline.llm.texts import TextBatch
from wickline.scratch import materialize

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_TILE_KEYS = ["bucket", "tile"]
_PAIR_BATCH_SIZE = 2**12
# When sizing tiles that include text, this many shingles count as one additional row.
_ROW_SHINGLES = 2048


@dataclass(frozen=True)
class TilingConfig:
    """Settings that control how work is partitioned. They do not affect the result."""

    anchors: int = 32
    tile_rows: int = 256
    links_per_task: int = EDGES_PER_TASK

    def _blocks(self, row_count: Column) -> Column:
        return F.ceil(row_count / self.tile_rows)

    def around_anchors(self, members: DataFrame) -> DataFrame:
        """Split each bucket into tiles and replicate its anchors, the members with the lowest id hashes, to each."""
        num_blocks = self._blocks(F.col("size"))
        id_hash = F.xxhash64("doc_id")
        own_block = F.pmod(F.xxhash64("bucket", "doc_id"), num_blocks)
        is_anchor = (id_hash / 2.0**64 + 0.5) * F.col("size") <= self.anchors
        tiles = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
            F.array(own_block)
        )
        return members.withColumn("tile", F.explode(tiles)).withColumns(
            {"offers": is_anchor, "seeks": F.col("tile") == own_block}
        )

    def across_groups(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover every pair in a bucket, except pairs within its largest component.

        Blocks outside the largest component are numbered first. In tile (i, j), with i <= j, outer block i is the
        reference side and block j is the probe side.
        """
        component_counts = (
            members.groupBy("bucket", "size", "component_id")
            .count()
            .filter("count < size")
        )
        largest_components = component_counts.groupBy("bucket").agg(
            F.max(F.struct("count", "component_id")).alias("top")
        )
        mixed_buckets = largest_components.selectExpr(
            "bucket", "top.count AS inside", "top.component_id AS main"
        )
        mixed_buckets = materialize(mixed_buckets, "divided")

        outer_blocks = self._blocks(F.col("size") - F.col("inside"))
        inner_blocks = self._blocks(F.col("inside"))
        in_largest = F.col("component_id") == F.col("main")
        row_hash = F.xxhash64("bucket", "doc_id")
        own_block = F.when(
            in_largest, outer_blocks + F.pmod(row_hash, inner_blocks)
        ).otherwise(F.pmod(row_hash, outer_blocks))
        other_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
        )
        replicated_df = (
            members.join(broadcast_if_small(mixed_buckets), "bucket")
            .withColumn("own", own_block)
            .withColumn("other", F.explode(other_blocks))
        )
        tile = F.least("own", "other") * (outer_blocks + inner_blocks) + F.greatest(
            "own", "other"
        )
        return replicated_df.withColumns(
            {
                "tile": tile,
                "offers": F.expr("own <= other"),
                "seeks": F.expr("own >= other"),
            }
        )

    def visiting(self, candidates: DataFrame) -> DataFrame:
        """Build a tile for each pair of a reference block (`hosts`) and a probe block (`visitors`) in a bucket."""
        is_reference = F.col("offers")
        weight = 1 + F.floor(F.col("n_shingles") / _ROW_SHINGLES)
        block_count_exprs = (
            self._blocks(F.sum(F.when(side, weight)))
            for side in (is_reference, ~is_reference)
        )
        block_counts = (
            candidates.groupBy("bucket")
            .agg(*block_count_exprs)
            .toDF("bucket", "hosts", "visitors")
        )
        block_counts = materialize(block_counts.dropna(), "visited")
        block_columns = {
            "own": F.expr("pmod(xxhash64(doc_id), IF(offers, hosts, visitors))"),
            "other": F.expr("explode(sequence(0, IF(offers, visitors, hosts) - 1))"),
        }
        tile = F.expr("IF(offers, own * visitors + other, other * visitors + own)")
        return (
            candidates.join(broadcast_if_small(block_counts), "bucket")
            .withColumns(block_columns)
            .withColumns({"tile": tile, "seeks": ~is_reference})
        )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket, tile = (batch[name].to_numpy() for name in _TILE_KEYS)
    return np.flatnonzero(
        np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])))
    )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch sorted input so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_starts(batch)[-1])
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _screen_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, reference indices and similarity estimates for pairs that pass the sketch threshold.

    Each chunk is sorted by descending estimate, and all pairs for a given probe row are in the same chunk.
    """
    is_reference, is_probe = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("offers", "seeks")
    )
    sketches = (
        ragged.from_binary_array(tiles["sketch"])[0]
        .view(np.uint64)
        .reshape(len(tiles), -1)
    )
    starts = _tile_starts(tiles)
    reference_offsets = ragged.counts_to_offsets(is_reference)
    min_estimate = similarity.least_estimate
    row_tile_starts = np.repeat(starts, np.diff(starts, append=len(tiles)))
    pair_counts = is_probe * (
        reference_offsets[:-1] - reference_offsets[row_tile_starts]
    )
    for row_slice in ragged.batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(
            np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
        )
        right = ragged.concat_ranges(row_tile_starts[row_slice], pair_counts[row_slice])
        estimate = similarity.estimate(
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
        )
        passing = np.flatnonzero(estimate >= min_estimate)
        passing = passing[np.argsort(-estimate[passing], kind="stable")]
        yield left[passing], right[passing], estimate[passing]


def _find_best_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    ids, candidates = tiles["doc_id"].to_numpy(), []
    for left, right, estimate in _screen_candidate_pairs(tiles, similarity):
        _, best = np.unique(left, return_index=True)
        candidates.append((ids[left[best]], ids[right[best]], estimate[best]))
    return [np.concatenate(column) for column in zip(*candidates)]


def _find_cross_group_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """For each candidate pair spanning two components, return the smaller one's document and the larger one's id."""
    ids, component_ids, sizes = (
        tiles[name].to_numpy() for name in ("doc_id", "component_id", "group_size")
    )
    _, representatives, rank = np.unique(
        np.column_stack((sizes, component_ids)),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    encoded_pairs = []
    for left, right, _ in _screen_candidate_pairs(tiles, similarity):
        probe_idx = np.where(rank[left] < rank[right], left, right)
        target_rank = np.maximum(rank[left], rank[right])
        encoded_pairs.append(
            np.unique(
                (probe_idx * len(ids) + target_rank)[rank[probe_idx] != target_rank]
            )
        )
    probe_idx, target_rank = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), len(ids)
    )
    return [ids[probe_idx], component_ids[representatives[target_rank]]]


def _verify_candidate_edges(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """Return at most one verified edge per probe row, since a tile's reference rows are already connected."""
    (shingles, offsets), ids, edges = (
        similarity.shingle_sets(TextBatch(tiles["text"])),
        tiles["doc_id"].to_numpy(),
        {},
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    for probes, references, _ in _screen_candidate_pairs(tiles, similarity):
        for probe, reference in zip(probes.tolist(), references.tolist()):
            if probe not in edges and similarity.links(
                shingle_sets[probe], shingle_sets[reference]
            ):
                edges[probe] = reference
    return [ids[list(edges)], ids[list(edges.values())]]


def _map_tiles(
    tiles: DataFrame,
    columns: list[str],
    kernel: Callable[[pa.RecordBatch], list],
    schema: str,
) -> DataFrame:
    partitioned_df = tiles.select(
        *_TILE_KEYS, "doc_id", "offers", "seeks", "sketch", *columns
    ).repartition(*_TILE_KEYS)
    sorted_df = partitioned_df.sortWithinPartitions(
        *_TILE_KEYS, F.desc("offers"), F.xxhash64("doc_id")
    )
    return map_batches(
        sorted_df, lambda batches: map(kernel, _align_batches_to_tiles(batches)), schema
    )


def _get_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members and size of each bucket with multiple documents. There are far too many to broadcast."""
    entries = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    colliding_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    return materialize(entries.join(colliding_buckets, "bucket"), "members")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


@dataclass(frozen=True)
class _EdgeBuilder:
    """Builds verified edges from the bucket memberships in `members` and the texts and sketches in `involved`."""

    members: DataFrame
    involved: DataFrame
    similarity: SimilarityConfig
    tiling: TilingConfig

    def _screen(
        self, tiles: DataFrame, columns: list[str], kernel: Callable, schema: str
    ) -> DataFrame:
        with_sketches = tiles.join(self.involved.select("doc_id", "sketch"), "doc_id")
        return _map_tiles(
            with_sketches, columns, partial(kernel, self.similarity), schema
        )

    def _confirm(
        self, candidates: DataFrame, references: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        """Verify each candidate `doc_id` against the `references` in its `bucket` and return the updated components."""
        probes = self.involved.join(
            broadcast_if_small(materialize(candidates, "visits")), "doc_id"
        )
        combined_df = references.withColumn("offers", F.lit(True)).unionByName(
            probes.withColumn("offers", F.lit(False))
        )
        verify_edges = partial(_verify_candidate_edges, self.similarity)
        edges = _map_tiles(
            self.tiling.visiting(combined_df),
            ["text"],
            verify_edges,
            "doc_id long, partner long",
        )
        return connected_components(
            known_edges.union(materialize(edges, "confirmed")),
            self.tiling.links_per_task,
        )

    def join_anchors(self, known_edges: DataFrame) -> DataFrame:
        tiles = self.tiling.around_anchors(self.members)
        schema = "doc_id long, partner long, estimate double"
        candidates_by_doc = self._screen(
            tiles, [], _find_best_candidates, schema
        ).groupBy("doc_id")
        best_candidates = candidates_by_doc.agg(
            F.expr("max(struct(estimate, partner)).partner AS bucket")
        )
        return self._confirm(
            best_candidates,
            self.involved.withColumn("bucket", F.col("doc_id")),
            known_edges,
        )

    def join_outsiders(self, components: DataFrame) -> DataFrame:
        component_sizes = components.groupBy("component_id").agg(
            F.count("*").alias("group_size")
        )
        tiles = self.tiling.across_groups(_with_component_id(self.members, components))
        tiles = tiles.join(
            broadcast_if_small(materialize(component_sizes, "groups")),
            "component_id",
            "left",
        ).fillna({"group_size": 1})
        candidates = self._screen(
            tiles,
            ["component_id", "group_size"],
            _find_cross_group_candidates,
            "doc_id long, bucket long",
        )
        references = _with_component_id(self.involved, components).withColumnRenamed(
            "component_id", "bucket"
        )
        return self._confirm(candidates.distinct(), references, components)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (whether
    `doc_id` equals `component_id`).

    A text shorter than the shingle size has one shingle. A null text, or one without words, has no shingles and never
    matches. Rows with a null id also never match and are kept. Rows that share an id are treated as one document,
    which can match through any of its texts. Long texts are not truncated, and the similarity threshold is inclusive.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    signatures = materialize(
        map_texts(texts, similarity.signatures, SIGNATURE_SCHEMA), "signatures"
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
    ]
    unique_signatures = materialize(
        valid_signatures.groupBy(*_DIGEST_COLUMNS).agg(
            F.count("*").alias("holders"), *agg_exprs
        ),
        "sets",
    )
    canonical_ids = broadcast_if_small(
        unique_signatures.filter("holders > 1").select(
            *_DIGEST_COLUMNS, F.col("doc_id").alias("partner")
        )
    )
    exact_edges = materialize(
        valid_signatures.join(canonical_ids, _DIGEST_COLUMNS).select(
            "doc_id", "partner"
        ),
        "copies",
    )

    members = _get_colliding_buckets(unique_signatures)
    candidate_ids = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "involved-ids")
    )
    texts = texts.join(candidate_ids, "doc_id", "left_semi")
    sketches = unique_signatures.select("doc_id", "n_shingles", "sketch").join(
        candidate_ids, "doc_id", "left_semi"
    )
    edge_builder = _EdgeBuilder(
        members,
        materialize(texts.distinct().join(sketches, "doc_id"), "involved"),
        similarity,
        tiling,
    )
    components = edge_builder.join_outsiders(edge_builder.join_anchors(exact_edges))

    result = _with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return result.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all columns, deduplicated on id and text."""
    id_counts = (
        group_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    unique_docs = exclude_documents(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"].eqNullSafe(repeated_ids["doc_id"]),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
