"""Random forest feature importance, computed for all series at once.

Spark discretizes the predictors into quantile bins and packs each series into shards. Each shard routes its rows through
the current trees and builds label histograms by tree, node, predictor and bin, which determine the next splits. For
multi-shard series, histograms are merged by series and tree, with one Spark job per level. Single-shard series need no
merge and grow all levels in one task. Bins come from exact ranks, bootstrap weights come from a row hash, and all sums
are integer-valued, so the forest is robust to predictor outliers and independent of sharding and row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.models.fitted import Records, apply_per_partition, spread
from wickline.models.linear import fit_linear
from wickline.models.scaling import compute_moments, z_score_expressions
from wickline.operators.layout import LayoutOrKeys, Layout
from wickline.operators.rows import union_all
from wickline.scratch import materialize

# Labels are quantized to this many steps per standard deviation.
FIXED_POINT_SCALE = 2**16
# Bootstrap weights follow a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])

_TREE_SCHEMA = "tree int, splits array<int>, means array<double>, removed array<double>, goal double, enough boolean"
_HISTOGRAM_SCHEMA = "tree int, cells array<int>, counts array<int>, totals array<double>, squares double"


def _unique_bin_patterns(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct bin patterns and each row's pattern index. No split can separate rows that share one."""
    bins = shard["bins"].reshape(len(shard["labels"]), -1)
    order = np.lexsort(bins.T)
    pattern_ids = np.empty(len(bins), int)
    is_first = np.append(True, np.diff(bins[order], axis=0).any(axis=1))
    pattern_ids[order] = is_first.cumsum() - 1
    return bins[order[is_first]], pattern_ids


class _BootstrapSample:
    """One tree's bootstrap sample of a shard, aggregated by bin pattern."""

    def __init__(
        self,
        patterns: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        squares: float,
        num_bins: int,
    ) -> None:
        in_bag = np.flatnonzero(counts)
        predictors = patterns.shape[1]
        self.patterns = patterns[in_bag]
        self.squares = squares
        self.shape = (predictors, num_bins)
        self.cells = (self.patterns + num_bins * np.arange(predictors)).ravel()
        self.amounts = [
            values[in_bag].repeat(predictors) for values in (counts, totals)
        ]

    def sums(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return node 0 and all non-empty nodes, with their histograms of counts and label sums by predictor and bin."""
        occupied = np.bincount(node_ids, minlength=1) > 0
        cells_per_node = math.prod(self.shape)
        occupied[0] = True
        nodes = np.flatnonzero(occupied)
        offsets = (occupied.cumsum() - 1) * cells_per_node
        cells = self.cells + offsets[node_ids].repeat(self.shape[0])
        counts, totals = (
            np.bincount(cells, values, len(nodes) * cells_per_node)
            for values in self.amounts
        )
        return nodes, counts.reshape(-1, *self.shape), totals.reshape(-1, *self.shape)


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters and training steps.

    Each tree grows to `least_depth`, then continues up to `most_depth` while its R-squared is more than `shortfall`
    below that of a least-squares fit.

    `splits` stores a tree's nodes in level order, each encoded as predictor * bins + the last bin that goes left. A node
    that cannot be split sends all bins left. `shard_rows` affects only parallelism, not results.
    """

    trees: int = 100
    bins: int = 32
    least_depth: int = 6
    most_depth: int = 16
    shortfall: float = 0.03
    shard_rows: int = 50_000
    seed: int = 0

    def _children(
        self, bins: np.ndarray, node_ids: np.ndarray, level_splits: np.ndarray
    ) -> np.ndarray:
        """Return each row's child node after applying one level of splits. Node ids start at 0 on every level."""
        predictor, threshold = np.divmod(level_splits, self.bins)
        return 2 * node_ids + (
            bins.take(np.arange(0, bins.size, bins.shape[1]) + predictor[node_ids])
            > threshold[node_ids]
        )

    def _nodes(self, bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return each row's leaf node after applying all splits."""
        node_ids = np.zeros(len(bins), int)
        for depth in range(len(splits).bit_length()):
            node_ids = self._children(
                bins, node_ids, splits[2**depth - 1 : 2 ** (depth + 1) - 1]
            )
        return node_ids

    def _samples(
        self, shard: dict, tree_ids: Iterable[int]
    ) -> Iterator[_BootstrapSample]:
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**63, size=self.trees, dtype=np.uint64
            )
            * 2
            + 1
        )
        (patterns, pattern_ids), labels = _unique_bin_patterns(shard), shard["labels"]
        for tree_id in tree_ids:
            weights = _POISSON_CDF.searchsorted(
                shard["seeds"].view(np.uint64) * multipliers[tree_id] / 2.0**64
            )
            counts, totals = (
                np.bincount(pattern_ids, values)
                for values in (weights, weights * labels)
            )
            yield _BootstrapSample(
                patterns, counts, totals, weights @ labels**2, self.bins
            )

    def sum_cells(self, shards: Records) -> Records:
        """Yield a sparse histogram of the sampled rows' counts and label sums for each shard and tree."""
        for shard in shards:
            for tree_id, splits, sample in zip(
                shard["trees"], shard["splits"], self._samples(shard, shard["trees"])
            ):
                nodes, counts, totals = sample.sums(
                    self._nodes(sample.patterns, splits)
                )
                if len(nonzero := np.flatnonzero(counts)):
                    node_index, cell = np.divmod(nonzero, counts[0].size)
                    yield {
                        "key": shard["key"],
                        "tree": tree_id,
                        "cells": (nodes[node_index] * counts[0].size + cell).astype(
                            np.int32
                        ),
                        "counts": counts.take(nonzero).astype(np.int32),
                        "totals": totals.take(nonzero),
                        "squares": sample.squares,
                    }

    def _deepened(
        self,
        tree: dict,
        nodes: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        squares: float,
    ) -> dict:
        """Return the tree grown by one level, using the best split for each leaf.

        Histograms are indexed by node, predictor and bin. Leaves not in `nodes` are empty, as most are in a deep tree.
        """
        num_leaves = len(tree["splits"]) + 1
        left_count, left_total = (
            histogram.cumsum(axis=2).reshape(len(histogram), -1)
            for histogram in (counts, totals)
        )
        count = left_count[:, -1:]
        total = left_total[:, -1:]
        denominator = left_count * (count - left_count) * count
        gains = (left_total * count - total * left_count) ** 2 / np.where(
            denominator > 0, denominator, np.inf
        )
        # Rotate the starting predictor by tree and level so that tie-breaking does not always favour the same one.
        shift = self.bins * (tree["tree"] + num_leaves.bit_length())
        best_split = (
            np.roll(gains, -shift, axis=1).argmax(axis=1) + shift
        ) % gains.shape[1]
        best_gain = gains.max(axis=1)
        best_split[best_gain == 0] = self.bins - 1

        def get_child_sums(cumulative: np.ndarray) -> np.ndarray:
            left_sum = cumulative[np.arange(len(best_split)), best_split]
            return np.column_stack((left_sum, cumulative[:, -1] - left_sum))

        level_splits = np.full(num_leaves, self.bins - 1)
        means = np.zeros((num_leaves, 2))
        level_splits[nodes], means[nodes] = best_split, get_child_sums(
            left_total
        ) / np.maximum(get_child_sums(left_count), 1)
        error_reduction = tree["removed"] + np.bincount(
            best_split // self.bins, best_gain, counts.shape[1]
        )
        return tree | {
            "splits": np.concatenate((tree["splits"], level_splits), dtype=np.int32),
            "means": means.ravel(),
            "removed": error_reduction,
            "enough": not best_gain.any()
            or error_reduction.sum()
            >= tree["goal"] * (squares - total.sum() ** 2 / count.sum()),
        }

    def split(self, records: Records) -> Records:
        """Merge shard histograms and grow each tree by one level. Each tree record must directly precede its histograms."""
        for _, group in groupby(records, itemgetter("key", "tree")):
            tree, squares = next(group), 0.0
            counts, totals = np.zeros(
                (2, len(tree["splits"]) + 1, len(tree["removed"]), self.bins)
            )
            occupied = np.arange(len(counts)) == 0
            for histogram in group:
                occupied[histogram["cells"] // counts[0].size] = True
                counts.ravel()[histogram["cells"]] += histogram["counts"]
                totals.ravel()[histogram["cells"]] += histogram["totals"]
                squares += histogram["squares"]
            yield self._deepened(
                tree,
                np.flatnonzero(occupied),
                counts[occupied],
                totals[occupied],
                squares,
            )

    def all_levels(self, shards: Records) -> Records:
        """Yield fully grown trees for single-shard series. Each shard must include its target R-squared as `goal`."""
        for shard in shards:
            for tree_id, sample in enumerate(self._samples(shard, range(self.trees))):
                tree = {"key": shard["key"], "tree": tree_id, "goal": shard["goal"]}
                tree |= {
                    "splits": np.zeros(0, np.int32),
                    "removed": np.zeros(sample.shape[0]),
                }
                node_ids = np.zeros(len(sample.patterns), int)
                for depth in range(1, self.most_depth + 1):
                    tree = self._deepened(tree, *sample.sums(node_ids), sample.squares)
                    if depth >= self.least_depth and tree["enough"]:
                        break
                    node_ids = self._children(
                        sample.patterns,
                        node_ids,
                        tree["splits"][2 ** (depth - 1) - 1 :],
                    )
                yield tree

    def sum_errors(self, shards: Records) -> Records:
        for shard in shards:
            (patterns, pattern_ids), trees = _unique_bin_patterns(shard), zip(
                shard["splits"], shard["means"]
            )
            prediction_sums = sum(
                means[self._nodes(patterns, splits)] for splits, means in trees
            )[pattern_ids]
            errors = (
                shard["labels"] - prediction_sums / self.trees
            ) / FIXED_POINT_SCALE
            yield {
                "key": shard["key"],
                "n": len(errors),
                "squared_error": errors @ errors,
            }


def _compute_bin_edges(
    df: DataFrame, layout: Layout, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute each feature's lower bin edges per series as `_starts`. Bins are equal-frequency, apart from ties."""

    def rank_values(counts_df: DataFrame, feature_layout: Layout) -> DataFrame:
        return (
            feature_layout.split(counts_df, ["_value"])
            .numbered("_position", "_n", "count")
            .merge()
        )

    values_df = df.select(
        *layout.keys, F.posexplode(F.array(*features)).alias("_feature", "_value")
    )
    ranked_df = layout.within("_feature").apply(
        values_df.groupBy(values_df.columns).count(), rank_values
    )
    by_bin = ranked_df.groupBy(
        *layout.keys,
        "_feature",
        F.expr(f"(2 * _position - count) * {num_bins} DIV (2 * _n)"),
    )
    edge_cols = (
        F.expr(f"sort_array(collect_list(IF(_feature = {i}, _value, NULL)))")
        for i in range(len(features))
    )
    return (
        by_bin.agg(F.min("_value").alias("_value"))
        .groupBy(*layout.keys)
        .agg(F.array(*edge_cols).alias("_starts"))
    )


def _build_shards(
    df: DataFrame,
    layout: Layout,
    columns: Sequence[str],
    scales_df: DataFrame,
    forest: ForestConfig,
) -> DataFrame:
    """Materialize one row per series and shard, with arrays of bins, labels and seeds. The label is last in `columns`."""
    *features, _ = columns
    stats_df = scales_df.join(
        _compute_bin_edges(df, layout, features, forest.bins), list(layout.keys)
    )
    bin_exprs = (
        f"size(filter(_starts[{i}], _start -> _start <= `{name}`)) - 1"
        for i, name in enumerate(features)
    )
    binned_df = layout.salted_join(df, stats_df).select(
        F.struct(*layout.keys).alias("key"),
        F.expr(f"pmod(_seed, ceil(n / {forest.shard_rows})) AS shard"),
        F.expr(f"array({', '.join(bin_exprs)}) AS bins"),
        F.expr(
            f"rint({FIXED_POINT_SCALE} * {z_score_expressions(columns)[-1]}) AS label"
        ),
        "_seed",
    )
    packed_df = binned_df.groupBy("key", "shard").agg(
        F.expr("collect_list(struct(bins, label, _seed)) AS entries")
    )
    shards_df = packed_df.selectExpr(
        "key",
        "shard",
        "flatten(entries.bins) AS bins",
        "entries.label AS labels",
        "entries._seed AS seeds",
    )
    return materialize(shards_df, "forest-shards")


def _join_trees(shards_df: DataFrame, trees_df: DataFrame, *columns: str) -> DataFrame:
    forests_df = trees_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("tree", *columns))).alias("forest")
    )
    array_cols = (F.col(f"forest.{name}").alias(name) for name in columns)
    return shards_df.join(
        forests_df.select("key", F.col("forest.tree").alias("trees"), *array_cols),
        "key",
    )


def _grow_level_wise(
    shards_df: DataFrame, active_df: DataFrame, forest: ForestConfig
) -> Iterator[DataFrame]:
    """Yield the trees completed at each level. Levels are materialized, so executor loss recomputes at most one."""
    for depth in range(1, forest.most_depth + 1):
        histograms_df = apply_per_partition(
            _join_trees(shards_df, active_df, "splits"),
            forest.sum_cells,
            _HISTOGRAM_SCHEMA,
        )
        combined_df = spread(
            active_df.unionByName(histograms_df, allowMissingColumns=True),
            ["key", "tree"],
        )
        sorted_df = combined_df.sortWithinPartitions(
            "key", "tree", F.isnotnull("cells")
        )
        active_df = materialize(
            apply_per_partition(sorted_df, forest.split, _TREE_SCHEMA), "trees"
        )
        if depth >= forest.least_depth:
            yield active_df.filter("enough")
            if (active_df := active_df.filter("NOT enough")).isEmpty():
                return
    yield active_df


def _grow_trees(
    shards_df: DataFrame, targets_df: DataFrame, predictors: int, forest: ForestConfig
) -> Iterator[DataFrame]:
    """Yield the trained trees for each series in `targets_df`, a materialized table of `key`, `goal` and row count `n`."""
    single_shard_df = targets_df.filter(f"n <= {forest.shard_rows}")
    multi_shard_df = targets_df.filter(f"n > {forest.shard_rows}")
    yield materialize(
        apply_per_partition(
            spread(shards_df, ["key"]).join(single_shard_df, "key"),
            forest.all_levels,
            _TREE_SCHEMA,
        ),
        "trees",
    )
    if not multi_shard_df.isEmpty():
        roots_df = multi_shard_df.selectExpr(
            "key",
            f"explode(sequence(0, {forest.trees - 1})) AS tree",
            "CAST(array() AS array<int>) AS splits",
            f"array_repeat(0D, {predictors}) AS removed",
            "goal",
        )
        remaining_shards_df = spread(
            shards_df.join(multi_shard_df, "key", "semi"), ["key", "shard"]
        )
        yield from _grow_level_wise(
            materialize(remaining_shards_df, "forest-shards"), roots_df, forest
        )


def rank_predictors(
    df: DataFrame,
    by: LayoutOrKeys,
    features: Sequence[str],
    label: str = "label",
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row per series and predictor with `importance`, its rank `place`, and the series' `n` and `train_r2`.

    Importance is the predictor's share of a tree's squared error reduction, averaged over the trees with a nonzero
    reduction. Series with a constant label or only constant predictors are omitted.
    """
    layout = Layout.of(df, by)
    columns = [*features, label]
    non_null_df = df.select(
        *layout.keys, *columns, F.xxhash64(*df.columns).alias("_seed")
    ).dropna(subset=columns)
    scales_df = materialize(
        compute_moments(non_null_df, layout.keys, columns).filter(
            f"deviations[{len(features)}] > 0"
        ),
        "scales",
    )
    shards_df = _build_shards(non_null_df, layout, columns, scales_df, forest)

    baseline_df = fit_linear(
        non_null_df, layout, features, label, scales=scales_df
    ).table
    baseline_df = baseline_df.select(*layout.keys, "squared_error", "squared_spread")
    targets_df = (
        scales_df.select(*layout.keys, "n")
        .join(baseline_df, list(layout.keys), "left")
        .select(
            F.struct(*layout.keys).alias("key"),
            "n",
            F.expr(
                f"coalesce(round(1 - squared_error / squared_spread - {forest.shortfall}, 6), 0) AS goal"
            ),
        )
    )
    trees_df = union_all(
        *_grow_trees(shards_df, materialize(targets_df, "goals"), len(features), forest)
    )

    errors_df = apply_per_partition(
        _join_trees(shards_df, trees_df, "splits", "means"),
        forest.sum_errors,
        "n long, squared_error double",
    )
    r2 = F.expr("round(1 - sum(squared_error) / sum(n), 12) AS train_r2")
    metrics_df = errors_df.groupBy("key").agg(F.sum("n").alias("n"), r2)
    gains_df = trees_df.selectExpr(
        "key", "aggregate(removed, 0D, (a, b) -> a + b) AS total", "posexplode(removed)"
    )
    by_predictor = gains_df.filter("total > 0").groupBy(
        "key", F.lit(list(features))[F.col("pos")].alias("predictor")
    )
    importance_df = by_predictor.agg(
        F.expr("round(avg(col / total), 12) AS importance")
    ).join(metrics_df, "key")
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("importance"), "predictor")
    )
    return importance_df.select(
        "key.*", "predictor", "n", "importance", rank.alias("place"), "train_r2"
    )
