"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from made_up import documents, prose, replace_random_words, preserves_input_columns
from pyspark.sql import functions as F
from support import assert_same_rows, run_sql, table, collect_tuples

from wickline.llm import plans, ragged
from wickline.llm.components import connected_components, contract
from wickline.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from wickline.llm.sketches import SimilarityConfig
from wickline.llm.texts import TextBatch


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))
    }


def jaccard(a, b):
    return len(a & b) / (len(a | b) or 1)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_sketches_estimate_high_similarities_accurately():
    config = SimilarityConfig()
    base_text = prose("base", 600)
    texts = [
        base_text,
        *(replace_random_words(base_text, n_edits, n_edits) for n_edits in range(25)),
    ]
    *_, sketches = config.signatures(
        pa.record_batch({"doc_id": list(range(len(texts)))}), TextBatch(texts)
    )
    bits = ragged.from_binary_array(sketches)[0].reshape(len(texts), -1)
    errors = config.estimate(np.bitwise_count(bits ^ bits[0]).sum(axis=1))
    errors -= [jaccard(shingles(base_text), shingles(text)) for text in texts]
    assert (
        np.abs(errors).max() < 0.06
        and np.abs(errors[:5]).max() < 0.025
        and errors[1] == 0
    )


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(anchors=1, tile_rows=4)]
)
def test_groups_match_all_pairs_comparison(spark, tiling):
    rng = random.Random(1)
    base_text = prose("popular", 150)
    texts = [
        replace_random_words(base_text, rng.randint(2, 7), seed) for seed in range(150)
    ] + [prose("copied")] * 40
    for seed in range(60):
        texts += [prose(seed, 100), replace_random_words(prose(seed, 100), 3, seed)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 2, ("drift", step)))
    rng.shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[pair[0]], shingle_sets[pair[1]]) >= 0.75
    ]
    groups = reference_components(range(len(shingle_sets)), edges)
    result = group_near_duplicates(documents(spark, enumerate(texts)), tiling=tiling)
    assert collect_tuples(result) == [
        (n, len(shingle_sets[n]), groups[n], groups[n] == n)
        for n in range(len(shingle_sets))
    ]


def test_tiles_are_bounded_and_cover_all_cross_group_pairs(spark):
    groups = [0] * 200 + [200] * 10 + list(range(210, 230))
    members = table(spark, "doc_id long, component_id long", enumerate(groups))
    tiles = TilingConfig(tile_rows=10).across_groups(
        members.withColumns({"bucket": F.lit(1), "size": F.lit(len(groups))})
    )
    rows = collect_tuples(tiles, "tile", "doc_id", "offers", "seeks")
    by_tile = [
        [row for row in rows if row[0] == tile] for tile in {row[0] for row in rows}
    ]
    covered_pairs = {
        frozenset((a[1], b[1]))
        for tile in by_tile
        for a in tile
        for b in tile
        if a[2] and b[3] and a != b
    }
    assert covered_pairs == {
        frozenset(pair) for pair in combinations(range(230), 2) if pair[1] >= 200
    }
    assert max(map(len, by_tile)) < 40


def test_edge_cases(spark):
    long_text = prose("long", 200_000)
    short_text = "a b c d e f g"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One  TWO"),
        (6, "one\ttwo"),
        (7, "É x"),
        (8, "é x"),
    ]
    rows += [
        (9, long_text),
        (10, replace_random_words(long_text, 50, 0)),
        (11, long_text[:600_000] + prose("end", 100_000)),
    ]
    rows += [
        (12, f"{short_text} h"),
        (13, short_text),
        (14, f"{short_text} x y"),
        (15, "again"),
        (15, "again"),
        (None, short_text),
    ]
    docs = documents(spark, rows)
    result = collect_tuples(group_near_duplicates(docs))
    assert [row[2] for row in result] == [
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
        15,
        15,
        None,
    ]
    assert [row[1] for row in result] == [len(shingles(text)) for _, text in rows]
    deduped_df = drop_near_duplicates(docs)
    assert [row[0] for row in collect_tuples(deduped_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
        14,
        15,
        None,
    ]
    assert (
        preserves_input_columns(deduped_df, docs)
        and group_near_duplicates(documents(spark, [])).isEmpty()
    )


@pytest.mark.parametrize("shape", ["path", "ordered path", "star", "sparse"])
def test_contraction_converges_quickly_without_partition_skew(shape):
    rng, n_partitions = np.random.default_rng(0), 16
    nodes = rng.permutation(3000)
    home_partitions = rng.integers(n_partitions, size=3000)
    edges = initial_edges = {
        "path": np.array([nodes[:-1], nodes[1:]]),
        "ordered path": np.array([np.arange(2999), np.arange(1, 3000)]),
        "star": np.array([nodes, np.full(3000, 7)]),
        "sparse": rng.integers(3000, size=(2, 1700)),
    }[shape]
    edge_partitions = np.tile(rng.integers(n_partitions, size=edges.shape[1]), (2, 1))
    for iteration in range(25):
        rows = np.vstack((edge_partitions[0], edges, home_partitions[edges]))
        partitions = [
            rows[:, (edge_partitions == i).any(axis=0)] for i in range(n_partitions)
        ]
        assert (
            max(part.shape[1] for part in partitions) < 600
            and edges.shape[1] <= initial_edges.shape[1]
        )
        columns = ["partition", "owner", "node", "parent", "node_home", "parent_home"]
        arrow_tables = (
            pa.table([np.full(part.shape[1], n), *part], columns)
            for n, part in enumerate(partitions)
            if part.size
        )
        state = pa.concat_tables(map(contract, arrow_tables)).to_pandas()
        if iteration % 2 and state.settled.all():
            break
        edges = state.query("node != parent")[["node", "parent"]].to_numpy().T
        edge_partitions = home_partitions[edges[[0, 0] if iteration % 2 else [1, 0]]]
    assert iteration < 24
    assert dict(state[state.home][["node", "root"]].to_numpy()) == reference_components(
        set(initial_edges.ravel()), initial_edges.T
    )


def test_connected_components_across_partitions(spark):
    edges = [(i * 7 % 31, (i + 1) * 7 % 31) for i in range(20)] + [(61, 60), (60, 61)]
    result = connected_components(
        table(spark, "a long, b long", [*edges, (3, None), (50, 50)]), links_per_task=6
    )
    assert dict(collect_tuples(result)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_plan_matches_reference_sql(spark, tables):
    expected = run_sql(plans.read_reference_sql("near_duplicate_groups"), tables)
    assert_same_rows(plans.near_duplicate_groups(spark, tables), expected)
