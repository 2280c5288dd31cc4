"""Test approximate nearest-neighbour search against brute-force k-NN."""

import math
from collections import defaultdict

import numpy as np
import pytest
from made_up import stored, with_conflicting_columns
from support import table, collect_tuples

from wickline.llm import plans
from wickline.llm.kmeans_tree import KMeansTree
from wickline.llm.neighbours import VectorIndex, nearest_neighbours


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_knn(points, query_id, k=10):
    ids = [vec_id for vec_id in points if vec_id != query_id]
    distances = np.sqrt(
        np.square(np.array([points[vec_id] for vec_id in ids]) - points[query_id]).sum(
            axis=1
        )
    )
    return [vec_id for _, vec_id in sorted(zip(distances, ids))[:k]]


def recall(result, points, query_ids):
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_tuples(result):
        hits_by_query[query_id].append((score, vec_id))
        assert rank == len(hits_by_query[query_id]) and score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-14
        )
    assert set(hits_by_query) == set(query_ids) and all(
        len(hits) == 10 and hits == sorted(hits) for hits in hits_by_query.values()
    )
    return np.mean(
        [
            vec_id in expected
            for query_id in query_ids
            for expected in [brute_force_knn(points, query_id)]
            for _, vec_id in hits_by_query[query_id]
        ]
    )


def make_clustered_points(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=count)] + rng.normal(
        0, 0.4, (count, 12)
    )
    return points.astype(np.float32).astype(float)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = make_clustered_points(1500)
    tree = KMeansTree.grow(points, 4, 20, 0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, leaf in zip(points[:20], tree.leaves_of(points[:20])):
        order = list(tree.best_bins(point))
        assert order[0] == leaf and sorted(order) == leaves


def test_calibration_increases_leaf_visits_to_meet_target_recall(spark):
    points = dict(enumerate(make_clustered_points(4000).tolist()))
    df = vectors(spark, points.items())
    index = VectorIndex.build(
        df, sample_values=12 * 2500, branching=5, leaf_points=16, cell_rows=300
    )
    queries = index.queries_from(df.filter("vec_id % 25 = 0"))
    low, high = (
        index.calibrate(queries, 10, target, sample_queries=80)
        for target in (0.5, 0.95)
    )
    assert index.vectors.count() == 4000 and high.recall >= 0.95
    assert low.visits < high.visits < len(index.leaf_sizes) / 4
    assert (
        recall(index.search(queries, 10, high.visits), points, range(0, 4000, 25))
        >= 0.92
    )


def test_skewed_leaf_is_split_and_ties_break_by_smallest_id(spark):
    points = {
        vec_id: [1.0] * 12 if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(make_clustered_points(900).tolist())
    }
    df = vectors(spark, points.items())
    index = VectorIndex.build(df, cell_rows=50)
    result = index.search(
        index.queries_from(df.filter("vec_id % 100 = 0")), 10, len(index.tree.children)
    )
    assert (
        max(index.leaf_sizes.values()) >= 300
        and recall(result, points, range(0, 900, 100)) == 1
    )


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(spark):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in (0, 0, 0, *range(1, 500))]
    df = vectors(spark, [*duplicates, (500, [1.0, 2.0])]).repartition(3)
    index = VectorIndex.build(df)
    assert collect_tuples(index.contenders(2), "vec_id") == [
        (0,),
        (0,),
        (0,),
        (1,),
        (2,),
        (500,),
    ]
    result = index.search(
        index.queries_from(df.filter("vec_id IN (0, 499, 500)")), 2, 1
    )
    assert collect_tuples(result, "query_id", "vec_id") == [
        (0, 1),
        (0, 2),
        (499, 0),
        (499, 0),
        (500, 0),
        (500, 0),
    ]


def test_queries_for_hot_cell_are_split_across_tiles(spark):
    points = {
        vec_id: [1.0] * 12 if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(make_clustered_points(900).tolist())
    }
    df = vectors(spark, points.items())
    index = VectorIndex.build(df, cell_rows=20)
    queries = index.queries_from(df)
    queries_per_tile = (
        index.tiles(queries, 10, 2, lane_queries=16)
        .filter("leaf IS NULL")
        .groupBy("tile")
        .count()
    )
    assert max(count for _, count in collect_tuples(queries_per_tile)) < 100
    assert collect_tuples(
        index.search(queries, 10, 2, lane_queries=16)
    ) == collect_tuples(index.search(queries, 10, 2))


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    df = vectors(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    assert collect_tuples(nearest_neighbours(df, df.filter("vec_id != 2"))) == [
        *[(0, 1, 1, 2.0), (0, 2, 2, 2.0)],
        *[(1, 1, 0, 2.0), (1, 2, 0, 2.0), (1, 3, 2, 4.0)],
    ]
    empty_df = vectors(spark, [])
    assert nearest_neighbours(empty_df, vectors(spark, [(1, [1.0])])).isEmpty()
    assert nearest_neighbours(df, empty_df).isEmpty()


def test_plan_meets_target_recall(spark, tables):
    embeddings = stored(tables, "embeddings", "vec_id", "embedding")
    points = {
        vec_id: v
        for vec_id, v in embeddings.items()
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    assert (
        recall(
            plans.embedding_neighbours(spark, tables),
            points,
            [vec_id for vec_id in points if vec_id % 100 == 0],
        )
        >= 0.9
    )
