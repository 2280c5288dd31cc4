"""Distributed connected components. Neither the graph nor any node's neighbourhood has to fit in a single task.

Large-star and small-star steps alternate (Kiveris et al., 2014), so the edge count never grows. Every node is hashed
to a home partition. Each partition computes its local components, links every node to the smallest connected node with
the same home partition, and links only those nodes to the component's minimum. This keeps a giant component spread
across partitions and avoids skew (Park, Park, Myaeng and Kang, 2016).
"""

from __future__ import annotations

import math
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.scratch import materialize

EDGES_PER_TASK = 500_000

_STATE_SCHEMA = "node long, parent long, root long, home boolean, settled boolean"


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while len(unmerged_edges := np.flatnonzero(root[src] != root[dst])):
        src = root[src[unmerged_edges]]
        dst = root[dst[unmerged_edges]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _reassign_parents(
    src: np.ndarray, dst: np.ndarray, is_owned: np.ndarray, home_partitions: np.ndarray
) -> np.ndarray:
    """Compute a new parent for every node, replacing the edges this partition owns.

    If an edge owned by another partition connects a local component to a smaller node, the component is attached to
    that node. Only the local endpoint of that edge, the bridge node, needs no new edge.
    """
    num_nodes = len(home_partitions)
    node_indices = np.arange(len(home_partitions))
    root = local_connected_components(src[is_owned], dst[is_owned], num_nodes)
    min_external_edges = np.full(num_nodes, num_nodes * num_nodes)
    np.minimum.at(
        min_external_edges,
        root[src[~is_owned]],
        dst[~is_owned] * num_nodes + src[~is_owned],
    )
    external_node, bridge_node = np.divmod(min_external_edges[root], num_nodes)

    _, group_roots, group_ids = np.unique(
        root * (home_partitions.max() + 1) + home_partitions,
        return_index=True,
        return_inverse=True,
    )
    parent = group_roots[group_ids]
    parent[group_roots] = np.minimum(root, external_node)[group_roots]
    return np.where(
        (external_node < root) & (bridge_node == node_indices), node_indices, parent
    )


def contract(links: pa.Table) -> pa.Table:
    """Run one contraction step on a partition's edges and return one row per node.

    A partition has converged (`settled`) if the smaller endpoint of every cross-partition edge is a root. Once all
    partitions have converged, each having seen all edges of its nodes, both endpoints of every edge share a root.
    """
    endpoints, home_partitions = (
        np.concatenate([links[name].to_numpy() for name in names])
        for names in (("node", "parent"), ("node_home", "parent_home"))
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    (src, dst), home_partitions, partition = (
        node_indices.reshape(2, -1),
        home_partitions[first_indices],
        links["partition"][0].as_py(),
    )
    root = local_connected_components(src, dst, len(nodes))
    min_endpoints = np.minimum(src, dst)[home_partitions[src] != home_partitions[dst]]
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[
                _reassign_parents(
                    src, dst, links["owner"].to_numpy() == partition, home_partitions
                )
            ],
            "root": nodes[root],
            "home": home_partitions == partition,
            "settled": np.full(
                len(nodes), (root[min_endpoints] == min_endpoints).all()
            ),
        }
    )


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `doc_id` and `component_id` (the smallest reachable id) for every id in a materialized two-column edge list.

    Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are ignored. Each step is
    materialized, so losing an executor recomputes at most that step.
    """
    links = links.toDF("node", "parent").filter("node != parent")
    num_partitions = max(math.ceil(links.count() / links_per_task), 1)
    home_columns = {
        f"{endpoint}_home": F.pmod(F.xxhash64(endpoint), num_partitions)
        for endpoint in ("node", "parent")
    }
    # Each step is a pair: the partition that owns an edge, and a partition that also receives it. The first step
    # distributes edges evenly, which splits up the neighbourhoods of high-degree nodes.
    initial_step = (F.pmod(F.xxhash64("node", "parent"), num_partitions),) * 2
    large_star = (F.col("parent_home"), F.col("node_home"))
    small_star = (F.col("node_home"),) * 2
    for step in chain([initial_step], cycle([large_star, small_star])):
        routing_columns = {
            "owner": step[0],
            "partition": F.explode(F.array_distinct(F.array(*step))),
        }
        grouped_edges = (
            links.withColumns(home_columns)
            .withColumns(routing_columns)
            .groupBy("partition")
        )
        state = materialize(
            grouped_edges.applyInArrow(contract, _STATE_SCHEMA), "links"
        )
        if (step is large_star or num_partitions == 1) and state.filter(
            "NOT settled"
        ).count() == 0:
            return state.filter("home").selectExpr(
                "node AS doc_id", "root AS component_id"
            )
        links = state.filter("node != parent").select("node", "parent")
