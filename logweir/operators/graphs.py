"""Join-based graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to the shared work folder, so losing an executor only requires
recomputing part of one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.functions.text import let
from logweir.operators.frames import derive, materialize, summarize, union_all

# Trees with up to this many nodes are resolved within a single row.
MAX_SMALL_TREE_NODES = 256

# Number of edges each task contracts, and number of Arrow batches it buffers at a time.
EDGES_PER_TASK = 100_000
_BATCHES_PER_CHUNK = 100


def find_forest_roots(
    nodes: DataFrame, max_small_tree_nodes: int = MAX_SMALL_TREE_NODES
) -> DataFrame:
    """Compute the `root`, `depth` and `orphaned` flag for each (`tree`, `node`, `parent`) row.

    A root is a node whose parent is null or missing from its tree. In the latter case the root and
    its descendants are orphaned. Nodes that cannot reach a root because of a cycle get nulls.

    Nearly all trees are small and need one shuffle. Only large trees need a join per iteration.
    """
    nodes = materialize(nodes)
    tree_sizes = summarize(nodes, ["tree"], size="count(*)")
    large_trees = materialize(
        tree_sizes.where(f"size > {max_small_tree_nodes}").select("tree")
    )
    if large_trees.isEmpty():
        return _find_roots_in_array(nodes)
    return _find_roots_in_array(
        nodes.join(large_trees, "tree", "left_anti")
    ).unionByName(_find_roots_by_joins(nodes.join(large_trees, "tree", "left_semi")))


def _find_roots_in_array(nodes: DataFrame) -> DataFrame:
    """Run pointer jumping over an array. `links` holds 1-based parent positions, 0 if missing."""
    trees = summarize(nodes, ["tree"], members="collect_list(struct(node, parent))")
    parent_positions = "transform(members, m -> int(array_position(names, m.parent)))"
    linked_trees = derive(trees, links=let("names", "members.node", parent_positions))
    paths_expr = """aggregate(
        sequence(0, int(log2(size(links)))),
        transform(links, (link, i) ->
            struct(if(link > 0, link - 1, i) AS top, if(link > 0, 1, 0) AS depth)),
        (paths, jump) -> transform(paths, p ->
            struct(paths[p.top].top AS top, p.depth + paths[p.top].depth AS depth)))"""
    rows_expr = f"""transform({paths_expr}, (p, i) -> struct(
        members[i].node AS node,
        if(links[p.top] > 0, NULL, members[p.top].node) AS root,
        if(links[p.top] > 0, NULL, p.depth) AS depth,
        if(links[p.top] > 0, NULL, links[p.top] IS NOT NULL) AS orphaned))"""
    return linked_trees.selectExpr("tree", f"inline({rows_expr})")


def _find_roots_by_joins(nodes: DataFrame) -> DataFrame:
    """Run pointer jumping with joins. A path ends at `top` and is resolved once `above` is null."""
    paths = materialize(
        nodes.selectExpr(
            "tree",
            "node",
            "node AS top",
            "0 AS depth",
            "parent AS above",
            "false AS orphaned",
        )
    )
    resolved = [paths.where("above IS NULL")]
    unresolved = paths.where("above IS NOT NULL")
    remaining = unresolved.count()
    prev_remaining = math.inf
    # If an iteration resolves no paths, only cycles and their descendants remain.
    while 0 < remaining < prev_remaining:
        ancestor_paths = union_all([*resolved, unresolved]).selectExpr(
            "tree", "node AS above", "struct(top, depth, above, orphaned) AS rest"
        )
        paths = materialize(
            unresolved.join(ancestor_paths, ["tree", "above"], "left").selectExpr(
                "tree",
                "node",
                "coalesce(rest.top, top) AS top",
                "depth + coalesce(1 + rest.depth, 0) AS depth",
                "rest.above",
                "coalesce(rest.orphaned, true) AS orphaned",
            )
        )
        resolved.append(paths.where("above IS NULL"))
        unresolved = paths.where("above IS NOT NULL")
        remaining, prev_remaining = unresolved.count(), remaining
    rooted_nodes = union_all(resolved).selectExpr(
        "tree", "node", "top AS root", "depth", "orphaned"
    )
    return union_all([rooted_nodes, unresolved.select("tree", "node")])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its component's minimum node, which gets no row of its own.

    Every edge must point from a `node` to a smaller `label`. The large-star and small-star steps
    follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Between rounds,
    each task contracts its local edges, which saves iterations and never increases the edge count.
    """
    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        edges = materialize(
            _contract_within_partitions(
                edges.repartitionByRange(num_partitions, "label", "node")
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _compute_min_labels(edges: DataFrame) -> DataFrame:
    return materialize(summarize(edges, ["node"], least="min(label)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum label, if it has one."""
    min_labels = _compute_min_labels(edges).withColumnRenamed("node", "label")
    return edges.join(min_labels, "label", "left").selectExpr(
        "node", "coalesce(least, label) AS label"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_compute_min_labels(edges), "node")
    return joined.selectExpr(
        "if(label = least, node, label) AS node", "least AS label"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple labels and no label is itself labelled."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, label, false) AS (name, is_node)"
    )
    degrees = summarize(
        endpoints, ["name"], as_node="count_if(is_node)", edges="count(*)"
    )
    return degrees.where("as_node > 0 AND edges > 1").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.chunked_array(
                [batch[column] for column in (0, 1) for batch in chunk]
            )
            node_ids = pc.unique(endpoints).sort()
            nodes, labels = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
            parents = np.arange(len(node_ids))
            while (parents[nodes] != parents[labels]).any():
                node_roots = parents[nodes]
                label_roots = parents[labels]
                np.minimum.at(
                    parents,
                    np.maximum(node_roots, label_roots),
                    np.minimum(node_roots, label_roots),
                )
                while (parents[parents] != parents).any():
                    parents = parents[parents]
            non_roots = np.flatnonzero(parents != np.arange(len(node_ids)))
            yield pa.record_batch(
                {
                    "node": node_ids.take(non_roots),
                    "label": node_ids.take(parents[non_roots]),
                }
            )

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.select("node", "label").mapInArrow(
        contract_edges, f"node {node_type}, label {node_type}"
    )


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length (`hops`) for every reachable (`source`, `target`) pair.

    Each iteration extends the longest paths with all known paths, doubling the distance covered.
    """
    direct_paths = edges.where("source <> target").selectExpr(
        "source", "target", "1 AS hops"
    )
    paths = materialize(direct_paths.distinct())
    max_hops = 1
    while not (frontier := paths.where(f"hops = {max_hops}")).isEmpty():
        extended = (
            frontier.selectExpr("source", "target AS via")
            .join(paths.withColumnRenamed("source", "via"), "via")
            .where("source <> target")
            .selectExpr("source", "target", f"{max_hops} + hops AS hops")
        )
        shortest = summarize(
            paths.unionByName(extended), ["source", "target"], hops="min(hops)"
        )
        paths = materialize(shortest)
        max_hops = 2 * max_hops
    return paths
