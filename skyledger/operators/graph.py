"""Connected components and reachability in few passes, even for graphs with long paths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, stage

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with its ``component`` (minimum node id).

    Each pass computes components locally within each partition. A node that appears in several
    partitions links their components, and only those cross-partition edges go to the next pass.
    When nearby nodes have nearby ids, as with sky positions, very few remain after the first pass.
    """
    root_mappings = []
    remaining = stage(edges.select("a", "b"))
    while remaining.n_rows > EDGES_PER_TASK:
        n_tasks = math.ceil(remaining.n_rows / EDGES_PER_TASK)
        local_labels = checkpoint(
            _label_partitions(remaining.rows.repartitionByRange(n_tasks, "a", "b"))
        )
        node_roots = aggregate(local_labels, ["node"], root="min(component)")
        cross_edges = local_labels.join(node_roots, "node").filter("component != root")
        remaining = stage(
            cross_edges.selectExpr("root AS a", "component AS b").distinct()
        )
        root_mappings.append(node_roots)

    labels = _label_partitions(remaining.rows.coalesce(1))
    for node_roots in reversed(root_mappings):
        relabelled = lookup_join(
            node_roots, labels.withColumnRenamed("node", "root"), ["root"]
        )
        labels = relabelled.selectExpr("node", "coalesce(component, root) AS component")
    return labels


def _label_partitions(edges: DataFrame) -> DataFrame:
    """Compute connected components independently within each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_partition(batches):
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.mapInArrow(label_partition, "node bigint, component bigint")


def reachability(edges: DataFrame, by_longest_path: bool = False) -> DataFrame:
    """Return the transitive closure of directed edges ``(origin, target)``, with path ``depth``.

    Uses path doubling: once all paths of up to ``d`` hops are known, each new shortest path of up
    to ``2d`` hops is a path of exactly ``d`` hops followed by a known one, so each pass doubles the
    depth covered. The same holds for longest paths, provided that the graph is acyclic.
    """
    depth_sql = "max(depth)" if by_longest_path else "min(depth)"
    direct_paths = edges.filter("origin != target").selectExpr(
        "origin", "target", "1 AS depth"
    )
    max_depth = 1
    paths = stage(direct_paths.distinct(), n_longest="count(*)")
    while paths.metrics["n_longest"]:
        frontier = paths.rows.filter(f"depth = {max_depth}").selectExpr(
            "origin", "target AS via"
        )
        suffixes = paths.reduced_to(paths.rows.withColumnRenamed("origin", "via"))
        extended_paths = (
            lookup_join(frontier, suffixes, ["via"], "inner")
            .filter("origin != target")
            .selectExpr("origin", "target", f"depth + {max_depth} AS depth")
        )
        max_depth *= 2
        merged_paths = aggregate(
            paths.rows.union(extended_paths), ["origin", "target"], depth=depth_sql
        )
        paths = stage(merged_paths, n_longest=f"count_if(depth = {max_depth})")
    return paths.rows
