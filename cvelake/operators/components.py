"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of
iterations is logarithmic in the component size, and the edge count never grows.
After each iteration, every task also merges its edges locally, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cvelake.functions.sql import columns
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `node` and `root` (the minimum id in its component) for every non-root node."""
    oriented_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    parent_edges = _merge_within_partitions(
        oriented_edges.filter("node != root").distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = _merge_within_partitions(
            _small_star(stage(_large_star(parent_edges)))
        )
    return parent_edges


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph with 0-based ids."""
    parent = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent of its own."""
    endpoints = parent_edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    role_counts = endpoints.groupBy("id").agg(
        *columns(roles="sum(points) + max(1 - points)")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Connect every node to the minimum neighbour of its root."""
    min_neighbours = (
        parent_edges.groupBy("node")
        .agg(*columns(lowest="min(root)"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(parent_edges, min_neighbours, "root", "node", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Connect every node, and all of its other roots, to its minimum root."""
    min_roots = parent_edges.groupBy("node").agg(*columns(lowest="min(root)"))
    joined = salted_join(parent_edges, min_roots, "node", "root")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _merge_within_partitions(parent_edges: DataFrame) -> DataFrame:
    return stage(parent_edges.mapInArrow(_merge_batches, parent_edges.schema))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges in each chunk of batches with one star per local component."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        ids, endpoint_indices = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = ids[
            local_connected_components(len(ids), *np.split(endpoint_indices, 2))
        ]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
