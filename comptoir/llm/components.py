"""Cluster near-duplicates as connected components of a graph with long node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.graph import connected_components
from comptoir.operators.joins import join_lookup
from comptoir.sources.scratch import stage

# Maximum edges (16 MB) to contract in a single task; larger graphs use the iterative algorithm.
LINKS_PER_TASK = 1_000_000


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of edges ``a``-``b`` and the minimum node in each one's component.

    The resulting pairs, one per node, have the same connectivity as the input edges.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def lowest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``a``-``b`` with its component's ``lowest`` ``id``.

    ``edges`` is staged before any shuffle, since a retried task may find a different spanning forest.
    """
    edges = stage(edges.filter("a != b").select("a", "b"))
    if edges.count() <= LINKS_PER_TASK:
        labels = edges.coalesce(1).mapInArrow(
            _contract_edges, "node long, component long"
        )
    else:
        labels = connected_components(edges)
    members = stage(labels.join(nodes.select("node", "id"), "node"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("lowest"))
    return join_lookup(members, min_ids, "component").select("node", "lowest")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
