"""Connected components by iterative graph contraction.

Each task finds the components of its local edges and assigns each one a root. When a node gets
different roots in different tasks, those roots are linked, and the links form the next, smaller
graph. Roots are chosen in hash order, so the graph shrinks by a constant factor per iteration even
on a long path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.operators.batches import chunks
from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin

# Fibonacci hashing multiplier (2**64 divided by the golden ratio), which spreads integers evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for undirected edges given as bigint columns `a` and `b`.

    Each component is labelled with one of its node IDs. Nodes without an edge are omitted.
    """
    capacity = max(settings.get_rows_per_task(edges.sparkSession), 2)
    parent_mappings = []
    local_roots = _contract_edges(edges, capacity, seed=0)
    while True:
        parent_mappings.append(
            local_roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        root_edges = _build_root_edges(local_roots)
        num_partitions = math.ceil(root_edges.count() / capacity)
        if num_partitions == 0:
            break
        # Range partitioning co-locates a node's edges but still splits a high-degree node that is
        # too large for one task.
        partitioned = (
            root_edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else root_edges.coalesce(1)
        )
        local_roots = _contract_edges(partitioned, 2 * capacity, len(parent_mappings))
        if num_partitions == 1:
            parent_mappings.append(local_roots.withColumnRenamed("root", "component"))
            break

    labels = parent_mappings.pop()
    while parent_mappings:
        parent_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_top")
        )
        joined = lookup_join(
            parent_mappings.pop(), parent_labels, ["component"], "node", "left"
        )
        labels = pin(
            joined.select("node", F.coalesce("_top", "component").alias("component"))
        )
    return labels


def _contract_edges(edges: DataFrame, capacity: int, seed: int) -> DataFrame:
    merge = partial(_merge_batches, capacity=capacity, seed=seed)
    return pin(edges.select("a", "b").mapInArrow(merge, "node bigint, root bigint"))


def _build_root_edges(local_roots: DataFrame) -> DataFrame:
    """Return edges in both directions between roots that share a node."""
    min_root = F.min("root").over(Window.partitionBy("node"))
    root_pairs = local_roots.withColumn("first", min_root).filter(
        F.col("root") != F.col("first")
    )
    symmetric_edges = F.stack(F.lit(2), "root", "first", "first", "root").alias(
        "a", "b"
    )
    return pin(root_pairs.select(symmetric_edges).distinct())


def _merge_batches(
    batches: Iterable[pa.RecordBatch], capacity: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, capacity):
        yield _find_local_components(
            np.stack([column.to_numpy() for column in chunk.columns]), seed
        )


def _find_local_components(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Run union-find on a 2-by-n edge array and return each node with its local root."""
    endpoints = edges.ravel()
    hashes = (endpoints.astype(np.uint64) + np.uint64(seed)) * _HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    a, b = inverse.reshape(2, -1)

    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
