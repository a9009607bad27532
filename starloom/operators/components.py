"""Connected components by iterative graph contraction.

In each iteration, every node selects the nearby node with the lowest random priority as its leader,
and the edges between different leaders form the next, smaller graph. This shrinks any graph by a
constant factor on average, so the iteration count is logarithmic even for one long chain
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Here a node
considers all nodes reachable through edges in the same task, so small components converge in a
single iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import (
    SALT,
    find_hot_keys,
    hot_keys_of_sample,
    lookup,
    with_salt,
)
from starloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_IN_MEMORY = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its `component` (the lowest node id in it) and the component's `size`.

    `nodes` has one column of distinct ids. `edges` has two columns of those ids and is undirected.
    """
    id_col = nodes.columns[0]
    leader_mappings = []
    edges = _distinct_edges(edges.toDF("a", "b"))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = _distinct_edges(_contract_edges(edges, leader_mappings[-1]))

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup(
            leaders, roots.toDF("leader", "root"), "leader", spread_by="node"
        )
        roots = materialize(
            joined.select("node", F.coalesce("root", "leader").alias("leader"))
        )
    component_stats = roots.groupBy("leader").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    labelled_nodes = lookup(roots, component_stats, "leader", "inner", spread_by="node")
    return nodes.join(
        labelled_nodes.withColumnRenamed("node", id_col), id_col, "left"
    ).select(
        id_col,
        F.coalesce("lowest", id_col).alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter("a < b").distinct())


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for join_key, other_key in ("ab", "ba"):
        leader_lookup = leaders.toDF(join_key, f"leader_of_{join_key}")
        hot_keys = find_hot_keys(edges, join_key, leader_lookup)
        joined = lookup(
            joined, leader_lookup, join_key, "inner", spread_by=other_key, hot=hot_keys
        )
    return joined.select("leader_of_a", "leader_of_b").toDF("a", "b")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col).alias(f"priority_of_{node_col}")

    symmetric_edges = edges.union(edges.select("b", "a"))
    candidates = (
        _partition_by_node(symmetric_edges)
        .select("a", "b", priority("a"), priority("b"))
        .mapInArrow(_propose_leaders, edges.toDF("node", "leader").schema)
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", priority("leader")).alias("leader")
    )


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Repartition edges by node `a`, using exact degrees so every high-degree node is salted."""
    return with_salt(edges, "a", hot_keys_of_sample(edges, "a"), "b").repartition(
        "a", SALT
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
            yield _find_local_leaders(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_leaders(pa.concat_batches(buffer))


def _find_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value reachable through these edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["priority_of_a"], edges["priority_of_b"]])
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[codes], 2)
    nodes = endpoints.dictionary.take(priority_order)
    leaders = nodes.take(label_components(a, b, len(nodes)))
    return pa.record_batch({"node": nodes, "leader": leaders})


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with their component's lowest node, given edges `a`-`b`."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
