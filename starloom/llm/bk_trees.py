"""Vectorized construction and search of BK-trees over 64-bit fingerprints.

A tree is stored as three parallel arrays: each node's fingerprint, its parent index, and its edge
label, which is the Hamming distance to its parent. The root comes first and has edge label 0
(Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.blocks import (
    split_batches,
    to_list_array,
    offsets,
    owners,
    concat_ranges,
)
from starloom.operators.components import label_components

BITS = 64
_EDGES_PER_NODE = BITS + 1
_NODE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 19


def build_trees(
    fingerprints: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's parent and edge label, given the root index of its tree.

    All nodes are inserted together, level by level. When several collide on a parent's edge, the
    first becomes the child and the rest move into its subtree. Fingerprints must be unique per tree.
    """
    parents = roots.copy()
    edges = np.zeros(len(roots), np.int64)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        current_parents = parents[pending]
        edges[pending] = np.bitwise_count(
            fingerprints[pending] ^ fingerprints[current_parents]
        )
        slots = current_parents * _EDGES_PER_NODE + edges[pending]
        _, first_idx, slot_idx = np.unique(
            slots, return_index=True, return_inverse=True
        )
        children = pending[first_idx][slot_idx]
        is_pending = children != pending
        pending = pending[is_pending]
        parents[pending] = children[is_pending]
    return parents, edges


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe and node indices for all matches within `radius` in each probe's tree.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees with
    edge labels from d - radius to d + radius.
    """
    slots = parents * _EDGES_PER_NODE + edges
    children = np.argsort(slots)
    slot_offsets = offsets(np.bincount(slots, minlength=len(slots) * _EDGES_PER_NODE))
    probe_idx = np.arange(len(probes))
    node_idx = roots
    matches = [np.zeros((2, 0), np.int64)]
    while len(probe_idx):
        distance = np.bitwise_count(probes[probe_idx] ^ fingerprints[node_idx]).astype(
            np.int64
        )
        is_match = distance <= radius
        matches.append(np.stack([probe_idx[is_match], node_idx[is_match]]))
        starts = slot_offsets[
            node_idx * _EDGES_PER_NODE + np.maximum(distance - radius, 1)
        ]
        counts = (
            slot_offsets[
                node_idx * _EDGES_PER_NODE + np.minimum(distance + radius, BITS) + 1
            ]
            - starts
        )
        probe_idx = np.repeat(probe_idx, counts)
        node_idx = children[concat_ranges(starts, counts)]
    return tuple(np.hstack(matches))


def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a tree from each row's `fingerprints` (length `nodes`), adding `parents` and `edges`."""
    for block in split_batches(batches, "nodes", _NODE_BATCH_SIZE):
        fingerprints, bounds = _flatten_with_offsets(block["fingerprints"])
        roots = bounds[owners(bounds)]
        parents, edges = build_trees(fingerprints.view(np.uint64), roots)
        block = block.append_column(
            "parents", to_list_array((parents - roots).astype(np.int32), bounds)
        )
        yield block.append_column("edges", to_list_array(edges.astype(np.int8), bounds))


def search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its `probes` and yield graph edges (`a`, `b`) connecting matches.

    Each fingerprint gets at most one outgoing edge per block, regardless of how many pairs match.
    """
    for block in split_batches(batches, "comparisons", _COMPARISON_BATCH_SIZE):
        fingerprints, bounds = _flatten_with_offsets(block["fingerprints"])
        probes, probe_bounds = _flatten_with_offsets(block["probes"])
        probe_idx, node_idx = search(
            fingerprints.view(np.uint64),
            _flatten_with_offsets(block["parents"])[0] + bounds[owners(bounds)],
            _flatten_with_offsets(block["edges"])[0],
            probes.view(np.uint64),
            bounds[owners(probe_bounds)],
            radius,
        )
        vertices, vertex_ids = np.unique(
            np.concatenate([probes, fingerprints]), return_inverse=True
        )
        representatives = vertices[
            label_components(
                vertex_ids[probe_idx], vertex_ids[len(probes) + node_idx], len(vertices)
            )
        ]
        needs_edge = representatives != vertices
        yield pa.record_batch(
            {"a": vertices[needs_edge], "b": representatives[needs_edge]}
        )


def _flatten_with_offsets(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(), offsets(column.value_lengths().to_numpy())
