"""A hierarchical softmax tree that predicts a token in a few decisions for any vocabulary size.

Leaves are partitioned into classes of roughly equal total frequency, and each class is a complete
binary tree. A frequent token gets its own class, while a rare one may be a dozen levels deep.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starloom.llm.blocks import offsets, owners


class Paths(NamedTuple):
    """The internal nodes (`forks`) on each leaf's path, concatenated and delimited by `bounds`.

    `signs` is 1 for a right branch and -1 for a left branch. `log_odds` is the count-based prior
    log-odds of branching right.
    """

    bounds: np.ndarray
    owners: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray


class TokenTree:
    """A tree built from positive leaf counts. Paths are shortest for counts in descending order.

    A class of m leaves uses binary heap indexing: internal nodes 1 to m - 1, then leaves in order.
    """

    def __init__(self, counts: np.ndarray, n_classes: int):
        self.bounds = _balanced_class_bounds(counts, n_classes)
        self.class_of = owners(self.bounds)
        class_starts = self.bounds[self.class_of]
        class_sizes = np.diff(self.bounds)[self.class_of]
        nodes = np.arange(len(counts)) - class_starts + class_sizes
        # Store each leaf's path metadata contiguously so that it takes a single memory fetch.
        metadata = [np.frexp(nodes)[1] - 1, nodes, class_starts, np.zeros_like(nodes)]
        self._leaves = np.stack(metadata, axis=1).astype(np.int32)
        class_log_odds = [
            _log_odds(counts[start:end]) for start, end in pairwise(self.bounds)
        ]
        self._log_odds = np.concatenate(class_log_odds, dtype=np.float32)

    def paths(self, leaves: np.ndarray) -> Paths:
        """Return the path from each leaf up to the root of its class."""
        metadata = self._leaves.take(leaves, axis=0)
        depths = metadata[:, 0].astype(np.int64)
        bounds = offsets(depths)
        path_ids = np.arange(len(leaves)).repeat(depths)
        metadata[:, 3] = bounds[:-1]
        _, leaf_nodes, class_starts, path_starts = metadata.take(
            path_ids, axis=0
        ).T.copy()
        nodes = leaf_nodes >> np.arange(len(path_ids), dtype=np.int32) - path_starts
        parents = class_starts + (nodes >> 1)
        signs = (nodes & 1).astype(np.float32) * 2 - 1
        return Paths(bounds, path_ids, parents, signs, self._log_odds.take(parents))


def _balanced_class_bounds(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Return boundaries that give each class a roughly equal share of the remaining counts.

    Each class gets at least one leaf until the leaves run out.
    """
    prefix_sums, bounds = offsets(counts), [0]
    for remaining in range(n_classes, 1, -1):
        start = bounds[-1]
        target = (prefix_sums[-1] - prefix_sums[start]) // remaining
        end = min(
            prefix_sums.searchsorted(prefix_sums[start] + target, "right") - 1,
            len(counts) - remaining + 1,
        )
        bounds.append(min(max(end, start + 1), len(counts)))
    return np.array([*bounds, len(counts)])


def _log_odds(counts: np.ndarray) -> np.ndarray:
    log_odds = np.zeros(len(counts))
    high = len(counts)
    subtree_counts = np.concatenate([log_odds, counts])
    while high > 1:
        low = (high + 1) // 2
        subtree_counts[low:high] = (
            subtree_counts[2 * low : 2 * high].reshape(-1, 2).sum(axis=1)
        )
        high = low
    log_odds[1:] = np.log(subtree_counts[3::2] / subtree_counts[2::2])
    return log_odds
