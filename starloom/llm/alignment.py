"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

import numpy as np


def common_subsequence(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks marking the elements of one LCS in two numeric sequences."""
    mask_a = np.zeros(len(a), bool)
    mask_b = np.zeros(len(b), bool)
    common_values = set(a.tolist()).intersection(b.tolist())
    stack = [
        tuple(
            np.flatnonzero([x in common_values for x in seq.tolist()]) for seq in (a, b)
        )
    ]
    while common_values and stack:
        i, j = stack.pop()
        # Strip the common prefix, then the common suffix; both are always part of an LCS.
        for _ in range(2):
            min_len = min(len(i), len(j))
            prefix_len = np.argmin(np.append(a[i[:min_len]] == b[j[:min_len]], False))
            mask_a[i[:prefix_len]] = mask_b[j[:prefix_len]] = True
            i, j = i[prefix_len:][::-1], j[prefix_len:][::-1]
        if len(i) == 1 and len(match_indices := j[b[j] == a[i]]):
            mask_a[i] = mask_b[match_indices[0]] = True
        elif len(i) > 1 and len(j):
            mid = len(i) // 2
            suffix_lengths = _lcs_lengths(a[i[mid:]][::-1], b[j][::-1])[::-1]
            split = np.argmax(_lcs_lengths(a[i[:mid]], b[j]) + suffix_lengths)
            stack += [(i[:mid], j[:split]), (i[mid:], j[split:])]
    return mask_a, mask_b


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the LCS length between `a` and each prefix of `b`."""
    row = np.zeros(len(b) + 1, np.int32)
    for value in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == value)))
    return row
