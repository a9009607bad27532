"""A suffix array over the words of one shard of training text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from starloom.llm.blocks import run_start_mask, concat_ranges

# Terminates every text. It never matches any token, including itself.
SENTINEL = -1

# (match length, start positions of the matching query suffixes, lower bounds, upper bounds)
Matches = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def tokens_per_key(vocab_size: int) -> int:
    """Return how many tokens fit in one 64-bit key for the given vocabulary size."""
    return 63 // max(vocab_size.bit_length(), 1)


def _pack_sort_keys(tokens: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Pack the first `length` tokens of each suffix into a sort key, stopping at a sentinel."""
    keys = np.zeros(len(tokens), np.int64)
    not_sentinel = tokens[:-1] != SENTINEL
    for shift in range(0, length * bits, bits):
        keys[:-1] = (
            np.left_shift(tokens[:-1] + 1, shift, dtype=np.int64) | keys[1:]
        ) * not_sentinel
    return keys


class SortedQueries:
    """The query suffixes selected by `mask`, sorted by their first `length` tokens.

    Queries are sorted once for all shards. Suffixes with the same prefix share one search per
    shard, and searching in ascending order improves cache locality. Suffixes shorter than `length`
    are excluded.
    """

    def __init__(
        self, tokens: np.ndarray, mask: np.ndarray, length: int, vocab_size: int
    ):
        self.tokens = tokens
        self.length = length
        self.bits = vocab_size.bit_length()
        keys = _pack_sort_keys(tokens, length, self.bits)
        starts = np.flatnonzero(mask & (keys % (1 << self.bits) > 0)).astype(np.int32)
        keys = keys[starts]
        self.starts = starts[keys.argsort()]
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        self.keys = keys[run_starts]
        self.bounds = np.append(run_starts, len(keys)).astype(np.int32)


class SuffixArray:
    """A suffix array over sentinel-terminated tokens, sorted to a depth of `depth` tokens.

    It is built by prefix doubling, sorting only the groups that are still tied (Larsson and
    Sadakane, "Faster suffix sorting", 2007).
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens, size = tokens, len(tokens)
        self.order = (
            np.sort(tokens.astype(np.int64) << 32 | np.arange(size)) & 0xFFFFFFFF
        )
        first_tokens = tokens[self.order]
        is_group_start = run_start_mask(first_tokens) | (first_tokens == SENTINEL)
        tied = np.arange(size)
        rank, sorted_depth = np.empty(size, np.int64), 1
        while len(tied) and sorted_depth < depth:
            rank[self.order[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
            suffixes = self.order[tied]
            keys = rank[suffixes] * size + rank[suffixes + sorted_depth]
            sort_order = np.argsort(keys)
            self.order[tied], is_group_start = suffixes[sort_order], run_start_mask(
                keys[sort_order]
            )
            sorted_depth *= 2

    def search(
        self, queries: np.ndarray, prune_after: float = math.inf
    ) -> Iterator[Matches]:
        """Binary-search all suffixes of a sentinel-terminated query array, one token at a time.

        Yields each match length with the start positions of the query suffixes that still match,
        and for each suffix the range `order[low:high]` that holds its occurrences.

        Beyond length `prune_after`, a suffix is pruned if all its occurrences are contained in
        those of the preceding suffix. A long match is then extended once rather than once per word.
        """
        starts = np.flatnonzero(queries != SENTINEL)
        # Suffixes that begin with the same token share their first search.
        token_bounds = np.searchsorted(
            self.tokens[self.order], np.arange(queries.max(initial=0) + 2)
        )
        low = token_bounds[queries[starts]]
        high = token_bounds[queries[starts] + 1]
        return self._follow(queries, (1, starts, low, high), prune_after)

    def search_sorted(
        self, queries: SortedQueries, prune_after: float = math.inf
    ) -> Iterator[Matches]:
        """Like `search`, but start by matching the first `queries.length` tokens in one step."""
        keys = _pack_sort_keys(self.tokens, queries.length, queries.bits)[self.order]
        low = keys.searchsorted(queries.keys)
        matched = np.flatnonzero(keys.take(low, mode="clip") == queries.keys)
        low = low[matched]
        high = keys.searchsorted(queries.keys[matched], "right")
        group_sizes = queries.bounds[matched + 1] - queries.bounds[matched]
        starts = queries.starts[concat_ranges(queries.bounds[matched], group_sizes)]
        sort_order = starts.argsort()
        low = low.repeat(group_sizes)[sort_order]
        high = high.repeat(group_sizes)[sort_order]
        matches = queries.length, starts[sort_order], low, high
        return self._follow(queries.tokens, matches, max(prune_after, queries.length))

    def _follow(
        self, queries: np.ndarray, matches: Matches, prune_after: float
    ) -> Iterator[Matches]:
        length, starts, low, high = matches
        targets, prev_counts = queries[starts], None
        while (active := (low < high) & (targets != SENTINEL)).any():
            if length > prune_after:
                follows_match = active[:-1] & (np.diff(starts) == 1)
                active[1:] &= ~(follows_match & ((high - low)[:-1] == prev_counts[1:]))
            starts = starts[active]
            low = low[active]
            high = high[active]
            yield length, starts, low, high
            targets = queries[starts + length]
            prev_counts = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            length += 1

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below_target = self.tokens[self.order[mid] + offset] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low
