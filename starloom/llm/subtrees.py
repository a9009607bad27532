"""Executor-side steps for a word suffix tree: count prefixes, partition suffixes, build subtrees.

Each suffix starts at a word and is truncated after `depth` words or at the end of its clause.
The first edge from the root is the language, so nodes are never shared across languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from starloom.llm.blocks import (
    PackedStrings,
    byte_class,
    run_start_mask,
    split_batches,
    mix64,
    offsets,
    owners,
)

# Byte classes for clause delimiters and for non-whitespace within a clause.
_CLAUSE_DELIMITER = byte_class(rb"[.,;:!?\x0A-\x0D]")
_NOT_SPACE = byte_class(rb"[^\x20\x09]")
_SPACE, _NOTHING = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
_BLOCK_BYTES = 1 << 21
EXTENDED = -1


@dataclass(frozen=True)
class Partitioning:
    """A mapping from each prefix to the group that builds its subtree.

    Prefixes are identified by hash slot. `groups[d, slot]` is the group for the slot's prefixes of
    `d + 1` words, or `EXTENDED` if they are too frequent and must be split by the next word. Groups
    starting at `firsts[d]` hold prefixes of `d + 1` words. Overflow groups, from `firsts[-1]` up to
    `count`, share the suffixes that are too frequent even at full depth.
    """

    groups: np.ndarray
    firsts: np.ndarray
    count: int

    @classmethod
    def within(cls, budget: int, weights: np.ndarray) -> Partitioning:
        """Bin-pack slots into groups of weight at most `budget`. `weights` has a row per depth."""
        # Slots of at most half the budget that start in the same half-budget range fit one group.
        half_budget = max(budget // 2, 1)
        groups = np.empty(weights.shape, np.int32)
        group_offsets = [0]
        for level_groups, level_weights in zip(groups, weights):
            fits = level_weights <= half_budget
            bin_ids = offsets(level_weights * fits)[:-1] // half_budget
            level_groups[:] = np.where(fits, group_offsets[-1] + bin_ids, EXTENDED)
            group_offsets.append(group_offsets[-1] + int(bin_ids[-1]) + 1)
        overflow = int(weights[-1][groups[-1] == EXTENDED].sum())
        return cls(
            groups,
            np.array(group_offsets),
            group_offsets[-1] + overflow // half_budget + 1,
        )

    def group_of(self, hashes: list[np.ndarray], salt: int) -> np.ndarray:
        """Return the group of each suffix, given its prefix `hashes` at each depth."""
        n_overflow_groups = self.count - int(self.firsts[-1])
        slots = self.groups.shape[1]
        group_ids = (
            self.firsts[-1]
            + (_hash_to_slot(hashes[-1], n_overflow_groups) + salt) % n_overflow_groups
        )
        for level_groups, level_hashes in zip(self.groups[::-1], hashes[::-1]):
            prefix_groups = level_groups[_hash_to_slot(level_hashes, slots)]
            group_ids = np.where(prefix_groups == EXTENDED, group_ids, prefix_groups)
        return group_ids

    def prefix_words(self, group: int) -> int:
        """Return the minimum depth at which a group holds every occurrence of its nodes."""
        return int(np.searchsorted(self.firsts, group, "right"))


class _Suffixes:
    """Dictionary-encoded suffixes of a block: `lang` indexes `langs` and `codes` indexes `words`.

    `codes` has one array per depth. Positions past the end of a clause point to the last entry in
    `words`, an empty sentinel.
    """

    def __init__(self, block: pa.RecordBatch, depth: int):
        tokens, bounds = (
            PackedStrings.of(block["bytes"])
            .lower()
            .words(_NOT_SPACE, alone=_CLAUSE_DELIMITER)
        )
        words, codes = tokens.distinct()
        sentinel = len(words)
        codes = np.where(
            words.flags(_CLAUSE_DELIMITER)[words.bounds[:-1]][codes], sentinel, codes
        )
        codes = np.append(
            np.insert(codes, bounds[1:], sentinel),
            np.full(depth, sentinel, codes.dtype),
        )
        starts = np.flatnonzero(codes != sentinel)
        self.codes = [codes[starts]]
        for offset in range(1, depth):
            self.codes.append(
                np.where(self.codes[-1] == sentinel, sentinel, codes[offset:][starts])
            )
        self.words = PackedStrings(
            words.data, np.append(words.bounds, words.bounds[-1])
        )
        self.langs, lang_codes = PackedStrings.of(block["lang"]).distinct()
        self.lang = np.repeat(lang_codes, np.diff(bounds) + 1)[starts]

    def prefix_hashes(self) -> list[np.ndarray]:
        """For each depth, hash every suffix's language and its words up to that depth."""
        word_hashes = self.words.hashes().view(np.uint64)
        hashes = [mix64(self.langs.hashes().view(np.uint64))[self.lang]]
        for codes in self.codes:
            hashes.append(mix64(hashes[-1] + word_hashes[codes]))
        return hashes[1:]

    def merge_equal(self) -> np.ndarray:
        """Deduplicate the suffixes in place and return the occurrence count of each."""
        node_ids = self.lang
        for codes in self.codes:
            edges, node_ids = _find_branches(node_ids, codes, len(self.words))
        distinct_idx = np.empty(len(edges), np.int64)
        distinct_idx[node_ids] = np.arange(len(node_ids))
        self.lang, self.codes = self.lang[distinct_idx], [
            codes[distinct_idx] for codes in self.codes
        ]
        return np.bincount(node_ids)


def weigh_prefixes(
    batches: Iterator[pa.RecordBatch], depth: int, slots: int
) -> Iterator[pa.RecordBatch]:
    """Count the suffixes of texts (`lang`, `bytes`) per `slot`, numbering slots depth by depth."""
    weights = np.zeros((depth, slots), np.int64)
    for block in split_batches(batches, "bytes", _BLOCK_BYTES):
        for level_weights, level_hashes in zip(
            weights, _Suffixes(block, depth).prefix_hashes()
        ):
            np.add.at(level_weights, _hash_to_slot(level_hashes, slots), 1)
    used_slots = np.flatnonzero(weights)
    yield pa.record_batch({"slot": used_slots, "weight": weights.ravel()[used_slots]})


def deal_suffixes(
    batches: Iterator[pa.RecordBatch], partitioning: Broadcast[dict]
) -> Iterator[pa.RecordBatch]:
    """Pack distinct suffixes of texts (`lang`, `bytes`) into a row per block, `group` and `lang`.

    `suffixes` encodes each suffix as `depth` space-terminated words. `counts` holds their
    occurrence counts as 32-bit integers.
    """
    plan = Partitioning(**partitioning.value)
    for block in split_batches(batches, "bytes", _BLOCK_BYTES):
        suffixes = _Suffixes(block, len(plan.groups))
        counts = suffixes.merge_equal()
        groups = plan.group_of(suffixes.prefix_hashes(), salt=int(counts.sum()))
        sort_keys = groups * len(suffixes.langs) + suffixes.lang
        order = pc.sort_indices(pa.array(sort_keys)).to_numpy().view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(sort_keys[order]))
        bounds, words = np.append(run_starts, len(order)), suffixes.words.to_arrow()
        decoded_words = [words.take(codes[order]) for codes in suffixes.codes]
        serialized = PackedStrings.of(
            pc.binary_join_element_wise(*decoded_words, _NOTHING, _SPACE)
        )
        packed_counts = PackedStrings(
            counts[order].astype("<i4").view(np.uint8), 4 * bounds
        )
        yield pa.record_batch(
            {
                "group": groups[order[run_starts]].astype(np.int32),
                "lang": suffixes.langs.to_arrow().take(
                    suffixes.lang[order[run_starts]]
                ),
                "suffixes": PackedStrings(
                    serialized.data, serialized.bounds[bounds]
                ).to_arrow(),
                "counts": packed_counts.to_arrow(),
            }
        )


def count_phrases(
    batches: Iterator[pa.RecordBatch], partitioning: Broadcast[dict], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Build subtrees from packed suffix rows sorted by group, and yield each node with its `count`.

    Nodes above the group's prefix depth also have leaves in other groups, so their partial counts
    are always emitted. Other nodes are emitted only if their count is at least `min_count`.
    """
    plan = Partitioning(**partitioning.value)
    for group, slices in groupby(_split_by_group(batches), key=itemgetter(0)):
        tree = _Subtrees(
            pa.concat_batches([batch for _, batch in slices]), len(plan.groups)
        )
        for depth, totals in enumerate(tree.totals):
            threshold = min_count if depth >= plan.prefix_words(group) else 1
            yield tree.phrases(depth, np.flatnonzero(totals >= threshold))


class _Subtrees:
    """The suffix tree for one group, stored level by level. Level 0 holds the languages.

    For each node, `parents` indexes the previous level, `edges` indexes `words`, and `totals` sums
    the occurrence counts of all descendant leaves.
    """

    def __init__(self, batch: pa.RecordBatch, depth: int):
        text = PackedStrings.of(batch["suffixes"]).data
        counts = PackedStrings.of(batch["counts"])
        without_last_space = PackedStrings(
            text, np.array([0, len(text) - 1])
        ).to_arrow()
        self.words, codes = PackedStrings.of(
            pc.split_pattern(without_last_space, " ").values
        ).distinct()
        self.langs, lang_codes = PackedStrings.of(batch["lang"]).distinct()
        node_ids = lang_codes[owners(counts.bounds // 4)]
        self.parents = []
        self.edges = []
        for level in range(depth):
            branches, node_ids = _find_branches(
                node_ids, codes[level::depth], len(self.words)
            )
            parents, edges = np.divmod(branches, len(self.words))
            self.parents.append(parents)
            self.edges.append(edges)
        self.totals = [_sum_by_node(node_ids, counts.data.view("<i4").astype(np.int64))]
        for parents in reversed(self.parents):
            self.totals.insert(0, _sum_by_node(parents, self.totals[0]))

    def phrases(self, depth: int, node_ids: np.ndarray) -> pa.RecordBatch:
        """Decode nodes at one depth into phrases, skipping end-of-clause sentinels."""
        if depth:
            node_ids = node_ids[self.words.lengths[self.edges[depth - 1][node_ids]] > 0]
        counts, path = self.totals[depth][node_ids], []
        for level in reversed(range(depth)):
            path.insert(0, self.words.to_arrow().take(self.edges[level][node_ids]))
            node_ids = self.parents[level][node_ids]
        path = path or [pa.repeat(_NOTHING, len(node_ids))]
        return pa.record_batch(
            {
                "lang": self.langs.to_arrow().take(node_ids),
                "phrase": pc.binary_join_element_wise(*path, _SPACE),
                "n_words": np.full(len(node_ids), depth, np.int32),
                "count": counts,
            }
        )


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(groups)), len(batch)]
        ):
            yield groups[start], batch.slice(start, end - start)


def _find_branches(
    node_ids: np.ndarray, codes: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct branches (`node_id * vocab_size + code`) and each suffix's branch index."""
    branches = pa.array(
        node_ids.astype(np.int64) * vocab_size + codes
    ).dictionary_encode()
    return branches.dictionary.to_numpy(), branches.indices.to_numpy()


def _sum_by_node(node_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.zeros(node_ids.max() + 1, np.int64)
    np.add.at(totals, node_ids, counts)
    return totals


def _hash_to_slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Scale the upper 32 bits of each hash to the range [0, `slots`)."""
    return ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).view(
        np.int64
    )
