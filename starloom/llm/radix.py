"""Executor-side routines for finding repeated windows: bucket suffixes, then sort each bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.blocks import (
    PackedStrings,
    run_start_mask,
    split_batches,
    concat_ranges,
)

_STRIDE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_DIGIT_BYTES = 8
_SUFFIXES_PER_SORT = 1 << 17


def bucket_runs(
    batches: Iterator[pa.RecordBatch], window: int, spread: int
) -> Iterator[pa.RecordBatch]:
    """Split texts (`owner`, `bytes`) into runs of consecutive suffixes that share a bucket.

    The first `window` bytes of a suffix contain `spread` overlapping k-grams. The suffix's anchor
    (minimizer) is the first k-gram with the lowest hash, and that hash is its `bucket`. Each run
    has a `start` byte offset, a count of `suffixes`, and a count of distinct `anchors`.
    """
    chunk_size = _STRIDE + window
    powers = np.cumprod(np.full(chunk_size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(chunk_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)

    def compute_rolling_hashes(chunk: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        k = window - spread + 1
        return (prefix_sums[k:] - prefix_sums[:-k]) * inverse_powers[
            : len(prefix_sums) - k
        ]

    for block in split_batches(batches, "bytes"):
        texts, runs = PackedStrings.of(block["bytes"]), []
        split_points = np.union1d(texts.bounds, texts.bounds - window + 1)
        for chunk_start in range(0, len(texts.data) - window + 1, _STRIDE):
            hashes = compute_rolling_hashes(
                texts.data[chunk_start : chunk_start + chunk_size - 1]
            )
            anchors = _minimiser_indices(hashes, spread)
            is_run_start = run_start_mask(anchors)
            low, high = np.searchsorted(
                split_points, [chunk_start, chunk_start + len(anchors)]
            )
            is_run_start[split_points[low:high] - chunk_start] = True
            starts = np.flatnonzero(is_run_start)
            sizes = np.diff(starts, append=len(anchors))
            runs.append(
                np.stack(
                    [
                        chunk_start + starts,
                        sizes,
                        hashes[anchors[starts]].view(np.int64),
                    ]
                )
            )
        if runs:
            yield _merge_adjacent_runs(
                block["owner"], texts.bounds, window, *np.hstack(runs)
            )


def _minimiser_indices(hashes: np.ndarray, spread: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `spread` hashes, comparing high bits."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < spread:
        step = min(width, spread - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & index_mask).view(np.int64)


def _merge_adjacent_runs(
    owner: pa.Array,
    bounds: np.ndarray,
    window: int,
    starts: np.ndarray,
    sizes: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    """Drop runs that cross a text boundary and merge adjacent runs in the same bucket.

    Periodic text has a new anchor in every period. Its runs are merged up to one window's length.
    """
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + window <= bounds[text_ids + 1]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    buckets = buckets[in_bounds]
    is_run_start = run_start_mask(buckets) | run_start_mask(text_ids)
    is_run_start |= run_start_mask(
        (starts - np.maximum.accumulate(starts * is_run_start)) // window
    )
    first_idx = np.flatnonzero(is_run_start)
    return pa.record_batch(
        {
            "owner": owner.take(text_ids[first_idx]),
            "bucket": buckets[first_idx],
            "start": (starts - bounds[text_ids])[first_idx].astype(np.int32),
            "suffixes": np.add.reduceat(sizes, first_idx).astype(np.int32),
            "anchors": np.diff(first_idx, append=len(is_run_start)).astype(np.int32),
        }
    )


def sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in buckets of `segments` (`owner`, `start`, `bytes`).

    Every window of a duplicate segment is a repeat. Only one copy is included in the sort, and only
    if its bucket also contains a segment with no duplicates.
    """
    for block in split_batches(batches, "suffixes", _SUFFIXES_PER_SORT):
        segments = block["segments"].flatten()
        buckets = pc.list_parent_indices(block["segments"]).to_numpy()
        codes = segments.field("bytes").dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(codes)[codes] > 1
        duplicates = segments.filter(is_duplicate)
        yield _build_run_batch(
            duplicates,
            0,
            pc.binary_length(duplicates.field("bytes")).to_numpy() - window + 1,
        )

        distinct_idx = np.sort(np.unique(codes, return_index=True)[1])
        candidate_idx = distinct_idx[
            np.isin(buckets[distinct_idx], buckets[~is_duplicate])
        ]
        if len(candidate_idx):
            match_idx, offsets, sizes = _find_tied_runs(
                segments.take(candidate_idx), buckets[candidate_idx], window
            )
            tied_idx = candidate_idx[match_idx]
            yield _build_run_batch(segments.take(tied_idx), offsets, sizes).filter(
                ~is_duplicate[tied_idx]
            )


def _find_tied_runs(
    segments: pa.StructArray, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and length of each run of suffixes tied within a bucket."""
    texts = PackedStrings.of(segments.field("bytes"))
    counts = texts.lengths - window + 1
    suffixes = concat_ranges(texts.bounds[:-1], counts)
    is_group_start = run_start_mask(np.repeat(buckets, counts))
    tied = np.sort(find_tied_suffixes(texts.data, suffixes, is_group_start, window))
    segment_ids = np.searchsorted(texts.bounds, tied, "right") - 1
    first_idx = np.flatnonzero(
        run_start_mask(tied - np.arange(len(tied))) | run_start_mask(segment_ids)
    )
    return (
        segment_ids[first_idx],
        (tied - texts.bounds[segment_ids])[first_idx],
        np.diff(first_idx, append=len(tied)),
    )


def _build_run_batch(
    segments: pa.StructArray, offsets: np.ndarray | int, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "owner": segments.field("owner"),
            "start": (segments.field("start").to_numpy() + offsets).astype(np.int32),
            "suffixes": sizes.astype(np.int32),
        }
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort suffixes by their first `depth` bytes and return those that are still tied.

    `is_group_start` marks the first suffix of each group. Each pass reads the next digit of every
    suffix, most significant first, sorts the groups whose digits differ, and drops singleton
    groups. The result is in suffix order within each input group.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = is_group_start.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:].take(suffixes)
        if (excess_bytes := offset + _DIGIT_BYTES - depth) > 0:
            digits >>= np.uint64(8 * excess_bytes)
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups_to_sort = np.unique(
            np.searchsorted(
                bounds, np.flatnonzero(run_start_mask(digits) & ~is_group_start)
            )
            - 1
        )
        sizes = bounds[groups_to_sort + 1] - bounds[groups_to_sort]
        positions = concat_ranges(bounds[groups_to_sort], sizes)
        order = positions[
            np.lexsort((digits[positions], np.repeat(groups_to_sort, sizes)))
        ]
        suffixes[positions] = suffixes[order]
        is_group_start[positions] |= run_start_mask(digits[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
        if not len(suffixes):
            break
    return suffixes
