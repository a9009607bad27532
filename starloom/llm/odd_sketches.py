"""Executor-side MinHash routines that compute shingle sets, signatures and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014) flips one bit of a bitmap for each MinHash sample. Samples that two sets share
cancel in the XOR of their bitmaps, so the Hamming distance reflects only the samples that differ.
More similar sets have fewer collisions among those samples, which makes the estimate more precise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.blocks import (
    PackedStrings,
    run_start_mask,
    split_batches,
    to_list_array,
    mix64,
    offsets,
    concat_ranges,
    segment_sums,
)

NUM_PERMUTATIONS = 288
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# False negative rate allowed for each filter (LSH bands, sketches) at the similarity threshold.
MISS_RATE = 1e-6

_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = _SEEDS.astype(np.uint32) | np.uint32(1)


def rows_per_band(similarity: float) -> int:
    """Return the largest LSH band size that stays within `MISS_RATE` at this similarity."""
    for rows in range(NUM_PERMUTATIONS, 0, -1):
        if (1 - similarity**rows) ** (NUM_PERMUTATIONS // rows) <= MISS_RATE:
            return rows
    raise ValueError(
        f"{NUM_PERMUTATIONS} samples cannot find a similarity as low as {similarity}"
    )


def max_sketch_distance(similarity: float) -> int:
    """Return the Hamming distance cutoff that stays within `MISS_RATE` at this similarity.

    The number of differing samples is binomial, and each of them flips two random bits.
    """
    distances = np.arange(SKETCH_BITS + 1)
    conditional_pmf = (distances == 0).astype(float)
    marginal_pmf = np.zeros(len(distances))
    for n_mismatches in range(NUM_PERMUTATIONS + 1):
        probability = (1 - similarity) ** n_mismatches * similarity ** (
            NUM_PERMUTATIONS - n_mismatches
        )
        marginal_pmf += (
            math.comb(NUM_PERMUTATIONS, n_mismatches) * probability * conditional_pmf
        )
        for _ in range(2):
            clear_probs = conditional_pmf * distances / SKETCH_BITS
            conditional_pmf = np.roll(conditional_pmf - clear_probs, 1) + np.roll(
                clear_probs, -1
            )
    return int(np.searchsorted(np.cumsum(marginal_pmf), 1 - MISS_RATE))


def sketch_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each text (`key`, `bytes`) to its shingle set's `digest`, `size`, `sketch` and `buckets`."""
    for batch in split_batches(batches, "bytes"):
        hashes, bounds = shingle_sets(batch["bytes"], shingle_words)
        signatures = minhash_samples(hashes, bounds)
        n_bands = NUM_PERMUTATIONS // rows
        buckets = (
            signatures[:, : n_bands * rows]
            .reshape(len(batch), n_bands, rows)
            .sum(axis=2)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": _digest_shingle_sets(hashes, bounds),
                "size": np.diff(bounds),
                "sketch": _matrix_to_list_array(build_odd_sketches(signatures)),
                "buckets": _matrix_to_list_array(buckets),
            }
        )


def list_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Map each text (`bytes`) to its distinct `shingles` and their `digest`."""
    for batch in split_batches(batches, "bytes"):
        hashes, bounds = shingle_sets(batch["bytes"], shingle_words)
        digests = _digest_shingle_sets(hashes, bounds)
        yield pa.record_batch(
            {"digest": digests, "shingles": to_list_array(hashes, bounds)}
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words, bounds = PackedStrings.of(texts).lower().words()
    vocabulary, word_ids = words.distinct()
    word_hashes = np.append(vocabulary.hashes()[word_ids], [0] * shingle_words).view(
        np.uint64
    )
    widths = np.minimum(np.diff(bounds), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(bounds) - widths + 1, 0)
    shingle_starts = concat_ranges(bounds[:-1], shingle_counts)
    widths = np.repeat(widths, shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_words):
        hashes = mix64(
            hashes + word_hashes[position:][shingle_starts] * (position < widths)
        )
    hashes = hashes.view(np.int64)
    bounds = offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[bounds[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], offsets(
        segment_sums(is_first_occurrence, bounds, np.int64)
    )


def minhash_samples(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a MinHash signature per set: each permutation's minimum, hashed with its seed."""
    elements = (hashes >> 32).astype(np.uint32) | np.uint32(1)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    permuted = np.empty(len(hashes), np.uint32)
    min_hashes = np.zeros((len(bounds) - 1, NUM_PERMUTATIONS), np.uint64)
    starts = bounds[nonempty_rows]
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(elements, multiplier, out=permuted)
        min_hashes[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
    return mix64(min_hashes + _SEEDS)


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build a bitmap of `SKETCH_WORDS` 64-bit words for each signature.

    A bit is set if an odd number of samples hash to it.
    """
    bit_indices = (signatures % np.uint64(SKETCH_BITS)).view(np.int64)
    flat_indices = (
        bit_indices + SKETCH_BITS * np.arange(len(signatures))[:, None]
    ).ravel()
    parities = np.bincount(flat_indices, minlength=len(signatures) * SKETCH_BITS) & 1
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), SKETCH_WORDS)


def _digest_shingle_sets(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    sets = (hashes[start:end] for start, end in pairwise(bounds.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel().view(np.int64), matrix.shape[1] * np.arange(len(matrix) + 1)
    )
