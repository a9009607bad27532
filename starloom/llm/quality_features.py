"""Sparse document-level features: hashed words, text structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.llm.blocks import (
    PackedStrings,
    byte_class,
    run_start_mask,
    offsets,
    owners,
    segment_sums,
)

WORD_FEATURES = 1 << 15
METADATA_FEATURES = 1 << 10
# Each statistic is encoded as one continuous feature plus a one-hot vector over this many bins.
_NUM_BINS = 8
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#*$%&|<>=_~^\\{}\[\]]",
        rb"\n",
        rb"[\x80-\xFF]",
    )
]
_NUM_STATISTICS = 2 * len(_BYTE_CLASSES) + 6
NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + _NUM_STATISTICS * (1 + _NUM_BINS)


def metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column to one feature index.

    Numeric values are first binned by order of magnitude. Null is treated as its own category.
    """

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value))
        bucket = F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_FEATURES))
        return bucket + WORD_FEATURES

    return F.array(*map(hash_column, columns)).cast("array<long>")


def extract_features(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert rows of `bytes` and `metadata` to a CSR matrix: (indices, values, row offsets)."""
    texts = PackedStrings.of(batch["bytes"])
    n_rows = len(batch)
    words, bounds = texts.lower().words()
    vocabulary, word_ids = words.distinct()
    hashes = vocabulary.hashes()[word_ids]
    doc_indices = owners(bounds)

    # Take the square root of relative term frequencies so the word features have unit L2 norm.
    doc_feature_keys, counts = np.unique(
        doc_indices * WORD_FEATURES + hashes % WORD_FEATURES, return_counts=True
    )
    word_rows, word_features = np.divmod(doc_feature_keys, WORD_FEATURES)
    word_values = np.sqrt(counts / np.diff(bounds)[word_rows])

    statistics = _compute_text_statistics(texts, words, bounds, hashes)
    stat_features = (
        WORD_FEATURES + METADATA_FEATURES + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS)
    )
    bin_features = (
        stat_features
        + 1
        + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    metadata = batch["metadata"].flatten().to_numpy().reshape(n_rows, -1)
    features = np.hstack([np.tile(stat_features, (n_rows, 1)), bin_features, metadata])
    values = np.full(features.shape, 0.25)
    values[:, :_NUM_STATISTICS] = statistics

    row_indices = np.concatenate(
        [word_rows, np.repeat(np.arange(n_rows), features.shape[1])]
    )
    order = np.argsort(row_indices, kind="stable")
    return (
        np.concatenate([word_features, features.ravel()])[order].astype(np.int32),
        np.concatenate([word_values, values.ravel()])[order].astype(np.float32),
        offsets(np.bincount(row_indices)),
    )


def _compute_text_statistics(
    texts: PackedStrings, words: PackedStrings, bounds: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, scaled and clipped to [0, 1]."""
    n_words = np.diff(bounds)
    doc_indices = owners(bounds)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(texts.lengths, 1)

    def duplicate_ngram_ratio(ngram_hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_indices << 40 | ngram_hashes & (1 << 40) - 1)
        return segment_sums(~run_start_mask(keys), bounds, np.int64) * per_word

    lag1_hashes = np.where(run_start_mask(doc_indices), 0, np.roll(hashes, 1))
    lag2_hashes = np.where(run_start_mask(doc_indices), 0, np.roll(lag1_hashes, 1))
    columns = [
        np.log1p(n_words) / 12,
        segment_sums(words.lengths, bounds) * per_word / 16,
        segment_sums(hashes == lag1_hashes, bounds, np.int64) * per_word,
        duplicate_ngram_ratio(hashes),
        duplicate_ngram_ratio(hashes + 3 * lag1_hashes),
        duplicate_ngram_ratio(hashes + 3 * lag1_hashes + 9 * lag2_hashes),
    ]
    for byte_table in _BYTE_CLASSES:
        counts = np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(byte_table)), texts.bounds)
        )
        columns += [np.sqrt(counts * per_byte), counts * per_word]
    return np.minimum(np.column_stack(columns), 1)
