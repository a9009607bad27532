"""Document scoring by masked pseudo-log-likelihood.

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of these log-probabilities (Salazar et al., "Masked language model scoring", 2020). The
network predicts a leaf of a tree over the full vocabulary. Each frequent token has its own leaf,
and their counts are broadcast. Tokens rarer than one in two million are hashed into shared leaves,
whose probability is split in proportion to token counts. Those counts are joined rather than
broadcast, so the vocabulary size is unbounded.

A token is an ASCII punctuation character, or a run of other characters delimited by punctuation or
whitespace, with A-Z lowercased. It is identified by a 64-bit hash of all its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import (
    PackedStrings,
    byte_class,
    split_batches,
    to_list_array,
    offsets,
    segment_sums,
)
from starloom.llm.corpus import utf8_bytes
from starloom.llm.token_tree import TokenTree
from starloom.llm.training import train_sharded_epoch
from starloom.llm.window_network import (
    CLASSES,
    INPUTS,
    WindowNetwork,
    initial_weights,
    hash_to_weight_rows,
)
from starloom.operators.lookup import lookup
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

# A token is frequent if it makes up at least 1/N of the corpus, so at most N tokens are frequent.
FREQUENT_ONE_IN = 1 << 21
MAX_SHARED_LEAVES = 1 << 16
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# Each epoch reads the corpus in growing slices, so tasks synchronize weights before any long run.
_SHARE_BOUNDS = (0, 1, 4, 16)
# Each slice is sharded. Between these sizes (in tokens), shard count and size grow at equal rates.
_SMALL_SHARD, _LARGE_SHARD = 1 << 16, 1 << 24
_LEARNING_RATE = 0.1
_COUNTING_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, broadcast frequent tokens, and a (`token`, `count`) table of rare tokens."""

    weights: np.ndarray
    frequent: Broadcast
    rare: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` (in nats) and `pseudo_perplexity` per row.

        Null or blank text has no tokens, log-likelihood 0 and null perplexity. Out-of-vocabulary
        tokens are given a count of 1. Texts are never truncated, and duplicate rows are
        preserved.
        """
        return _score_documents(docs, self)


def fit_language_model(
    docs: DataFrame,
    epochs: int = 1,
    frequent_one_in: int = FREQUENT_ONE_IN,
    max_shared_leaves: int = MAX_SHARED_LEAVES,
) -> LanguageModel:
    """Count the tokens in the documents and train the network on all of them in each epoch.

    Duplicate rows (same id and text) all contribute to token counts but are deduplicated for
    training. If there are no tokens, the network stays untrained. Rows are sharded and sorted by
    content, so up to rounding the model is independent of storage layout and core count.
    """
    texts = docs.select("doc_id", utf8_bytes().alias("bytes"))
    counts = _count_tokens(repartition_if_single_split(texts))
    total_tokens = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") >= total_tokens / frequent_one_in
    frequent_counts = counts.where(is_frequent).toArrow()
    rare_counts = counts.where(~is_frequent)
    frequent_counts = frequent_counts.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    shared = _shared_leaf_counts(rare_counts, max_shared_leaves)
    frequent = docs.sparkSession.sparkContext.broadcast(
        (
            frequent_counts["token"].to_numpy(),
            frequent_counts["count"].to_numpy(),
            shared,
        )
    )

    train_df = _deduplicate_texts(texts).select(
        "bytes", F.xxhash64("doc_id", "bytes").alias("draw")
    )
    weights = initial_weights()
    bucket = F.pmod("draw", F.lit(_SHARE_BOUNDS[-1]))
    for step, (low, high) in enumerate([*pairwise(_SHARE_BOUNDS)] * epochs, start=1):
        train_fn = partial(
            _train_partition, frequent=frequent, rate=_LEARNING_RATE / step**0.5
        )
        n_tokens = total_tokens * (high - low) / _SHARE_BOUNDS[-1]
        n_shards = math.ceil(
            max(1, math.sqrt(n_tokens / _SMALL_SHARD), n_tokens / _LARGE_SHARD)
        )
        weights = train_sharded_epoch(
            train_df.where(bucket.between(low, high - 1)), n_shards, weights, train_fn
        )
    return LanguageModel(weights, frequent, rare_counts)


def _shared_leaf_counts(rare_counts: DataFrame, max_leaves: int) -> np.ndarray:
    """Sum the rare token counts per shared leaf, adding one for out-of-vocabulary tokens."""
    counts = np.ones(min(max(rare_counts.count(), CLASSES), max_leaves), np.int64)
    leaves, sums = (
        rare_counts.groupBy(F.pmod("token", F.lit(len(counts))))
        .sum("count")
        .toArrow()
        .columns
    )
    counts[leaves.to_numpy()] += sums.to_numpy()
    return counts


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop duplicate rows to avoid shard skew, skipping the full distinct if all ids are unique."""
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    return texts if duplicate_ids.isEmpty() else texts.distinct()


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct token hashes, each token's index into them, and text offsets."""
    words, text_offsets = (
        PackedStrings.of(block["bytes"]).lower().words(alone=_PUNCTUATION)
    )
    distinct_words, index = words.distinct()
    return distinct_words.hashes(), index, text_offsets


class _Vocabulary:
    """Task-local vocabulary: frequent tokens by descending count, then the shared leaves."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, shared: np.ndarray):
        self.tokens = pd.Index(tokens)
        self.log_shared = np.log(shared)
        self.tree = TokenTree(np.concatenate([counts, shared]), CLASSES)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each token's network input, leaf, within-leaf log-probability and rare flag.

        A rare token's log-probability assumes a count of 1; its actual count is joined in later.
        """
        rank = self.tokens.get_indexer(tokens)
        bucket = tokens % len(self.log_shared)
        is_rare = rank < 0
        leaves = np.where(is_rare, len(self.tokens) + bucket, rank)
        return (
            hash_to_weight_rows(leaves, INPUTS),
            leaves,
            -self.log_shared[bucket] * is_rare,
            is_rare,
        )


@materialized
def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "bytes", _COUNTING_BLOCK_BYTES):
            tokens, index, _ = _tokenize_block(block)
            yield pa.record_batch({"token": tokens, "count": np.bincount(index)})

    partial_counts = texts.mapInArrow(count_partition, "token long, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _train_partition(
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    frequent: Broadcast,
    rate: float,
) -> int:
    vocabulary = _Vocabulary(*frequent.value)
    n_tokens = 0
    network = WindowNetwork(weights, vocabulary.tree)
    squared_grads = WindowNetwork(np.ones_like(weights))
    for block in split_batches(batches, "bytes"):
        tokens, index, text_offsets = _tokenize_block(block)
        inputs, leaves, *_ = vocabulary.look_up(tokens)
        network.learn(inputs[index], leaves[index], text_offsets, squared_grads, rate)
        n_tokens += len(index)
    return n_tokens


@materialized
def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    frequent = model.frequent
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(*frequent.value)
        network = WindowNetwork(weights.value, vocabulary.tree)
        for block in split_batches(batches, "bytes"):
            tokens, index, text_offsets = _tokenize_block(block)
            inputs, leaves, in_leaf_log_probs, is_rare = (
                x[index] for x in vocabulary.look_up(tokens)
            )
            log_probs = (
                network.log_probabilities(inputs, leaves, text_offsets)
                + in_leaf_log_probs
            )
            rare_tokens = to_list_array(
                tokens[index[is_rare]],
                offsets(segment_sums(is_rare, text_offsets, np.int64)),
            )
            columns = [
                block["doc_id"],
                np.diff(text_offsets),
                segment_sums(log_probs, text_offsets),
                rare_tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "known", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Materialize row ids before use so that recomputation after executor loss cannot change them.
    partial_scores = materialize(
        repartition_if_single_split(docs.select("doc_id", utf8_bytes().alias("bytes")))
        .mapInArrow(
            score_partition,
            f"doc_id {id_type}, n_tokens long, known double, rare array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_occurrences = partial_scores.select("row", F.explode("rare").alias("token"))
    with_counts = lookup(
        rare_occurrences,
        model.rare.where("count > 1"),
        "token",
        "inner",
        spread_by="row",
    )
    rare_log_counts = with_counts.groupBy("row").agg(
        F.sum(F.log("count")).alias("joined")
    )
    log_likelihood = F.col("known") + F.coalesce("joined", F.lit(0))
    return (
        partial_scores.drop("rare")
        .join(rare_log_counts, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )
    )
