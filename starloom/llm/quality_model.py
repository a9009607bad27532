"""A quality classifier: a factorisation machine over words, text structure and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of
those vectors. The sum over all pairs is half the difference between the squared sum and the sum of
squares, so scoring is linear in a text's feature count (Rendle, "Factorization machines", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import (
    split_batches,
    to_list_array,
    offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from starloom.llm.corpus import utf8_bytes
from starloom.llm.quality_features import (
    NUM_FEATURES,
    extract_features,
    metadata_features,
)
from starloom.llm.training import (
    adagrad_step,
    train_averaged_epoch,
    unflatten_weights,
    sum_by_row,
)
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialize, temporary_stages

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3
RANK = 4
_NUM_TRAINERS = 8
_EPOCHS = 3
_MIN_STEPS_PER_EPOCH = 60
_BATCH_ROWS = 32
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-3


class FactorisationMachine:
    """A view of flat weights as a `bias` and a `table` of linear weights and latent vectors."""

    def __init__(self, weights: np.ndarray):
        self.bias, self.table = unflatten_weights(
            weights, [(1,), (NUM_FEATURES, len(weights) // NUM_FEATURES)]
        )

    def logits(
        self, features: np.ndarray, values: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds for each row of a sparse matrix."""
        return self._forward(features, values, bounds)[0]

    def gradients(
        self,
        features: np.ndarray,
        values: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the summed log loss.

        Returns the bias gradient, the active feature indices, and the gradients of their table rows.
        """
        logits, terms, sums = self._forward(features, values, bounds)
        errors = _sigmoid(logits) - labels
        row_indices = owners(bounds)
        grads = sums[row_indices] - terms
        grads[:, 0] = 1
        grads *= (errors[row_indices] * values)[:, None]
        return errors.sum(keepdims=True), *sum_by_row(features, grads)

    def _forward(
        self, features: np.ndarray, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(features, axis=0) * values[:, None]
        sums = segment_sums(terms, bounds)
        sums_of_squares = segment_sums(terms * terms, bounds)
        interactions = (sums * sums - sums_of_squares)[:, 1:].sum(axis=1) / 2
        return self.bias + sums[:, 0] + interactions, terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A trained model: fixed-size weights and the metadata columns required for scoring."""

    weights: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the predicted probability of label 1, for each row.

        The score depends only on the full text and the metadata columns, so identical rows get the
        same score. Null and empty texts have no word features and are scored on their statistics
        and metadata. Null metadata is treated as its own category.
        """
        inputs = repartition_if_single_split(
            docs.select("doc_id", "text", *self.metadata)
        )
        return inputs.select("doc_id", self._probability(inputs).alias("score"))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, without a shuffle."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorisationMachine(broadcast_weights.value)
            batches = pa.table({"bytes": texts, "metadata": metadata}).to_batches()
            logits = [
                model.logits(*extract_features(batch))
                for batch in split_batches(batches, "bytes")
            ]
            return pa.array(_sigmoid(np.concatenate([np.zeros(0), *logits])))

        score_udf = F.arrow_udf(predict_probability, "double")
        return score_udf(utf8_bytes(), metadata_features(docs, self.metadata))


@temporary_stages()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
) -> QualityModel:
    """Train on at most `max_examples` labelled documents, sampled by lowest `doc_id` hash.

    `labels` holds `doc_id` and a binary `label`. Null ids and labels are ignored, multiple labels
    for one id are averaged, and examples are deduplicated. With no training examples, every score
    is close to 0.5, so the default threshold keeps all documents.
    """
    sampled_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(
        "doc_id",
        utf8_bytes().alias("bytes"),
        metadata_features(docs, metadata).alias("metadata"),
    )
    examples = repartition_if_single_split(texts).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.withColumn("draw", F.xxhash64("doc_id", "bytes"))
        .mapInArrow(
            _build_examples,
            "draw long, label double, features array<int>, values array<float>",
        )
        .dropDuplicates(["draw"])
    )
    # Partition and sort by content hash so the model does not depend on input partitioning or order.
    partitioned_examples = examples.repartition(
        _NUM_TRAINERS, "draw"
    ).sortWithinPartitions("draw")

    weights = (
        np.random.default_rng(0)
        .normal(0, 0.01, 1 + NUM_FEATURES * (1 + rank))
        .astype(np.float32)
    )
    for epoch in range(_EPOCHS):
        weights = train_averaged_epoch(
            partitioned_examples, weights, partial(_train_partition, seed=epoch)
        )
    return QualityModel(weights, tuple(metadata))


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_on_training_fold(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the `quality` labels that are not held out.

    The only metadata feature is `n_chars`, to avoid directly favouring any language or source.
    """
    training_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(
        docs, training_labels, [name for name in docs.columns if name == "n_chars"]
    )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        features, values, bounds = extract_features(batch)
        sparse_columns = {
            "features": to_list_array(features, bounds),
            "values": to_list_array(values, bounds),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], **sparse_columns}
        )


def _train_partition(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch], seed: int
) -> int:
    model = FactorisationMachine(weights)
    accumulators = FactorisationMachine(np.ones_like(weights))
    rng, n_examples = np.random.default_rng(seed), 0
    for batch in batches:
        features, values = (
            batch[name].flatten().to_numpy() for name in ("features", "values")
        )
        row_lengths = batch["features"].value_lengths().to_numpy()
        labels = batch["label"].to_numpy()
        row_starts = offsets(row_lengths)
        n_examples = n_examples + len(batch)
        # Cycle through small batches repeatedly to reach the minimum number of steps.
        n_steps = max(_MIN_STEPS_PER_EPOCH, -(-len(batch) // _BATCH_ROWS))
        shape = n_steps, min(_BATCH_ROWS, len(batch))
        for minibatch_rows in np.resize(rng.permutation(len(batch)), shape):
            entry_indices = concat_ranges(
                row_starts[minibatch_rows], row_lengths[minibatch_rows]
            )
            bias_grad, active_features, table_grad = model.gradients(
                features[entry_indices],
                values[entry_indices],
                offsets(row_lengths[minibatch_rows]),
                labels[minibatch_rows],
            )
            table_grad += _WEIGHT_DECAY * model.table[active_features]
            adagrad_step(model.bias, accumulators.bias, bias_grad, _LEARNING_RATE)
            adagrad_step(
                model.table,
                accumulators.table,
                table_grad,
                _LEARNING_RATE,
                active_features,
            )
    return n_examples


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
