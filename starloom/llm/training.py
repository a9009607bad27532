"""Distributed training of small NumPy models using local gradient steps and model averaging.

In each epoch, every task starts from the same weights and trains on its own partition. The new
weights are the mean of the tasks' weights (McDonald, Hall and Mann, "Distributed training
strategies for the structured perceptron", 2010). Only weights are exchanged, and a failed task can
simply be retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import run_start_mask

# Trains on batches, updating the weights in place, and returns the number of examples seen.
LocalTraining = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]

# Approximate fan-in when summing models by tree aggregation.
_MODELS_PER_MERGE = 8
_SHARDS_PER_MERGE = 4
_MEAN_DELTA_SCHEMA = "task int, examples long, change binary"


def train_averaged_epoch(
    rows: DataFrame, weights: np.ndarray, train_fn: LocalTraining
) -> np.ndarray:
    """Train for one epoch and return the mean of the tasks' models, weighted by example count."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = broadcast_weights.value.copy()
        if n_examples := train_fn(local_weights, batches):
            # Most weights of a sparse model are unchanged, so the delta compresses much better.
            delta = (local_weights - broadcast_weights.value).tobytes()
            yield pa.record_batch({"examples": [n_examples], "change": [delta]})

    def to_weighted_delta(row) -> np.ndarray:
        return (
            np.append(np.frombuffer(row.change, np.float32), np.float32(1))
            * row.examples
        )

    deltas = rows.mapInArrow(train_partition, "examples long, change binary").rdd.map(
        to_weighted_delta
    )
    depth = math.ceil(math.log(max(deltas.getNumPartitions(), 2), _MODELS_PER_MERGE))
    total = deltas.treeAggregate(np.zeros(1, np.float32), np.add, np.add, depth)
    broadcast_weights.destroy()
    return weights + total[:-1] / total[-1] if total[-1] else weights


def train_sharded_epoch(
    rows: DataFrame, n_shards: int, weights: np.ndarray, train_fn: LocalTraining
) -> np.ndarray:
    """Like `train_averaged_epoch`, for larger models, with rows sharded and sorted by `draw`.

    Models are merged by the Python workers that trained them, so executors do not need a second
    worker pool.
    """
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = broadcast_weights.value.copy()
        n_examples = train_fn(local_weights, batches)
        yield from _serialise_delta(n_examples, local_weights - broadcast_weights.value)

    def merge_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _serialise_delta(
            *_average_deltas(row for batch in batches for row in batch.to_pylist())
        )

    sharded = rows.repartitionById(n_shards, F.pmod(F.hash("draw"), F.lit(n_shards)))
    deltas = sharded.sortWithinPartitions("draw").mapInArrow(
        train_partition, _MEAN_DELTA_SCHEMA
    )
    while n_shards > _SHARDS_PER_MERGE:
        n_shards = math.ceil(n_shards / _SHARDS_PER_MERGE)
        deltas = deltas.repartitionById(n_shards, F.col("task") % n_shards)
        deltas = deltas.mapInArrow(merge_deltas, _MEAN_DELTA_SCHEMA)
    _, mean_delta = _average_deltas(deltas.collect())
    broadcast_weights.destroy()
    return weights + mean_delta


def _serialise_delta(n_examples: int, delta: np.ndarray) -> Iterator[pa.RecordBatch]:
    if n_examples:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch(
            {
                "task": partition_id,
                "examples": [n_examples],
                "change": [delta.tobytes()],
            }
        )


def _average_deltas(deltas: Iterable[Mapping]) -> tuple[int, np.ndarray]:
    n_examples, total = 0, np.zeros(1)
    for row in deltas:
        n_examples += row["examples"]
        total = total + np.frombuffer(row["change"], np.float32) * np.float64(
            row["examples"]
        )
    return n_examples, (total / max(n_examples, 1)).astype(np.float32)


def unflatten_weights(
    weights: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat vector into consecutive views with the given shapes."""
    segments = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [segment.reshape(shape) for segment, shape in zip(segments, shapes)]


def adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    rows: np.ndarray | slice = slice(None),
) -> None:
    """Apply an in-place AdaGrad update to the given rows, which must be distinct."""
    accumulator[rows] = sum_squares = accumulator[rows] + gradient * gradient
    weights[rows] -= rate * gradient / np.sqrt(sum_squares)


def sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of the value vectors for each."""
    # For 16-bit integers the stable sort is a radix sort, which is faster than the default.
    order = rows.argsort(stable=rows.itemsize <= 2)
    sorted_rows = rows.take(order)
    (run_starts,) = run_start_mask(sorted_rows).nonzero()
    return sorted_rows.take(run_starts), np.add.reduceat(
        values.take(order, axis=0), run_starts
    )
