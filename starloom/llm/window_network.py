"""A small neural network that predicts a masked token from its left and right context.

The output layer is a hierarchical softmax (Morin and Bengio, "Hierarchical probabilistic neural
network language model", 2005). It predicts one of 8 groups, one of that group's 16 classes, and
then a branch at each internal node of the `TokenTree` down to the token. Each node learns a
context-dependent offset to its count-based prior log-odds. The leaf probabilities sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.blocks import run_start_mask, owners
from starloom.llm.token_tree import Paths, TokenTree
from starloom.llm.training import unflatten_weights

# Number of context tokens on each side of the target.
CONTEXT_RADIUS = 2
# Weight table sizes for input tokens and internal tree nodes; see `hash_to_weight_rows`.
INPUTS, FORK_ROWS = 1 << 15, 1 << 16
CLASSES = 128
_GROUPS = 8
_CLASSES_PER_GROUP = CLASSES // _GROUPS
# Input id for positions outside the text.
_PADDING_ID = INPUTS
_EMBEDDING, _HIDDEN = 16, 32
# Number of leading hidden units used as input to the internal tree nodes.
_NODE_UNITS = 8
_CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
# Weight and bias shapes of the hidden layer, the group softmax and the per-group class softmax.
_LAYERS = [
    *[(len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN), (_HIDDEN,)],
    *[(_GROUPS, _HIDDEN), (_GROUPS, 1)],
    *[(_GROUPS, _CLASSES_PER_GROUP, _HIDDEN), (_GROUPS, _CLASSES_PER_GROUP)],
]
_SHAPES = [
    (INPUTS + 1, _EMBEDDING),
    (FORK_ROWS, _NODE_UNITS),
    (sum(map(math.prod, _LAYERS)),),
]
_BATCH_TOKENS = 1024
# Scores do not depend on batch size, so scoring uses larger batches to reduce call overhead.
_SCORING_BATCH_TOKENS = 4000
# Tall matrices are multiplied in tiles of this many rows, which BLAS handles without copying.
_TILE_ROWS = 256
_POSITIONS = np.arange(max(_BATCH_TOKENS, _SCORING_BATCH_TOKENS))
# For each position in a batch, the indices of its neighbours in the batch's context array.
_CONTEXT_INDICES = _POSITIONS[:, None] + _CONTEXT_OFFSETS


def initial_weights() -> np.ndarray:
    """Return small fixed-seed random weights, with tree nodes zeroed to use only their priors."""
    size = sum(map(math.prod, _SHAPES))
    weights = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
    WindowNetwork(weights).forks[:] = 0
    return weights


def hash_to_weight_rows(ids: np.ndarray, rows: int) -> np.ndarray:
    """Map low (frequent) ids to dedicated rows, and hash the rest into the table's second half.

    This keeps the model size independent of the vocabulary (Weinberger et al., "Feature hashing for
    large scale multitask learning", 2009). `rows` must be a power of two, at most 2**16.
    """
    half = rows // 2
    return np.minimum(ids, half | ids & half - 1).astype(np.uint16)


class _Softmax:
    """A column-wise softmax with one target row per column. Overwrites `logits` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        logits -= logits.max(axis=0)
        self._cells = targets * len(targets) + _POSITIONS[: len(targets)]
        self._chosen = logits.take(self._cells)
        self._powers = np.exp(logits, out=logits)

    def log_probabilities(self) -> np.ndarray:
        return self._chosen - np.log(self._powers.sum(axis=0))

    def leave_errors(self) -> None:
        """Overwrite the logits buffer with the gradient of the loss with respect to the logits."""
        self._powers *= 1 / self._powers.sum(axis=0)
        self._powers.ravel()[self._cells] -= 1


class _PathActivations(NamedTuple):
    """The weights, hidden inputs and branch log-odds of each internal node on a batch's paths."""

    paths: Paths
    rows: np.ndarray
    weights: np.ndarray
    units: np.ndarray
    margins: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.minimum(self.margins, 0) - np.log(
            1 + np.exp(-np.abs(self.margins))
        )
        return _segment_sums_by_cumsum(log_probs.astype(np.float64), self.paths.bounds)

    def errors(self) -> np.ndarray:
        """Return the loss gradient with respect to each node's logit, repeated once per weight."""
        grad_logits = (np.tanh(self.margins * 0.5) - 1) * self.paths.signs * 0.5
        return grad_logits.repeat(_NODE_UNITS).reshape(-1, _NODE_UNITS)


class _Activations(NamedTuple):
    """Forward-pass activations for a batch, with tokens sorted by group.

    `places` holds the tokens' original batch positions, and `stretches` holds each group's slice.
    """

    places: np.ndarray
    stretches: list[slice]
    in_group: np.ndarray
    windows: np.ndarray
    hidden: np.ndarray
    output_weights: np.ndarray
    outputs: np.ndarray
    group: _Softmax
    member: _Softmax
    turns: _PathActivations


class WindowNetwork:
    """A view of a flat weight vector as embeddings, one tanh hidden layer and the softmax.

    Texts are passed as each token's input id and leaf index, plus the text boundary offsets.
    Without a `tree`, each class has a single leaf.
    """

    def __init__(self, weights: np.ndarray, tree: TokenTree | None = None):
        self.tree = tree or TokenTree(np.ones(CLASSES, np.int64), CLASSES)
        # The extra last entry is the class for padding (leaf -1).
        self._class_of = np.append(self.tree.class_of, CLASSES).astype(np.uint8)
        self.embeddings, self.forks, self.layers = unflatten_weights(weights, _SHAPES)
        self.hidden, self.hidden_bias, *output_params = unflatten_weights(
            self.layers, _LAYERS
        )
        self.groups, self.group_bias, self.members, self.member_bias = output_params
        self._of_layers = np.zeros_like(self.layers)
        self._of_each = unflatten_weights(self._of_layers, _LAYERS)

    def log_probabilities(
        self, inputs: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token's leaf given its context."""
        batch_scores = [np.zeros(0)]
        for context, targets in _iter_context_batches(
            inputs, leaves, bounds, _SCORING_BATCH_TOKENS
        ):
            positions, *_, group_softmax, class_softmax, path_acts = self._forward(
                context, targets
            )
            scores = np.zeros(len(targets))
            scores[positions] = sum(
                level.log_probabilities()
                for level in (group_softmax, class_softmax, path_acts)
            )
            batch_scores.append(scores[targets >= 0])
        return np.concatenate(batch_scores)

    def learn(
        self,
        inputs: np.ndarray,
        leaves: np.ndarray,
        bounds: np.ndarray,
        accumulator: WindowNetwork,
        rate: float,
    ) -> None:
        """Take one AdaGrad step per batch; `accumulator` holds the sums of squared gradients."""
        for context, targets in _iter_context_batches(
            inputs, leaves, bounds, _BATCH_TOKENS
        ):
            grad_layers, embedding_rows, grad_embeddings, node_rows, grad_nodes = (
                self.gradients(context, targets)
            )
            _adagrad_update(self.layers, accumulator.layers, grad_layers, rate)
            _sparse_adagrad_update(
                self.embeddings,
                accumulator.embeddings,
                grad_embeddings,
                rate,
                embedding_rows,
            )
            _sparse_adagrad_update(
                self.forks, accumulator.forks, grad_nodes, rate, node_rows
            )

    def gradients(
        self, context: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of a batch's summed loss for the layers, embeddings and tree nodes.

        The last two are sparse: each is returned as row indices followed by those rows' gradients.
        """
        *dense_acts, path_acts = self._forward(context, targets)
        (
            positions,
            group_slices,
            group_mask,
            windows,
            hidden,
            output_weights,
            outputs,
            *softmaxes,
        ) = dense_acts
        (
            grad_hidden_weights,
            grad_hidden_bias,
            grad_groups,
            grad_group_bias,
            grad_classes,
            grad_class_bias,
        ) = self._of_each
        for softmax in softmaxes:
            softmax.leave_errors()
        grad_hidden, grad_output_weights = np.empty_like(hidden), np.empty_like(
            output_weights
        )
        for weights, gradient, group_slice in zip(
            output_weights, grad_output_weights, group_slices
        ):
            np.matmul(outputs[:, group_slice], hidden[group_slice], out=gradient)
            np.matmul(outputs[:, group_slice].T, weights, out=grad_hidden[group_slice])
        grad_groups[:], grad_classes[:] = (
            grad_output_weights[:, :_GROUPS].sum(axis=0),
            grad_output_weights[:, _GROUPS:],
        )
        outputs[:_GROUPS].sum(axis=1, keepdims=True, out=grad_group_bias)
        np.matmul(group_mask, outputs[_GROUPS:].T, out=grad_class_bias)
        grad_node_logits = path_acts.errors()
        grad_units = _view_as_complex(
            np.multiply(path_acts.weights, grad_node_logits, out=path_acts.weights)
        )
        grad_hidden[:, :_NODE_UNITS] += _segment_sums_by_cumsum(
            grad_units, path_acts.paths.bounds
        ).view(grad_hidden.dtype)
        grad_nodes = _sum_rows(
            path_acts.rows,
            np.multiply(path_acts.units, grad_node_logits, out=grad_node_logits),
        )
        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad_hidden_weights[:] = sum(
            windows[rows].T @ grad_hidden[rows]
            for rows in _tile_slices(len(grad_hidden))
        )
        np.matmul(
            np.ones(len(grad_hidden), grad_hidden.dtype),
            grad_hidden,
            out=grad_hidden_bias,
        )

        # Sum each context position's gradient over the windows containing it; padding adds zero.
        grad_windows = np.empty(
            (len(positions) + 1, len(self.hidden)), grad_hidden.dtype
        )
        _tiled_matmul(grad_hidden, self.hidden.T.copy(), grad_windows[:-1])
        grad_windows[-1] = 0
        grad_neighbours = grad_windows.reshape(-1, _EMBEDDING)
        window_starts = np.full(
            len(context) + 2 * CONTEXT_RADIUS, len(positions) * len(_CONTEXT_OFFSETS)
        )
        window_starts[2 * CONTEXT_RADIUS :][positions] = _POSITIONS[
            : len(positions)
        ] * len(_CONTEXT_OFFSETS)
        grad_context = np.zeros((len(context), _EMBEDDING), grad_hidden.dtype)
        for i, offset in enumerate(_CONTEXT_OFFSETS):
            rows = window_starts[2 * CONTEXT_RADIUS - offset :][: len(context)]
            grad_context += grad_neighbours[i:].take(rows, axis=0)
        return self._of_layers.copy(), *_sum_rows(context, grad_context), *grad_nodes

    def _forward(self, context: np.ndarray, targets: np.ndarray) -> _Activations:
        # The padding group sorts last and is dropped.
        classes = self._class_of.take(targets)
        groups = classes // _CLASSES_PER_GROUP
        group_bounds = [
            0,
            *np.bincount(groups, minlength=_GROUPS)[:_GROUPS].cumsum().tolist(),
        ]
        positions = groups.argsort(kind="stable")[: group_bounds[-1]]
        group_slices = list(map(slice, group_bounds, group_bounds[1:]))
        targets = targets.take(positions)

        neighbours = context.take(_CONTEXT_INDICES.take(positions, axis=0))
        windows = self.embeddings.take(neighbours, axis=0).reshape(-1, len(self.hidden))
        hidden = np.empty((len(positions), _HIDDEN), windows.dtype)
        _tiled_matmul(windows, self.hidden, hidden)
        hidden += self.hidden_bias
        np.tanh(hidden, out=hidden)

        # One matmul per group computes the logits of all groups and of that group's classes.
        weights = np.empty(
            (_GROUPS, _GROUPS + _CLASSES_PER_GROUP, _HIDDEN), hidden.dtype
        )
        weights[:, :_GROUPS], weights[:, _GROUPS:] = self.groups, self.members
        group_mask = np.zeros((_GROUPS, len(positions)), hidden.dtype)
        logits = np.empty((_GROUPS + _CLASSES_PER_GROUP, len(positions)), hidden.dtype)
        col_major_weights = weights.mT.copy().mT
        for group, group_slice in enumerate(group_slices):
            np.matmul(
                col_major_weights[group],
                hidden[group_slice].T,
                out=logits[:, group_slice],
            )
            group_mask[group, group_slice] = 1
        logits[:_GROUPS] += self.group_bias
        logits[_GROUPS:] += self.member_bias.T @ group_mask
        labels = np.array(
            [groups, classes - groups * _CLASSES_PER_GROUP], np.int64
        ).take(positions, axis=1)
        softmaxes = map(_Softmax, (logits[:_GROUPS], logits[_GROUPS:]), labels)
        dense_acts = (
            positions,
            group_slices,
            group_mask,
            windows,
            hidden,
            weights,
            logits,
            *softmaxes,
        )
        return _Activations(*dense_acts, self._turns(hidden, targets))

    def _turns(self, hidden: np.ndarray, leaves: np.ndarray) -> _PathActivations:
        paths = self.tree.paths(leaves)
        rows = hash_to_weight_rows(paths.forks, FORK_ROWS)
        weights = self.forks.take(rows, axis=0)
        units = hidden[:, :_NODE_UNITS].take(paths.owners, axis=0)
        logits = (weights * units) @ np.ones(_NODE_UNITS, units.dtype) + paths.log_odds
        return _PathActivations(paths, rows, weights, units, logits * paths.signs)


def _tile_slices(rows: int) -> list[slice]:
    return [slice(start, start + _TILE_ROWS) for start in range(0, rows, _TILE_ROWS)]


def _tiled_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    for rows in _tile_slices(len(left)):
        np.matmul(left[rows], right, out=out[rows])


def _view_as_complex(vectors: np.ndarray) -> np.ndarray:
    """View the vectors as complex numbers, halving the columns that NumPy sums one at a time."""
    return vectors.view(np.result_type(vectors, 1j))


def _segment_sums_by_cumsum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment as a difference of prefix sums, which is faster for short segments."""
    prefix_sums = np.empty((len(values) + 1, *values.shape[1:]), values.dtype)
    prefix_sums[0] = 0
    np.add.accumulate(values, out=prefix_sums[1:])
    boundary_sums = prefix_sums.take(bounds, axis=0)
    return boundary_sums[1:] - boundary_sums[:-1]


def _sum_rows(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of the vectors for each."""
    order = rows.argsort(stable=True)
    sorted_rows = rows.take(order)
    (run_starts,) = run_start_mask(sorted_rows).nonzero()
    sums = _segment_sums_by_cumsum(
        _view_as_complex(vectors.take(order, axis=0)), np.append(run_starts, len(rows))
    )
    return sorted_rows.take(run_starts).astype(np.int64), sums.view(vectors.dtype)


def _adagrad_update(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    """Apply one AdaGrad update in place, overwriting `gradient`."""
    scale = np.square(gradient)
    accumulator += scale
    gradient *= rate
    gradient /= np.sqrt(accumulator, out=scale)
    weights -= gradient


def _sparse_adagrad_update(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    rows: np.ndarray,
) -> None:
    """Apply `_adagrad_update` to many short rows, gathering and scattering each as one element."""
    gathered = (weights.take(rows, axis=0), accumulator.take(rows, axis=0))
    row_dtype = f"V{weights.strides[0]}"
    _adagrad_update(*gathered, gradient, rate)
    for table, updated in zip((weights, accumulator), gathered):
        table.view(row_dtype).put(rows, updated.view(row_dtype))


def _iter_context_batches(
    inputs: np.ndarray, leaves: np.ndarray, bounds: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of context ids and target leaves, with padding (leaf -1) between texts."""
    positions = np.arange(len(inputs)) + CONTEXT_RADIUS * owners(bounds)
    targets = np.full(positions.max(initial=-1) + 1, -1)
    context = np.full(len(targets) + 2 * CONTEXT_RADIUS, _PADDING_ID, np.uint16)
    targets[positions], context[positions + CONTEXT_RADIUS] = leaves, inputs
    for start in range(0, len(targets), batch_size):
        end = start + batch_size
        yield context[start : end + 2 * CONTEXT_RADIUS], targets[start:end]
