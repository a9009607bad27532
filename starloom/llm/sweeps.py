"""Per-partition evaluation of hash trees using time-forward processing.

A node's label is (`tree`, `block`, `level`, `index`), so children sort before their parent.
Nodes are visited in label order without random access: a node passes a value to a later node by
enqueuing it under that node's label (Chiang et al., "External-memory graph algorithms", 1995).
The task's input rows, sorted by Spark, form the on-disk part of the priority queue. The in-memory
part is a heap, which never holds more than one block's nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc

LABEL_COLUMNS = ("tree", "block", "level", "index")
# `width` is the number of nodes on a node's level of its tree, so a root has width 1.
NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*LABEL_COLUMNS, "width"], pa.int64()),
        "digest": pa.string(),
        "children": pa.list_(pa.string()),
    }
)
# For each level, the concatenated sibling digests to the left and to the right of the path.
PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_ROWS_PER_BATCH = 2048


def forward(
    batches: Iterator[pa.RecordBatch], fan_out: int, levels: int
) -> Iterator[pa.RecordBatch]:
    """Build the next `levels` levels of nodes from leaves sorted by ascending label.

    Output batches use `NODE_SCHEMA` and also include any leaf that is itself a root.
    """
    for nodes in batched(
        _traverse_bottom_up(batches, fan_out, levels), _ROWS_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*nodes)), schema=NODE_SCHEMA)


def _traverse_bottom_up(
    batches: Iterator[pa.RecordBatch], fan_out: int, levels: int
) -> Iterator[tuple]:
    queue = []

    def visit(
        label: tuple, width: int, digest: str, children: list[str]
    ) -> Iterator[tuple]:
        tree, block, level, index = label
        if width > 1 and level < levels:
            parent = tree, block, level + 1, index // fan_out
            heappush(queue, (parent, index, -(-width // fan_out), digest))
        if children or width == 1:
            yield *label, width, digest, children

    def visit_queued(before: tuple | None) -> Iterator[tuple]:
        while queue and (before is None or queue[0][0] < before):
            label, _, width, _ = queue[0]
            children = []
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[-1])
            yield from visit(
                label, width, sha256("".join(children).encode()).hexdigest(), children
            )

    for batch in batches:
        for label, width, digest in _iter_labelled_rows(batch, "width", "digest"):
            yield from visit_queued(before=label)
            yield from visit(label, width, digest, [])
    yield from visit_queued(before=None)


def backward(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Propagate proofs top-down and yield the leaves with their `proof` and their tree's `top`.

    Nodes must be sorted by descending label. The highest node of each block must immediately
    follow a row that supplies its `proof` and `top`.
    """
    queue = []

    def enqueue(label: tuple, top: str, proof_suffix: list) -> None:
        heappush(queue, (tuple(-part for part in label), top, proof_suffix))

    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            tops = []
            proofs = []
            for label, children, top, proof_suffix in _iter_labelled_rows(
                rows, "children", "top", "proof"
            ):
                if proof_suffix is not None:
                    enqueue(
                        label,
                        top,
                        [(step["before"], step["after"]) for step in proof_suffix],
                    )
                    continue
                tree, block, level, index = label
                _, top, proof_suffix = heappop(queue)
                if level == 0:
                    tops.append(top)
                    proofs.append(proof_suffix)
                    continue
                for i in range(len(children)):
                    step = "".join(children[:i]), "".join(children[i + 1 :])
                    enqueue(
                        (tree, block, level - 1, index * fan_out + i),
                        top,
                        [step, *proof_suffix],
                    )
            is_leaf = pc.and_(pc.equal(rows["level"], 0), rows["proof"].is_null())
            yield (
                rows.filter(is_leaf)
                .drop_columns(["children", "top", "proof"])
                .append_column("top", pa.array(tops, pa.string()))
                .append_column("proof", pa.array(proofs, PROOF_TYPE))
            )


def _iter_labelled_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the rows as `(label, *values)` tuples for the given columns."""
    labels = zip(*(batch[name].to_numpy().tolist() for name in LABEL_COLUMNS))
    return zip(labels, *(batch[name].to_pylist() for name in columns))
