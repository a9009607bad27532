"""Array helpers for tasks, which work on a bounded block of texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20


def byte_class(pattern: bytes) -> bytes:
    """A table for `Strings.flags` that marks the bytes which match the pattern."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that weigh about `limit`; a row is never cut.

    The column holds each row's weight, or a text that weighs its bytes.
    """
    for batch in batches:
        values = batch[column]
        weights = (
            values if pa.types.is_integer(values.type) else pc.binary_length(values)
        )
        block = offsets(weights.to_numpy())[:-1] // limit
        for first, last in pairwise(
            [*np.flatnonzero(run_start_mask(block)), len(batch)]
        ):
            yield batch.slice(first, last - first)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from `starts[i]`, for each i in turn."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element, the index of the run between two bounds that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each run between two bounds, which cover all values; 0 for an empty run."""
    filled = bounds[1:] > bounds[:-1]
    sums = np.zeros((len(filled), *values.shape[1:]), dtype or values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the finaliser of SplitMix64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The runs between the bounds as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class PackedStrings:
    """Byte strings laid end to end: string i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, column: pa.Array) -> PackedStrings:
        """A view of an Arrow column of strings or binaries without nulls."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """The strings as an Arrow column over the same memory."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> PackedStrings:
        """The strings with A-Z in lower case."""
        return PackedStrings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def flags(self, table: bytes) -> np.ndarray:
        """For each byte, whether it is in a `byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def words(
        self, table: bytes = NOT_BLANK, alone: bytes = b""
    ) -> tuple[PackedStrings, np.ndarray]:
        """The maximal runs of bytes in a class, and the bounds of each string's runs among them.

        Bytes that are also in the class `alone` each make a word of their own.
        """
        inside = self.flags(table)
        joins = inside & ~self.flags(alone) if alone else inside
        is_cut = np.ones(len(inside) + 1, bool)
        is_cut[1:-1] = ~(joins[:-1] & joins[1:])
        is_cut[self.bounds] = True
        first = np.flatnonzero(inside & is_cut[:-1])
        last = np.flatnonzero(inside & is_cut[1:])
        outside = bytes(value for value in range(256) if not table[value])
        letters = np.frombuffer(self.data.tobytes().translate(None, outside), np.uint8)
        return PackedStrings(letters, offsets(last - first + 1)), np.searchsorted(
            first, self.bounds
        )

    def distinct(self) -> tuple[PackedStrings, np.ndarray]:
        """The different strings, and for each string its index among them."""
        encoded = self.to_arrow().dictionary_encode()
        return PackedStrings.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A signed 64-bit hash of each string."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.to_arrow().to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self)).view(np.int64)
