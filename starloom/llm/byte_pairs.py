"""Byte-level BPE vocabulary parsing and a codec for encoding and decoding blocks of texts."""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.blocks import (
    PackedStrings,
    run_start_mask,
    to_list_array,
    offsets,
    concat_ranges,
    segment_sums,
)

_LETTER, _DIGIT, _OTHER, _SPACE, _UNKNOWN = range(5)
# Contraction suffixes that the byte-level pre-tokenizer splits off along with the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Fragments up to this many bytes use the vectorized merge; longer ones are merged individually.
_SHORT_FRAGMENT = 48


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file does not define plain byte-level BPE."""


def _symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes are literal; the rest use U+0100 and up."""
    printable = [value for value in range(33, 256) if chr(value).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(value): value for value in printable} | {
        chr(256 + index): value for index, value in enumerate(non_printable)
    }


def vocabulary_tables(tokenizer_json: bytes) -> dict:
    """Parse tokenizer JSON into keyword arguments for `BytePairCodec`."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    symbol_to_byte = _symbol_to_byte_map()
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or len({token["normalized"] for token in added_tokens}) > 1
        or not symbol_to_byte.keys() <= model["vocab"].keys()
    ):
        raise UnsupportedTokenizer(
            "expected byte-level BPE without normaliser or prefix space"
        )

    vocab = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: (
            bytes(map(symbol_to_byte.get, token))
            if set(token) <= symbol_to_byte.keys()
            else token.encode()
        )
        for token, token_id in vocab.items()
    } | {token_id: text for text, token_id in specials.items()}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return {
        "spellings": pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        "byte_ids": np.array(
            [vocab[symbol] for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)]
        ),
        "merges": np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], int
        ).reshape(-1, 3),
        "specials": specials,
    }


class BytePairCodec:
    """BPE codec for blocks of texts. `merges` holds (left, right, merged) ids in rank order."""

    def __init__(
        self,
        spellings: pa.Array,
        byte_ids: np.ndarray,
        merges: np.ndarray,
        specials: dict[bytes, int],
    ):
        self.spellings = PackedStrings.of(spellings)
        self.byte_ids = byte_ids
        self.specials = specials
        self.pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self.merged = merges[:, 2]
        self._rank_of_pair: dict[int, int] = {}
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

        data = self.spellings.data
        within_token = np.ones(len(data) + 1, bool)
        within_token[self.spellings.bounds] = False
        # Byte pairs that appear in no token can never be merged, so they force a boundary.
        self.forces_cut = np.ones(1 << 16, bool)
        self.forces_cut[_adjacent_pairs(data)[within_token[1:-1]]] = False

    def encode(self, texts: PackedStrings) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids, merging each distinct fragment only once."""
        starts, specials_by_offset = self.fragment_starts(texts)
        distinct_fragments, fragment_idx = PackedStrings(texts.data, starts).distinct()
        ids, counts = self._merge(distinct_fragments)
        id_starts = offsets(counts)[fragment_idx]
        counts = counts[fragment_idx]

        special_idx = np.searchsorted(starts, list(specials_by_offset))
        id_starts[special_idx], counts[special_idx] = (
            len(ids) + np.arange(len(special_idx)),
            1,
        )
        ids = np.append(ids, np.array(list(specials_by_offset.values()), np.int32))
        bounds = offsets(counts)[np.searchsorted(starts, texts.bounds)]
        return to_list_array(ids[concat_ranges(id_starts, counts)], bounds)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode token id lists, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        ids = ids * in_vocab
        lengths = self.spellings.lengths[ids] * in_vocab
        data = self.spellings.data[concat_ranges(self.spellings.bounds[ids], lengths)]
        bounds = offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        texts = (
            PackedStrings(data, offsets(segment_sums(lengths, bounds)))
            .to_arrow()
            .to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def fragment_starts(
        self, texts: PackedStrings
    ) -> tuple[np.ndarray, dict[int, int]]:
        """Return the boundary offsets no token can cross, and special token ids keyed by offset."""
        specials_by_offset, special_ends = self._find_specials(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.bounds] = is_boundary[list(specials_by_offset)] = is_boundary[
            special_ends
        ] = True
        is_boundary[self._word_starts(texts.data, is_boundary)] = True
        is_boundary[1:-1] |= self.forces_cut.take(_adjacent_pairs(texts.data))
        for start, end in zip(specials_by_offset, special_ends):
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary), specials_by_offset

    def _find_specials(self, texts: PackedStrings) -> tuple[dict[int, int], list[int]]:
        data = texts.data.tobytes()
        candidates = sorted(
            (token for token in self.specials if token in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, candidates)))
        bounds = texts.bounds.tolist() if candidates else []
        matches = [
            m for span in zip(bounds, bounds[1:]) for m in pattern.finditer(data, *span)
        ]
        return {m.start(): self.specials[m[0]] for m in matches}, [
            m.end() for m in matches
        ]

    def _word_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-tokenizer splits in the segments marked by `is_boundary`.

        A word is a run of letters, digits or other symbols with an optional leading space, a
        contraction, or a run of whitespace (excluding its last character if a word follows).
        """
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes = self._kinds_of(code_points)
        is_segment_start = is_boundary[char_offsets]
        is_word_start = run_start_mask(char_classes) | is_segment_start
        is_last_whitespace = (
            (char_classes[:-1] == _SPACE) & is_word_start[1:] & ~is_segment_start[1:]
        )
        is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        is_word_start[:-1] |= is_last_whitespace

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for i, letter in enumerate(suffix, start=1):
                starts = starts[
                    (code_points[starts + i] == letter) & ~is_segment_start[starts + i]
                ]
            ends = starts + len(suffix) + 1
            is_word_start[starts + 1], is_word_start[ends[ends < len(code_points)]] = (
                False,
                True,
            )
        return char_offsets[is_word_start]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Look up and cache character classes via `tokenizers`, since Unicode versions differ."""
        char_classes = self._kinds.take(code_points)
        if not (is_unknown := char_classes == _UNKNOWN).any():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        sample_chars = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
        for code_point in pd.unique(code_points[is_unknown]).tolist():
            matching_classes = (
                char_class
                for char_class, char in sample_chars.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds.take(code_points)

    def _merge(self, fragments: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the concatenated token ids and per-fragment token counts.

        Fragments with the same token count are batched into a matrix. Each row merges its
        lowest-rank pair (leftmost on ties), then moves to the matrix of the next smaller width.
        """
        starts = fragments.bounds[:-1]
        counts = fragments.lengths
        ids = self.byte_ids[fragments.data]
        long_rows = np.flatnonzero(counts > _SHORT_FRAGMENT)
        max_width = counts[counts <= _SHORT_FRAGMENT].max(initial=0)
        rows = np.zeros(0, np.int64)
        matrix = np.zeros((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_rows = np.flatnonzero(counts == width)
            rows = np.concatenate([rows, new_rows])
            matrix = np.concatenate(
                [matrix, ids[starts[new_rows, None] + np.arange(width)]]
            )
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self.pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), merge_pos]

            is_done = rank < 0
            ids[starts[rows[is_done], None] + np.arange(width)] = matrix[is_done]
            counts[rows[is_done]] = width
            rows = rows[~is_done]
            matrix = matrix[~is_done]
            merge_pos = merge_pos[~is_done]
            rank = rank[~is_done]
            matrix = np.where(
                np.arange(width - 1) < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), merge_pos] = self.merged[rank]
        ids[starts[rows]], counts[rows] = matrix.ravel(), 1

        for row, start in zip(long_rows, starts[long_rows]):
            tokens = self._merge_long(ids[start : start + counts[row]].tolist())
            ids[start : start + len(tokens)], counts[row] = tokens, len(tokens)
        return ids[concat_ranges(starts, counts)].astype(np.int32), counts

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one fragment in O(n log n), using a heap of pairs and a linked list."""
        if not self._rank_of_pair:
            self._rank_of_pair = {
                pair: rank for rank, pair in enumerate(self.pairs.tolist())
            }
        size = len(tokens)
        merged_ids = self.merged
        heap = []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or next_idx[left] == size:
                return None
            return self._rank_of_pair.get(tokens[left] << 32 | tokens[next_idx[left]])

        def push_pair(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_idx[left]
                tokens[left], tokens[right] = int(merged_ids[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return [token for token in tokens if token >= 0]


def _adjacent_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
