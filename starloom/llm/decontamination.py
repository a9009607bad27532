"""Detect benchmark contamination using suffix arrays built over the training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in full if it fits the size limit. Otherwise it is broadcast in blocks of
that size, with one corpus scan per block.

Words are runs of a-z, digits and non-ASCII characters, after A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import (
    PackedStrings,
    byte_class,
    split_batches,
    to_list_array,
    owners,
    concat_ranges,
)
from starloom.llm.corpus import (
    utf8_bytes,
    merged_spans,
    row_key,
    total_length,
    unique_column_name,
)
from starloom.llm.suffix_array import (
    SENTINEL,
    SortedQueries,
    SuffixArray,
    tokens_per_key,
)
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1 in N of its words is covered by a benchmark match.
CONTAMINATION_ONE_IN = 20
BENCHMARK_BLOCK_BYTES = 32 << 20
_SHARD_BYTES = 4 << 20
_WORD = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_word_in: int = CONTAMINATION_ONE_IN,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter.

    Output columns:
        doc_id: The document id.
        n_words: The document's word count.
        spans: Word offset ranges covered by matching windows.
        n_hit: Total length of the spans.
        item_ids: Sorted ids of the matching items.
        longest_match: Length in words of the longest match that contains a full window.
        contaminated: Whether at least one in `one_word_in` words is matched.

    Null and empty texts have no words and are never contaminated. An empty benchmark flags nothing.
    Duplicate documents each get an output row. Item ids are deduplicated, and items with a null id
    produce matches but are not listed. Texts are never truncated, and matching time is linear in
    the match length unless the item contains repeated text.
    """
    overlaps = _overlaps_by_key(docs, benchmark, window, one_word_in, block_bytes)
    return overlaps.select("key.doc_id", *overlaps.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_word_in: int = CONTAMINATION_ONE_IN,
) -> DataFrame:
    """Drop the documents that `find_overlaps` flags as contaminated."""
    key_col = unique_column_name(docs, "key")
    overlaps = _overlaps_by_key(
        docs, benchmark, window, one_word_in, BENCHMARK_BLOCK_BYTES
    )
    # Materialize the keys so Spark knows their size up front and can avoid shuffling the texts.
    flagged_keys = materialize(
        overlaps.filter("contaminated").select(F.col("key").alias(key_col)).distinct()
    )
    return docs.join(flagged_keys, row_key() == F.col(key_col), "left_anti")


@materialized
def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each `item_id`, with no minimum length.

    Returns the match length `n_words` and the start of one such match: word `item_offset` in the
    item and word `doc_offset` in document `doc_id`. Items with no matching words are omitted.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, n_words long, item_offset long, doc_offset long"
    matches = _search_benchmark_blocks(
        docs, benchmark, block_bytes, _DocumentShard.longest_per_item, schema
    )
    match = F.struct("n_words", "item_offset", "key.doc_id", "doc_offset")
    best = F.min_by(match, F.struct(-F.col("n_words"), match)).alias("best")
    return (
        reduce(DataFrame.union, matches)
        .groupBy("item_id")
        .agg(best)
        .select("item_id", "best.*")
    )


@materialized
def _overlaps_by_key(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    one_word_in: int,
    block_bytes: int,
) -> DataFrame:
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"""n_words long, spans array<struct<start: long, end: long>>,
        item_ids array<{id_type}>, longest_match long"""
    df, *remaining_dfs = _search_benchmark_blocks(
        docs, benchmark, block_bytes, lambda s: s.overlaps(window), schema
    )
    for block_df in remaining_dfs:
        matches = block_df.filter("longest_match > 0").distinct()
        df = df.join(
            matches.select("key", F.struct("*").alias("more")), "key", "left"
        ).select(
            "key",
            "n_words",
            *(
                F.coalesce(F.concat(name, f"more.{name}"), name).alias(name)
                for name in ("spans", "item_ids")
            ),
            F.greatest("longest_match", "more.longest_match").alias("longest_match"),
        )
    n_hit = F.col("n_hit")
    return (
        df.withColumn("spans", merged_spans(F.col("spans")))
        .withColumn(
            "item_ids", F.sort_array(F.array_compact(F.array_distinct("item_ids")))
        )
        .withColumn("n_hit", total_length(F.col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))
        )
    )


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    search_fn: Callable[[_DocumentShard], pa.RecordBatch],
    result_schema: str,
) -> list[DataFrame]:
    """Apply `search_fn` to every document shard, returning one DataFrame per benchmark block.

    Each DataFrame has a document `key` followed by the columns in `result_schema`.
    """
    texts = repartition_if_single_split(
        docs.select(row_key().alias("key"), utf8_bytes().alias("bytes"))
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {result_schema}"
    items = benchmark.select("item_id", utf8_bytes().alias("bytes")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("bytes") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "bytes"), F.lit(n_blocks)) == block_id
        )
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block.toArrow())

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark_block = _BenchmarkBlock(broadcast_block.value)
            for shard in split_batches(batches, "bytes", _SHARD_BYTES):
                yield search_fn(_DocumentShard(shard, benchmark_block))

        results = materialize(texts.mapInArrow(search_shards, schema))
        broadcast_block.destroy()
        return results

    return [search_block(block_id) for block_id in range(n_blocks)]


def _insert_sentinels(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(tokens, bounds[1:], SENTINEL), bounds + np.arange(len(bounds))


class _BenchmarkBlock:
    """A block of benchmark items encoded as one token array, using a block-local vocabulary."""

    def __init__(self, table: pa.Table):
        words, bounds = (
            PackedStrings.of(table["bytes"].combine_chunks()).lower().words(_WORD)
        )
        vocabulary, tokens = words.distinct()
        self.ids = table["item_id"].combine_chunks()
        self.vocabulary = vocabulary.to_arrow()
        self.lengths = np.diff(bounds)
        self.tokens, self.bounds = _insert_sentinels(tokens, bounds)
        self.item_at = owners(self.bounds).astype(np.int32)
        self._sorted: dict[int, list[SortedQueries]] = {}

    def sorted_suffixes(self, window: int) -> list[SortedQueries]:
        """Return suffixes sorted by the longest prefix that fits a key and their item's window."""
        if window not in self._sorted:
            vocab_size = len(self.vocabulary)
            key_lengths = np.clip(
                self.lengths, 1, min(window, tokens_per_key(vocab_size))
            )
            self._sorted[window] = [
                SortedQueries(
                    self.tokens,
                    (key_lengths == length)[self.item_at],
                    length,
                    vocab_size,
                )
                for length in np.unique(key_lengths).tolist()
            ]
        return self._sorted[window]


class _DocumentShard:
    """A shard of documents and its suffix array.

    Words outside the benchmark block's vocabulary become sentinels, which matches cannot cross.
    """

    def __init__(self, docs: pa.RecordBatch, items: _BenchmarkBlock):
        words, bounds = PackedStrings.of(docs["bytes"]).lower().words(_WORD)
        tokens = (
            pc.index_in(words.to_arrow(), items.vocabulary)
            .fill_null(SENTINEL)
            .to_numpy()
        )
        self.keys = docs["key"]
        self.items = items
        self.n_words = np.diff(bounds)
        tokens, self.bounds = _insert_sentinels(tokens, bounds)
        self.suffixes = SuffixArray(tokens, items.lengths.max(initial=0))

    def overlaps(self, window: int) -> pa.RecordBatch:
        """Return one row per document, with the matches that are at least one window long."""
        items = self.items
        match_lengths = np.zeros(self.bounds[-1], np.int64)
        pairs = [np.zeros(0, np.int64)]
        searches = (
            self.suffixes.search_sorted(q, window)
            for q in items.sorted_suffixes(window)
        )
        for length, starts, low, high in chain.from_iterable(searches):
            item_idx = items.item_at[starts]
            min_lengths = np.minimum(items.lengths[item_idx], window)
            if not (is_match := min_lengths <= length).any():
                continue
            # Suffixes with the same matched prefix share a range, so expand each range only once.
            range_starts, first_idx = np.unique(low[is_match], return_index=True)
            sizes = high[is_match][first_idx] - range_starts
            positions = self.suffixes.order[concat_ranges(range_starts, sizes)]
            match_lengths[positions] = np.maximum(match_lengths[positions], length)
            if (is_window := min_lengths == length).any():
                range_docs = _distinct(
                    range=np.repeat(range_starts, sizes), doc=self._doc_at(positions)
                )
                joined = range_docs.join(
                    _distinct(range=low[is_window], item=item_idx[is_window]),
                    "range",
                    join_type="inner",
                    use_threads=False,
                )
                pairs.append(joined["doc"].to_numpy() << 32 | joined["item"].to_numpy())

        pairs = np.unique(np.concatenate(pairs))
        pair_offsets = np.searchsorted(pairs >> 32, np.arange(len(self.bounds)))
        return pa.record_batch(
            {
                "key": self.keys,
                "n_words": self.n_words,
                "spans": self._spans(match_lengths),
                "item_ids": to_list_array(
                    items.ids.take(pairs & 0xFFFFFFFF), pair_offsets
                ),
                "longest_match": np.maximum.reduceat(match_lengths, self.bounds[:-1]),
            }
        )

    def longest_per_item(self) -> pa.RecordBatch:
        """Return the longest match for each item that shares at least one word with the shard."""
        items = self.items
        max_lengths, item_positions, doc_positions = np.zeros(
            (3, len(items.ids)), np.int64
        )
        for length, starts, low, _ in self.suffixes.search(items.tokens, 1):
            item_idx, first_idx = np.unique(items.item_at[starts], return_index=True)
            max_lengths[item_idx], item_positions[item_idx] = length, starts[first_idx]
            doc_positions[item_idx] = self.suffixes.order[low[first_idx]]
        item_idx = np.flatnonzero(max_lengths)
        doc_idx = self._doc_at(doc_positions[item_idx])
        return pa.record_batch(
            {
                "key": self.keys.take(doc_idx),
                "item_id": items.ids.take(item_idx),
                "n_words": max_lengths[item_idx],
                "item_offset": item_positions[item_idx] - items.bounds[item_idx],
                "doc_offset": doc_positions[item_idx] - self.bounds[doc_idx],
            }
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _spans(self, match_lengths: np.ndarray) -> pa.ListArray:
        starts = np.flatnonzero(match_lengths)
        max_ends = np.maximum.accumulate(starts + match_lengths[starts])
        is_span_start = starts > np.append(-1, max_ends)[:-1]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]
        doc_starts = self.bounds[self._doc_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return to_list_array(spans, np.searchsorted(starts, self.bounds))


def _distinct(**columns: np.ndarray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
