"""Filter a large table by a much smaller set of keys without shuffling the whole table.

Two filters run before any shuffle. A few range predicates covering the keys are pushed down to the
scan, where Parquet uses min/max statistics to skip files, row groups and pages. The remaining rows
then go through a Bloom filter, unless the key set is small enough to broadcast directly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType

from starloom.operators.lookup import is_broadcastable, lookup
from starloom.sources.scratch import materialize

MAX_RANGES = 32
# Each key sets five bits in one 64-bit word. Four keys per word gives about 0.5% false positives.
KEYS_PER_WORD, BITS_PER_KEY = 4, 5
# Caps the broadcast at 128 MB. Above 67 million keys false positives rise, but no match is lost.
MAX_FILTER_WORDS = 1 << 24
_PAGE_WORDS = 1024
_CELLS_PER_DOUBLING = 128


def exclude_existing_keys(
    rows: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key is not in `history_df`, scanning only its key column."""
    existing_df = semi_join_keys(
        history_df.select(key), materialize(rows.select(key).distinct())
    )
    return rows.join(materialize(existing_df), key, "left_anti")


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df`, a materialized DataFrame whose only column is the join key.

    Both sides of the final join come directly from a shuffle, so Spark handles skew on its own.
    """
    (key,) = keys_df.columns
    candidates = prefilter_by_keys(rows, F.col(key), keys_df)
    return (
        candidates
        if is_broadcastable(keys_df)
        else lookup(candidates, keys_df, key, "left_semi", hot={})
    )


def prefilter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose `key` is in `keys_df`, plus a few false positives.

    `keys_df` must be a materialized single-column DataFrame. `rows` is not shuffled.
    """
    keys_df = keys_df.toDF("_wanted")
    rows = rows.filter(key_range_predicate(key, keys_df))
    if is_broadcastable(keys_df):
        return rows.join(F.broadcast(keys_df), key == keys_df["_wanted"], "left_semi")
    # Cast to the same type, because equal values of different types hash differently.
    cast_key = keys_df["_wanted"].try_cast(
        rows.select(key).schema[0].dataType.simpleString()
    )
    num_pages = (
        min(keys_df.count() // KEYS_PER_WORD, MAX_FILTER_WORDS - 1) // _PAGE_WORDS + 1
    )
    bloom_df = _build_bloom_filter(keys_df.select(cast_key), num_pages * _PAGE_WORDS)
    word_index, mask = _place(key, num_pages * _PAGE_WORDS)
    word = bloom_df["_words"][(word_index % _PAGE_WORDS).cast("int")]
    might_contain = (_page(word_index) == bloom_df["_page"]) & (
        word.bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def key_range_predicate(key: Column, keys_df: DataFrame) -> Column:
    """Build a range predicate that covers the single-column `keys_df` and skips its widest gaps.

    Ranges are only built for integer and binary keys. Keys are first aggregated into fixed buckets,
    so at most a few thousand rows are collected to the driver regardless of the number of keys.
    """
    key_col = keys_df[0]
    key_type = keys_df.schema[0].dataType
    if isinstance(key_type, IntegralType):
        magnitude = F.log2(F.abs(key_col.cast("double")) + 1) * _CELLS_PER_DOUBLING
        bucket, to_int = F.floor(F.signum(key_col) * magnitude), int
    elif isinstance(key_type, BinaryType):
        bucket, to_int = F.substring(key_col, 1, 1), _prefix_to_int
    else:
        return F.lit(True)
    bounds_df = (
        keys_df.filter(key_col.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
    )
    bounds = sorted((low, high) for _, low, high in bounds_df.collect())
    if not bounds:
        return F.lit(False)
    gaps = {
        i: to_int(bounds[i][0]) - to_int(bounds[i - 1][1])
        for i in range(1, len(bounds))
    }
    split_points = sorted(sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1])
    ranges = zip([0, *split_points], [*split_points, len(bounds)])
    return reduce(
        or_,
        (key.between(bounds[start][0], bounds[end - 1][1]) for start, end in ranges),
    )


def _prefix_to_int(value: bytes) -> int:
    return int.from_bytes(value[:16].ljust(16, b"\0"))


def _build_bloom_filter(keys_df: DataFrame, words: int) -> DataFrame:
    """Build the Bloom filter on the executors, with one `_words` array per `_page`."""
    zeros_df = keys_df.sparkSession.range(words).select("id", F.lit(0).cast("long"))
    masks_df = (
        keys_df.select(*_place(keys_df[0], words)).union(zeros_df).toDF("word", "bits")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return (
        masks_df.groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(_page(F.col("word")).alias("_page"))
        .agg(sorted_words["bits"].alias("_words"))
    )


def _place(key: Column, words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % words, mask


def _page(word_index: Column) -> Column:
    return F.call_function("div", word_index, F.lit(_PAGE_WORDS))
