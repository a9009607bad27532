"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted by their first `window` bytes only, so the groups still tied at that depth are
exactly the repeated windows (compare Lee et al., "Deduplicating training data makes language
models better", 2022, who sort them fully).

The first radix digit partitions the suffixes into buckets across the cluster. Partitioning by
leading bytes would shuffle each suffix separately, at `window` times the size of the corpus. The
partition key is therefore the window's minimizer, which is shared by equal windows and by long runs
of adjacent ones. Each run is shuffled as a single text segment, and only if its bucket has at least
two anchors. Tasks sort buckets by the actual bytes, so hashes determine partitioning but never
whether a window repeats. Segments carry their source position, so they are shuffled only once. Only
skewed buckets are deduplicated first, then repartitioned by a longer minimizer if they are still
too large for one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import radix
from starloom.llm.corpus import (
    utf8_bytes,
    let,
    merged_spans,
    row_key,
    unique_column_name,
)
from starloom.operators.lookup import lookup
from starloom.operators.membership import prefilter_by_keys
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

WINDOW_BYTES = 400
# A match with at least this many words counts as a passage even if it is shorter than the window.
PASSAGE_WORDS = 51
MAX_BUCKET_SUFFIXES = 1 << 20
_MAX_WINDOW_BYTES = 1 << 20
# Buckets with more segments are treated as skewed and deduplicated before being sent to one task.
_MAX_BUCKET_SEGMENTS = 1 << 8
# Each repartitioning round divides the number of candidate k-grams per minimizer by this factor.
_NARROWING = 8
_EMPTY_SPANS = "cast(array() as array<struct<start: int, end: int>>)"


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, max_bucket: int = MAX_BUCKET_SUFFIXES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, repeated `spans` (byte offsets) and the `kept` bytes per row.

    A byte is repeated if it lies in a substring of `window` bytes that also occurs elsewhere, in
    the same document or another. Every occurrence counts, including the first, and none crosses a
    document boundary. Texts that are null, empty or shorter than the window have no spans.
    Duplicate rows match each other. Texts of any length are split into segments. `max_bucket`
    limits how many suffixes a task sorts at once and does not affect the result.
    """
    matches = _matches_by_document(_select_keyed_bytes(docs), window, max_bucket)
    return _summarise_matches(
        _with_matches(docs.select("doc_id", "text"), matches, "matches")
    )


def find_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, min_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return the output of `find_repeats`, plus `text` with all repeated passages removed.

    A passage has at least `window` bytes or `min_words` words, so more may be removed than `spans`
    covers. Removal works as in `remove_repeated_spans`, except that documents left empty are kept.
    The full-window search only needs to scan documents in which the smaller-window search found a
    match of at least `window` bytes.
    """
    texts = _select_keyed_bytes(docs)
    short_matches = _matches_by_document(
        texts, min(window, min_window_bytes(min_words)), MAX_BUCKET_SUFFIXES
    )
    has_long_match = F.exists(
        "matches", lambda match: match["end"] - match["start"] >= window
    )
    candidates = prefilter_by_keys(
        texts,
        F.col("owner"),
        materialize(short_matches.filter(has_long_match).select("owner")),
    )
    all_matches = short_matches.join(
        _matches_by_document(candidates, window, MAX_BUCKET_SUFFIXES), "owner", "left"
    )
    annotated_docs = _with_matches(
        docs.select("doc_id", "text"), all_matches, "passages", "matches"
    )
    cleaned_text = _remove_passages(F.col("passages"), window, min_words)
    return _summarise_matches(
        annotated_docs, F.coalesce(cleaned_text, "text").alias("text")
    )


def min_window_bytes(n_words: int) -> int:
    """Return the minimum byte length of `n_words` words: one byte each, plus separators."""
    return 2 * n_words - 1


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    min_bytes: int = 0,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document's `text`.

    A match is a range in which every window repeats. It is removed if it has at least `min_bytes`
    bytes or `min_words` words on its own; adjacent short matches are not summed. Removed ranges are
    narrowed to character boundaries. Documents with no qualifying match, including null texts, are
    unchanged. Documents reduced to only whitespace are dropped. If an `n_chars` column exists, it
    is recomputed for modified texts.
    """
    spans_col = unique_column_name(docs, "spans")
    cleaned_col = unique_column_name(docs, "rest")
    matches = _matches_by_document(
        _select_keyed_bytes(docs), window, MAX_BUCKET_SUFFIXES
    )
    updates = {"text": F.coalesce(cleaned_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(cleaned_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return (
        _with_matches(docs, matches, spans_col)
        .withColumn(
            cleaned_col, _remove_passages(F.col(spans_col), min_bytes, min_words)
        )
        .filter(F.ifnull(F.col(cleaned_col).rlike(r"\S"), F.lit(True)))
        .withColumns(updates)
        .drop(spans_col, cleaned_col)
    )


def _select_keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("owner"), utf8_bytes().alias("bytes"))


def _with_matches(docs: DataFrame, matches: DataFrame, *match_cols: str) -> DataFrame:
    key_col = unique_column_name(docs, "owner")
    joined = docs.join(
        matches.toDF(key_col, *match_cols), row_key() == F.col(key_col), "left"
    ).drop(key_col)
    return joined.withColumns(
        {name: F.coalesce(name, F.expr(_EMPTY_SPANS)) for name in match_cols}
    )


def _summarise_matches(annotated_docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return annotated_docs.withColumn("spans", merged_spans(F.col("matches"))).select(
        "doc_id",
        F.octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        "spans",
        let(utf8_bytes(), lambda data: _text_outside_spans(data, F.col("spans")))
        .cast("binary")
        .alias("kept"),
        *extra_cols,
    )


def _remove_passages(matches: Column, min_bytes: int, min_words: int | None) -> Column:
    """Return the text with sufficiently long matches removed, or null if no match qualifies."""

    def remove_long_matches(data: Column) -> Column:
        def meets_min_length(span: Column) -> Column:
            has_min_bytes = span["end"] - span["start"] >= min_bytes
            if min_words is None:
                return has_min_bytes
            passage = _slice_text(data, span["start"], span["end"])
            return has_min_bytes | (F.regexp_count(passage, F.lit(r"\S+")) >= min_words)

        long_spans = let(F.filter(matches, meets_min_length), merged_spans)
        aligned_spans = F.transform(
            long_spans, lambda span: _align_to_char_boundaries(data, span)
        )
        return let(
            aligned_spans,
            lambda spans: F.when(F.size(spans) > 0, _text_outside_spans(data, spans)),
        )

    return F.when(F.size(matches) > 0, let(utf8_bytes(), remove_long_matches))


@materialized
def _matches_by_document(texts: DataFrame, window: int, max_bucket: int) -> DataFrame:
    """Return the byte ranges covered by contiguous runs of repeated windows, per `owner`."""
    if not 1 <= window <= _MAX_WINDOW_BYTES:
        raise ValueError(f"window must be between 1 and {_MAX_WINDOW_BYTES} bytes")
    repeated_runs = _find_repeated_runs(
        texts, window, max(1, 3 * window // 4), max_bucket
    )
    start_range = F.struct("start", (F.col("start") + F.col("suffixes")).alias("end"))
    runs = merged_spans(F.collect_set(start_range))
    matches = F.transform(
        runs, lambda run: run.withField("end", run["end"] + (window - 1))
    )
    return repeated_runs.groupBy("owner").agg(matches.alias("matches"))


def _find_repeated_runs(
    texts: DataFrame, window: int, spread: int, max_bucket: int
) -> DataFrame:
    """Return runs (`owner`, `start`, `suffixes`) of exactly the suffixes whose window repeats."""
    segments = _extract_segments(texts, window, spread, max_bucket)
    runs = _sorted(segments.filter("NOT is_crowded"), window)
    skewed_segments = segments.filter("is_crowded")
    if skewed_segments.isEmpty():
        return runs
    return runs.union(
        _find_skewed_bucket_runs(skewed_segments, window, spread, max_bucket)
    )


def _find_skewed_bucket_runs(
    occurrences: DataFrame, window: int, spread: int, max_bucket: int
) -> DataFrame:
    """Find repeated runs in buckets of any size, searching each distinct segment only once."""
    segments = materialize(
        occurrences.groupBy("digest", "bucket", "suffixes", "bytes").agg(
            (F.count("*") > 1).alias("is_copied")
        )
    )
    # Every window of a duplicate segment repeats, so buckets with only duplicates need no sorting.
    # With a spread of 1 the minimizer is the whole window, so a bucket cannot be split further.
    is_large = (F.sum("suffixes") > max_bucket) & F.lit(spread > 1)
    buckets = materialize(
        segments.groupBy("bucket")
        .agg(F.bool_and("is_copied").alias("is_settled"), is_large.alias("is_large"))
        .filter("NOT is_settled")
    )

    def select_segments(target_buckets: DataFrame, **options) -> DataFrame:
        selected = lookup(
            segments, target_buckets.select("bucket"), "bucket", "left_semi", **options
        )
        return selected.withColumns({"owner": F.col("digest"), "start": F.lit(0)})

    duplicate_runs = segments.filter("is_copied").select(
        "digest", F.lit(0).alias("start"), "suffixes"
    )
    large_buckets = buckets.filter("is_large")
    small_buckets = buckets.filter("NOT is_large")
    if large_buckets.isEmpty():
        runs = duplicate_runs.union(
            _sorted(select_segments(small_buckets, hot={}), window)
        )
    else:
        large_bucket_texts = materialize(
            select_segments(large_buckets).select("owner", "bytes")
        )
        large_bucket_runs = _find_repeated_runs(
            large_bucket_texts, window, max(1, spread // _NARROWING), max_bucket
        )
        runs = duplicate_runs.union(
            _sorted(select_segments(small_buckets), window)
        ).union(large_bucket_runs)

    runs = materialize(runs.withColumnRenamed("start", "shift"))
    joined = lookup(
        occurrences.select("owner", "start", "digest"), runs, "digest", "inner"
    )
    return joined.select(
        "owner", (F.col("start") + F.col("shift")).alias("start"), "suffixes"
    )


@materialized
def _find_candidate_runs(
    texts: DataFrame, window: int, spread: int, max_bucket: int
) -> DataFrame:
    """Return each `owner`'s `runs` in buckets with at least two anchors.

    Windows that share a single anchor are all distinct, so other buckets cannot contain repeats.
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    runs = materialize(
        repartition_if_single_split(texts).mapInArrow(
            partial(radix.bucket_runs, window=window, spread=spread),
            f"owner {owner_type}, bucket long, start int, suffixes int, anchors int",
        )
    )
    # A multi-anchor run is split after `window` suffixes; its last anchor adds at most `spread`.
    max_runs = min(_MAX_BUCKET_SEGMENTS, max_bucket // (window + spread))
    buckets = (
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
    )
    buckets = buckets.select(
        "bucket", (F.col("anchors") > max_runs).alias("is_crowded")
    )
    return (
        lookup(runs, buckets, "bucket", "inner")
        .groupBy("owner")
        .agg(
            F.collect_set(F.struct("bucket", "is_crowded", "start", "suffixes")).alias(
                "runs"
            )
        )
    )


@materialized
def _extract_segments(
    texts: DataFrame, window: int, spread: int, max_bucket: int
) -> DataFrame:
    """Extract the bytes of each candidate run, adding a `digest` if its bucket is skewed."""
    candidate_runs = _find_candidate_runs(texts, window, spread, max_bucket)

    def slice_runs(data: Column) -> Column:
        def build_segment(run: Column) -> Column:
            text = F.substring(data, run["start"] + 1, run["suffixes"] + (window - 1))
            return run.withField("bytes", text)

        return F.transform("runs", build_segment)

    segments = texts.join(candidate_runs, "owner").select(
        "owner", F.inline(let(F.col("bytes"), slice_runs))
    )
    return segments.withColumn(
        "digest", F.when(F.col("is_crowded"), F.unhex(F.sha2("bytes", 256)))
    )


def _sorted(segments: DataFrame, window: int) -> DataFrame:
    buckets = (
        segments.repartition("bucket")
        .groupBy("bucket")
        .agg(
            F.collect_list(F.struct("owner", "start", "bytes")).alias("segments"),
            F.sum("suffixes").alias("suffixes"),
        )
    )
    sort_fn = partial(radix.sort_buckets, window=window)
    owner_type = segments.schema["owner"].dataType.simpleString()
    return buckets.mapInArrow(sort_fn, f"owner {owner_type}, start int, suffixes int")


def _slice_text(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start).cast("string")


def _text_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    return F.array_join(
        F.zip_with(starts, ends, lambda start, end: _slice_text(data, start, end)), ""
    )


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        """Return the nearest UTF-8 character boundary in the given direction."""
        aligned = offset + 3 * direction
        for distance in (2, 1, 0):
            byte = F.substring(data, offset + (distance * direction + 1), F.lit(1))
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            aligned = F.when(is_continuation, aligned).otherwise(
                offset + distance * direction
            )
        return aligned

    start = find_boundary(span["start"], 1)
    end = find_boundary(span["end"], -1)
    return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))
