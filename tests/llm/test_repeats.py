"""Tests for repeated span detection against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.radix import bucket_runs, find_tied_suffixes
from starloom.llm.repeats import remove_repeated_spans, find_passages, find_repeats
from tests.llm.samples import (
    SAMPLE_DIR,
    assert_preserves_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, measured


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def collect_tuples(df):
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@given(st.text("ab", min_size=20, max_size=120), st.integers(1, 19))
def test_find_tied_suffixes_returns_duplicate_windows_in_sorted_order(text, depth):
    windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    suffixes = np.arange(len(windows))
    tied = find_tied_suffixes(
        np.frombuffer(text.encode(), np.uint8), suffixes, suffixes == 0, depth
    )
    assert [windows[i] for i in tied] == sorted(
        w for w in windows if windows.count(w) > 1
    )
    assert len(set(tied)) == len(tied)


def test_find_repeats_handles_edge_cases_and_window_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1200))
    rows = edge_case_rows() + [
        (1, "<" + passage[:400] + ">"),
        (2, "(" + passage[:400] + ")"),
        (3, "<" + passage[400:799] + ">"),
        (4, "(" + passage[400:799] + ")"),
        (5, passage[800:] + "-" + passage[800:]),
        (6, "xyz" * 134 + "x"),
        (7, passage[:200]),
        (8, passage[200:400]),
    ]
    actual = collect_tuples(find_repeats(make_documents_df(spark, rows)))
    assert_same_rows(actual, list(brute_force(rows, 400)))
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[i] for i in (1, 3, 5, 6, 7)] == [
        [(1, 401)],
        [],
        [(0, 400), (401, 801)],
        [(0, 403)],
        [],
    ]


def test_repartitioning_oversized_buckets_preserves_results(spark, as_if_large):
    shared_text = random_text("shared", 9)
    rows = [
        (i, random_text(i, 8) + shared_text[i % 30 :] + random_text(-i, 8))
        for i in range(1, 200)
    ]
    rows += [(1000 + i, "ab" * (20 + i)) for i in range(20)]
    result_df = find_repeats(make_documents_df(spark, rows), window=40, max_bucket=60)
    assert_same_rows(collect_tuples(result_df), list(brute_force(rows, 40)))


def test_segments_of_small_buckets_are_shuffled_once(spark, as_if_large):
    rows = [(i, random_text(i // 2, 300) + random_text(-i, 20)) for i in range(2, 42)]
    with measured(spark) as metrics:
        actual = collect_tuples(find_repeats(make_documents_df(spark, rows), window=40))
    assert_same_rows(actual, list(brute_force(rows, 40)))
    batch = pa.record_batch(
        {"owner": range(len(rows)), "bytes": [t.encode() for _, t in rows]}
    )
    n_segments = sum(map(len, bucket_runs([batch], window=40, spread=30)))
    # Each segment is counted, flagged as being in a shared bucket, then shuffled there with its text.
    assert metrics.rows_shuffled < 3.5 * n_segments


def test_finds_rare_and_common_repeats_with_null_and_duplicate_ids(spark, as_if_large):
    common = random_text("common", 30)
    rare = random_text("rare", 30)
    rows = [(i, common) for i in range(10, 310)] + [(1, "<" + common[7:90] + ">")]
    rows += [
        (None, rare),
        (None, rare),
        (2, "(" + rare[5:80] + ")"),
        (2, random_text("alone", 30)),
    ]
    rows += [(3, random_text("twice", 30))] * 2 + [(4, None), (None, None), (5, "")]
    result_df = find_repeats(make_documents_df(spark, rows), window=40)
    assert_same_rows(collect_tuples(result_df), list(brute_force(rows, 40)))


def test_span_removal_preserves_multibyte_characters_and_short_spans(spark):
    long_span = "L" + random_text(1, 40)
    many_words = "a b c d e f g h i j k l m n"
    short_span = "0123456789" * 2 + "-+*/"
    rows = [
        (1, f"é{long_span}é one", "en", "web", 0),
        (2, f"ũ{long_span}è two", None, None, None),
        (3, f"<{many_words}>"),
        (4, f"({many_words})"),
        (5, f"[{short_span}]", "en", "web", 7),
        (6, f"{{{short_span}}}"),
        (7, f" {long_span}\n"),
        (8, None),
        (None, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    retained_rows = assert_preserves_columns(
        remove_repeated_spans(docs_df, 20, min_bytes=100, min_words=10), docs_df
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in retained_rows} == {
        1: ("éé one", 6),
        2: ("ũè two", 6),
        3: ("<>", 2),
        4: ("()", 2),
        5: (f"[{short_span}]", 7),
        6: (f"{{{short_span}}}", None),
        8: (None, None),
        None: ("", None),
    }


def test_short_word_passages_are_removed_from_text_but_not_from_kept_bytes(
    spark, as_if_large
):
    long_span = random_text("passage", 100)
    many_words = " ".join(f"w{i}" for i in range(51))
    rows = [
        (1, f"<{long_span}>"),
        (2, f"({long_span})[{many_words}]"),
        (3, many_words),
        (4, many_words[:-4] + "."),
    ]
    rows += [(5, None), *edge_case_rows()]
    result_df = find_passages(make_documents_df(spark, rows))
    assert_same_rows(collect_tuples(result_df), list(brute_force(rows, 400)))
    texts = dict(
        result_df.filter("doc_id BETWEEN 1 AND 5").select("doc_id", "text").collect()
    )
    assert texts == {1: "<>", 2: "()[]", 3: "", 4: rows[3][1], 5: None}


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_repeats(make_documents_df(spark, []), window=0)


def test_repeated_spans_job_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(rows, 400)
    ]
    assert_same_rows(jobs.repeated_spans(spark, SAMPLE_DIR).drop("text"), expected)
