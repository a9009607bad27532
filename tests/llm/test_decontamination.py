"""Test benchmark overlap detection against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    longest_matches,
)
from starloom.llm.suffix_array import (
    SENTINEL,
    SortedQueries,
    SuffixArray,
    tokens_per_key,
)
from tests.llm.samples import (
    SAMPLE_DIR,
    assert_preserves_columns,
    make_documents_df,
    make_df,
    edge_case_rows,
    random_text,
    run_sample_sql,
)
from tests.support import assert_same_rows

QUESTION = [f"w{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, "Intro: " + " ".join(QUESTION[:15])),
    (3, "Short, item!"),
    (4, "go " * 20),
    (5, None),
    (6, "?!"),
    (None, "nameless"),
]


def make_benchmark_df(spark, rows):
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@given(
    st.lists(st.integers(-1, 2), max_size=60), st.lists(st.integers(-1, 3), max_size=12)
)
def test_search_finds_all_substring_occurrences(text, query):
    suffix_array = SuffixArray(np.array([*text, SENTINEL]), len(query))
    matches = {
        (start, length, position)
        for length, *ranges in suffix_array.search(np.array([*query, SENTINEL]))
        for start, low, high in zip(*ranges)
        for position in suffix_array.order[low:high]
    }
    assert matches == {
        (start, end - start, position)
        for end in range(len(query) + 1)
        for start in range(end)
        for position in range(len(text))
        if text[position : position + end - start] == query[start:end]
        and SENTINEL not in query[start:end]
    }


@given(
    st.lists(st.integers(-1, 1), max_size=60), st.lists(st.integers(-1, 1), max_size=20)
)
def test_suffix_pruning_preserves_match_coverage(text, query):
    def get_max_match_ends(*complete_until):
        ends = np.zeros(len(text) + 1, int)
        for length, _, lows, highs in suffix_array.search(
            np.array([*query, SENTINEL]), *complete_until
        ):
            for low, high in zip(lows, highs):
                ends[suffix_array.order[low:high]] = (
                    suffix_array.order[low:high] + length
                )
        return np.maximum.accumulate(ends).tolist()

    suffix_array = SuffixArray(np.array([*text, SENTINEL]), len(query))
    assert get_max_match_ends(1) == get_max_match_ends(3) == get_max_match_ends()


@given(
    st.lists(st.integers(-1, 2), max_size=60),
    st.lists(st.integers(-1, 2), max_size=20),
    st.integers(1, 5),
    st.sampled_from([3, 4, (1 << 21) - 1, 1 << 21]),
)
def test_search_sorted_finds_all_matches_of_at_least_min_length(
    text, query, min_length, vocab_size
):
    def map_to_highest_ids(tokens):
        return np.array(
            [t if t == SENTINEL else vocab_size - 1 - t for t in [*tokens, SENTINEL]]
        )

    min_length = min(min_length, tokens_per_key(vocab_size))
    queries = SortedQueries(
        map_to_highest_ids(query), np.ones(len(query) + 1, bool), min_length, vocab_size
    )
    suffix_array = SuffixArray(map_to_highest_ids(text), len(query))
    matches = {
        (start, length, position)
        for length, *ranges in suffix_array.search_sorted(queries)
        for start, low, high in zip(*ranges)
        for position in suffix_array.order[low:high]
    }
    assert matches == {
        (start, end - start, position)
        for end in range(len(query) + 1)
        for start in range(end - min_length + 1)
        for position in range(len(text))
        if text[position : position + end - start] == query[start:end]
        and SENTINEL not in query[start:end]
    }


def test_overlaps_match_brute_force_for_small_vocabulary_and_varied_item_lengths(spark):
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices("abz", [9, 9, 1], k=rng.randrange(200))))
        for i in range(99)
    ]
    items = [(i, " ".join(rng.choices("ab", k=6 + i))) for i in range(25)]
    items += [(30, "z z"), (31, "a z b z"), (32, " ".join(f"w{n}" for n in range(300)))]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(overlaps_df.select(*columns), list(brute_force(rows, items)))


def test_long_match_is_extended_only_from_first_token():
    tokens = np.append(np.arange(5000), SENTINEL)
    active_counts = [
        len(starts) for _, starts, *_ in SuffixArray(tokens, 5000).search(tokens, 13)
    ]
    assert active_counts[13:] == [1] * (5000 - 13)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_find_overlaps_handles_edge_cases_across_block_sizes(spark, block_bytes):
    rows = edge_case_rows() + [
        (1, "x " + ", ".join(QUESTION).upper()),
        (2, " ".join(QUESTION[5:17])),
        (3, " ".join(QUESTION[17:]) + " short item and short-item"),
        (3, " ".join(QUESTION[17:]) + " short item and short-item"),
        (4, "go " * 500 + "nameless"),
        (5, "short item " + "x " * 38),
        (6, "short item " + "x " * 39),
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(
        overlaps_df.select(*columns), list(brute_force(rows, BENCHMARK_ITEMS))
    )
    matches_by_doc = {
        row.doc_id: (row.spans, row.longest_match) for row in overlaps_df.collect()
    }
    assert [matches_by_doc[i] for i in (1, 2, 3)] == [
        ([(1, 31)], 30),
        ([], 0),
        ([(0, 15), (16, 18)], 13),
    ]


def test_longest_matches_reports_positions(spark):
    rows = [(1, "a b w4 w5 w6 c"), (2, "w20 w21 item"), (3, None)]
    matches_df = longest_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(matches_df, [(2, 3, 4, 1, 2), (10, 3, 5, 1, 2), (3, 1, 1, 2, 2)])


def test_drops_only_contaminated_documents(spark):
    leaked_text = " ".join(QUESTION)
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (2, leaked_text + random_text(0, 900)),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_rows = assert_preserves_columns(
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)), docs_df
    )
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_overlaps(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_same_rows(
        overlaps_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)]
    )


def test_job_matches_sql_spec_on_sample_corpus(spark):
    expected = run_sample_sql("benchmark_overlap")
    overlaps_df = jobs.benchmark_overlap(spark, SAMPLE_DIR)
    assert overlaps_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(overlaps_df, expected)
