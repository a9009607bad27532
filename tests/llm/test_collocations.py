"""Test phrase counts against a reference implementation, phrase ranking, and partition budgets."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starloom.llm import jobs
from starloom.llm.collocations import count_phrases, find_collocations, rank_phrases
from starloom.llm.subtrees import EXTENDED, Partitioning
from starloom.sources.inline import create_literal_df
from tests.llm.samples import (
    SAMPLE_DIR,
    make_documents_df,
    edge_case_rows,
    run_sample_sql,
)
from tests.support import assert_same_rows, to_tuples

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def reference_counts(rows, max_words, min_count):
    counts = Counter()
    for _, text, *rest in rows:
        lang = rest[0] if rest and rest[0] is not None else "und"
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for n_words in range(min(max_words, len(words) - start) + 1):
                    counts[lang, " ".join(words[start : start + n_words]), n_words] += 1
    return [
        (*key, count)
        for key, count in counts.items()
        if count >= min_count or not key[2]
    ]


def skewed_text(seed, length):
    """Generate text from a small vocabulary with one dominant word and every kind of separator."""
    rng = random.Random(seed)
    frequencies = {"the": 9, "The": 2, "of": 3, "É": 1, "é": 1, "x\x00": 1, "a\xa0b": 1}
    words = rng.choices(list(frequencies), frequencies.values(), k=length)
    separators = rng.choices(
        [" "] * 20 + ["  ", "\t", ".", " , ", "\r\n", "\x0b", "?!"], k=length
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def test_job_matches_sql_spec_on_sample_corpus(spark):
    actual = jobs.phrase_collocations(spark, SAMPLE_DIR).toArrow()
    expected = run_sample_sql("phrase_collocations")
    assert actual.column_names == expected.column_names and expected.num_rows > 1000
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "max_words, budget", [(3, 1 << 20), (3, 4000), (1, 20_000), (5, 20_000)]
)
def test_counts_are_independent_of_tree_partitioning(spark, max_words, budget):
    langs = ["en", "en", None, "und", "", "two words"]
    rows = edge_case_rows() + [
        (n, skewed_text(n, 1000), langs[n % 6]) for n in range(24)
    ]
    rows += [
        (1, "la " * 12_000, "en"),
        (2, "la la", "en"),
        (3, "...", "silent"),
        (4, "hi", "rare"),
    ]
    counts_df = count_phrases(make_documents_df(spark, rows), max_words, 4, budget)
    assert_same_rows(counts_df.toArrow(), reference_counts(rows, max_words, 4))


@given(arrays(np.int64, (3, 20), elements=st.integers(0, 100)), st.integers(2, 150))
def test_no_group_exceeds_budget(weights, budget):
    plan = Partitioning.within(budget, weights)
    is_packed = plan.groups != EXTENDED
    assert np.array_equal(is_packed, weights <= budget // 2)
    assert (
        np.bincount(plan.groups[is_packed], weights[is_packed]).max(initial=0) <= budget
    )
    for n_words, groups in enumerate(plan.groups, 1):
        assert {plan.prefix_words(group) for group in groups[groups != EXTENDED]} <= {
            n_words
        }
    assert plan.prefix_words(plan.count - 1) == 4


def test_ranking_breaks_ties_drops_subsumed_phrases_and_avoids_int64_overflow(
    spark, as_if_large
):
    small_counts = {
        "": 99,
        "a": 40,
        "b": 40,
        "c": 20,
        "é": 20,
        "z": 20,
        "a b": 21,
        "b c": 20,
        "a b c": 10,
    }
    small_counts |= {"é z": 10, "z é": 10}
    scale = 10**15
    huge_counts = {"": 9 * scale, "x": scale + 1, "y": scale, "x y": scale - 1}
    # Both splits of "p q r" score 4950 after flooring, though the second has a lower exact score.
    tied_counts = {
        "": 9,
        "p": 20_200,
        "q": 300,
        "r": 10_050,
        "p q": 201,
        "q r": 100,
        "p q r": 100,
    }
    rows = [
        (lang, phrase, len(phrase.split()), count)
        for lang, counts in {
            "small": small_counts,
            "huge": huge_counts,
            "tied": tied_counts,
        }.items()
        for phrase, count in counts.items()
    ]
    ranked_df = rank_phrases(
        create_literal_df(spark, rows, COUNTS_SCHEMA), top=3
    ).orderBy("lang", "rank")
    assert to_tuples(ranked_df) == [
        ("huge", 1, "x y", scale - 1, scale + 1, scale, 9 * scale, 999_999),
        ("small", 1, "a b", 21, 40, 40, 99, 275_625),
        ("small", 2, "z é", 10, 20, 20, 99, 250_000),
        ("small", 3, "é z", 10, 20, 20, 99, 250_000),
        ("tied", 1, "p q", 201, 20_200, 300, 9, 6666),
        ("tied", 2, "p q r", 100, 20_200, 100, 9, 4950),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .\n")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert find_collocations(make_documents_df(spark, rows)).isEmpty()
