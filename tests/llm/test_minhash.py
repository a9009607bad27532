"""Test near-duplicate grouping against an all-pairs comparison, and test sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs, minhash, odd_sketches
from starloom.llm.minhash import similar_groups
from tests.llm.samples import (
    SAMPLE_DIR,
    make_documents_df,
    edge_case_rows,
    random_text,
    run_sample_sql,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, min_percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and j not in groups[i]
            and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
        ):
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["x", "y", f"own{seed}"])
    return " ".join(words)


@pytest.fixture
def confirmations(monkeypatch):
    """Record how many candidate pairs each pass verifies by comparing full shingle sets."""
    pair_counts = []
    original_confirm = minhash._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_confirm)
    return pair_counts


def test_job_matches_sql_spec_on_sample_corpus(spark):
    actual = jobs.similar_documents(spark, SAMPLE_DIR).toArrow()
    expected = run_sample_sql("similar_documents")
    assert (
        actual.column_names == expected.column_names
        and False in expected["kept"].to_pylist()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_no_false_negatives_near_similarity_threshold(
    spark, as_if_large, confirmations
):
    original = random_text("original", 100)
    texts = [mutate_text(original, seed, 2 + seed % 3) for seed in range(150)]
    texts += [
        numbered_words("chain", start, start + 100) for start in range(0, 400, 10)
    ]
    texts += [numbered_words("just", 0, 83), numbered_words("just", 0, 103).upper()]
    texts += [
        numbered_words("not", 0, 83),
        numbered_words("not", 0, 104),
        "one",
        "one two",
        "one\ttwo ",
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    assert_same_rows(
        similar_groups(make_documents_df(spark, rows), 4), brute_force(rows, 4)
    )
    assert len(confirmations) == 3 and all(confirmations)


def test_large_groups_and_shared_passages_need_few_exact_comparisons(
    spark, confirmations
):
    original = random_text("popular", 300)
    passage = random_text("passage", 100)
    texts = [mutate_text(original, seed, 1) for seed in range(500)] + [original] * 200
    texts += [
        f"{passage} {numbered_words(f'tail{n}-', 0, 5 + n % 60)}" for n in range(500)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        similar_groups(make_documents_df(spark, rows)), brute_force(rows, 5)
    )
    assert sum(confirmations) < len(rows)


def test_custom_threshold_empty_input_and_invalid_threshold(spark):
    rows = [(n, numbered_words("w", 2 * n * n, 2 * n * n + 60)) for n in range(12)]
    assert_same_rows(
        similar_groups(make_documents_df(spark, rows), 1, 50), brute_force(rows, 1, 50)
    )
    assert similar_groups(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="as low as"):
        similar_groups(make_documents_df(spark, rows), min_percent=1)


@pytest.mark.parametrize("common, spread", [(980, 0.012), (900, 0.025), (800, 0.035)])
def test_sketch_distances_estimate_high_jaccard_similarities(common, spread):
    texts = [
        numbered_words(f"{pair}-", 0, size)
        for pair in range(200)
        for size in (common, 1000)
    ]
    shingle_sets = odd_sketches.shingle_sets(pa.array(texts), 1)
    sketches = odd_sketches.build_odd_sketches(
        odd_sketches.minhash_samples(*shingle_sets)
    )
    distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    num_bits = odd_sketches.SKETCH_BITS
    estimates = 1 + num_bits / (4 * odd_sketches.NUM_PERMUTATIONS) * np.log(
        1 - 2 * distances / num_bits
    )
    assert (
        estimates.mean() == pytest.approx(common / 1000, abs=0.006)
        and estimates.std() < spread
    )
    assert (
        distances.max()
        <= odd_sketches.max_sketch_distance(common / 1000)
        < num_bits / 3
    )
