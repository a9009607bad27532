"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import bk_trees, jobs
from starloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    shard_masks,
)
from tests.llm.samples import (
    SAMPLE_DIR,
    assert_preserves_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force(rows):
    fingerprints, groups = [fingerprint(text) for _, text in rows], []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= 4 for v in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, component_id) for doc_id, value in members)


def near_duplicate_chain(count):
    """Yield documents that each differ from the previous by one word, forming long near-duplicate chains."""
    rng = random.Random(0)
    words = random_text("drift", 400).split()
    for doc_id in range(count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@given(
    st.sets(st.integers(0, 2**12 - 1) | st.integers(2**64 - 40, 2**64 - 1), min_size=1)
)
def test_bk_tree_finds_exactly_the_pairs_within_radius(values):
    values = list(values)
    fingerprints = np.array(values, np.uint64)
    roots = np.zeros(len(values), np.int64)
    parents, edges = bk_trees.build_trees(fingerprints, roots)
    assert len(set(zip(parents, edges))) == len(values)
    assert edges.tolist() == [
        (v ^ values[parent]).bit_count() for v, parent in zip(values, parents)
    ]
    indexed = list(enumerate(values))
    expected = [
        (i, j) for i, a in indexed for j, b in indexed if (a ^ b).bit_count() <= 3
    ]
    assert (
        sorted(
            zip(*bk_trees.search(fingerprints, parents, edges, fingerprints, roots, 3))
        )
        == expected
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([10, 10**7, 10**9, 10**12])
)
def test_similar_fingerprints_share_a_shard_at_every_corpus_size(
    flipped_bits, corpus_size
):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in shard_masks(corpus_size, 4, 512)
    )


def test_grouping_handles_edge_cases_and_oversized_shards(spark, as_if_large):
    rows = [
        *edge_case_rows(),
        *near_duplicate_chain(200),
        (950, "ONE"),
        (951, "a b c d e"),
    ]
    actual = near_duplicate_groups(
        make_documents_df(spark, rows), tree_nodes=3
    ).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ]
    assert_same_rows(unsigned_rows, list(brute_force(rows)))
    chain_components = {row.component_id for row in actual if row.doc_id in range(200)}
    assert 1 < len(chain_components) < 100


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark, edge_case_rows() + [(950, "ONE"), (951, random_text("no id", 80))]
    )
    retained_rows = assert_preserves_columns(drop_near_duplicates(docs_df), docs_df)
    assert sorted(row.doc_id for row in retained_rows) == [
        -908,
        900,
        903,
        904,
        905,
        905,
        906,
        907,
        951,
    ]


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_groups(make_documents_df(spark, []), max_distance=64)


def test_near_duplicates_job_on_sample_data(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_same_rows(jobs.near_duplicates(spark, SAMPLE_DIR), expected)
