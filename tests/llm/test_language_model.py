"""Test the network's mathematical properties and pseudo-likelihood scores on held-out text."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.language_model import fit_language_model
from starloom.llm.token_tree import TokenTree
from starloom.llm.window_network import (
    CLASSES,
    FORK_ROWS,
    INPUTS,
    WindowNetwork,
    initial_weights,
)
from tests.llm.samples import (
    SAMPLE_DIR,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

WORDS = [f"{a}{b}" for a in "bcdfghjklm" for b in "aeiouwxy"]


def sequential_text(seed, length=60):
    """Return consecutive entries of WORDS from a random offset, wrapping around at the end."""
    start = random.Random(seed).randrange(len(WORDS))
    return [WORDS[(start + step) % len(WORDS)] for step in range(length)]


def random_network(num_leaves):
    rng = np.random.default_rng(num_leaves)
    tree = TokenTree(rng.integers(1, 50, num_leaves), CLASSES)
    return WindowNetwork(rng.normal(0, 0.2, len(initial_weights())), tree)


def hash_tokens(text):
    punctuation = rb"!-/:-@\[-`{-~"
    tokens = re.findall(
        rb"[%b]|[^%b\s]+" % (punctuation, punctuation), (text or "").encode().lower()
    )
    return [
        int.from_bytes(xxhash.xxh3_64_digest(token), signed=True) for token in tokens
    ]


def make_reference_scorer(texts, weights, frequent_one_in):
    """Return a function that computes a text's log-likelihood one token and tree node at a time."""
    counts = Counter(token for text in texts for token in hash_tokens(text))
    min_count = counts.total() / frequent_one_in
    frequent_tokens = sorted(
        (t for t in counts if counts[t] >= min_count), key=lambda t: (-counts[t], t)
    )
    ranks = {token: rank for rank, token in enumerate(frequent_tokens)}
    num_shared_leaves = max(len(counts) - len(ranks), CLASSES)

    def get_leaf(token):
        return ranks.get(token, len(ranks) + token % num_shared_leaves)

    def get_row_index(index, num_rows):
        return index if index < num_rows else num_rows // 2 + index % (num_rows // 2)

    leaf_counts = [0] * len(ranks) + [1] * num_shared_leaves
    for token, count in counts.items():
        leaf_counts[get_leaf(token)] += count
    network = WindowNetwork(
        weights.astype(np.float64), TokenTree(np.array(leaf_counts), CLASSES)
    )

    @cache
    def sum_subtree(first_leaf, num_leaves, node):
        if node >= num_leaves:
            return leaf_counts[first_leaf + node - num_leaves]
        return sum_subtree(first_leaf, num_leaves, 2 * node) + sum_subtree(
            first_leaf, num_leaves, 2 * node + 1
        )

    @cache
    def log_probability(token, *context):
        embedding_rows = [
            INPUTS if neighbor is None else get_row_index(get_leaf(neighbor), INPUTS)
            for neighbor in context
        ]
        hidden = np.tanh(
            network.embeddings[embedding_rows].ravel() @ network.hidden
            + network.hidden_bias
        )
        leaf = get_leaf(token)
        class_id = network.tree.class_of[leaf]
        group, member = divmod(class_id, 16)
        group_scores = np.exp(network.groups @ hidden + network.group_bias[:, 0])
        member_scores = np.exp(
            network.members[group] @ hidden + network.member_bias[group]
        )
        probability = (
            group_scores[group]
            / group_scores.sum()
            * member_scores[member]
            / member_scores.sum()
        )
        first_leaf, end_leaf = network.tree.bounds[class_id : class_id + 2].tolist()
        num_leaves = end_leaf - first_leaf
        node = num_leaves + leaf - first_leaf
        while node > 1:
            node, branch = divmod(node, 2)
            odds_ratio = math.exp(
                network.forks[get_row_index(first_leaf + node, FORK_ROWS)] @ hidden[:8]
            )
            branch_weights = (
                sum_subtree(first_leaf, num_leaves, 2 * node),
                sum_subtree(first_leaf, num_leaves, 2 * node + 1) * odds_ratio,
            )
            probability *= branch_weights[branch] / sum(branch_weights)
        return math.log(probability * max(counts[token], 1) / leaf_counts[leaf])

    def log_likelihood(text):
        padded = [None, None, *hash_tokens(text), None, None]
        windows = zip(*(padded[shift:] for shift in (2, 0, 1, 3, 4)))
        return sum(log_probability(*window) for window in windows)

    return log_likelihood


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=60), st.integers(1, 8))
def test_untrained_leaf_probabilities_match_within_class_frequencies(
    counts, num_classes
):
    tree = TokenTree(np.array(counts), num_classes)
    paths = tree.paths(np.arange(len(counts)))
    branch_log_probs = -np.logaddexp(0, -paths.signs * paths.log_odds)
    expected = np.log(counts / np.bincount(tree.class_of, counts)[tree.class_of])
    assert np.bincount(paths.owners, branch_log_probs, len(counts)) == pytest.approx(
        expected, abs=1e-4
    )
    assert len(set(tree.class_of)) == min(num_classes, len(counts))


@pytest.mark.parametrize("leaves", [129, 1000, 70_000])
def test_leaf_probabilities_sum_to_one(leaves):
    targets = np.stack([np.zeros(leaves, int), np.arange(leaves)], axis=1).ravel()
    offsets = np.arange(0, len(targets) + 1, 2)
    log_probs = random_network(leaves).log_probabilities(
        np.full(len(targets), 7), targets, offsets
    )
    assert np.exp(log_probs[1::2]).sum() == pytest.approx(1, abs=1e-5)


def test_prediction_uses_bidirectional_context_and_excludes_target_token():
    network = WindowNetwork(initial_weights())
    offsets = np.array([0, 1, 1, 8])

    def score_second_token(inputs, target=5):
        targets = np.array([0, 0, target, 0, 0, 0, 0, 0])
        return network.log_probabilities(np.array(inputs), targets, offsets)[2]

    baseline = list(range(8))
    affects_score = [
        score_second_token([*baseline[:i], 99, *baseline[i + 1 :]])
        != score_second_token(baseline)
        for i in baseline
    ]
    assert affects_score == [False, True, False, True, True, False, False, False]
    assert sum(
        math.exp(score_second_token(baseline, c)) for c in range(CLASSES)
    ) == pytest.approx(1, abs=1e-5)


def test_score_is_unchanged_when_batched_with_long_and_empty_texts():
    network = WindowNetwork(initial_weights())
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(CLASSES, size=(2, 9000))
    # The empty texts produce entire batches that contain only padding.
    offsets = np.array([0, *[8990] * 5000, 9000])
    network.learn(
        inputs, targets, offsets, WindowNetwork(np.ones_like(initial_weights())), 0.1
    )
    unbatched = network.log_probabilities(
        inputs[8990:], targets[8990:], np.array([0, 10])
    )
    batched = network.log_probabilities(inputs, targets, offsets)
    assert len(batched) == 9000 and batched[8990:] == pytest.approx(unbatched, abs=1e-4)


@pytest.mark.parametrize(
    "leaves, wanted",
    [(128, [1, 2, 3, 1]), (128, [127, 2, 40, 113]), (900, [899, 2, 400, 898])],
)
def test_gradients_match_finite_differences(leaves, wanted):
    network = random_network(leaves)
    padding_id = len(network.embeddings) - 1
    inputs = np.array([4, 7, 4, 9])
    targets = np.array(wanted)

    def estimate_gradient(weights, index):
        baseline = network.log_probabilities(inputs, targets, np.array([0, 4])).sum()
        weights[index] += 1e-7
        return (
            baseline
            - network.log_probabilities(inputs, targets, np.array([0, 4])).sum()
        ) / 1e-7

    context = np.pad(inputs, 2, constant_values=padding_id)
    layer_grads, embedding_ids, embedding_grads, node_ids, node_grads = (
        network.gradients(context, targets)
    )
    assert bool(len(node_ids)) == (leaves > CLASSES)
    for row, node_id in enumerate(node_ids):
        assert estimate_gradient(network.forks[node_id], 5) == pytest.approx(
            node_grads[row, 5], abs=1e-4
        )
    for index in range(0, len(layer_grads), 31):
        assert estimate_gradient(network.layers, index) == pytest.approx(
            layer_grads[index], abs=1e-4
        )
    for row, embedding_id in enumerate(embedding_ids):
        assert estimate_gradient(network.embeddings[embedding_id], 3) == pytest.approx(
            embedding_grads[row, 3], abs=1e-4
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_and_edge_cases_are_scored(
    spark,
):
    model = fit_language_model(
        make_documents_df(
            spark, [(i, " ".join(sequential_text(i))) for i in range(3000)]
        )
    )
    rows = [(i, " ".join(sequential_text(-i, 45))) for i in range(10)]
    rows += [
        (100 + i, " ".join(random.Random(i).sample(sequential_text(-i, 45), 45)))
        for i in range(10)
    ]
    scored_rows = model.score(
        make_documents_df(spark, rows + edge_case_rows() + [(200, "Ba, be!")])
    ).collect()
    scores = {row.doc_id: row for row in scored_rows}
    for i in range(10):
        assert scores[i].pseudo_perplexity < 5 < scores[100 + i].pseudo_perplexity
    assert len(scored_rows) == len(rows + edge_case_rows()) + 1
    assert scores[900][1:] == scores[901][1:] == scores[902][1:] == (0, 0, None)
    assert (scores[200].n_tokens, scores[906].n_tokens) == (4, 200_000)
    assert all(
        math.isfinite(row.log_likelihood) and row.log_likelihood <= 0
        for row in scored_rows
    )


def test_scoring_joins_rare_token_counts(spark, as_if_large):
    rows = [(i, " ".join(sequential_text(i))) for i in range(100)] + [
        (100, "zzonce" + " zzsix" * 6)
    ]
    model = fit_language_model(
        make_documents_df(spark, rows), frequent_one_in=500, max_shared_leaves=1
    )
    assert sorted(row["count"] for row in model.rare.collect()) == [1, 6]
    eval_df = make_documents_df(
        spark, [(1, "ba zzonce bi"), (6, "ba zzsix bi"), (0, "ba zznever bi")]
    )
    scores = {row.doc_id: row.log_likelihood for row in model.score(eval_df).collect()}
    assert scores[6] - scores[1] == pytest.approx(math.log(6), abs=1e-4)
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


@pytest.mark.parametrize("frequent_one_in", [1 << 21, 400])
def test_context_distinguishes_rare_words_with_same_prefix(spark, frequent_one_in):
    common_words = [f"w{i}" for i in range(200)]
    rows = [
        (i, " ".join(random.Random(i).choices(common_words, k=200)))
        for i in range(3000)
    ]
    rows += [
        (-i, "on rails zztrain" if i % 2 else "in orbit zzprobe")
        for i in range(1, 2401)
    ]
    model = fit_language_model(make_documents_df(spark, rows), 2, frequent_one_in)
    texts = [
        f"{context} zz{word}"
        for context in ("on rails", "in orbit")
        for word in ("train", "probe")
    ]
    scored_rows = (
        model.score(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    rails_train, rails_probe, orbit_train, orbit_probe = (
        row.log_likelihood for row in scored_rows
    )
    assert rails_train > rails_probe + 1 and orbit_probe > orbit_train + 1


def test_context_distinguishes_sibling_leaves():
    network = WindowNetwork(
        initial_weights(), TokenTree(np.ones(4096, np.int64), CLASSES)
    )
    squared_grads = WindowNetwork(np.ones_like(initial_weights()))
    train_tokens = np.tile([1, 4094, 2, 4095], 20_000)
    network.learn(
        train_tokens,
        train_tokens,
        np.arange(0, len(train_tokens) + 1, 2),
        squared_grads,
        0.1,
    )
    eval_tokens = np.array([1, 4094, 1, 4095, 2, 4094, 2, 4095])
    probabilities = np.exp(
        network.log_probabilities(eval_tokens, eval_tokens, np.arange(0, 9, 2))[1::2]
    )
    assert probabilities == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_scores_are_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [(i, random_text(i, 200)) for i in range(1500)]
        + [(7, random_text(7, 200))] * 50,
    )

    def fit_and_score(df):
        return sorted(
            row.log_likelihood for row in fit_language_model(df).score(df).collect()
        )

    assert fit_and_score(docs_df.repartition(2)) == pytest.approx(
        fit_and_score(docs_df.repartition(32)), rel=1e-6
    )


def test_scores_match_reference_implementation(spark, as_if_large):
    train_rows = [
        (i, random_text(i, 150) + ". " + " ".join(sequential_text(i)))
        for i in range(200)
    ] + edge_case_rows()
    rows = [*train_rows, (300, "Never met, before: BA be")]
    model = fit_language_model(
        make_documents_df(spark, train_rows), frequent_one_in=20_000
    )
    reference_scorer = make_reference_scorer(
        [text for _, text in train_rows], model.weights, 20_000
    )
    expected = sorted(
        (str(doc_id), len(hash_tokens(text)), reference_scorer(text))
        for doc_id, text in rows
    )
    actual = sorted(
        (str(doc_id), n_tokens, score)
        for doc_id, n_tokens, score, _ in model.score(
            make_documents_df(spark, rows)
        ).collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-5
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert fit_language_model(empty_df).score(empty_df).collect() == []


def test_job_scores_every_document_in_sample_corpus(spark):
    rows = jobs.pseudo_likelihoods(spark, SAMPLE_DIR).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_sample_rows("documents", "doc_id")
    )
    assert all(row.n_tokens > 0 and row.pseudo_perplexity > 1 for row in rows)
