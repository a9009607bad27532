"""Tests for the quality classifier (held-out accuracy) and rules (hand-computed and SQL references)."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starloom.llm import jobs
from starloom.llm.quality_features import NUM_FEATURES, METADATA_FEATURES, WORD_FEATURES
from starloom.llm.quality_model import FactorisationMachine, fit_quality_model
from starloom.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.samples import (
    SAMPLE_DIR,
    assert_preserves_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    run_sample_sql,
    read_sample_rows,
)
from tests.support import assert_same_rows

ROW = np.array([3, 8, 20, 21]), np.array([0.5, 1, 2, -1]), np.array([0, 4])


def random_model():
    return FactorisationMachine(
        np.random.default_rng(1).normal(0, 0.3, 1 + NUM_FEATURES * 4)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def reference_features(text, n_chars):
    """Yield the (index, value) pair for each feature of a document."""
    text_bytes = (text or "").encode()
    words = text_bytes.lower().split()
    n_words = max(len(words), 1)
    bucket_counts = Counter(
        xxhash.xxh3_64_intdigest(word) % WORD_FEATURES for word in words
    )
    yield from (
        (bucket, math.sqrt(count / n_words)) for bucket, count in bucket_counts.items()
    )

    shifted = [words, [None, *words], [None, None, *words]]
    statistics = [math.log1p(len(words)) / 12, sum(map(len, words)) / n_words / 16]
    statistics.append(
        sum(word == previous for word, previous in zip(*shifted[:2])) / n_words
    )
    statistics += [
        (len(words) - len(set(zip(*shifted[:n])))) / n_words for n in (1, 2, 3)
    ]
    byte_classes = [
        range(65, 91),
        b"0123456789",
        b".,;:",
        b"!?",
        rb"#*$%&|<>=_~^\{}[]",
        b"\n",
    ]
    for byte_class in [*byte_classes, range(128, 256)]:
        count = sum(map(text_bytes.count, byte_class))
        statistics += [math.sqrt(count / max(len(text_bytes), 1)), count / n_words]
    for i, value in enumerate(statistics):
        offset = WORD_FEATURES + METADATA_FEATURES + 9 * i
        yield from [
            (offset, min(value, 1)),
            (offset + 1 + min(int(8 * value), 7), 0.25),
        ]

    metadata_hash = xxhash.xxh64_intdigest(b"n_chars", 42)
    if n_chars is not None:
        metadata_hash = xxhash.xxh64_intdigest(
            np.float64(round(math.asinh(n_chars))).tobytes(), metadata_hash
        )
    yield WORD_FEATURES + metadata_hash % METADATA_FEATURES, 0.25


def test_scores_match_pairwise_reference_implementation(spark):
    rows = [
        (i, random_text(i, 61) + " BUY now!!! $5\n" * (i % 2 * 4), "en", "a", i)
        for i in range(60)
    ]
    rows += [(*row, None, None, None) for row in edge_case_rows()]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(i, 1 - i % 2) for i in range(40)]), ["n_chars"]
    )
    fm = FactorisationMachine(model.weights.astype(np.float64))

    def reference_score(text, n_chars):
        terms = np.array(
            [fm.table[index] * x for index, x in reference_features(text, n_chars)]
        )
        pairwise_sum = sum(
            (terms[:n, 1:] @ term[1:]).sum() for n, term in enumerate(terms)
        )
        return 1 / (1 + math.exp(-fm.bias[0] - terms[:, 0].sum() - pairwise_sum))

    expected = sorted((str(row[0]), reference_score(row[1], row[4])) for row in rows)
    actual = sorted(
        (str(doc_id), score) for doc_id, score in model.score(docs_df).collect()
    )
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-4)) for doc_id, score in expected
    ]


def test_linear_time_logits_match_pairwise_sum():
    fm = random_model()
    terms = fm.table[ROW[0]] * ROW[1][:, None]
    pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert fm.logits(*ROW) == pytest.approx(fm.bias + terms[:, 0].sum() + pairwise_sum)


def test_gradients_match_finite_differences():
    fm = random_model()
    _, active_features, gradient = fm.gradients(*ROW, np.array([0.0]))
    for row, column in np.ndindex(gradient.shape):
        base_loss = np.logaddexp(0, fm.logits(*ROW))
        fm.table[active_features[row], column] += 1e-7
        numerical_gradient = (np.logaddexp(0, fm.logits(*ROW)) - base_loss) / 1e-7
        assert numerical_gradient == pytest.approx(gradient[row, column], abs=1e-4)


def test_model_learns_word_metadata_interactions_and_scores_edge_cases(spark):
    # Neither the word nor the source predicts the label on its own.
    rows = [
        (i, ["cats", "dogs"][i % 2], "en", ["a", "b"][i // 2 % 2]) for i in range(800)
    ]
    label_rows = [(i, int(i % 2 == i // 2 % 2)) for i in range(700)] + [
        (None, 1),
        (900, None),
        (0, 1),
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, label_rows),
        ["source", "n_chars"],
        max_examples=600,
    )
    scores = model.score(docs_df).collect()
    assert len(scores) == len(rows + edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    held_out_predictions = {
        doc_id: score > 0.5 for doc_id, score in scores if doc_id in range(700, 800)
    }
    assert held_out_predictions == {i: i % 2 == i // 2 % 2 for i in range(700, 800)}
    retained_rows = assert_preserves_columns(model.keep(docs_df, 0.5), docs_df)
    assert_same_rows(
        [row[:1] for row in retained_rows],
        [row[:1] for row in scores if row.score >= 0.5],
    )


def test_model_without_training_examples_keeps_all_documents(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert (
        model.keep(make_documents_df(spark, [(1, "some text"), (2, None)])).count() == 2
    )


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = jobs.quality_scores(spark, SAMPLE_DIR).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_rule_counts_match_hand_computed_values(spark):
    rows = edge_case_rows() + [
        (1, "a b c d e X a b c d e f\n#<> é\n \n \n#<> é\n#<> é "),
        (2, "go go go go go go"),
        (3, "a b c d e " * 2 + " ".join(map(str, range(40)))),
    ]
    verdicts = evaluate_quality_rules(make_documents_df(spark, rows)).collect()
    counts = {
        row.doc_id: (*(row[name] for name in COUNT_COLUMNS), row.base_failed)
        for row in verdicts
    }
    assert len(verdicts) == len(rows) and not any(
        row.kept and row.base_failed for row in verdicts
    )
    assert counts[1] == (18, 24, 9, 4, 1, 10, True)
    assert counts[2] == (6, 12, 0, 1, 0, 6, True)
    assert counts[3] == (50, 80, 0, 1, 0, 10, False)
    assert counts[907] == (3, 7, 0, 1, 0, 0, True)
    assert counts[900] == counts[901] == counts[902] == (0, 0, 0, 0, 0, 0, True)
    assert counts[906][0] == 200_000


def test_outlier_bounds_are_computed_per_group(spark, as_if_large):
    def make_symbol_heavy_text(seed):
        return random_text(seed, 60).replace(" ", "* ")

    rows = [(i, random_text(i, 60), "en", "news") for i in range(150)]
    rows += [(200 + i, make_symbol_heavy_text(i), "en", None) for i in range(40)]
    rows += [
        (300, make_symbol_heavy_text(0), "en", "news"),
        (301, make_symbol_heavy_text(1), "en", "tiny"),
    ]
    rows += [
        (302, random_text(0, 60), None, None),
        (303, "too short", "en", "news"),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    retained_rows = assert_preserves_columns(filter_by_quality_rules(docs_df), docs_df)
    assert sorted(row.doc_id for row in retained_rows) == [
        *range(150),
        *range(200, 240),
        302,
    ]


def test_rules_handle_empty_input(spark):
    assert evaluate_quality_rules(make_documents_df(spark, [])).collect() == []


def test_quality_verdicts_job_on_sample_data(spark):
    verdicts_df = jobs.quality_verdicts(spark, SAMPLE_DIR)
    expected = run_sample_sql("quality_counts")
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_verdicts_match_exact_quantile_reference(spark):
    def compute_bounds(rows):
        for signal in SIGNALS:
            values = [row[signal.count] / row[signal.per] for row in rows]
            q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            median_size = np.quantile(
                [row[signal.per] for row in rows], 0.5, method="inverted_cdf"
            )
            yield signal, q1, q3, 3 * (
                q3 - q1 or signal.step / median_size
            ), median_size

    def is_within_bounds(row, signal, q1, q3, margin, median_size):
        margin *= math.sqrt(max(median_size / row[signal.per], 1))
        value = row[signal.count] / row[signal.per]
        return value <= q3 + margin and (
            value >= q1 - margin or not signal.has_lower_fence
        )

    # Quantile sketches are exact for an input this small.
    docs = (
        read_sample_rows("documents", "doc_id", "text", "lang", "source")[:450]
        + edge_case_rows()
    )
    group_keys = {doc_id: tuple(group) or (None, None) for doc_id, _, *group in docs}
    verdicts = evaluate_quality_rules(
        make_documents_df(spark, docs), min_group_rows=10
    ).collect()
    base_passed = [row for row in verdicts if not row.base_failed]
    rows_by_group = defaultdict(list)
    for row in base_passed:
        for depth in range(3):
            rows_by_group[group_keys[row.doc_id][:depth]].append(row)
    bounds = {
        key: list(compute_bounds(rows))
        for key, rows in rows_by_group.items()
        if len(rows) >= 10
    }
    resolved_bounds = {
        g: bounds.get(g) or bounds.get(g[:1]) or bounds[()] for g in group_keys.values()
    }
    expected = [
        r
        for r in base_passed
        if all(is_within_bounds(r, *b) for b in resolved_bounds[group_keys[r.doc_id]])
    ]
    assert [row for row in verdicts if row.kept] == expected != base_passed
    assert all(
        len({b[3] for b in signal_bounds}) > 3
        for signal_bounds in zip(*bounds.values())
    )
