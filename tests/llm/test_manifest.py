"""Test the manifest against pure-Python Merkle trees, and test verification of corpus copies."""

import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.manifest import (
    build_manifest,
    verify_copy,
    compute_root_from_proof,
    proof_digest,
)
from starloom.sources.scratch import materialize
from tests.llm import plain_merkle
from tests.llm.samples import (
    SAMPLE_DIR,
    make_documents_df,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows


def assert_manifest_matches(manifest_df, rows, fan_out=8):
    actual = [
        (*row[:4], [tuple(step) for step in row.proof]) for row in manifest_df.collect()
    ]
    expected = [
        (row[0], *digests) for row, *digests in plain_merkle.manifest(rows, fan_out)
    ]
    assert_same_rows(actual, expected)


def test_sample_corpus_verifies_against_stored_manifest(spark, tmp_path):
    manifest_path = str(tmp_path / "manifest")
    jobs.corpus_manifest(spark, SAMPLE_DIR).write.parquet(manifest_path)
    manifest_df = spark.read.parquet(manifest_path)
    columns = "doc_id", "text", "lang", "source", "n_chars"
    assert_manifest_matches(manifest_df, read_sample_rows("documents", *columns))
    status_df = jobs.verify_corpus(
        spark, SAMPLE_DIR, manifest_path, manifest_df.first().root
    )
    assert_same_rows(
        status_df.groupBy("status").count(), [("intact", manifest_df.count())]
    )


@pytest.mark.parametrize("fan_out, band_levels", [(8, 1), (2, 3)])
def test_multi_band_trees_of_varied_shapes_match_reference(
    spark, as_if_large, fan_out, band_levels
):
    sizes_by_lang = {
        "": 1,
        "+": 2,
        "Z": 7,
        "a": 8,
        "é": 9,
        "￿": 63,
        "😀": 64,
        "en": 65,
        "de": 130,
    }
    rows = edge_case_rows() + [
        (-size * i, f"text {i}", lang, "", i)
        for lang, size in sizes_by_lang.items()
        for i in range(size)
    ]
    manifest_df = build_manifest(
        make_documents_df(spark, rows), fan_out=fan_out, band_levels=band_levels
    )
    assert_manifest_matches(manifest_df, rows, fan_out)


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    manifest_df = build_manifest(
        make_documents_df(spark, [(1, "x")]), carried={"tree": F.col("digest")}
    )
    leaf_hash = plain_merkle.hash_leaf(1, "x")
    proof_col = F.col("proof")
    assert_same_rows(
        manifest_df.select(
            "*",
            compute_root_from_proof(F.col("leaf"), proof_col),
            proof_digest(proof_col),
        ),
        [
            (
                1,
                leaf_hash,
                leaf_hash,
                leaf_hash,
                [],
                "digest",
                leaf_hash,
                plain_merkle.digest(),
            )
        ],
    )
    assert build_manifest(make_documents_df(spark, [])).isEmpty()


def test_verify_copy_reports_status_per_document(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (5, "e"),
        (5, "e"),
        (6, "f"),
        (None, "g"),
    ]
    manifest_df = materialize(build_manifest(make_documents_df(spark, rows)))
    copy_rows = [
        (1, "a"),
        (2, "B"),
        (4, ""),
        (5, "e"),
        (6, "forgery"),
        (7, "new"),
        (None, "g"),
    ]
    forged_leaf = F.when(F.col("doc_id") == 6, plain_merkle.hash_leaf(6, "forgery"))
    forged_manifest_df = manifest_df.withColumn("leaf", F.coalesce(forged_leaf, "leaf"))
    status_df = verify_copy(
        make_documents_df(spark, copy_rows),
        forged_manifest_df,
        manifest_df.first().root,
    )
    assert dict(status_df.collect()) == {
        **dict.fromkeys([1, None], "intact"),
        **dict.fromkeys([2, 4, 5], "changed"),
        **{3: "missing", 6: "forged", 7: "unlisted"},
    }


def test_rejects_blocks_too_large_for_one_task(spark):
    with pytest.raises(ValueError, match="a block must have"):
        build_manifest(make_documents_df(spark, []), band_levels=9)
