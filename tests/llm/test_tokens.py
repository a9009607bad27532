"""Tests for BPE and cached token counts against the reference tokenizer libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import bpe, jobs
from starloom.llm.blocks import PackedStrings
from starloom.llm.byte_pairs import (
    BytePairCodec,
    UnsupportedTokenizer,
    vocabulary_tables,
)
from starloom.llm.token_counts import count_tokens
from starloom.sources.scratch import materialize
from tests.llm.samples import (
    SAMPLE_DIR,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, measured

TOKENIZER_DEFINITION = bpe.read_tokenizer(bpe.DEFAULT_TOKENIZER)
LIBRARY = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
CODEC = BytePairCodec(**vocabulary_tables(TOKENIZER_DEFINITION))
EDGE_CASE_FRAGMENTS = [*" \n\t'sStrevmld1!é² \x1c\x85日", "'ll", "'re", "  ", "the"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|end"]


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts):
    return CODEC.encode(PackedStrings.of(pa.array(texts, pa.string()))).to_pylist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer(texts):
    assert encode_texts(texts) == list(map(ids_of, texts))


def test_long_fragment_merges_match_reference_tokenizer():
    texts = [
        unit * n
        for unit in ("a", "-", " ", "the", "\n", "0")
        for n in (47, 48, 49, 5001)
    ]
    assert encode_texts(texts) == list(map(ids_of, texts))


def test_forced_boundaries_split_within_words():
    starts, _ = CODEC.fragment_starts(PackedStrings.of(pa.array(["theqzthe"])))
    assert 4 in starts and CODEC.forces_cut[ord("q") << 8 | ord("z")]
    assert not np.isin([1, 2], starts).any()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)), max_size=4)
)
def test_decode_matches_reference_tokenizer(rows):
    expected = [LIBRARY.decode(ids, skip_special_tokens=False) for ids in rows]
    assert CODEC.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == expected


def test_rejects_unsupported_tokenizer():
    with pytest.raises(UnsupportedTokenizer):
        vocabulary_tables(bpe.read_tokenizer("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_rows()
    tokens_df = bpe.encode(make_documents_df(spark, rows))
    assert_same_rows(tokens_df, [(doc_id, ids_of(text)) for doc_id, text in rows])
    assert_same_rows(
        bpe.decode(tokens_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_handles_invalid_utf8_and_null_token_ids(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff' AS string) AS text")
    assert bpe.encode(invalid_utf8_df, with_decoded=True).first().decoded == "a�"
    tokens_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -5)) AS t(doc_id, token_ids)"
    )
    assert_same_rows(bpe.decode(tokens_df), [(1, ""), (2, "a")])


def test_token_counts_are_computed_once_then_read_from_cache(
    spark, tmp_path, as_if_large
):
    rows = edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), str(tmp_path)), expected
    )
    (partition_dir,) = tmp_path.iterdir()
    n_cached = len({text or "" for _, text in rows})
    assert pq.read_table(partition_dir).num_rows == n_cached

    # Seed the cache with a deliberately wrong count, stored twice, to verify that hits are not re-encoded.
    fake_entries = {
        "content_digest": [hashlib.sha256(b"known").digest()] * 2,
        "n_tokens": [77] * 2,
    }
    pq.write_table(pa.table(fake_entries), partition_dir / "planted.parquet")
    next_batch_df = make_documents_df(
        spark, [(1, "known"), (2, "One"), (3, "new text"), (4, "new text")]
    )
    counts_df = count_tokens(next_batch_df, str(tmp_path))
    assert_same_rows(counts_df, [(1, 5, 77), (2, 3, 1), (3, 8, 2), (4, 8, 2)])
    assert pq.read_table(partition_dir).num_rows == n_cached + 3


def test_shuffles_text_only_for_cache_misses(spark, tmp_path, as_if_large):
    docs_df = materialize(
        make_documents_df(
            spark, [(doc_id, random_text(doc_id, 2000)) for doc_id in range(100)]
        )
    )
    with measured(spark) as cold_metrics:
        count_tokens(docs_df.filter("doc_id > 0"), str(tmp_path))
    with measured(spark) as warm_metrics:
        count_tokens(docs_df, str(tmp_path))
    assert warm_metrics.bytes_shuffled < cold_metrics.bytes_shuffled / 10


def test_token_counts_are_cached_per_tokenizer(spark, tmp_path):
    text = "Überraschung:\n\n\n12345 naïve WORDS"
    word_tokenizer = Tokenizer.from_buffer(bpe.read_tokenizer("word_bpe_49k.json"))
    piece_tokenizer = SentencePieceProcessor(
        model_proto=bpe.read_tokenizer("piece_bpe_32k.model")
    )
    expected = {
        "word_bpe_49k.json": len(word_tokenizer.encode(text, add_special_tokens=False)),
        "piece_bpe_32k.model": len(piece_tokenizer.encode(text)),
    }
    docs_df = make_documents_df(spark, [(1, text)])
    for name, count in expected.items():
        assert count_tokens(docs_df, str(tmp_path), name).first().n_tokens == count
    assert len(set(expected.values())) == len(list(tmp_path.iterdir())) == 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []))).collect() == []
    assert count_tokens(make_documents_df(spark, []), str(tmp_path)).collect() == []


def test_tokenization_jobs_on_sample_data(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (*row, ids_of(row[1]))
        for row in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        jobs.bpe_round_trip(spark, SAMPLE_DIR),
        [
            (i, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
            for i, text, ids in rows
        ],
    )
    assert_same_rows(
        jobs.token_counts(spark, SAMPLE_DIR),
        [(i, len(text.encode()), len(ids), len(ids) > 1024) for i, text, ids in rows],
    )
