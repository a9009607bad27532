"""End-to-end pipeline tests on a corpus with a synthetic case for each stage."""

from string import ascii_letters

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm import bpe
from starloom.sources.scratch import materialize
from tests.llm.samples import (
    assert_preserves_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows

CLEAN_DOCS = {i: random_text(i, 40 + 3 * i) for i in range(100)}
JUNK_DOCS = {100 + i: random_text(-i, 80).replace(" ", "$$$ ") for i in range(1, 60)}
PASSAGE = random_text("passage", 100)
LEAK = random_text("leak", 20)
SHORT_WORDS = " ".join(f"w{i}" for i in range(10, 65))
INJECTED_DOCS = {
    200: CLEAN_DOCS[50].replace(" ", "  "),
    201: f"{random_text(201, 200)}<{PASSAGE}>",
    202: f"({PASSAGE}){random_text(202, 200)}",
    203: f"{random_text(203, 200)}<{SHORT_WORDS}>",
    204: f"({SHORT_WORDS}){random_text(204, 200)}",
    205: f"{random_text(205, 100)} {LEAK}",
}


@pytest.fixture
def folder(tmp_path):
    quality_by_id = dict.fromkeys([*CLEAN_DOCS, 900, 901, 902], 1) | dict.fromkeys(
        JUNK_DOCS, 0
    )
    labels = pa.table(
        {"doc_id": list(quality_by_id), "quality": list(quality_by_id.values())}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark, folder):
    input_df = docs_df = make_documents_df(
        spark, [*(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(), *edge_case_rows()]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        rows = assert_preserves_columns(docs_df, input_df)
        stage_outputs.append({row.doc_id: row.text for row in rows})
    filtered, deduplicated, trimmed, decontaminated = stage_outputs

    assert (
        filtered.keys().isdisjoint(JUNK_DOCS)
        and INJECTED_DOCS.keys() <= filtered.keys()
    )
    assert INJECTED_DOCS.keys() - deduplicated.keys() == {200}
    assert [trimmed[201], trimmed[203]] == [
        random_text(201, 200) + "<>",
        random_text(203, 200) + "<>",
    ]
    assert trimmed.keys() - decontaminated.keys() == {205}
    assert CLEAN_DOCS.items() <= decontaminated.items() and decontaminated[900] is None

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert_same_rows(
        bpe.decode(tokens_df), [(row.doc_id, row.text or "") for row in rows]
    )


def test_short_word_passages_are_removed_at_51_word_threshold(spark, folder):
    at_threshold = " ".join(ascii_letters[:51])
    below_threshold = " ".join(f"{i:02}" for i in range(50))
    texts = {
        1: f"<{at_threshold}>",
        2: f"({at_threshold})",
        3: f"<{below_threshold}>",
        4: f"({below_threshold})",
    }
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, [*texts.items()]), folder
    )
    assert dict(result_df.select("doc_id", "text").collect()) == texts | {
        1: "<>",
        2: "()",
    }


def test_short_repeats_from_different_documents_are_not_merged(spark, folder):
    sentences = [
        " ".join(f"{prefix}{i:05}" for i in range(18)) + ". " for prefix in "abc"
    ]
    texts = dict(
        enumerate(["".join(sentences), *(f"<{sentence}>" for sentence in sentences)])
    )
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, [*texts.items()]), folder
    )
    assert dict(result_df.select("doc_id", "text").collect()) == texts


def test_run_encodes_text_retained_by_all_stages(spark, folder):
    docs_df = make_documents_df(
        spark, [*(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()]
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    trimmed = {doc_id: f"{random_text(doc_id, 200)}<>" for doc_id in (201, 203)}
    trimmed |= {doc_id: f"(){random_text(doc_id, 200)}" for doc_id in (202, 204)}
    assert (
        dict(bpe.decode(corpus_pipeline.run(spark, folder)).collect())
        == CLEAN_DOCS | trimmed
    )


def test_run_handles_empty_input(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
