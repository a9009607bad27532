"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus
tables. All stages but the last preserve their input columns, regardless of column names. Null text
is treated as empty, null and duplicate ids pass through, and empty input produces empty output. No
stage truncates its input text, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontamination, repeats, simhash
from starloom.llm.corpus import read_table
from starloom.llm.quality_model import fit_on_training_fold
from starloom.sources.scratch import materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table."""
    return fit_on_training_fold(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of any duplicate rows."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 400 bytes or over 50 words, and drop documents left empty."""
    window = repeats.min_window_bytes(repeats.PASSAGE_WORDS)
    return repeats.remove_repeated_spans(
        docs, window, repeats.WINDOW_BYTES, repeats.PASSAGE_WORDS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the `benchmark` table reaches 5%."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `token_ids` and `n_tokens`."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""

    @materialized
    def apply_stages(docs: DataFrame) -> DataFrame:
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return apply_stages(read_table(spark, sf_dir, "documents"))
