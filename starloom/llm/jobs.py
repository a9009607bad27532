"""Jobs that run the corpus operators on the documents, labels, benchmark and pages tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    bpe,
    collocations,
    decontamination,
    manifest,
    minhash,
    quality_rules,
    repeats,
    simhash,
)
from starloom.llm.corpus import read_table, total_length
from starloom.llm.language_model import fit_language_model
from starloom.llm.licenses import MIN_SIMILARITY, scan_licenses
from starloom.llm.page_text import extract_main_text
from starloom.llm.quality_model import THRESHOLD, fit_on_training_fold, is_held_out
from starloom.llm.token_counts import count_tokens
from starloom.sources.scratch import new_scratch_path


def file_licenses(
    spark: SparkSession,
    data_dir: str,
    templates: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect each document's declared or inherited license. Requires a `path` column.

    `templates` names a table (`license`, `text`) that replaces the built-in license templates.
    """
    templates_df = read_table(spark, data_dir, templates) if templates else None
    return scan_licenses(
        read_table(spark, data_dir, "documents"), templates_df, min_similarity
    )


def pseudo_likelihoods(
    spark: SparkSession, data_dir: str, epochs: int = 1
) -> DataFrame:
    """Score every document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_model(docs, epochs).score(docs)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document with a quality classifier fitted on the training split of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_training_fold(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def repeated_spans(
    spark: SparkSession, data_dir: str, window: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Count the bytes covered by duplicate windows in each document and hash the remaining bytes.

    `text` is the deduplicated training text. It also excludes duplicate passages of over 50 words
    that are shorter than the window, and is only cut at character boundaries.
    """
    return repeats.find_passages(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Measure each document's word overlap with benchmark items and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ids_csv = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return decontamination.find_overlaps(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    min_group_rows: int = quality_rules.MIN_GROUP_ROWS,
) -> DataFrame:
    """Compute per-document counts and flag outliers within each language and source."""
    docs = read_table(spark, data_dir, "documents")
    results = quality_rules.evaluate_quality_rules(docs, min_group_rows=min_group_rows)
    outlier_reasons = F.array_join("outlying", ",").alias("outlying")
    return results.select(*results.drop("n_lines", "outlying").columns, outlier_reasons)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer: str = bpe.DEFAULT_TOKENIZER,
    max_tokens: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document. Without `cache_dir`, the cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, cache_dir or new_scratch_path(spark, "token-cache"), tokenizer
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with the Merkle root and each document's digest and inclusion proof."""
    return manifest.build_manifest(read_table(spark, data_dir, "documents"))


def verify_corpus(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Verify document integrity against a stored `corpus_manifest` and its published root hash."""
    docs = read_table(spark, data_dir, "documents")
    return manifest.verify_copy(docs, spark.read.parquet(manifest_dir), root)


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    min_percent: int = minhash.MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Group documents by shingle similarity and flag the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.similar_groups(docs, shingle_words, min_percent)


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = collocations.MAX_WORDS,
    min_count: int = collocations.MIN_COUNT,
    top: int = collocations.TOP_PHRASES,
) -> DataFrame:
    """Return the highest-scoring collocations for each language."""
    docs = read_table(spark, data_dir, "documents")
    return collocations.find_collocations(docs, max_words, min_count, top)
