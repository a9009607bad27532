"""Cached token counting, so that no text is encoded twice by the same tokenizer.

The cache is a Parquet directory of content digests and counts, partitioned by tokenizer digest.
Documents are hashed first, and only one document per uncached digest is encoded. The others are
filtered out at the scan, so text is shuffled only for cache misses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import PackedStrings, split_batches
from starloom.llm.bpe import (
    DEFAULT_TOKENIZER,
    ENCODE_BLOCK_BYTES,
    read_tokenizer,
    tokenizer_input,
)
from starloom.llm.byte_pairs import (
    BytePairCodec,
    UnsupportedTokenizer,
    vocabulary_tables,
)
from starloom.llm.corpus import utf8_bytes
from starloom.operators.lookup import lookup
from starloom.operators.membership import prefilter_by_keys
from starloom.sources.files import make_folder
from starloom.sources.scratch import materialized, materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"


@materialized
def count_tokens(
    docs: DataFrame, cache_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, appending new counts to the cache.

    `tokenizer` is a tokenizers `.json` file or a sentencepiece `.model` file. Whole texts are
    counted, without added special tokens, truncation or padding. Normalisation never affects a
    count: null becomes the empty string, and invalid UTF-8 becomes U+FFFD. Duplicate texts and
    rows are encoded once, but every input row gets an output row. Each tokenizer file and library
    version has its own cache partition. Interrupted or concurrent runs may write duplicate cache
    entries, which are harmless.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    tokenizer_bytes = read_tokenizer(tokenizer)
    library = "sentencepiece" if tokenizer.endswith(".model") else "tokenizers"
    digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + tokenizer_bytes
    ).hexdigest()
    partition_path = f"{cache_dir.rstrip('/')}/tokenizer_digest={digest}"
    make_folder(spark, partition_path)

    n_bytes = F.octet_length(utf8_bytes()).cast("long").alias("n_bytes")
    doc_digests = materialize(docs.select("doc_id", n_bytes, _content_digest()))
    cache_misses = materialize(
        doc_digests.groupBy("content_digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(
            _read_cache_partition(spark, partition_path), "content_digest", "left_anti"
        )
        .select(F.struct("doc_id", "content_digest").alias("key"))
    )
    if not cache_misses.isEmpty():
        join_key = F.struct("doc_id", _content_digest()).alias("key")
        # Filter on the hash of the id so that null ids also match.
        candidates = prefilter_by_keys(
            docs, F.xxhash64("doc_id"), cache_misses.select(F.xxhash64("key.doc_id"))
        )
        texts = candidates.select(
            join_key, tokenizer_input().alias("bytes")
        ).dropDuplicates(["key"])
        uncached = texts.join(cache_misses, "key", "left_semi").select(
            "key.content_digest", "bytes"
        )
        _encode_and_count(uncached, library, tokenizer_bytes).write.mode(
            "append"
        ).parquet(partition_path)

    counts = _read_cache_partition(spark, partition_path).dropDuplicates(
        ["content_digest"]
    )
    return lookup(doc_digests, counts, "content_digest").drop("content_digest")


def _content_digest() -> Column:
    return F.unhex(F.sha2(tokenizer_input(), 256)).alias("content_digest")


def _read_cache_partition(spark: SparkSession, partition_path: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)


def _encode_and_count(
    texts: DataFrame, library: str, tokenizer_bytes: bytes
) -> DataFrame:
    try:
        model = (
            vocabulary_tables(tokenizer_bytes)
            if library == "tokenizers"
            else tokenizer_bytes
        )
    except UnsupportedTokenizer:
        model = tokenizer_bytes
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for block in split_batches(batches, "bytes", ENCODE_BLOCK_BYTES):
            count_fn = count_fn or _make_token_counter(library, broadcast_model.value)
            counts = pa.array(count_fn(block["bytes"]), pa.int64())
            yield pa.record_batch(
                {"content_digest": block["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)


def _make_token_counter(
    library: str, model: dict | bytes
) -> Callable[[pa.Array], list[int]]:
    """Return a function that counts the tokens in each text of an array.

    Plain byte-level BPE is encoded by fragment, which is faster and gives the library's token ids.
    """
    if isinstance(model, dict):
        codec = BytePairCodec(**model)
        return (
            lambda texts: codec.encode(PackedStrings.of(texts))
            .value_lengths()
            .to_pylist()
        )
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [
            len(processor.encode(text.decode())) for text in texts.to_pylist()
        ]
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text.decode(), add_special_tokens=False))
        for text in texts.to_pylist()
    ]
