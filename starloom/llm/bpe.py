"""Byte-level BPE encoding (using forced-boundary splitting) and decoding.

If no vocabulary token contains a given byte pair, no merge can join the two bytes, so text can be
split between them without changing its tokenization. Texts are split at these forced boundaries and
at the tokenizer's own word and special-token boundaries. Fragments are deduplicated per block and
encoded independently, and their ids are concatenated. The ids match those of the `tokenizers`
library without added special tokens, truncation or padding. Tokenization itself needs no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.blocks import PackedStrings, split_batches
from starloom.llm.byte_pairs import BytePairCodec, vocabulary_tables
from starloom.llm.corpus import text_or_empty
from starloom.operators.rows import repartition_if_single_split

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limit the tokenizer file size because the vocabulary is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20
# Larger blocks benefit more from fragment deduplication.
ENCODE_BLOCK_BYTES = 2 << 20
_DECODE_BLOCK_TOKENS = 1 << 19


def read_tokenizer(tokenizer: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against `TOKENIZER_DIR`."""
    path = Path(tokenizer)
    if path.name == tokenizer:
        path = os.environ["TOKENIZER_DIR"] / path
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return path.read_bytes()


def tokenizer_input() -> Column:
    """Convert text to tokenizer input bytes: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def encode(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` per row, plus round-trip `decoded` text if `with_decoded`.

    Null and empty texts produce no ids. Special-token strings encode to their token ids. Texts are
    never truncated, duplicate rows are preserved, and ties in merge rank are broken by merging the
    leftmost pair first.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        vocabulary_tables(read_tokenizer(tokenizer))
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(**vocab_broadcast.value)
        for block in split_batches(batches, "bytes", ENCODE_BLOCK_BYTES):
            token_ids = codec.encode(PackedStrings.of(block["bytes"]))
            decoded = {"decoded": codec.decode(token_ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "token_ids": token_ids, **decoded}
            )

    input_df = repartition_if_single_split(
        docs.select("doc_id", tokenizer_input().alias("bytes"))
    )
    schema = (
        f"{_doc_id_ddl(docs)}, token_ids array<int>" + ", decoded string" * with_decoded
    )
    return input_df.mapInArrow(encode_blocks, schema)


def decode(encoded_df: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, and return `doc_id` and `text`.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and
    incomplete UTF-8 sequences become U+FFFD.
    """
    sc = encoded_df.sparkSession.sparkContext
    vocab_broadcast = sc.broadcast(vocabulary_tables(read_tokenizer(tokenizer)))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(**vocab_broadcast.value)
        for block in split_batches(batches, "n_tokens", _DECODE_BLOCK_TOKENS):
            texts = codec.decode(block["token_ids"])
            yield pa.record_batch({"doc_id": block["doc_id"], "text": texts})

    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).alias("n_tokens")
    input_df = encoded_df.select("doc_id", "token_ids", n_tokens)
    return input_df.mapInArrow(decode_blocks, f"{_doc_id_ddl(encoded_df)}, text string")


def _doc_id_ddl(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"
