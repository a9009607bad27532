"""Corpus table reader and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return `text_or_empty(column)` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def row_key() -> Column:
    """Build the join key that links a result back to its document.

    Works even when IDs are null or shared by different texts: only duplicate rows have equal keys.
    """
    # Keep the hash nullable to match the staged schema; a nullability cast would add a shuffle.
    return F.struct(
        "doc_id", F.when(text_or_empty() != "", F.xxhash64("text")).alias("text_hash")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merged_spans(spans: Column) -> Column:
    """Sort half-open [`start`, `end`) spans and merge those that overlap or are adjacent."""

    def merge(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda s, e: F.struct(s.alias("start"), e.alias("end")),
        )

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of an array of [`start`, `end`) spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
