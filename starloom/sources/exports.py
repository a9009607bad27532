"""File exports for downstream systems. The output directory must not already exist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.choices import bucket_index

_SAMPLED_KEYS_PER_SHARD = 100
MAX_SHARDS = 1024


def write_lines(
    rows: DataFrame, column: str, order_by: Sequence[str], path: str
) -> None:
    """Write a column as UTF-8 lines, sorted by `order_by` across part files in file name order."""
    rows.orderBy(*order_by).select(column).write.text(path)


def write_sharded_json(
    documents: DataFrame, path: str, shard_key: str, num_shards: int
) -> None:
    """Write JSON Lines, including null fields, range-partitioned by a string key into `shard=N`.

    Equal keys share a shard, and null keys go to the first. Each shard is a directory that any
    number of tasks can write to, so there is no shuffle and a hot key does not overload one task.
    Range bounds come from a fixed-size sample; a hot key can result in fewer than `num_shards`.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    keys = documents.select(shard_key).dropna().orderBy(F.rand(seed=0))
    sample = sorted(key for (key,) in keys.take(num_shards * _SAMPLED_KEYS_PER_SHARD))
    bounds = sorted(
        {sample[len(sample) * i // num_shards] for i in range(1, num_shards) if sample}
    )
    sharded_df = documents.withColumn("shard", bucket_index(F.col(shard_key), bounds))
    sharded_df.write.partitionBy("shard").json(path, ignoreNullFields=False)


def read_sharded_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exported documents with their `shard` column, failing on any schema mismatch."""
    return spark.read.schema(f"{schema}, shard int").json(path, mode="FAILFAST")
