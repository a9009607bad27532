"""Skew-resistant joins between a large table and a lookup table.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
which is not the case when the lookup side is an aggregate or a window. These joins therefore salt
hot keys explicitly. The decision to broadcast a side is left to Spark's own size check.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps the hash of each key that would overload a task to its number of salt buckets.
HotKeys = dict[int, int]

SALT = "_salt"
SAMPLE_FRACTION = 0.01
# Number of top keys collected along with the total. If all are hot, a second pass finds the rest.
_INITIAL_KEY_LIMIT = 1000
# Each salt bucket holds about an eighth of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8
_MIN_SAMPLED_ROWS_PER_BUCKET = 2


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str] = (),
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like `rows.join(table, on, how)`, salting hot keys to spread them across tasks.

    `how` is left, inner, left_semi or left_anti, and `where` is an extra join condition. The salt
    hashes the `spread_by` columns (by default, the row's index in its file), so it is deterministic
    across task retries. `hot` is the output of `find_hot_keys`; pass it when `rows` is expensive to
    compute and a plain scan has the same keys. `spread_by` and `hot` only affect data distribution,
    never the result.
    """
    join_keys = _as_column_list(on)
    hot = find_hot_keys(rows, join_keys, table) if hot is None else hot
    if hot:
        key_types = {key: rows.schema[key].dataType for key in join_keys}
        table = table.withColumns(
            {key: F.col(key).cast(key_types[key]) for key in join_keys}
        )
        rows, table = with_salt(rows, join_keys, hot, spread_by), replicate_hot_keys(
            table, join_keys, hot
        )
        join_keys = [*join_keys, SALT]
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), conditions, how)
    return joined_df.drop(SALT, *key_aliases.values())


def with_salt(
    rows: DataFrame,
    on: str | Sequence[str],
    hot: HotKeys,
    spread_by: str | Sequence[str] = (),
) -> DataFrame:
    """Add the `SALT` column, which splits each hot key into buckets and is 0 for other keys."""
    hash_cols = _as_column_list(spread_by) or [_row_identity(rows)]
    return rows.withColumn(
        SALT, F.pmod(F.hash(*hash_cols), _salt_bucket_count(on, hot))
    )


def replicate_hot_keys(
    table: DataFrame, on: str | Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add the `SALT` column, replicating the rows of each hot key once per salt bucket."""
    return table.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), _salt_bucket_count(on, hot) - 1))
    )


def find_hot_keys(
    rows: DataFrame, on: str | Sequence[str], table: DataFrame | None = None
) -> HotKeys:
    """Find the hot keys from a sample of the rows.

    Returns no keys if `rows` or the lookup `table` can be broadcast, since skew is then harmless.
    """
    if is_broadcastable(rows) or (table is not None and is_broadcastable(table)):
        return {}
    return hot_keys_of_sample(sample_keys(rows), on)


def sample_keys(rows: DataFrame) -> DataFrame:
    """Return a small sample of the rows for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def hot_keys_of_sample(
    sample: DataFrame, on: str | Sequence[str], weight: Column | int = 1
) -> HotKeys:
    """Find all hot keys in an existing sample from `sample_keys`.

    The sample may be shared, joined, or pre-aggregated with its row counts in `weight`. A key is
    hot if it has more than half the rows of an average shuffle partition, so there are fewer than
    twice as many hot keys as partitions.
    """
    hashed_df = sample.select(
        F.xxhash64(*_as_column_list(on)).alias("key"), F.lit(weight).alias("weight")
    )
    counts_df = hashed_df.rollup("key").agg(F.sum("weight").alias("count"))
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "key").take(_INITIAL_KEY_LIMIT + 1)
    )
    total = top_counts.pop(None, 0)
    num_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        total / (num_partitions * SALT_BUCKETS_PER_PARTITION),
        _MIN_SAMPLED_ROWS_PER_BUCKET,
    )
    threshold = bucket_size * SALT_BUCKETS_PER_PARTITION / 2
    if len(top_counts) == _INITIAL_KEY_LIMIT and min(top_counts.values()) > threshold:
        top_counts = dict(
            counts_df.filter(
                F.isnotnull("key") & (F.col("count") > threshold)
            ).collect()
        )
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_counts.items()
        if count > threshold
    }


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the broadcast threshold.

    The estimate accounts for joins but not for generators such as `explode`, so a plan that
    contains a generator is never considered broadcastable.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    within_threshold = int(str(plan.stats().sizeInBytes())) <= _broadcast_threshold(
        rows.sparkSession
    )
    return within_threshold and not re.search(
        r"^[ :+-]*Generate ", plan.toString(), re.MULTILINE
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _row_identity(rows: DataFrame) -> Column:
    """Return the row's index in its file, which needs no I/O and distinguishes exact duplicates.

    The index survives filters, projections and `lookup`, but not aggregations or joins on column
    names. The fallback is a struct of all columns, which gives exact duplicates the same salt.
    """
    try:
        return rows.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return F.struct(*rows.columns)


def _salt_bucket_count(on: str | Sequence[str], hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key.

    Map lookups in Spark are linear scans, so keys are instead grouped into power-of-two tiers by
    bucket count, with one hash set per tier. Every key uses the largest count in its tier.
    """
    if not hot:
        return F.lit(1)
    keys_by_tier = defaultdict(list)
    for key, num_buckets in hot.items():
        keys_by_tier[num_buckets.bit_length()].append(key)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in _as_column_list(on))})"
    cases = (
        f"WHEN {key_hash} IN ({', '.join(f'{k}L' for k in keys)}) THEN {max(map(hot.get, keys))}"
        for keys in keys_by_tier.values()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
