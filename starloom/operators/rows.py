"""Helpers for selecting, filtering and formatting rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starloom.sources.files import file_size

# Below this many input bytes per task, repartitioning costs more than it saves.
_MIN_BYTES_PER_TASK = 1 << 18
_SPLIT_BYTES = 128 << 20


def repartition_if_single_split(rows: DataFrame) -> DataFrame:
    """Repartition a single-file, single-split input to parallelize expensive downstream work."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    if len(files) != 1:
        return rows
    size_bytes = file_size(spark, unquote(files[0]))
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes <= _SPLIT_BYTES
        else rows
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Rows that tie on `order_by` must be exact duplicates.

    Uses an aggregate, so skewed keys are partially aggregated before the shuffle.
    """
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key; see `first_per_key`."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*")


def top_rows(rows: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first `n` rows in ascending order, with a 1-based `position`."""
    keyed = rows.select(
        F.struct(*order_by).alias("key"), F.struct(*rows.columns).alias("row")
    )
    top = (
        keyed.orderBy("key")
        .limit(n)
        .agg(F.collect_list(F.struct("*")).alias("entries"))
    )
    return top.select(F.posexplode(F.array_sort("entries"))).select(
        (F.col("pos") + 1).alias("position"), "col.row.*"
    )


def top_per_group(
    rows: DataFrame, group_by: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group in sort order, with a 1-based `position`.

    Spark applies the window group limit in each task before the shuffle, so groups can be any size.
    """
    position = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def filter_all(rows: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Return the rows that satisfy all `conditions`, which are keyed by column name.

    A condition is a value to match, None for null, a `(low, high)` tuple for an inclusive range,
    or a list or set of allowed values.
    """
    for name, condition in conditions.items():
        column = F.col(name)
        if condition is None:
            rows = rows.filter(column.isNull())
        elif isinstance(condition, tuple):
            rows = rows.filter(column.between(*condition))
        elif isinstance(condition, list | set):
            rows = rows.filter(column.isin(list(condition)))
        else:
            rows = rows.filter(column == condition)
    return rows


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`; unlike `dropna`, supports predicate pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_hex_ids(rows: DataFrame) -> DataFrame:
    """Format binary IDs as uppercase hex. Joins and storage use binary, which is half the size."""
    binary_cols = [
        field.name for field in rows.schema if field.dataType == BinaryType()
    ]
    return (
        rows.withColumns({name: F.hex(name) for name in binary_cols})
        if binary_cols
        else rows
    )
