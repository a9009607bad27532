"""Small literal DataFrames and bounded collection of values to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_BATCHES = 100_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of literals. Unlike `createDataFrame`, it needs no Python workers."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(
            *(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields))
        )
        for row in rows or [[None] * len(fields)]
    ]
    df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
    return df if rows else df.limit(0)


def collect_batch_labels(rows: DataFrame, column: str) -> list[Any]:
    """Collect the sorted, distinct non-null values of a batch label column, such as load time.

    Raises if there are more than `MAX_BATCHES` values, as such a column cannot be a batch label.
    """
    labels = rows.select(column).dropna().distinct().take(MAX_BATCHES + 1)
    if len(labels) > MAX_BATCHES:
        raise ValueError(f"{column} names more than {MAX_BATCHES} batches")
    return sorted(label for (label,) in labels)
