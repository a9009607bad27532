"""Read a column's minimum and maximum from Parquet footer statistics without scanning the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_column_bounds(
    spark: SparkSession, paths: Sequence[str], schema: StructType, column: str
) -> DataFrame:
    """Return one row with the min (`low`) and max (`high`) of a non-null integer or date column.

    Each file contributes one row to the aggregate, regardless of its row count. Spark resolves
    footer columns by position, so `schema` must be the files' full schema in the same order.
    """
    df = (
        _create_pushdown_session(spark)
        .read.schema(schema)
        .parquet(*paths, recursiveFileLookup=True)
    )
    return df.agg(F.min(column).alias("low"), F.max(column).alias("high"))


@cache
def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session, so the pushdown settings do not affect concurrent queries."""
    session = spark.newSession()
    fs_settings = {
        k: v for k, v in spark.conf.getAll.items() if not k.startswith("spark.")
    }
    for name, value in (fs_settings | _PUSHDOWN_SETTINGS).items():
        session.conf.set(name, value)
    return session
