"""Aggregations with data warehouse semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

Combiners = Mapping[str, Callable[[str], Column]]

# Target number of expanded rows (one per member, cell and grouping set) a task groups in memory.
CUBE_ROWS_PER_TASK = 1_000_000


def exact_sum(column: str) -> Column:
    """Sum an integer column as a decimal to avoid bigint overflow."""
    return F.sum(F.col(column).cast("decimal(38,0)"))


def truncated_ratio(total: Column, count: Column) -> Column:
    """Return the exact `total / count` truncated toward zero, or null if `count` is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def truncated_mean(column: str) -> Column:
    """Return the exact mean of an integer column, truncated toward zero."""
    return truncated_ratio(exact_sum(column), F.count(column))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def merge_aggregates(
    rows: DataFrame, key: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Merge partial aggregates into one row per key using each column's combiner, e.g. `F.sum`."""
    return rows.groupBy(*key).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in combiners.items())
    )


def difference_from_previous(
    measure: str, group: Sequence[str], order: Sequence[str]
) -> Column:
    """Return a measure's change from the group's previous row. Expects one row per period."""
    return F.col(measure) - F.lag(measure).over(
        Window.partitionBy(*group).orderBy(*order)
    )


def sum_by_related_attribute(
    measures_df: DataFrame,
    related_df: DataFrame,
    join_key: str,
    attribute: str,
    measure: str,
) -> DataFrame:
    """Sum a measure by a related table's attribute, counting each row once per attribute value.

    A plain join would fan out, counting a measure row once per related row with the same join key.
    """
    bridge_df = related_df.select(join_key, attribute).distinct()
    return (
        measures_df.join(bridge_df, join_key)
        .groupBy(attribute)
        .agg(F.sum(measure).alias(measure))
    )


def cube_with_distinct(
    rows: DataFrame, attributes: Sequence[str], member_col: str, measure: str
) -> DataFrame:
    """Aggregate over every grouping set of `attributes`, which must not contain nulls.

    Returns `row_count`, the `total` of the measure and the exact distinct `member_count`. Spark's
    built-in cube with a distinct count shuffles every row once per grouping set. This version
    pre-aggregates per member at the finest grain and repartitions by member, so each task expands
    its members to all grouping sets locally and only aggregated counts are shuffled again.

    Spark would size those partitions by their bytes before expansion, so the partition count is
    derived from the pre-aggregated row count instead. More input then means more tasks rather
    than larger ones.
    """
    agg_exprs = F.count("*").alias("row_count"), exact_sum(measure).alias("total")
    preagg_df = materialize(rows.groupBy(member_col, *attributes).agg(*agg_exprs))
    min_partitions = math.ceil(
        preagg_df.count() * 2 ** len(attributes) / CUBE_ROWS_PER_TASK
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partitioned_df = preagg_df.repartition(max(min_partitions, parallelism), member_col)
    grouping_sets = F.lit(
        [list(mask) for mask in product([True, False], repeat=len(attributes))]
    )
    masked_cols = {
        a: F.when(F.col("_kept")[index], F.col(a)) for index, a in enumerate(attributes)
    }
    expanded_df = partitioned_df.withColumn(
        "_kept", F.explode(grouping_sets)
    ).withColumns(masked_cols)
    per_member_df = merge_aggregates(
        expanded_df, [member_col, *attributes], {"row_count": F.sum, "total": F.sum}
    )
    return per_member_df.groupBy(*attributes).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total").alias("total"),
        F.count(member_col).alias("member_count"),
    )
