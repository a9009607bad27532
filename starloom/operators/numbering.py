"""Operators that need a global ordering but avoid moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Table

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33
BLOCK_ROWS = 4096


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    partition_by: str | None = None,
    *,
    dense: bool = False,
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after + 1`.

    Rows are range-sorted and materialized with their index within each partition. The row number is
    that index offset by the sizes of the preceding partitions. The indices are persisted, so losing
    an executor cannot change them. `order_by` should end with a unique column, which also spreads
    skewed values. Filters on the `partition_by` column benefit from partition pruning. See
    `materialize` for `dense`.
    """
    sorted_df = rows.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df, partition_by, dense=dense)
    partition_id = F.shiftright("_place", _INDEX_BITS).cast("int")
    # Collects only one count per partition, and is skipped if there is a single file.
    sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if indexed_df.inputFiles()[1:]
        else {}
    )
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=after + 1
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id if sizes else 0
    ]
    row_index = F.col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    return indexed_df.withColumn(output_col, offset + row_index).drop("_place")


def max_surrogate_key(
    table: Table, column: str, partitions: Collection[str] | None = None
) -> int:
    """Return the largest assigned surrogate key from file footers, or 0 for an empty table."""
    return table.bounds(column, partitions)[1] or 0


def with_previous(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous_<column>` from the group's previous row, or null for its first row.

    Equivalent to `lag`, but scales to groups of any size. Rows are numbered and split into
    fixed-size blocks, and the last row of each block is replicated into the next one.
    """
    numbered_df = number_rows(rows, [group_col, *order_by], "_number", after=-1)
    block_id = F.expr(f"_number div {BLOCK_ROWS}")
    target_blocks = F.sequence(block_id, F.expr(f"(_number + 1) div {BLOCK_ROWS}"))
    window = Window.partitionBy("_block").orderBy("_number")
    is_same_group = F.lag(group_col).over(window).eqNullSafe(F.col(group_col))
    lag_cols = {
        f"previous_{c}": F.when(is_same_group, F.lag(c).over(window)) for c in columns
    }
    return (
        numbered_df.withColumn("_block", F.explode(target_blocks))
        .withColumns(lag_cols)
        .filter(F.col("_block") == block_id)
        .drop("_number", "_block")
    )


def explode_sequence(rows: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Explode each row into rows numbered 1 to `stop`, splitting long sequences across tasks."""
    block_starts = F.sequence(F.lit(1), stop, F.lit(BLOCK_ROWS))
    blocks_df = rows.filter(stop >= 1).withColumn("_first", F.explode(block_starts))
    numbers = F.sequence("_first", F.least(stop, F.col("_first") + (BLOCK_ROWS - 1)))
    return (
        blocks_df.repartition(*blocks_df.columns)
        .withColumn(output_col, F.explode(numbers))
        .drop("_first")
    )
