"""A periodic snapshot fact table with month-end metrics for each treasure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.lookup import lookup
from starloom.operators.measures import sum_or_zero
from starloom.operators.membership import semi_join_keys
from starloom.operators.rows import filter_not_null
from starloom.sources.intake import IncrementalBatch
from starloom.sources.operational import Sources, is_find, is_search
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

TREASURE_MONTHS = TableSpec(
    "treasure_month_snapshot",
    """treasure_id binary, month_start date, found_count bigint, miss_count bigint,
    finds_to_date bigint, finders_to_date bigint, last_find timestamp_ntz,
    misses_since_find bigint""",
    key=("treasure_id", "month_start"),
    partition_by="month_start",
)
_SNAPSHOT_KEY = list(TREASURE_MONTHS.key)


@temporary_stages()
def load_snapshot(
    sources: Sources, warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Load and return the snapshot from the month of `first` through the month of `last`.

    Later runs over the same months recompute only treasures that were added, were deleted or have
    new logs, and rewrite only the month partitions that contain changed rows.
    """
    month_indices = range(
        12 * first.year + first.month - 1, 12 * last.year + last.month
    )
    months = [date(index // 12, index % 12 + 1, 1) for index in month_indices]
    if not months:
        raise ValueError(f"there are no months from {first} to {last}")
    table = warehouse.table(TREASURE_MONTHS)
    batch = IncrementalBatch(sources, "treasure_log", table)
    treasures = sources.read("treasure").select("treasure_id")
    logs = _select_search_logs(sources.read("treasure_log"))
    if batch.is_whole or table.partitions() != set(map(str, months)):
        table.replace(build_monthly_snapshot(treasures, logs, months[0], months[-1]))
    else:
        existing_ids = table.read([str(months[-1])]).select("treasure_id")
        added_or_deleted = treasures.subtract(existing_ids).union(
            existing_ids.subtract(treasures)
        )
        affected_ids = materialize(
            _select_search_logs(batch.new)
            .select("treasure_id")
            .union(added_or_deleted)
            .distinct()
        )
        if not affected_ids.isEmpty():
            treasures = semi_join_keys(treasures, affected_ids)
            logs = materialize(semi_join_keys(logs, affected_ids))
            recomputed = materialize(
                build_monthly_snapshot(treasures, logs, months[0], months[-1])
            )
            existing = materialize(semi_join_keys(table.read(), affected_ids))
            table.upsert(
                recomputed.subtract(existing), cleared=existing.subtract(recomputed)
            )
    batch.finish()
    return table.read()


def build_monthly_snapshot(
    treasures: DataFrame, search_logs: DataFrame, first: date, last: date
) -> DataFrame:
    """Build snapshot rows for the months that start between `first` and `last`, inclusive.

    Logs are aggregated per treasure and month before window functions are applied, with all earlier
    logs bucketed into the month before `first`. A hunter counts as a new finder in the month of
    their first find. Misses after a month's last find carry over until the next find.
    """
    baseline_month = F.add_months(F.lit(first), -1)
    logs = search_logs.withColumn(
        "month_start", F.greatest(month_start("log_time"), baseline_month)
    )
    logs = logs.filter(F.col("month_start") <= last)
    finds = logs.filter(is_find())
    misses = logs.filter(~is_find())
    monthly_finds = materialize(
        finds.groupBy(_SNAPSHOT_KEY).agg(
            F.count("*").alias("finds"), F.max("log_time").alias("found_at")
        )
    )
    is_trailing = F.ifnull(F.col("log_time") > F.col("found_at"), F.lit(True))
    monthly_misses = (
        lookup(misses, monthly_finds.drop("finds"), _SNAPSHOT_KEY)
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("misses"),
            F.count_if(is_trailing).alias("trailing_misses"),
        )
    )
    new_finders = (
        filter_not_null(finds, "hunter_id")
        .groupBy("treasure_id", "hunter_id")
        .agg(F.min("month_start").alias("month_start"))
        .select(*_SNAPSHOT_KEY, F.lit(1).alias("new_finders"))
    )
    month_spine = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    treasure_months = treasures.select(
        "treasure_id", F.explode(month_spine).alias("month_start")
    )
    treasure_months = treasure_months.withColumn("wanted", F.lit(1))
    for metrics in (monthly_finds, monthly_misses, new_finders):
        treasure_months = treasure_months.unionByName(metrics, allowMissingColumns=True)
    sum_columns = "wanted", "finds", "misses", "trailing_misses", "new_finders"
    monthly_totals = treasure_months.groupBy(_SNAPSHOT_KEY).agg(
        F.max("found_at").alias("found_at"),
        *(sum_or_zero(name).alias(name) for name in sum_columns),
    )

    cumulative_window = Window.partitionBy("treasure_id").orderBy("month_start")
    since_find_window = Window.partitionBy("treasure_id", "last_find").orderBy(
        "month_start"
    )
    rows = monthly_totals.withColumn(
        "last_find", F.max("found_at").over(cumulative_window)
    ).select(
        *_SNAPSHOT_KEY,
        F.col("finds").alias("found_count"),
        F.col("misses").alias("miss_count"),
        F.sum("finds").over(cumulative_window).alias("finds_to_date"),
        F.sum("new_finders").over(cumulative_window).alias("finders_to_date"),
        "last_find",
        F.sum("trailing_misses").over(since_find_window).alias("misses_since_find"),
        "wanted",
    )
    return rows.filter("wanted > 0").drop("wanted")


def _select_search_logs(logs: DataFrame) -> DataFrame:
    valid_logs = filter_not_null(logs.filter(is_search()), "treasure_id", "log_time")
    return valid_logs.select("treasure_id", "hunter_id", "log_type", "log_time")
