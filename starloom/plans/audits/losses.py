"""Find and quantify discrepancies between star schema totals and the underlying events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.measures import merge_aggregates
from starloom.operators.rows import last_per_key, filter_not_null
from starloom.plans.hunts.dimensions import TYPE_DOMAINS, treasures_with_stage_stats
from starloom.plans.hunts.facts import legacy_facts
from starloom.plans.hunts.star import LiveStar
from starloom.plans.sales import loads
from starloom.sources.operational import Sources


def find_duplicate_logs(logs: DataFrame) -> DataFrame:
    """Return one row per hunt logged under multiple IDs, with the first ID received.

    Logs with a null hunter, treasure or time are excluded because they cannot be reliably matched.
    """
    return (
        filter_not_null(logs, "hunter_id", "treasure_id", "log_time")
        .groupBy("hunter_id", "treasure_id", "log_time", "session_start", "log_type")
        .agg(
            F.min_by("log_id", F.struct("received_at", "log_id")).alias("first_log_id"),
            (F.count("*") - 1).alias("extra_logs"),
        )
        .filter("extra_logs > 0")
    )


def find_untyped_treasures(sources: Sources) -> DataFrame:
    """Return treasures that match no type, with out-of-range attributes and dropped find counts."""
    violations = [
        F.when(F.isnull(name) | ~F.col(name).isin(list(allowed_values)), name)
        for name, allowed_values in TYPE_DOMAINS.items()
    ]
    find_counts = (
        sources.finds().groupBy("treasure_id").agg(F.count("*").alias("lost_finds"))
    )
    return (
        treasures_with_stage_stats(sources)
        .select(
            "treasure_id",
            *TYPE_DOMAINS,
            F.concat_ws(",", *violations).alias("out_of_range"),
        )
        .filter("out_of_range != ''")
        .join(find_counts, "treasure_id", "left")
        .fillna({"size": 0, "lost_finds": 0})
    )


def find_unbooked_corrections(sources: Sources) -> DataFrame:
    """Return orders whose latest source row differs from the loaded date, sales rep or amount."""
    compare_cols = ["order_date", "sales_rep_id", "amount"]

    def select_as_struct(orders: DataFrame, alias: str) -> DataFrame:
        return orders.select("order_id", F.struct(*compare_cols).alias(alias))

    latest = last_per_key(sources.read("sales_order"), ["order_id"], "entered_at")
    booked = loads.resolve_all_orders(sources, loads.sales_days(sources)).filter(
        "reason IS NULL"
    )
    output_cols = [
        F.col(v)[c].alias(f"{v}_{c}")
        for c in compare_cols
        for v in ("booked", "latest")
    ]
    return (
        select_as_struct(booked, "booked")
        .join(select_as_struct(latest, "latest"), "order_id")
        .filter("NOT booked <=> latest")
        .select("order_id", *output_cols)
    )


def migration_differences(sources: Sources) -> DataFrame:
    """Return daily fact row counts for the current and legacy loads, with their difference."""
    current = LiveStar(sources).finds("date").withColumn("fact_rows", F.lit(1))
    legacy = legacy_facts(sources).select("date", F.lit(1).alias("legacy_rows"))
    combined = current.unionByName(legacy, allowMissingColumns=True).fillna(0)
    counts = merge_aggregates(
        combined, ["date"], {"fact_rows": F.sum, "legacy_rows": F.sum}
    )
    return counts.withColumn("difference", F.col("fact_rows") - F.col("legacy_rows"))
