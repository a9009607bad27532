"""Streaming tables built from sales rep extracts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import week_start
from starloom.operators.rows import filter_not_null
from starloom.operators.scd import VERSION_SCHEMA
from starloom.plans.sales.loads import REP_VERSIONING
from starloom.plans.sales.reports import money_total
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec
from starloom.streaming.batches import ChangeLogSpec, StreamRunner

# Reps are partitioned by ID range. Ranges share a partition only beyond MAX_ID_PARTITIONS ranges.
REPS_PER_RANGE, MAX_ID_PARTITIONS = 1 << 12, 1024

LIVE_REPS = TableSpec(
    "live_dim_sales_rep",
    f"sales_rep_id bigint, name string, office string, {VERSION_SCHEMA}, id_range bigint",
    key=("sales_rep_id",),
    partition_by="id_range",
)
DEDUPLICATED_ORDERS = TableSpec(
    "live_counted_orders",
    "order_id bigint, order_date date, sales_rep_id bigint, amount decimal(18,2), week date",
    key=("order_id",),
    partition_by="week",
)
DAILY_REVENUE = TableSpec(
    "live_daily_revenue",
    "order_date date, sales_rep_id bigint, order_count bigint, revenue decimal(28,2), week date",
    key=("week", "order_date", "sales_rep_id"),
    partition_by="week",
)

_REP_HISTORY_CHANGES = ChangeLogSpec(
    """sales_rep_id bigint,
    history array<struct<extracted_at: timestamp_ntz, name: string, office: string>>""",
    state_key="sales_rep_id",
)
_ORDER_CHANGES = ChangeLogSpec(
    f"{DEDUPLICATED_ORDERS.schema}, weeks array<date>", state_key="order_id"
)


def stream_reps(runner: StreamRunner) -> DataFrame:
    """Maintain the SCD Type 2 versions of each sales rep.

    Extract files can arrive out of order, and a late row can split an existing version. The state
    store therefore holds each rep's history, one row per extract, and versions are rebuilt from it.
    """
    table = runner.warehouse.table(LIVE_REPS)
    history = F.collect_set(F.struct("extracted_at", "name", "office")).alias("history")
    id_range = F.pmod(
        F.expr(f"sales_rep_id div {REPS_PER_RANGE}"), F.lit(MAX_ID_PARTITIONS)
    )

    def refresh(reps: DataFrame, batch_id: int) -> None:
        versions = REP_VERSIONING.versions(
            reps.select("sales_rep_id", F.inline("history"))
        )
        table.upsert(versions.withColumn("id_range", id_range), batch_id)

    histories = runner.stream("sales_rep").groupBy("sales_rep_id").agg(history)
    return runner.keep(histories, LIVE_REPS, _REP_HISTORY_CHANGES, refresh).drop(
        "id_range"
    )


def follow_daily_revenue(runner: StreamRunner) -> DataFrame:
    """Maintain daily order counts and revenue per rep, using each order's earliest entered row.

    The state store holds that row and the weeks of all the order's rows, so duplicates and later
    corrections are not emitted. When a new earliest row arrives, it replaces the order's previous
    row in whichever of those weeks held it, and the weeks are re-aggregated.
    """
    orders_table = runner.warehouse.table(DEDUPLICATED_ORDERS)
    revenue_table = runner.warehouse.table(DAILY_REVENUE)
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_timestamp = F.current_timestamp()
    order_struct = F.struct("entered_at", "seen_at", *orders_table.columns)
    deduplicated_orders = (
        filter_not_null(runner.stream("sales_order"), "order_date", "sales_rep_id")
        .withColumns({"week": week_start("order_date"), "seen_at": batch_timestamp})
        .groupBy("order_id")
        .agg(F.min(order_struct).alias("first"), F.collect_set("week").alias("weeks"))
        .filter(F.col("first.seen_at") == batch_timestamp)
        .select(*(f"first.{name}" for name in orders_table.columns), "weeks")
    )

    def refresh(orders: DataFrame, batch_id: int) -> None:
        orders = materialize(orders)
        order_weeks = orders.select("order_id", F.explode("weeks").alias("week"))
        orders_table.upsert(orders, cleared=order_weeks)
        weeks = revenue_table.partitions_of(order_weeks)
        totals = orders_table.read(weeks).groupBy(*DAILY_REVENUE.key)
        totals = totals.agg(
            F.count("*").alias("order_count"), money_total("amount").alias("revenue")
        )
        revenue_table.replace_partitions(
            totals.hint("rebalance", "week"), weeks, batch_id
        )

    return runner.keep(
        deduplicated_orders, DAILY_REVENUE, _ORDER_CHANGES, refresh
    ).drop("week")
