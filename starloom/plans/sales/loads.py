"""Load the sales star schema. Each sales rep extract defines one load run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimensions import build_calendar, extend_calendar, with_day_key
from starloom.operators.loads import Backlog, StagedLoads, LoadSchedule
from starloom.operators.lookup import lookup
from starloom.operators.membership import exclude_existing_keys
from starloom.operators.rows import first_per_key
from starloom.operators.scd import Scd2, valid_at
from starloom.session import run_concurrently
from starloom.sources.inline import collect_batch_labels
from starloom.sources.intake import IncrementalBatch, reset_incremental_load
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

DIM_SALES_DAY = TableSpec(
    "dim_sales_day",
    """date_sk bigint, date date, day_of_month int, month int, year int, day_of_week int,
    day_of_year int, weekday string, month_name string, quarter int""",
)
REP_VERSIONING = Scd2("sales_rep_id", ("office",), "sales_rep_sk")
DIM_SALES_REP = REP_VERSIONING.table_spec(
    "dim_sales_rep",
    "sales_rep_sk bigint, sales_rep_id bigint, name string, office string",
)

# The date key changes when an order is backdated to before the calendar starts, and a rep's version
# number changes when extract rows arrive late. `stored_facts` therefore derives both on read.
FACT_SALES = TableSpec(
    "fact_sales",
    """sales_id bigint, date date, sales_rep_sk bigint, sales_rep_id bigint,
    revenue_mv decimal(18,2), count_mv int, loaded_at timestamp_ntz, load_day date""",
    key=("sales_id",),
    partition_by="load_day",
    sort_by="sales_id",
)
REJECTED_ORDERS = TableSpec(
    "rejected_orders",
    "order_id bigint, order_date date, sales_rep_id bigint, amount decimal(18,2), reason string",
)


def sales_days(sources: Sources) -> DataFrame:
    """Build the date dimension, starting at the earliest order date."""
    return build_calendar(sources.read("sales_order"), "order_date", "date_sk")


def load_days(
    orders: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Create the date dimension, or extend it back to the earliest order date."""
    return extend_calendar(
        warehouse.table(DIM_SALES_DAY), orders, "order_date", start, end
    )


def load_reps(
    sources: Sources, warehouse: Warehouse, *, stepwise: bool = True
) -> DataFrame:
    """Merge unprocessed rows into the sales rep dimension; see `Scd2.catch_up`.

    Facts are repointed if late-arriving rows show that another version was active at load time.
    """
    table = warehouse.table(DIM_SALES_REP)
    backlog = Backlog(table, sources.read("sales_rep"))
    versions = REP_VERSIONING.catch_up(
        table, backlog, backlog.rows_of, stepwise=stepwise
    )
    fact_tables = (
        {warehouse.table(FACT_SALES): "loaded_at"}
        if warehouse.holds(FACT_SALES)
        else {}
    )
    REP_VERSIONING.repoint(table, fact_tables)
    return versions


def resolve_orders(
    orders: DataFrame, days: DataFrame, reps: DataFrame, schedule: LoadSchedule
) -> DataFrame:
    """Return one row per order covered by `schedule`, with its load time or rejection reason.

    Each run retries the rows that earlier runs skipped, so a row loads in the first run in which
    both it and its rep are available. This is computed for all runs in a single pass. Orders are
    deduplicated by earliest load time, then earliest entry time. If none of an order's rows can
    load, the earliest entered is returned with a `reason` and a null `loaded_at`. The result
    includes the attributes of `days` and `reps`.
    """
    orders = orders.drop("customer_name")
    scheduled = schedule.with_next_load(
        orders, "entered_at", "seen_at", same_instant=True
    )
    joined = lookup(scheduled, reps, "sales_rep_id", where=valid_at(F.col("seen_at")))
    reason = F.when(F.isnull("date"), "date").when(F.isnull("scd_version"), "sales_rep")
    loaded_at = F.when(reason.isNull(), F.greatest("seen_at", "scd_start"))
    joined = (
        joined.join(F.broadcast(days), F.col("order_date") == F.col("date"), "left")
        .withColumns({"reason": reason, "loaded_at": loaded_at})
        .drop("date", "seen_at", "scd_start", "scd_end", "scd_active")
    )
    return first_per_key(
        joined, ["order_id"], F.isnotnull("reason"), "loaded_at", "entered_at"
    )


def resolve_all_orders(
    sources: Sources, days: DataFrame, reps: DataFrame | None = None
) -> DataFrame:
    """Apply `resolve_orders` to the source data for all runs so far, without surrogate keys."""
    extracts = sources.read("sales_rep")
    if reps is None:
        reps = REP_VERSIONING.versions(extracts).drop("name", "office", "extracted_at")
    return resolve_orders(
        sources.read("sales_order"), days.select("date"), reps, LoadSchedule(extracts)
    )


@temporary_stages()
def load_star(
    sources: Sources,
    warehouse: Warehouse,
    *,
    stepwise: bool = True,
    rebuild: bool = False,
) -> None:
    """Update the dimensions and append new orders to the fact table, one run at a time.

    Reads only unprocessed files and the pending rows that earlier runs could not load. A
    late-arriving row loads as if it had arrived on time, unless its order is already loaded.
    """
    fact_table = warehouse.table(FACT_SALES)
    if rebuild:
        reset_incremental_load(fact_table)
    batch = IncrementalBatch(sources, "sales_order", fact_table)
    days, reps, runs = run_concurrently(
        sources.spark,
        lambda: load_days(batch.new, warehouse).select("date"),
        lambda: load_reps(sources, warehouse, stepwise=stepwise).drop("name", "office"),
        lambda: collect_batch_labels(sources.read("sales_rep"), "extracted_at"),
    )
    orders = batch.rows()
    if fact_table.is_loaded():
        existing_orders = fact_table.read().withColumnRenamed("sales_id", "order_id")
        orders = materialize(exclude_existing_keys(orders, existing_orders, "order_id"))

    schedule = LoadSchedule(sources.read("sales_rep"), runs)
    staged = StagedLoads(
        resolve_orders(orders, days, reps, schedule), "loaded_at", runs
    )
    warehouse.table(REJECTED_ORDERS).replace(staged.of(None))
    renames = {"order_id": "sales_id", "order_date": "date", "amount": "revenue_mv"}
    derived_columns = {"count_mv": F.lit(1), "load_day": F.to_date("loaded_at")}
    for run in staged.loads_with_rows():
        fact_table.append(
            staged.of(run).withColumnsRenamed(renames).withColumns(derived_columns)
        )
    fact_table.create()
    batch.finish(
        orders.join(staged.rows.filter("reason IS NULL"), "order_id", "left_anti")
    )


def stored_facts(warehouse: Warehouse) -> DataFrame:
    """Read the sales facts, deriving `date_sk` and `scd_version` from the stored dimensions."""
    facts = warehouse.read(FACT_SALES)
    facts = REP_VERSIONING.with_version_numbers(facts, warehouse.table(DIM_SALES_REP))
    rep_columns = ("sales_rep_sk", "sales_rep_id", "scd_version")
    measures = ("revenue_mv", "count_mv")
    facts = facts.select("sales_id", "date", *rep_columns, *measures, "loaded_at")
    return with_day_key(facts, warehouse.read(DIM_SALES_DAY))
