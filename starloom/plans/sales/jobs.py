"""Job entry points for the sales star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales import loads, reports
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse


def sales_warehouse_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all pending loads, resuming any interrupted one, and report what each load added."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loads.load_star(sources, warehouse)
    reps, facts = (
        warehouse.table(spec).read() for spec in (loads.DIM_SALES_REP, loads.FACT_SALES)
    )
    return reports.run_log(sources.read("sales_rep"), reps, facts)


def dim_sales_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the date dimension, from the first order date through 2100-01-01.

    `first_day` moves the start earlier and `last_day` overrides the end; both persist across loads.
    """
    orders = Sources(spark, data_dir).read("sales_order")
    return loads.load_days(orders, Warehouse(spark, warehouse_dir), first_day, last_day)


def dim_sales_rep_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all unprocessed extracts into the rep dimension, adding a version per office change."""
    return loads.load_reps(Sources(spark, data_dir), Warehouse(spark, warehouse_dir))


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Append new orders to the fact table; existing orders are never updated.

    `rebuild` truncates the fact table first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loads.load_star(
        Sources(spark, data_dir), warehouse, stepwise=False, rebuild=rebuild
    )
    return loads.stored_facts(warehouse)


def rejected_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the orders that no run can load because they have no matching date or sales rep."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    days = loads.load_days(sources.read("sales_order"), warehouse)
    rejected = loads.resolve_all_orders(sources, days).filter("reason IS NOT NULL")
    return warehouse.replace(loads.REJECTED_ORDERS, rejected)


def revenue_by_office_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue by office, as booked and restated to each rep's current office."""
    return reports.get_revenue_by_office_quarter(Sources(spark, data_dir))
