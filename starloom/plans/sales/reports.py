"""Reports on the sales star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.measures import sum_or_zero
from starloom.plans.sales import loads
from starloom.sources.operational import Sources


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return sum_or_zero(amount).cast("decimal(28,2)")


def run_log(extracts: DataFrame, reps: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize the rep versions and facts added by each run, including runs that added nothing."""
    runs = extracts.select(F.col("extracted_at").alias("run_at"))
    versions = reps.select(F.col("scd_start").alias("run_at"), "scd_version")
    orders = facts.select(F.col("loaded_at").alias("run_at"), "sales_id", "revenue_mv")
    return (
        runs.unionByName(versions, allowMissingColumns=True)
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("run_at")
        .agg(
            F.count_if(F.col("scd_version") == 1).alias("new_reps"),
            F.count_if(F.col("scd_version") > 1).alias("changed_reps"),
            F.count("sales_id").alias("orders_loaded"),
            money_total("revenue_mv").alias("revenue_loaded"),
        )
        .orderBy("run_at")
    )


def get_revenue_by_office_quarter(sources: Sources) -> DataFrame:
    """Aggregate quarterly orders and revenue by the rep's office at booking and current office."""
    latest_first = Window.partitionBy("sales_rep_id").orderBy(F.desc("scd_version"))
    reps = (
        loads.REP_VERSIONING.versions(sources.read("sales_rep").drop("name"))
        .withColumn("current", F.first("office").over(latest_first))
        .withColumnRenamed("office", "booked")
    )
    views = ["booked", "current"]
    unpivoted = (
        loads.resolve_all_orders(sources, loads.sales_days(sources), reps)
        .filter("reason IS NULL")
        .withColumns({"year": F.year("order_date"), "quarter": F.quarter("order_date")})
        .unpivot(["year", "quarter", "amount"], views, "view", "office")
    )
    measures = []
    for view in views:
        in_view = F.col("view") == view
        measures.append(F.count_if(in_view).alias(f"{view}_orders"))
        measures.append(
            money_total(F.when(in_view, F.col("amount"))).alias(f"{view}_revenue")
        )
    return unpivoted.groupBy("year", "quarter", "office").agg(*measures)
