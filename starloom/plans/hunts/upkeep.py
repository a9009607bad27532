"""Incremental maintenance of stored fact and summary tables.

Logs arrive in batches, one per month of `received_at`. Each load reads unprocessed files and
retries previously rejected finds. A backlog is resolved in one pass and committed batch by batch,
so an interrupted run neither loses nor duplicates a committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.dimensions import with_day_key
from starloom.operators.measures import merge_aggregates
from starloom.operators.membership import exclude_existing_keys
from starloom.operators.numbering import max_surrogate_key, number_rows
from starloom.plans.hunts.dependents import APPENDED_FACT, FACT_BY_ARRIVAL
from starloom.plans.hunts.facts import FACT_ORDER, FactLookups
from starloom.plans.weather.rain import with_rain_category
from starloom.sources.inline import collect_batch_labels
from starloom.sources.intake import IncrementalBatch
from starloom.sources.operational import Sources, is_find
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Table, TableSpec, Warehouse

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    """date date, difficulty int, terrain int, found_count bigint, total_duration bigint,
    last_batch date""",
)
# Each batch's contribution to the summary. Reprocessing a batch replaces its rows.
SUMMARY_BY_BATCH = TableSpec(
    "daily_summary_by_batch", DAILY_SUMMARY.schema, key=("last_batch",)
)
FACT_WEATHER = TableSpec(
    "fact_weather",
    """log_id binary, day_sk bigint, treasure_type_sk bigint, rain_id bigint, duration bigint,
    city_id binary, log_time timestamp_ntz, session_month date""",
    key=("log_id",),
    partition_by="session_month",
)
RAIN_RESTATEMENTS = TableSpec(
    "rain_restatements",
    "log_id binary, old_rain_id bigint, new_rain_id bigint",
    key=("log_id",),
)

_SUMMARY_KEY = ("date", "difficulty", "terrain")
_SUMMARY_COMBINERS = {
    "found_count": F.sum,
    "total_duration": F.sum,
    "last_batch": F.max,
}


def append_new_facts(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Append new finds, continuing from the highest surrogate key, and return all facts."""
    APPENDED_FACT.follow_rebuilds(sources, warehouse)
    table = warehouse.table(FACT_BY_ARRIVAL)
    increment = IncrementalBatch(sources, "treasure_log", table)
    finds = (
        increment.rows("log_id")
        .filter(is_find())
        .withColumn("batch_month", _batch_month())
    )
    lookups = FactLookups.for_warehouse(sources, warehouse, finds)
    if max_key := max_surrogate_key(table, "treasure_found_id"):
        finds = materialize(
            exclude_existing_keys(
                finds, table.read(table.partitions_of(finds)), "log_id"
            )
        )

    resolved = lookups.resolve(finds, stored=[*table.columns, *FACT_ORDER]).select(
        *finds.columns, "date", "treasure_type_sk", "type_edition", "duration", "reason"
    )
    # Sort rejected finds last so that valid facts get contiguous surrogate keys.
    sort_keys = [F.isnotnull("reason"), "batch_month", *FACT_ORDER]
    numbered = number_rows(
        resolved, sort_keys, "treasure_found_id", max_key, "batch_month", dense=True
    )
    facts = numbered.filter("reason IS NULL")
    for month in collect_batch_labels(facts, "batch_month"):
        table.append(facts.filter(F.col("batch_month") == month))
    table.create()
    increment.finish(numbered.filter("reason IS NOT NULL"))
    return with_day_key(table.read().drop("type_edition"), lookups.days)


def refresh_daily_summary(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Refresh and return the totals by day, difficulty and terrain, matching a full recompute.

    A batch is recomputed from its source files if it has a new fact or a rejected find that is now
    valid. All batches are recomputed if a hunter or treasure used by earlier runs has changed.
    """
    summary = warehouse.table(DAILY_SUMMARY)
    batch_summary = warehouse.table(SUMMARY_BY_BATCH)
    batch_files = summary.beside("batch_files", "file string, last_batch date")
    lookup_snapshot = summary.beside(
        "lookups", "id binary, difficulty int, terrain int"
    )
    increment = IncrementalBatch(sources, "treasure_log", summary)
    finds = increment.rows("log_id").filter(is_find())
    lookups = FactLookups.for_warehouse(sources, warehouse, finds)
    treasures = lookups.treasures.select(
        F.col("treasure_id").alias("id"), "difficulty", "terrain"
    )
    current_lookups = treasures.unionByName(
        lookups.users.toDF("id"), allowMissingColumns=True
    )
    new_files = (
        increment.new.select("_metadata.file_path", _batch_month())
        .distinct()
        .toDF(*batch_files.columns)
    )
    (batch_files.replace if increment.is_whole else batch_files.append)(new_files)

    if (
        increment.is_whole
        or not lookup_snapshot.read().subtract(current_lookups).isEmpty()
    ):
        resolved = _resolve_for_summary(sources.finds(), lookups)
        batch_summary.replace(_totals_by_batch(resolved.filter("reason IS NULL")))
    else:
        resolved = _resolve_for_summary(finds, lookups)
        changed_batches = collect_batch_labels(
            resolved.filter("reason IS NULL").select(_batch_month()), "last_batch"
        )
        files = batch_files.read().filter(F.col("last_batch").isin(changed_batches))
        logs = sources.read_files("treasure_log", files).filter(
            is_find() & _batch_month().isin(changed_batches)
        )
        batch_summary.upsert(_totals_by_batch(lookups.facts(logs)))
    summary.replace(
        merge_aggregates(batch_summary.read(), _SUMMARY_KEY, _SUMMARY_COMBINERS)
    )
    increment.finish(resolved.filter("reason IS NOT NULL"))
    lookup_snapshot.replace(current_lookups)
    return summary.read()


def _batch_month() -> Column:
    return month_start("received_at").alias("last_batch")


def _resolve_for_summary(finds: DataFrame, lookups: FactLookups) -> DataFrame:
    resolved = lookups.resolve(finds)
    return materialize(
        resolved.select(*finds.columns, *_SUMMARY_KEY, "duration", "reason")
    )


def _totals_by_batch(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_SUMMARY_KEY, _batch_month()).agg(
        F.count("*").alias("found_count"), F.sum("duration").alias("total_duration")
    )


def restate_rain(facts: Table, rain_masks: DataFrame, restatements: Table) -> None:
    """Restate each fact's `rain_id` from `build_monthly_rain_masks` output and record the changes.

    Only monthly partitions with changes are rewritten. The audit records are written first, so if
    a run is interrupted between the two writes, the next run detects and records the same changes.
    """
    existing = facts.read().withColumnRenamed("rain_id", "old_rain_id")
    changed = materialize(
        with_rain_category(existing, rain_masks, spread_by=["log_id"]).filter(
            "rain_id != old_rain_id"
        )
    )
    if not changed.isEmpty():
        restatements.upsert(changed.withColumn("new_rain_id", F.col("rain_id")))
        facts.upsert(changed)
