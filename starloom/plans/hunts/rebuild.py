"""Rebuild a stored star schema with a new date range and new treasure type domains.

Both dimensions get new surrogate keys, so the fact table is truncated before they are replaced and
never references reassigned keys. Facts appended by other loads are re-keyed. An interrupted
rebuild can be rerun; until then, reports may see an empty fact table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimensions import replace_calendar
from starloom.plans.hunts import build, dimensions
from starloom.plans.hunts.dependents import INCREMENTAL_FACTS
from starloom.plans.hunts.facts import FACT_TREASURE_FOUND, FactLookups, load_facts
from starloom.plans.hunts.upkeep import FACT_WEATHER
from starloom.plans.hunts.users import DIM_USER
from starloom.plans.weather.hours import WEATHER_HOURS
from starloom.plans.weather.rain import build_monthly_rain_masks
from starloom.session import run_concurrently
from starloom.sources.inline import create_literal_df
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

FACTS_BEFORE_REBUILD = TableSpec("facts_before_rebuild", "log_id binary")
# Single-row checkpoint: the last rebuild's limits and its fact write ID (null until it completes).
LAST_REBUILD = TableSpec("last_rebuild", "limits string, fact_write string")


@temporary_stages()
def rebuild_star(
    sources: Sources,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    domains: Mapping[str, range],
    load_time: datetime,
) -> DataFrame:
    """Reload and return the facts for the date range and domains, flagging new ones `recovered`.

    The date range and domains are validated before any write. A resumed or repeated rebuild
    compares against the same baseline facts as its first attempt.
    """
    if first_day > last_day:
        raise ValueError(f"a calendar cannot run from {first_day} to {last_day}")
    domains = dimensions.resolve_domains(domains)
    types = dimensions.treasure_types(warehouse.spark, domains)
    matched = None
    if not build.has_star(warehouse):
        matched = build.build_reloadable_star(sources, warehouse, load_time)

    fact = warehouse.table(FACT_TREASURE_FOUND)
    baseline = warehouse.table(FACTS_BEFORE_REBUILD)
    checkpoint = warehouse.table(LAST_REBUILD)
    limits = f"{first_day} to {last_day}, {domains}"

    def get_latest_write_id() -> str:
        return fact.folders()[-1].rpartition("/")[2]

    def save_checkpoint(write_id: str | None) -> None:
        checkpoint.replace(
            create_literal_df(
                warehouse.spark, [(limits, write_id)], LAST_REBUILD.schema
            )
        )

    last_rebuild = checkpoint.read().first()
    was_interrupted = last_rebuild is not None and last_rebuild.fact_write is None
    if not was_interrupted and last_rebuild != (limits, get_latest_write_id()):
        baseline.replace(fact.read())
    save_checkpoint(None)
    fact.truncate()
    if warehouse.holds(FACT_WEATHER):
        # This fallback fact table is only used while the warehouse has no star schema.
        warehouse.table(FACT_WEATHER).truncate()
    replace_calendar(warehouse.table(dimensions.DIM_DAY), first_day, last_day)
    dimensions.replace_types(warehouse, types)
    for incremental_fact in INCREMENTAL_FACTS:
        incremental_fact.follow_rebuilds(sources, warehouse)
    if matched is None:
        load_facts(
            sources.finds(), _read_lookups(sources, warehouse), warehouse, load_time
        )
    else:
        build.load_matched(matched, warehouse, load_time)
    build.check_keys(warehouse)
    save_checkpoint(get_latest_write_id())

    previous_facts = baseline.read().withColumn("recovered", F.lit(False))
    return (
        fact.read().join(previous_facts, "log_id", "left").fillna({"recovered": True})
    )


def _read_lookups(sources: Sources, warehouse: Warehouse) -> FactLookups:
    treasures, rain = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            dimensions.typed_treasures(sources, dimensions.load_types(warehouse))
        ),
        lambda: materialize(
            build_monthly_rain_masks(warehouse.read(WEATHER_HOURS)), dense=True
        ),
    )
    days = warehouse.read(dimensions.DIM_DAY)
    return FactLookups(warehouse.read(DIM_USER), treasures, days, rain)
