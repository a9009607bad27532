"""Load the full star schema in dependency order.

Dimensions are loaded incrementally, and the weather and fact tables are fully replaced, so an
interrupted build can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.quality import enforce, foreign_key, not_null, unique
from starloom.plans.hunts import dependents, dimensions, facts, users
from starloom.plans.weather.hours import (
    WEATHER_HOURS,
    get_latest_hourly_rows,
    load_hours,
)
from starloom.plans.weather.rain import build_monthly_rain_masks
from starloom.session import run_concurrently
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Warehouse

STAR_TABLES = (
    dimensions.DIM_DAY,
    dimensions.DIM_TREASURE_TYPE,
    dimensions.TREASURE_TYPE_SUMMARY,
    dimensions.DIM_RAIN,
    users.DIM_USER,
    WEATHER_HOURS,
    facts.FACT_TREASURE_FOUND,
    facts.REJECTED_FINDS,
)

# Columns needed to load a find under any calendar or type limits, excluding the type join keys.
_MATCHED_COLUMNS = (
    *("log_id", "hunter_id", "treasure_id", "log_time", "session_start"),
    *("user_sk", "scd_version", "city_id", "rain_id"),
)

_DIMENSION_KEYS = {
    "dim_day": "day_sk",
    "dim_treasure_type": "treasure_type_sk",
    "dim_rain": "rain_id",
    "dim_user": "user_sk",
}
STAR_RULES = [unique("fact_treasure_found.treasure_found_id")] + [
    rule
    for dimension, key in _DIMENSION_KEYS.items()
    for rule in (
        unique(f"{dimension}.{key}"),
        not_null(f"fact_treasure_found.{key}"),
        foreign_key(f"fact_treasure_found.{key}", f"{dimension}.{key}"),
    )
]


def load_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    weather_loader: Callable[[], DataFrame] | None = None,
    *,
    untyped: bool = False,
) -> facts.FactLookups:
    """Update all dimensions concurrently and return the lookups for a fact load.

    `weather_loader` returns the hourly weather rows; by default they are parsed but not stored.
    `untyped` is passed through to `typed_treasures`.
    """

    def build_treasure_lookup() -> DataFrame:
        types = dimensions.load_types(warehouse)
        return materialize(dimensions.typed_treasures(sources, types, untyped=untyped))

    def build_rain_lookup() -> DataFrame:
        dimensions.load_rain(warehouse)
        hourly_weather = (
            weather_loader()
            if weather_loader
            else get_latest_hourly_rows(sources.read("weather_response"))
        )
        return materialize(build_monthly_rain_masks(hourly_weather), dense=True)

    lookups = run_concurrently(
        sources.spark,
        lambda: users.load_users(sources, warehouse, stepwise=False),
        build_treasure_lookup,
        lambda: dimensions.load_days(sources.finds(), warehouse),
        build_rain_lookup,
    )
    dependents.rekey_user_facts(warehouse)
    return facts.FactLookups(*lookups)


@temporary_stages()
def build_star(sources: Sources, warehouse: Warehouse, load_time: datetime) -> None:
    """Load dimensions and weather, then the fact table, and raise on key constraint violations."""
    lookups = load_dimensions(
        sources, warehouse, lambda: load_hours(sources, warehouse)
    )
    facts.load_facts(sources.finds(), lookups, warehouse, load_time)
    check_keys(warehouse)


def build_reloadable_star(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Build the star schema and return finds that `load_matched` can reload under other limits.

    A find's user version, treasure and rain do not depend on the calendar or treasure types. They
    are materialized so that the three large joins run only once across both loads.
    """
    lookups = load_dimensions(
        sources, warehouse, lambda: load_hours(sources, warehouse), untyped=True
    )
    matched = lookups.resolve(sources.finds()).select(
        *_MATCHED_COLUMNS, *dimensions.TYPE_DOMAINS
    )
    matched = materialize(matched, dense=True)
    load_matched(matched, warehouse, load_time)
    check_keys(warehouse)
    return matched


def load_matched(matched: DataFrame, warehouse: Warehouse, load_time: datetime) -> None:
    """Validate matched finds against the stored types and calendar; overwrite facts and rejects."""
    types = dimensions.load_types(warehouse)
    days = warehouse.read(dimensions.DIM_DAY)
    finds = matched.withColumn(
        "user_id", F.when(F.isnotnull("user_sk"), F.col("hunter_id"))
    )
    finds = finds.join(F.broadcast(types), list(dimensions.TYPE_DOMAINS), "left")
    facts.store_facts(facts.validate_logs(finds, days), days, warehouse, load_time)


def has_star(warehouse: Warehouse) -> bool:
    """Return whether all star schema tables exist in the warehouse."""
    return all(map(warehouse.holds, STAR_TABLES))


def ensure_star(sources: Sources, warehouse: Warehouse, load_time: datetime) -> None:
    """Build the star schema if any table is missing; otherwise the sources are not read."""
    if not has_star(warehouse):
        build_star(sources, warehouse, load_time)


def check_keys(warehouse: Warehouse) -> None:
    """Raise if the stored star schema violates a primary or foreign key constraint."""
    specs = {spec.name: spec for spec in STAR_TABLES}
    enforce(lambda name: warehouse.table(specs[name]).read(), STAR_RULES)


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each star schema table."""
    counts = [
        warehouse.table(spec)
        .read()
        .agg(F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
        for spec in STAR_TABLES
    ]
    return reduce(DataFrame.union, counts)
