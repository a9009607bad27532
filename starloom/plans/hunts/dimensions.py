"""Small dimensions of the treasure-hunt star schema: date, treasure type and rain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import (
    build_calendar,
    build_junk_dimension,
    extend_calendar,
)
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.measures import sum_or_zero
from starloom.operators.rekeying import DimensionEditions
from starloom.plans.weather.rain import RAIN_CATEGORIES
from starloom.sources.inline import create_literal_df
from starloom.sources.operational import Sources
from starloom.sources.warehouse import TableSpec, Warehouse

# Default values of each treasure type attribute; `size` is the number of stages.
TYPE_DOMAINS = {
    "difficulty": range(0, 5),
    "terrain": range(0, 5),
    "size": range(1, 4),
    "visibility": range(0, 3),
}

DIM_DAY = TableSpec(
    "dim_day",
    """day_sk bigint, date date, day_of_month int, month int, year int, day_of_week int,
    day_of_year int, weekday string, month_name string, season string""",
)
DIM_TREASURE_TYPE = TableSpec(
    "dim_treasure_type",
    """treasure_type_sk bigint, difficulty int, terrain int, size int, visibility int,
    type_edition bigint""",
)
# Archive of the treasure types from every edition replaced by a rebuild.
PREVIOUS_TYPES = replace(DIM_TREASURE_TYPE, name="former_treasure_types")
TYPE_EDITIONS = DimensionEditions(
    "treasure_type_sk", "type_edition", tuple(TYPE_DOMAINS)
)
TREASURE_TYPE_SUMMARY = TableSpec(
    "treasure_type_summary",
    "difficulty int, terrain int, type_count bigint, total_visibility double",
)
DIM_RAIN = TableSpec("dim_rain", "rain_id bigint, rain_category string")


def hunt_days(sources: Sources) -> DataFrame:
    """Build the date dimension, starting on the date of the earliest find."""
    return build_calendar(sources.finds(), "log_time", "day_sk")


def treasure_types(
    spark: SparkSession, domains: Mapping[str, range] = TYPE_DOMAINS
) -> DataFrame:
    """Build the treasure type junk dimension, with a hash of the domains as `type_edition`."""
    types = build_junk_dimension(spark, domains, "treasure_type_sk")
    domain_values = {name: list(domain) for name, domain in domains.items()}
    return types.withColumn("type_edition", F.xxhash64(F.lit(repr(domain_values))))


def treasures_with_stage_stats(sources: Sources) -> DataFrame:
    """Return treasures with `size` and `visibility`, both null if the treasure has no stages.

    `size` counts all bridge rows, including duplicates and rows that reference an unknown stage.
    `visibility` is the maximum across the treasure's stages.
    """
    bridge = sources.read("treasure_stages")
    stages = sources.read("stage").select("stage_id", "visibility")
    stage_counts = bridge.groupBy("treasure_id", "stage_id").count()
    hot_keys = find_hot_keys(bridge, "stage_id", stages)
    joined = lookup(
        stage_counts, stages, "stage_id", spread_by="treasure_id", hot=hot_keys
    )
    stage_stats = joined.groupBy("treasure_id").agg(
        F.sum("count").try_cast("int").alias("size"),
        F.max("visibility").alias("visibility"),
    )
    return sources.read("treasure").join(stage_stats, "treasure_id", "left")


def typed_treasures(
    sources: Sources, types: DataFrame, *, untyped: bool = False
) -> DataFrame:
    """Join treasures to `types`, returning each treasure's ID, city and type columns.

    If `untyped` is set, unmatched treasures are kept with their own attributes and a null key.
    """
    how = "left" if untyped else "inner"
    joined = treasures_with_stage_stats(sources).join(
        F.broadcast(types), list(TYPE_DOMAINS), how
    )
    return joined.select("treasure_id", "city_id", *types.columns)


def load_days(
    finds: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the date dimension, or extend it back to the earliest find."""
    return extend_calendar(warehouse.table(DIM_DAY), finds, "log_time", start, end)


def current_types(warehouse: Warehouse) -> DataFrame:
    """Return the stored treasure types, loading the defaults if there are none yet."""
    return warehouse.fill_once(DIM_TREASURE_TYPE, treasure_types(warehouse.spark))


def load_types(
    warehouse: Warehouse, domains: Mapping[str, range] | None = None
) -> DataFrame:
    """Load the treasure types once, and refresh their summary by difficulty and terrain.

    `domains` overrides individual defaults. Facts reference the surrogate keys, so only a rebuild
    can change the stored types.
    """
    requested = treasure_types(warehouse.spark, resolve_domains(domains))
    types = warehouse.fill_once(DIM_TREASURE_TYPE, requested)
    if (
        domains
        and not (types.subtract(requested).union(requested.subtract(types))).isEmpty()
    ):
        raise ValueError(
            f"{warehouse.root} already has treasure types of other domains"
        )
    summary = types.groupBy("difficulty", "terrain").agg(
        F.count("*").alias("type_count"),
        sum_or_zero("visibility").alias("total_visibility"),
    )
    warehouse.table(TREASURE_TYPE_SUMMARY).replace(summary)
    return types


def replace_types(warehouse: Warehouse, types: DataFrame) -> None:
    """Overwrite the treasure types, archiving the previous edition for re-keying stored facts."""
    table = warehouse.table(DIM_TREASURE_TYPE)
    archive = warehouse.table(PREVIOUS_TYPES)
    archive.append(table.read().subtract(archive.read()))
    table.replace(types)


def resolve_domains(overrides: Mapping[str, range] | None) -> dict[str, range]:
    """Merge `overrides` into the four default domains, rejecting unknown domain names."""
    domains = {**TYPE_DOMAINS, **(overrides or {})}
    if len(domains) != len(TYPE_DOMAINS):
        raise ValueError(
            f"a treasure type has only the domains {', '.join(TYPE_DOMAINS)}"
        )
    return domains


def load_rain(warehouse: Warehouse) -> DataFrame:
    """Load the three rain categories unless they are already stored."""
    categories = create_literal_df(
        warehouse.spark, list(RAIN_CATEGORIES.items()), DIM_RAIN.schema
    )
    return warehouse.fill_once(DIM_RAIN, categories)
