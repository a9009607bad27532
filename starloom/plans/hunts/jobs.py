"""Job entry points for the treasure-hunt star schema.

Reports read the star schema that `hunt_warehouse_build` wrote to `warehouse_dir`. If no directory
is given, they query the operational tables directly and return the same result.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import first_per_key, with_hex_ids
from starloom.operators.scd import current_rows
from starloom.plans.hunts import (
    build,
    dependents,
    dimensions,
    erasure,
    facts,
    reports,
    upkeep,
    users,
)
from starloom.plans.hunts.facts import FactLookups
from starloom.plans.hunts.parking import DeferredRetryLoad
from starloom.plans.hunts.rebuild import rebuild_star
from starloom.plans.hunts.star import LiveStar, Star, StoredStar, PreaggregatedStar
from starloom.plans.weather.hours import (
    REQUEST_KEY,
    get_latest_hourly_rows,
    explode_hourly_rows,
)
from starloom.plans.weather.rain import build_monthly_rain_masks
from starloom.session import run_concurrently
from starloom.sources.intake import reset_incremental_load
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Warehouse

# Scheduled runs pass their own load time. The fixed default keeps other runs reproducible.
DEFAULT_LOAD_TIME = datetime(2024, 4, 1)
# By default, a rebuild accepts treasures with up to ten stages.
WIDER_DOMAINS = {"size": range(1, 11)}


def _get_star(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> Star:
    if warehouse_dir:
        return StoredStar(Warehouse(spark, warehouse_dir))
    return LiveStar(Sources(spark, data_dir))


def hunt_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Build the star schema, or resume an interrupted build, and return row counts per table.

    Each run merges new user rows, extends the date dimension, and reloads the weather and fact
    tables. Run `dim_day` or `dim_treasure_type` first to customize the date range or types.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_star(Sources(spark, data_dir), warehouse, load_time)
    return build.row_counts(warehouse)


def hunt_warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2040, 1, 1),
    domains: Mapping[str, range] = WIDER_DOMAINS,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Rebuild the star schema with a new date range and type domains, flagging recovered finds.

    The star schema is built first if missing. Its users and weather are preserved, and existing
    facts outside the new ranges are rejected. Unspecified domains use their defaults. Facts
    appended by other loads are re-keyed to the new treasure types.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reloaded = rebuild_star(sources, warehouse, first_day, last_day, domains, load_time)
    keys = (
        "treasure_found_id",
        "log_id",
        "scd_version",
        "treasure_type_sk",
        "day_sk",
        "rain_id",
    )
    return with_hex_ids(reloaded.select(*keys, "duration", "recovered"))


def stored_star_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run all eleven business reports on the stored star schema, returning one row per metric.

    The star schema is built first if missing; otherwise `data_dir` is not read.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build.ensure_star(Sources(spark, data_dir), warehouse, load_time)
    return reports.standing_reports(PreaggregatedStar(warehouse))


def dim_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the date dimension, from the earliest find through 2100-01-01.

    `first_day` sets an earlier start and `last_day` overrides the end; later loads preserve both.
    """
    finds = Sources(spark, data_dir).finds()
    return dimensions.load_days(
        finds, Warehouse(spark, warehouse_dir), first_day, last_day
    )


def dim_treasure_type(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    domains: Mapping[str, range] | None = None,
) -> DataFrame:
    """Load the treasure types and their summary, and count the treasures of each type.

    `domains` overrides the defaults for a new warehouse, for example {"size": [1, 9]}.
    """
    types = dimensions.load_types(Warehouse(spark, warehouse_dir), domains).drop(
        "type_edition"
    )
    treasures = dimensions.typed_treasures(Sources(spark, data_dir), types)
    counts = treasures.groupBy("treasure_type_sk").agg(
        F.count("*").alias("treasure_count")
    )
    return types.join(counts, "treasure_type_sk", "left").fillna({"treasure_count": 0})


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest address, find count, experience level and treasure owner flag."""
    return with_hex_ids(users.build_profiles(Sources(spark, data_dir)))


def user_profile_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles with the legacy extract's inflated counts, for migration reconciliation."""
    legacy = users.build_profiles(Sources(spark, data_dir), legacy=True)
    return with_hex_ids(legacy.drop("first_name", "last_name"))


def dim_user_initial(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Populate an empty user dimension from the earliest extract."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    versions = users.load_users(sources, warehouse, initial_only=True)
    dependents.rekey_user_facts(warehouse)
    return with_hex_ids(versions)


def dim_user_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed extracts into the SCD2 user dimension, tracking address and ownership.

    Extracts may arrive out of order. Stored facts are re-keyed to match the updated versions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    versions = users.load_users(Sources(spark, data_dir), warehouse)
    dependents.rekey_user_facts(warehouse)
    return with_hex_ids(versions)


def dim_user_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the user snapshot dimension, with one version per extract even if nothing changed."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return with_hex_ids(users.load_user_snapshots(sources, warehouse))


def latest_version(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each user's current version, flagged if its experience level lags their find count.

    If `warehouse_dir` contains the user dimension, only its current versions are read.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.holds(users.DIM_USER):
        versions = current_rows(warehouse.table(users.DIM_USER))
    else:
        versions = users.user_versions(sources, "address", "experience_level")
    return with_hex_ids(users.current_versions(versions, sources))


def erase_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    user_ids: Collection[str] | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Erase users' names and addresses from all their versions, preserving keys and facts.

    `user_ids` are hex strings and default to all users missing from the latest extract. The star
    schema is built first if missing. Obsolete folders from earlier runs are not removed: they are
    listed in the `erasure_leftovers` table and must be deleted to complete the erasure.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if user_ids is None:
        users_to_erase = erasure.find_deleted_users(sources.read("user_table"))
    else:
        ids = pa.array(map(bytes.fromhex, user_ids), pa.binary())
        users_to_erase = spark.createDataFrame(pa.table({"user_id": ids}))
    build.ensure_star(sources, warehouse, load_time)
    erasure.erase(warehouse, users_to_erase)
    return with_hex_ids(erasure.versions_after_erasure(warehouse))


@temporary_stages()
def fact_treasure_found(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Update the dimensions and fully reload the finds fact table."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = build.load_dimensions(sources, warehouse)
    facts.load_facts(sources.finds(), lookups, warehouse, load_time)
    stored_facts = warehouse.read(facts.FACT_TREASURE_FOUND)
    return with_hex_ids(stored_facts.drop(*facts.WORKING_COLUMNS))


def fact_treasure_found_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy load's facts, one per user version, for migration reconciliation."""
    legacy = facts.legacy_facts(Sources(spark, data_dir)).select(
        "log_id",
        "user_id",
        "scd_version",
        "treasure_type_sk",
        "day_sk",
        "rain_id",
        "duration",
    )
    return with_hex_ids(legacy)


@temporary_stages()
def rejected_finds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the finds that fail validation, each with its first failed lookup as the reason."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = FactLookups.for_warehouse(sources, warehouse, sources.finds())
    rejected = lookups.resolve(sources.finds()).dropna(subset="reason")
    return with_hex_ids(warehouse.replace(facts.REJECTED_FINDS, rejected))


def retry_rejected_finds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load finds in monthly batches, deferring those whose user or date is not yet available.

    Returns every find with its arrival month, the `first_reason` it was deferred, and either its
    `loaded_month` and `date` or the `reason` it is still pending.
    """
    loader = DeferredRetryLoad(Warehouse(spark, warehouse_dir))
    loader.catch_up(Sources(spark, data_dir))
    return with_hex_ids(loader.outcomes())


@temporary_stages()
def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Append new finds in monthly batches; late-arriving logs never change existing fact IDs.

    `rebuild` truncates the fact table first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if rebuild:
        reset_incremental_load(warehouse.table(upkeep.FACT_BY_ARRIVAL))
    return with_hex_ids(upkeep.append_new_facts(Sources(spark, data_dir), warehouse))


@temporary_stages()
def fact_rain_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate the facts' rain keys from the latest weather responses, and return the changes.

    If the warehouse has no facts, they are first loaded using the earliest response per request.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    responses = sources.read("weather_response")
    has_star = warehouse.holds(facts.FACT_TREASURE_FOUND)
    fact_table = warehouse.table(
        facts.FACT_TREASURE_FOUND if has_star else upkeep.FACT_WEATHER
    )
    if not fact_table.is_loaded():
        initial_weather = explode_hourly_rows(
            first_per_key(responses, REQUEST_KEY, "fetched_at")
        )
        lookups, rain = run_concurrently(
            spark,
            lambda: FactLookups.from_sources(sources),
            lambda: materialize(build_monthly_rain_masks(initial_weather)),
        )
        fact_table.replace(replace(lookups, rain=rain).facts(sources.finds()))
    restatements = warehouse.table(upkeep.RAIN_RESTATEMENTS)
    upkeep.restate_rain(
        fact_table,
        build_monthly_rain_masks(get_latest_hourly_rows(responses)),
        restatements,
    )
    return with_hex_ids(restatements.read())


@temporary_stages()
def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Merge new finds, including late-arriving ones, into the stored daily summary.

    `rebuild` truncates the summary table first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if rebuild:
        reset_incremental_load(warehouse.table(upkeep.DAILY_SUMMARY))
    return upkeep.refresh_daily_summary(Sources(spark, data_dir), warehouse)


@temporary_stages()
def finds_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a cube of dashboard totals over difficulty, weekday, rain and experience level."""
    warehouse = Warehouse(spark, warehouse_dir)
    has_star = warehouse.holds(facts.FACT_TREASURE_FOUND)
    star = _get_star(spark, data_dir, warehouse_dir if has_star else None)
    return warehouse.replace(reports.FINDS_CUBE, reports.finds_cube(star))


def filter_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    difficulty: int = 0,
    terrain: int = 0,
    first_day: date = date(2023, 9, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Drill through to the fact rows for a given difficulty, terrain and date range.

    Reads the stored star schema, building it first if missing.
    """
    conditions = {
        "difficulty": difficulty,
        "terrain": terrain,
        "date": (first_day, last_day),
    }
    columns = ["log_id", "date", "size", "visibility", "duration"]
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.holds(facts.FACT_TREASURE_FOUND):
        fact_treasure_found(spark, data_dir, warehouse.root)
    return with_hex_ids(
        reports.drill_through(StoredStar(warehouse), conditions, columns)
    )


def finds_by_difficulty_weekday(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by treasure difficulty and weekday."""
    return reports.finds_by_difficulty_weekday(
        _get_star(spark, data_dir, warehouse_dir)
    )


def finds_by_date_parts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by day, weekday, month and season."""
    return reports.finds_by_date_parts(_get_star(spark, data_dir, warehouse_dir))


def finds_by_difficulty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by treasure difficulty."""
    return reports.finds_by(_get_star(spark, data_dir, warehouse_dir), "difficulty")


def finds_by_address(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by the hunter's address at the time of the find."""
    return reports.finds_by(_get_star(spark, data_dir, warehouse_dir), "address")


def finds_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by the hunter's country, parsed as the last word of their address."""
    return reports.finds_by_country(_get_star(spark, data_dir, warehouse_dir))


def finds_by_cache_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds by cache type (physical or virtual)."""
    return reports.finds_by_cache_type(_get_star(spark, data_dir, warehouse_dir))


def professional_finds_by_visibility(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report Professional hunters' finds by treasure visibility."""
    return reports.finds_by_visibility(
        _get_star(spark, data_dir, warehouse_dir), "Professional"
    )


def rainy_finds_by_difficulty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report finds in rainy weather by treasure difficulty."""
    return reports.rainy_finds_by_difficulty(_get_star(spark, data_dir, warehouse_dir))


def duration_by_experience(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report hunt duration by experience level."""
    return reports.duration_by(
        _get_star(spark, data_dir, warehouse_dir), "experience_level"
    )


def duration_by_rain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report hunt duration by rain category."""
    return reports.duration_by(
        _get_star(spark, data_dir, warehouse_dir), "rain_category"
    )


def stages_by_experience(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the number of stages in found treasures by the hunter's experience level."""
    return reports.stages_by_experience(_get_star(spark, data_dir, warehouse_dir))
