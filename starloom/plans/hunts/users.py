"""User profiles and the two SCD Type 2 user dimensions loaded from successive extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.labels import FIRST_TIER, experience_level, format_yes_no
from starloom.functions.text import full_address
from starloom.operators.loads import Backlog, LoadSchedule, load_time_literals
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.rows import last_per_key
from starloom.operators.scd import VERSION_COLUMNS, Scd2
from starloom.plans.hunts.tally import LogCountCache, logs_per_load
from starloom.sources.operational import Sources
from starloom.sources.scratch import temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

# A name or tier change alone creates no new version; it is picked up with the next tracked change.
USER_VERSIONING = Scd2("user_id", ("address", "is_dedicator"), "user_sk", "first_start")
USER_ATTRIBUTES = {
    "first_name",
    "last_name",
    "address",
    "experience_level",
    "is_dedicator",
}
DIM_USER = USER_VERSIONING.table_spec(
    "dim_user",
    """user_sk bigint, user_id binary, first_name string, last_name string, address string,
    experience_level string, is_dedicator string""",
)

SNAPSHOT_VERSIONING = Scd2("user_id", ("extracted_at",), first_start="first_start")
DIM_USER_SNAPSHOT = SNAPSHOT_VERSIONING.table_spec(
    "dim_user_snapshot",
    """user_id binary, first_name string, last_name string, number string, street string,
    city string, country string, experience_level string, is_dedicator int""",
)
# Both dimensions ignore extract rows for these users.
ERASED_USERS = TableSpec("erased_users", "user_id binary")


def with_address(
    users: DataFrame, sources: Sources, *, is_scan: bool = False
) -> DataFrame:
    """Add `city_name`, `country_code`, `country_name` and `address`, keeping users without a city.

    Hot city keys are detected from `users` if it is a plain table scan (`is_scan`), and from the
    full user table otherwise.
    """
    countries = sources.read("country").select(
        F.col("code").alias("country_code"), F.col("name").alias("country_name")
    )
    cities = sources.read("city").select("city_id", "city_name", "country_code")
    locations = lookup(cities, countries, "country_code", spread_by="city_id")
    hot_keys = find_hot_keys(
        users if is_scan else sources.read("user_table"), "city_id", locations
    )
    users_with_location = lookup(
        users, locations, "city_id", spread_by="user_id", hot=hot_keys
    )
    address = full_address("number", "street", "city_name", "country_name")
    return users_with_location.withColumn("address", address)


def latest_users(sources: Sources, *columns: str) -> DataFrame:
    """Return each user's ID and the given columns from their latest extract."""
    users = sources.read("user_table").select("user_id", "extracted_at", *columns)
    return last_per_key(users, ["user_id"], "extracted_at")


def found_totals_per_user(sources: Sources) -> DataFrame:
    """Return `found_count` and `first_find` for each `user_id` with at least one find."""
    return (
        sources.finds()
        .groupBy(F.col("hunter_id").alias("user_id"))
        .agg(F.count("*").alias("found_count"), F.min("log_time").alias("first_find"))
    )


def _treasure_counts_per_owner(sources: Sources) -> DataFrame:
    by_owner = sources.read("treasure").groupBy(F.col("owner_id").alias("user_id"))
    return by_owner.agg(F.count("*").alias("owned_count"))


def build_profiles(sources: Sources, *, legacy: bool = False) -> DataFrame:
    """Build user profiles with address, find count, tier and a treasure ownership flag.

    `legacy` reproduces an extract that joined finds to owned treasures before counting: the join
    fan-out multiplies an owner's finds by their treasure count, and users without finds are dropped.
    """
    users = latest_users(
        sources, "first_name", "last_name", "number", "street", "city_id"
    )
    users = users.join(
        found_totals_per_user(sources), "user_id", "inner" if legacy else "left"
    )
    users = users.join(_treasure_counts_per_owner(sources), "user_id", "left")
    found_count = F.coalesce("found_count", F.lit(0))
    if legacy:
        found_count *= F.coalesce("owned_count", F.lit(1))
    return with_address(users, sources).select(
        "user_id",
        "first_name",
        "last_name",
        "address",
        found_count.alias("found_count"),
        "first_find",
        experience_level(found_count).alias("experience_level"),
        format_yes_no(F.col("owned_count") > 0).alias("is_dedicator"),
    )


def _extracts_with_activity(
    sources: Sources, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Enrich user extracts with address, ownership and running totals of `logs_per_load`."""
    cumulative_window = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_first("extracted_at")
    )
    running_totals = {
        "log_count": F.sum("log_count").over(cumulative_window),
        "first_log": F.min("first_log").over(cumulative_window),
        "is_owner": F.max("owned_count").over(cumulative_window).isNotNull(),
    }
    return (
        with_address(users, sources, is_scan=True)
        .withColumn("is_user", F.lit(True))
        .unionByName(activity, allowMissingColumns=True)
        .unionByName(_treasure_counts_per_owner(sources), allowMissingColumns=True)
        .withColumns(running_totals)
        .filter("is_user")
    )


def _dimension_extracts(
    extracts: DataFrame, initial_load_times: Sequence[datetime]
) -> DataFrame:
    """Build a dimension row per user and load from the activity-enriched extracts.

    The initial load has no history. It records every user as a beginner with no treasures, valid
    from their first find; later loads update these attributes.
    """
    is_initial = F.col("extracted_at").isin(load_time_literals(*initial_load_times))
    tier = F.when(is_initial, FIRST_TIER).otherwise(
        experience_level(F.col("log_count"))
    )
    return extracts.select(
        "user_id",
        "extracted_at",
        "first_name",
        "last_name",
        "address",
        tier.alias("experience_level"),
        format_yes_no(F.col("is_owner") & ~is_initial).alias("is_dedicator"),
        F.coalesce(F.when(is_initial, F.col("first_log")), "extracted_at").alias(
            "first_start"
        ),
    )


def user_versions(sources: Sources, *attributes: str) -> DataFrame:
    """Return the versions `load_users` would store, with `attributes` and no surrogate key.

    The log is only read if `experience_level` is requested. Otherwise a user's first version starts
    at its extract time instead of their first find, which does not affect `valid_at`.
    """
    users = sources.read("user_table")
    finds = sources.finds().filter(F.lit("experience_level" in attributes))
    schedule = LoadSchedule(users)
    extracts = _extracts_with_activity(sources, users, logs_per_load(finds, schedule))
    versions = USER_VERSIONING.versions(
        _dimension_extracts(extracts, schedule.earliest[:1])
    )
    return versions.select("user_id", *attributes, *VERSION_COLUMNS)


@temporary_stages()
def load_users(
    sources: Sources,
    warehouse: Warehouse,
    *,
    initial_only: bool = False,
    stepwise: bool = True,
) -> DataFrame:
    """Merge unprocessed rows, or only the initial extract, into `dim_user`; see `Scd2`.

    The second load creates a `LogCountCache` of each user's finds. Subsequent loads read only the
    finds since the previous load.
    """
    table = warehouse.table(DIM_USER)
    backlog = Backlog(table, sources.read("user_table"))
    if initial_only:
        backlog.pending = [
            load_time for load_time in backlog.pending if load_time == backlog.first
        ]

    def build_extracts(load_times: Sequence[datetime]) -> DataFrame:
        users = backlog.rows_of(load_times)
        schedule = LoadSchedule(users, load_times)
        if table.is_loaded():
            activity = LogCountCache(table, sources.finds()).advance(
                schedule, load_times
            )
        else:
            activity = logs_per_load(sources.finds(), schedule)
        extracts = _extracts_with_activity(sources, users, activity)
        return _dimension_extracts(extracts, [backlog.first])

    erased_users = _read_erased_users(warehouse)
    return USER_VERSIONING.catch_up(
        table, backlog, build_extracts, stepwise=stepwise, frozen=erased_users
    )


@temporary_stages()
def load_user_snapshots(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Add a version for every unprocessed extract row, with tiers based on logs of all types.

    Each load reads its own extract, the active versions and the logs since the previous load, then
    appends the versions it closes to the history as a new partition.
    """
    table = warehouse.table(DIM_USER_SNAPSHOT)
    backlog = Backlog(table, sources.read("user_table"))
    count_cache = LogCountCache(table, sources.read("treasure_log"))

    def build_extracts(load_times: Sequence[datetime]) -> DataFrame:
        users = backlog.rows_of(load_times)
        activity = count_cache.advance(LoadSchedule(users, load_times), load_times)
        return _extracts_with_activity(sources, users, activity).select(
            "user_id",
            "extracted_at",
            "first_name",
            "last_name",
            "number",
            "street",
            F.col("city_name").alias("city"),
            F.col("country_name").alias("country"),
            experience_level(F.col("log_count")).alias("experience_level"),
            F.col("is_owner").cast("int").alias("is_dedicator"),
            F.coalesce("first_log", "extracted_at").alias("first_start"),
        )

    return SNAPSHOT_VERSIONING.catch_up(
        table, backlog, build_extracts, frozen=_read_erased_users(warehouse)
    )


def _read_erased_users(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.read(ERASED_USERS) if warehouse.holds(ERASED_USERS) else None


def current_versions(versions: DataFrame, sources: Sources) -> DataFrame:
    """Return each user's active version with their tier recomputed from the current find count."""
    current_level = experience_level(F.col("found_count"))
    return (
        versions.filter("scd_active")
        .join(found_totals_per_user(sources), "user_id", "left")
        .select(
            "user_id",
            "scd_version",
            "scd_start",
            "address",
            "experience_level",
            current_level.alias("current_level"),
            (current_level != F.col("experience_level")).alias("is_stale"),
        )
    )
