"""Dimension lookups for treasure logs, and the full load of the finds fact table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import duration_seconds, local_time, month_start
from starloom.functions.labels import NO_RAIN, UNKNOWN_WEATHER
from starloom.operators.lookup import (
    HotKeys,
    hot_keys_of_sample,
    is_broadcastable,
    sample_keys,
    lookup,
)
from starloom.operators.numbering import number_rows
from starloom.operators.rows import filter_not_null
from starloom.operators.scd import valid_at
from starloom.plans.hunts import dimensions
from starloom.plans.hunts.users import USER_ATTRIBUTES, user_versions
from starloom.plans.weather.hours import get_latest_hourly_rows
from starloom.plans.weather.rain import (
    DRY_ID,
    UNKNOWN_ID,
    hot_city_months,
    build_monthly_rain_masks,
    with_rain_category,
)
from starloom.session import run_concurrently
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse

# Sort order for assigning fact surrogate keys.
FACT_ORDER = ("log_time", "log_id")
# Rejection reasons in order of precedence, each mapped to the column that must not be null.
_REQUIRED_COLUMNS = {
    "user": "user_id",
    "treasure_type": "treasure_type_sk",
    "day": "day_sk",
    "log_time": "log_time",
}

FACT_WRITE_OPTIONS = (("compression", "zstd"),)
# `city_id` and `log_time` are kept so that the rain key can be restated without the sources, and
# `date` because `day_sk` goes stale if the calendar is extended before the next reload.
FACT_TREASURE_FOUND = TableSpec(
    "fact_treasure_found",
    """treasure_found_id bigint, log_id binary, user_sk bigint, user_id binary, scd_version int,
    treasure_type_sk bigint, day_sk bigint, rain_id bigint, duration bigint,
    creation_date timestamp_ntz, constant int, city_id binary, log_time timestamp_ntz,
    date date, session_month date""",
    key=("log_id",),
    partition_by="session_month",
    file_options=FACT_WRITE_OPTIONS,
)
WORKING_COLUMNS = ("city_id", "log_time", "date", "session_month")
REJECTED_FINDS = TableSpec(
    "rejected_finds",
    "log_id binary, hunter_id binary, treasure_id binary, reason string",
)


@dataclass(frozen=True)
class FactLookups:
    """Lookup tables used to build fact rows from logs.

    `users` has one row per `user_id` or per SCD2 version, `treasures` comes from `typed_treasures`,
    `days` is the date dimension, and the optional `rain` comes from `build_monthly_rain_masks`.
    """

    users: DataFrame
    treasures: DataFrame
    days: DataFrame
    rain: DataFrame | None = None

    @classmethod
    def from_sources(cls, sources: Sources, *columns: str) -> FactLookups:
        """Build the lookups concurrently from the operational tables.

        User versions and rain never reject a log, so they are built only if `columns` requires
        them. The lookups are materialized so Spark knows their size and can avoid shuffling logs.
        """

        def build_users() -> DataFrame:
            attributes = sorted(USER_ATTRIBUTES.intersection(columns))
            if attributes or "scd_version" in columns:
                return materialize(user_versions(sources, *attributes))
            return _known_users(sources)

        def build_treasures() -> DataFrame:
            types = dimensions.treasure_types(sources.spark)
            return materialize(dimensions.typed_treasures(sources, types))

        def build_rain() -> DataFrame | None:
            if {"rain_id", "rain_category"}.isdisjoint(columns):
                return None
            return materialize(
                build_monthly_rain_masks(
                    get_latest_hourly_rows(sources.read("weather_response"))
                )
            )

        build_days = partial(dimensions.hunt_days, sources)
        return cls(
            *run_concurrently(
                sources.spark, build_users, build_treasures, build_days, build_rain
            )
        )

    @classmethod
    def for_warehouse(
        cls, sources: Sources, warehouse: Warehouse, finds: DataFrame
    ) -> FactLookups:
        """Build the lookups needed for validation, using the warehouse's types and date dimension.

        The date dimension is first extended to cover `finds`.
        """
        types = dimensions.current_types(warehouse)
        lookups = run_concurrently(
            sources.spark,
            lambda: _known_users(sources),
            lambda: materialize(dimensions.typed_treasures(sources, types)),
            lambda: dimensions.load_days(finds, warehouse),
        )
        return cls(*lookups)

    def resolve(
        self,
        logs: DataFrame,
        *,
        every_version: bool = False,
        stored: Collection[str] = (),
    ) -> DataFrame:
        """Join logs to all lookups, and add `duration` and a rejection `reason`.

        `reason` names the first failed lookup and is null for valid rows. Each log joins to the
        user version valid at its `log_time`, or to all versions if `every_version` is set.

        Loads pass their fact table's columns as `stored`. Other log columns are then nulled out in
        valid rows, which reduces the data that is shuffled and materialized.
        """
        is_point_in_time = "scd_version" in self.users.columns and not every_version
        hot_hunters, hot_treasures, hot_months = self._hot_keys(logs)
        # A streaming micro-batch has no input files, so it cannot be salted by file position.
        salt_cols = () if logs.inputFiles() else ("log_id",)
        hunter = F.col("hunter_id")
        if stored and (unmatched_hunters := self._few_strangers(logs)) is not None:
            df = lookup(logs, unmatched_hunters, "hunter_id", hot={})
            df = df.withColumn("user_id", F.when(F.isnull("_unknown"), hunter)).drop(
                "_unknown"
            )
        else:
            df = lookup(
                logs,
                self.users.withColumn("hunter_id", F.col("user_id")),
                "hunter_id",
                spread_by=salt_cols,
                where=valid_at(F.col("log_time")) if is_point_in_time else None,
                hot=hot_hunters,
            )
        # A matched `hunter_id` duplicates `user_id`, so null it out to shrink the next shuffle.
        df = df.withColumn("hunter_id", F.when(F.isnull("user_id"), hunter))
        df = lookup(
            df, self.treasures, "treasure_id", spread_by=salt_cols, hot=hot_treasures
        )
        df = validate_logs(
            df.withColumn("hunter_id", F.coalesce("user_id", hunter)), self.days
        )
        if stored:
            required = {
                *stored,
                *(() if self.rain is None else ["log_time", *salt_cols]),
            }
            df = _null_unless_rejected(
                df, [name for name in logs.columns if name not in required]
            )
        if self.rain is not None:
            df = with_rain_category(df, self.rain, hot_months, salt_cols)
        return df.withColumn("session_month", month_start("date"))

    def facts(self, logs: DataFrame, *, every_version: bool = False) -> DataFrame:
        """Resolve the logs and return only the rows that pass validation."""
        return filter_not_null(
            self.resolve(logs, every_version=every_version), *_REQUIRED_COLUMNS.values()
        )

    def _few_strangers(self, logs: DataFrame) -> DataFrame | None:
        """Return hunter IDs with no matching user if joining to them avoids a shuffle, else None.

        This applies when `users` contains only IDs and is too large to broadcast, while the
        unmatched IDs are small enough. The check itself shuffles only distinct IDs.
        """
        if (
            self.users.columns != ["user_id"]
            or is_broadcastable(self.users)
            or is_broadcastable(logs)
        ):
            return None
        hunter_ids = logs.select("hunter_id").distinct()
        unmatched_ids = hunter_ids.join(
            self.users.toDF("hunter_id"), "hunter_id", "left_anti"
        )
        unmatched_hunters = materialize(
            unmatched_ids.withColumn("_unknown", F.lit(True))
        )
        return unmatched_hunters if is_broadcastable(unmatched_hunters) else None

    def _hot_keys(self, logs: DataFrame) -> list[HotKeys]:
        """Detect skewed hunter, treasure and city-month keys from a sample taken in one scan."""
        tables = self.users, self.treasures, self.rain
        needs_shuffle = [
            table is not None and not is_broadcastable(table) for table in tables
        ]
        if not any(needs_shuffle) or is_broadcastable(logs):
            return [{}, {}, {}]
        sample = materialize(
            sample_keys(logs.select("hunter_id", "treasure_id", "log_time"))
        )
        detectors = (
            partial(hot_keys_of_sample, sample, "hunter_id"),
            partial(hot_keys_of_sample, sample, "treasure_id"),
            partial(hot_city_months, sample, self.treasures),
        )
        tasks = (
            detector if needed else dict
            for detector, needed in zip(detectors, needs_shuffle)
        )
        return run_concurrently(logs.sparkSession, *tasks)


def _known_users(sources: Sources) -> DataFrame:
    return materialize(sources.read("user_table").select("user_id").distinct())


def validate_logs(logs: DataFrame, days: DataFrame) -> DataFrame:
    """Add date columns, `duration` and `reason` to logs already joined to users and types."""
    dated_logs = logs.withColumn("date", F.to_date("session_start"))
    return lookup(dated_logs, F.broadcast(days), "date", hot={}).withColumns(
        {
            "duration": duration_seconds(F.col("session_start"), F.col("log_time")),
            "reason": F.coalesce(
                *(
                    F.when(F.isnull(c), reason)
                    for reason, c in _REQUIRED_COLUMNS.items()
                )
            ),
        }
    )


def _null_unless_rejected(resolved: DataFrame, columns: Collection[str]) -> DataFrame:
    return resolved.withColumns(
        {c: F.when(F.isnotnull("reason"), F.col(c)) for c in columns}
    )


def load_facts(
    finds: DataFrame, lookups: FactLookups, warehouse: Warehouse, load_time: datetime
) -> None:
    """Overwrite the fact and reject tables, resolving the finds once for both."""
    resolved = lookups.resolve(
        finds, stored=warehouse.table(FACT_TREASURE_FOUND).columns
    )
    store_facts(resolved, lookups.days, warehouse, load_time)


def store_facts(
    resolved: DataFrame, days: DataFrame, warehouse: Warehouse, load_time: datetime
) -> None:
    """Overwrite the fact and reject tables with the resolved finds.

    Rejects sort last, so fact IDs run from 1 to n. Columns derived from the date are dropped
    before the sort and added back when the facts are written.
    """
    facts = warehouse.table(FACT_TREASURE_FOUND)
    rejects = warehouse.table(REJECTED_FINDS)
    output_columns = [
        name for name in resolved.columns if name in facts.columns + rejects.columns
    ]
    pruned = resolved.select(*output_columns).drop("day_sk", "session_month")
    pruned = _null_unless_rejected(pruned, ["hunter_id", "treasure_id"])
    is_rejected = F.isnotnull("reason")
    numbered = number_rows(
        pruned, [is_rejected, *FACT_ORDER], "treasure_found_id", dense=True
    )
    valid_rows = numbered.filter(~is_rejected).withColumn(
        "session_month", month_start("date")
    )
    valid_rows = valid_rows.join(F.broadcast(days.select("date", "day_sk")), "date")
    audit_columns = {"creation_date": local_time(load_time), "constant": F.lit(1)}
    run_concurrently(
        warehouse.spark,
        lambda: facts.replace(valid_rows.withColumns(audit_columns)),
        lambda: rejects.replace(numbered.filter(is_rejected)),
    )


def legacy_facts(sources: Sources) -> DataFrame:
    """Reproduce the facts of the legacy row-by-row load, for migration reconciliation.

    That load accepted logs of any type and wrote one row per user version. Its rain lookup matched
    only logs in hour 0, and assigned them all the first category whose name appears among the
    weather labels, which `With Rain` never does.
    """
    hourly_weather = get_latest_hourly_rows(sources.read("weather_response"))

    def has_label(label: str) -> bool:
        return not hourly_weather.filter(F.col("weather_type") == label).isEmpty()

    rain_id = (
        DRY_ID
        if has_label(NO_RAIN)
        else UNKNOWN_ID if has_label(UNKNOWN_WEATHER) else None
    )
    logs = sources.read("treasure_log").filter(F.hour("log_time") == 0)
    facts = FactLookups.from_sources(sources, "scd_version").facts(
        logs, every_version=True
    )
    return facts.withColumn("rain_id", F.lit(rain_id).cast("bigint")).filter(
        "rain_id IS NOT NULL"
    )
