"""Interchangeable readers that give reports finds, or their aggregates, by dimension attribute.

`LiveStar` and `StoredStar` join only the dimensions that provide a requested column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.measures import merge_aggregates, exact_sum
from starloom.operators.numbering import number_rows
from starloom.plans.hunts.dimensions import DIM_DAY, DIM_RAIN, DIM_TREASURE_TYPE
from starloom.plans.hunts.facts import FACT_ORDER, FACT_TREASURE_FOUND, FactLookups
from starloom.plans.hunts.users import DIM_USER, USER_ATTRIBUTES
from starloom.session import run_concurrently
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


class TotalsProvider(Protocol):
    def totals(self, *group_by: str, sums: Sequence[str] = ()) -> DataFrame:
        """Return `found_count` and the exact sum of each `sums` column, grouped by `group_by`."""


class Star(TotalsProvider, Protocol):
    def finds(self, *columns: str) -> DataFrame:
        """Return one row per fact with the requested fact and dimension columns."""

    def totals(self, *group_by: str, sums: Sequence[str] = ()) -> DataFrame:
        sum_exprs = (exact_sum(column).alias(column) for column in sums)
        return (
            self.finds(*group_by, *sums)
            .groupBy(*group_by)
            .agg(F.count("*").alias("found_count"), *sum_exprs)
        )


@dataclass(frozen=True)
class LiveStar(Star):
    """A star schema view over the operational tables that can be queried without a load."""

    sources: Sources

    def finds(self, *columns: str) -> DataFrame:
        facts = FactLookups.from_sources(self.sources, *columns).facts(
            self.sources.finds()
        )
        if "treasure_found_id" in columns:
            projected = facts.select(
                *sorted({*columns, *FACT_ORDER} - {"treasure_found_id"})
            )
            facts = number_rows(projected, FACT_ORDER, "treasure_found_id")
        return facts.select(*columns)


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema backed by the warehouse tables written by `build_star`."""

    warehouse: Warehouse

    def finds(self, *columns: str) -> DataFrame:
        joined = facts = self.warehouse.read(FACT_TREASURE_FOUND).drop("day_sk")
        required_dim_columns = set(columns) - set(facts.drop("date").columns)
        # Include the partition column in the join key so date filters can prune monthly partitions.
        days = self.warehouse.read(DIM_DAY).withColumn(
            "session_month", month_start("date")
        )
        broadcast_dimensions = [
            (days, ["date", "session_month"]),
            (self.warehouse.read(DIM_TREASURE_TYPE), ["treasure_type_sk"]),
            (self.warehouse.read(DIM_RAIN), ["rain_id"]),
        ]
        for dimension, join_keys in broadcast_dimensions:
            if required_dim_columns & set(dimension.columns):
                joined = joined.join(F.broadcast(dimension), join_keys)
        if user_attributes := sorted(required_dim_columns & USER_ATTRIBUTES):
            users = self.warehouse.read(DIM_USER).select("user_sk", *user_attributes)
            hot_keys = find_hot_keys(facts, "user_sk", users)
            joined = lookup(
                joined,
                users,
                "user_sk",
                "inner",
                spread_by="treasure_found_id",
                hot=hot_keys,
            )
        return joined.select(*columns)


class PreaggregatedStar(TotalsProvider):
    """Aggregates for the standard reports, computed in two scans of the stored fact table.

    Facts are pre-aggregated by day and by user version before those dimensions are joined. This
    avoids join skew: each user version contributes only one row per visibility.
    """

    def __init__(self, warehouse: Warehouse):
        star = StoredStar(warehouse)

        def aggregate_by_day() -> DataFrame:
            grain = "date", "difficulty", "terrain", "rain_id", "rain_category"
            aggregates = star.totals(*grain, sums=["duration", "treasure_found_id"])
            return materialize(aggregates.join(warehouse.read(DIM_DAY), "date"))

        def aggregate_by_user() -> DataFrame:
            users = warehouse.read(DIM_USER).select(
                "user_sk", "address", "experience_level"
            )
            aggregates = star.totals("user_sk", "visibility", sums=["duration", "size"])
            return materialize(aggregates.join(users, "user_sk"))

        self._per_day, self._per_user = run_concurrently(
            warehouse.spark, aggregate_by_day, aggregate_by_user
        )

    def totals(self, *group_by: str, sums: Sequence[str] = ()) -> DataFrame:
        aggregates = (
            self._per_day if USER_ATTRIBUTES.isdisjoint(group_by) else self._per_user
        )
        return merge_aggregates(
            aggregates, group_by, dict.fromkeys(["found_count", *sums], F.sum)
        )
