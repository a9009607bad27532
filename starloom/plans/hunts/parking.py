"""Monthly loads that defer unresolved finds and retry them in every later run.

A run sees the logs and user extracts through its month. New files are read once and staged by
month, so a run resolves only its own finds and the deferred ones. It commits the fact table before
the deferred finds; if it fails in between, already loaded finds are deduplicated by `log_id`.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.membership import exclude_existing_keys
from starloom.plans.hunts import dimensions
from starloom.plans.hunts.dependents import FACT_BY_RUN, DEFERRED_FINDS, RETRIED_FACT
from starloom.plans.hunts.facts import FactLookups
from starloom.session import run_concurrently
from starloom.sources.inline import collect_batch_labels
from starloom.sources.intake import IncrementalBatch
from starloom.sources.operational import Sources, is_find
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

KNOWN_USERS = TableSpec("known_users", "user_id binary, run_month date")


class DeferredRetryLoad:
    """Load finds into a warehouse in monthly batches, retrying deferred rows in each batch."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.users, self.fact, self.parked = map(
            warehouse.table, (KNOWN_USERS, FACT_BY_RUN, DEFERRED_FINDS)
        )

    @temporary_stages()
    def catch_up(self, sources: Sources) -> None:
        """Run a batch for each new month that has logs or extracts, in chronological order.

        The last batch is rerun for late-arriving rows from completed months. It is also rerun when
        there is no new data, since a corrected treasure can resolve a deferred find.
        """
        RETRIED_FACT.follow_rebuilds(sources, self.warehouse)
        logs = IncrementalBatch(sources, "treasure_log", self.fact)
        extracts = IncrementalBatch(sources, "user_table", self.users)
        last_run = (
            [watermark.date()] if (watermark := self.parked.loaded_until()) else []
        )

        def get_run_month(timestamp: Column | str) -> Column:
            month = month_start(timestamp)
            return (F.greatest(month, F.lit(last_run[0])) if last_run else month).alias(
                "run_month"
            )

        types = dimensions.current_types(self.warehouse)
        arrivals = logs.new.select("received_at").union(
            extracts.new.select("extracted_at")
        )
        finds, users, treasures, months = run_concurrently(
            sources.spark,
            lambda: self._unseen_finds(logs.new, get_run_month("received_at")),
            lambda: self._unseen_users(
                extracts.new, get_run_month(F.min("extracted_at"))
            ),
            lambda: materialize(dimensions.typed_treasures(sources, types)),
            lambda: collect_batch_labels(
                arrivals.select(get_run_month("received_at")), "run_month"
            ),
        )
        user_months = collect_batch_labels(users, "run_month")
        run_months = set(months) - set(last_run) | {
            *user_months,
            *collect_batch_labels(finds, "run_month"),
        }
        deferred = self.parked.read()
        if last_run:
            recently_loaded = self.fact.read().filter(
                F.col("loaded_month") >= last_run[0]
            )
            deferred = exclude_existing_keys(deferred, recently_loaded, "log_id")
        for month in sorted(run_months) or last_run:
            in_batch = F.col("run_month") == month
            if month in user_months:
                self.users.append(users.filter(in_batch))
            self._run(
                month, finds.filter(in_batch).drop("run_month"), deferred, treasures
            )
            deferred = self.parked.read()
        if not self.fact.is_loaded():
            dimensions.load_days(finds, self.warehouse)
            self.fact.create()
        run_concurrently(sources.spark, logs.finish, extracts.finish)

    def outcomes(self) -> DataFrame:
        """Return each find's initial outcome, and when it was loaded or why it is deferred."""
        common_columns = "log_id", "seen_month", "first_reason"
        loaded = self.fact.read().select(*common_columns, "loaded_month", "date")
        deferred = self.parked.read().select(*common_columns, "reason")
        return loaded.unionByName(deferred, allowMissingColumns=True)

    def _unseen_finds(self, logs: DataFrame, run_month: Column) -> DataFrame:
        finds = logs.filter(is_find()).withColumn(
            "seen_month", month_start("received_at")
        )
        if self.fact.is_loaded():
            in_batch_months = F.col("seen_month").isin(
                collect_batch_labels(finds, "seen_month")
            )
            finds = exclude_existing_keys(
                finds, self.outcomes().filter(in_batch_months), "log_id"
            )
        columns = [name for name in self.parked.columns if name in finds.columns]
        return materialize(
            finds.select(*columns, run_month), partition_by="run_month", dense=True
        )

    def _unseen_users(self, extracts: DataFrame, run_month: Column) -> DataFrame:
        users = extracts.groupBy("user_id").agg(run_month)
        return materialize(
            users.join(self.users.read(), "user_id", "left_anti"), "run_month"
        )

    @temporary_stages()
    def _run(
        self,
        month: date,
        new_finds: DataFrame,
        deferred: DataFrame,
        treasures: DataFrame,
    ) -> None:
        users = self.users.read().filter(F.col("run_month") <= month).select("user_id")
        lookups = FactLookups(
            users, treasures, dimensions.load_days(new_finds, self.warehouse)
        )
        finds = deferred.drop("reason").unionByName(new_finds, allowMissingColumns=True)
        # Deferred finds always have a `first_reason`, so this sets it only for new finds.
        first_reason = F.coalesce("first_reason", "reason")
        audit_columns = {"first_reason": first_reason, "loaded_month": F.lit(month)}
        columns = dict.fromkeys(self.fact.columns + self.parked.columns)
        resolved = lookups.resolve(finds, stored=self.fact.columns)
        validated = materialize(
            resolved.withColumns(audit_columns).select(*columns), dense=True
        )
        self.fact.append(validated.filter("reason IS NULL"))
        batch_start = datetime.combine(month, time())
        watermark = None if self.parked.has_reached(batch_start) else batch_start
        self.parked.replace(validated.filter("reason IS NOT NULL"), watermark)
