"""Keep incremental fact tables consistent when their dimensions change.

A rebuild assigns new treasure type keys and may narrow the types and the calendar. Late-arriving
user rows split, merge and renumber user versions. A full-refresh fact table is simply reloaded, but
incremental fact tables are not, so their existing rows must be rekeyed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.membership import semi_join_keys, exclude_existing_keys
from starloom.operators.numbering import number_rows
from starloom.plans.hunts.dimensions import (
    DIM_DAY,
    DIM_TREASURE_TYPE,
    PREVIOUS_TYPES,
    TYPE_EDITIONS,
)
from starloom.plans.hunts.facts import FACT_WRITE_OPTIONS, FACT_TREASURE_FOUND
from starloom.plans.hunts.users import DIM_USER, USER_VERSIONING
from starloom.sources.intake import get_retry_table
from starloom.sources.operational import FOUND, Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Table, TableSpec, Warehouse

# All three store the date instead of its surrogate key, which shifts when the calendar is extended.
FACT_BY_ARRIVAL = TableSpec(
    "fact_by_arrival",
    """treasure_found_id bigint, log_id binary, batch_month date, date date,
    treasure_type_sk bigint, type_edition bigint, duration bigint""",
    partition_by="batch_month",
    sort_by="log_id",
    file_options=FACT_WRITE_OPTIONS,
)
FACT_BY_RUN = TableSpec(
    "fact_by_run",
    """log_id binary, user_id binary, treasure_type_sk bigint, type_edition bigint, date date,
    duration bigint, seen_month date, first_reason string, loaded_month date""",
    partition_by="loaded_month",
    sort_by="log_id",
    file_options=FACT_WRITE_OPTIONS,
)
LIVE_FACTS = TableSpec(
    "live_fact_treasure_found",
    """log_id binary, user_sk bigint, user_id binary, log_time timestamp_ntz,
    treasure_type_sk bigint, type_edition bigint, date date, rain_id bigint, duration bigint,
    session_month date""",
    key=("log_id",),
    partition_by="session_month",
    file_options=FACT_WRITE_OPTIONS,
)

_FIND_SCHEMA = """log_id binary, hunter_id binary, treasure_id binary, log_time timestamp_ntz,
    session_start timestamp_ntz"""
DEFERRED_FINDS = TableSpec(
    "parked_finds",
    f"{_FIND_SCHEMA}, seen_month date, first_reason string, reason string",
)
LIVE_REJECTED_FINDS = TableSpec("live_rejected_finds", f"{_FIND_SCHEMA}, reason string")


@dataclass(frozen=True)
class IncrementalFact:
    """An incrementally loaded fact table, with an optional rejects table and sequence column.

    Finds awaiting retry are stored in `rejects` if set, else in the `IncrementalBatch` retry table.
    """

    facts: TableSpec
    rejects: TableSpec | None = None
    numbered_by: str | None = None

    @temporary_stages()
    def follow_rebuilds(self, sources: Sources, warehouse: Warehouse) -> None:
        """Rekey stored facts to the current treasure types if footer statistics show they are stale.

        Facts whose type or day no longer exists are queued for retry, and the rest are renumbered.
        The retry table is written first, so a rerun after an interruption detects the same facts.
        """
        if not (warehouse.holds(PREVIOUS_TYPES) and warehouse.holds(self.facts)):
            return
        fact_table = warehouse.table(self.facts)
        type_table = warehouse.table(DIM_TREASURE_TYPE)
        min_date, max_date = fact_table.bounds("date")
        first_day, last_day = warehouse.table(DIM_DAY).bounds("date")
        if min_date is None or first_day is None:
            return
        dates_in_range = first_day <= min_date and max_date <= last_day
        if dates_in_range and fact_table.bounds("type_edition") == type_table.bounds(
            "type_edition"
        ):
            return

        reason = F.when(F.isnull("treasure_type_sk"), "treasure_type")
        reason = reason.when(~F.col("date").between(first_day, last_day), "day")
        facts = TYPE_EDITIONS.rekeyed(
            fact_table.read(), warehouse.read(PREVIOUS_TYPES), type_table.read()
        )
        valid_facts = facts.filter(reason.isNull())
        orphaned_facts = materialize(
            facts.withColumn("reason", reason).filter("reason IS NOT NULL")
        )
        if not orphaned_facts.isEmpty():
            _set_aside(orphaned_facts, sources, self._waiting(sources, warehouse))
            if self.numbered_by:
                valid_facts = number_rows(
                    valid_facts, [self.numbered_by], self.numbered_by
                )
        fact_table.replace(valid_facts)

    def _waiting(self, sources: Sources, warehouse: Warehouse) -> Table:
        if self.rejects:
            return warehouse.table(self.rejects)
        return get_retry_table(sources, "treasure_log", warehouse.table(self.facts))


APPENDED_FACT = IncrementalFact(FACT_BY_ARRIVAL, numbered_by="treasure_found_id")
RETRIED_FACT = IncrementalFact(FACT_BY_RUN, DEFERRED_FINDS)
STREAMED_FACT = IncrementalFact(LIVE_FACTS, LIVE_REJECTED_FINDS)
INCREMENTAL_FACTS = APPENDED_FACT, RETRIED_FACT, STREAMED_FACT


def rekey_user_facts(warehouse: Warehouse) -> None:
    """Rekey the facts of users whose history was rebuilt to the version valid at `log_time`."""
    existing_specs = filter(warehouse.holds, (FACT_TREASURE_FOUND, LIVE_FACTS))
    time_column_by_table = dict.fromkeys(
        map(warehouse.table, existing_specs), "log_time"
    )
    USER_VERSIONING.repoint(warehouse.table(DIM_USER), time_column_by_table)


def _set_aside(facts: DataFrame, sources: Sources, retry_table: Table) -> None:
    """Queue facts for retry as finds. If a source log is gone, only its `log_id` is retained."""
    facts = exclude_existing_keys(facts, retry_table.read(), "log_id").drop("log_time")
    logs = semi_join_keys(sources.finds(), materialize(facts.select("log_id")))
    retry_table.append(
        facts.join(logs, "log_id", "left").withColumn("log_type", F.lit(FOUND))
    )
