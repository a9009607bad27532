"""Streaming tables built from the treasure log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import epoch_hour, hour_start, week_start
from starloom.functions.labels import experience_level
from starloom.operators.dimensions import with_day_key
from starloom.operators.measures import merge_aggregates
from starloom.operators.membership import exclude_existing_keys
from starloom.operators.rows import filter_not_null
from starloom.plans.hunts.dependents import (
    LIVE_FACTS,
    LIVE_REJECTED_FINDS,
    STREAMED_FACT,
)
from starloom.plans.hunts.facts import FactLookups
from starloom.plans.hunts.users import DIM_USER, USER_VERSIONING
from starloom.plans.logs import with_treasure
from starloom.sources.operational import Sources, is_find
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import NULL_PARTITION, TableSpec
from starloom.streaming.batches import ChangeLogSpec, StreamRunner

# A log is late if it arrives more than this long after its event time.
LATE_AFTER_HOURS = 1
# Session gap: a longer period of inactivity ends an outing.
OUTING_GAP_HOURS = 2
# Outings up to this long are partitioned by start week; longer ones go to the null partition.
TYPICAL_OUTING_HOURS = 24

CITY_ACTIVITY = TableSpec(
    "live_city_activity",
    """city_id binary, hour_start timestamp_ntz, log_count bigint, found_count bigint,
    late_count bigint, week date""",
    key=("week", "city_id", "hour_start"),
    partition_by="week",
)
HUNTER_TIERS = TableSpec(
    "live_hunter_tiers",
    """hunter_id binary, found_count bigint, first_find timestamp_ntz, last_find timestamp_ntz,
    experience_level string""",
    key=("hunter_id",),
)
_SEGMENT_SCHEMA = """hunter_id binary, first_log timestamp_ntz, last_log timestamp_ntz, log_count bigint,
    found_count bigint"""
HUNT_OUTINGS = TableSpec(
    "live_hunt_outings",
    f"{_SEGMENT_SCHEMA}, week date",
    key=("hunter_id", "first_log"),
    partition_by="week",
)

_ACTIVITY_AGGREGATES = {"log_count": F.sum, "found_count": F.sum, "late_count": F.sum}
_OUTING_AGGREGATES = {
    "first_log": F.min,
    "last_log": F.max,
    "log_count": F.sum,
    "found_count": F.sum,
}


def stream_facts(runner: StreamRunner, lookups: FactLookups) -> DataFrame:
    """Append each incoming find to the fact table or the reject table, and return their union.

    Finds rejected by earlier runs are retried first, since the dimensions may have new rows.
    """
    STREAMED_FACT.follow_rebuilds(runner.sources, runner.warehouse)
    facts = runner.warehouse.table(LIVE_FACTS)
    rejects = runner.warehouse.table(LIVE_REJECTED_FINDS)

    def resolve_and_split(finds: DataFrame) -> tuple[DataFrame, DataFrame]:
        columns = dict.fromkeys(facts.columns + rejects.columns)
        resolved = materialize(
            lookups.resolve(finds, stored=facts.columns).select(*columns), dense=True
        )
        return resolved.filter("reason IS NULL"), resolved.filter("reason IS NOT NULL")

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        if rejects.has_reached(batch_id):
            return
        finds = logs.filter(is_find())
        facts_committed = facts.has_reached(batch_id)
        if facts_committed:
            finds = exclude_existing_keys(finds, facts.read(), "log_id")
        valid_finds, rejected_finds = resolve_and_split(finds)
        facts.append(valid_finds, None if facts_committed else batch_id)
        rejects.append(rejected_finds, batch_id)

    if rejects.is_loaded():
        newly_valid, still_rejected = resolve_and_split(rejects.read().drop("reason"))
        if not newly_valid.isEmpty():
            facts.append(exclude_existing_keys(newly_valid, facts.read(), "log_id"))
        rejects.replace(still_rejected)
    runner.run(runner.stream("treasure_log"), LIVE_FACTS, process_batch)
    facts.create()
    reject_reasons = rejects.read().select("log_id", "reason")
    versioned_facts = USER_VERSIONING.with_version_numbers(
        facts.read(), runner.warehouse.table(DIM_USER)
    )
    keys = "scd_version", "treasure_type_sk", "date", "rain_id"
    keyed_facts = with_day_key(
        versioned_facts.select("log_id", *keys, "duration"), lookups.days
    )
    return keyed_facts.unionByName(reject_reasons, allowMissingColumns=True)


def follow_city_activity(runner: StreamRunner) -> DataFrame:
    """Maintain hourly counts of logs, finds and late logs per city.

    Counts are additive, so batches are stateless: each logs partial counts for a refresh to merge.
    """
    table = runner.warehouse.table(CITY_ACTIVITY)

    def aggregate_counts(logs: DataFrame) -> DataFrame:
        current_sources = Sources(runner.sources.spark, runner.sources.folder)
        logs = with_treasure(
            filter_not_null(logs, "log_time"), current_sources, "city_id"
        )
        late_cutoff = F.col("log_time") + _hours_interval(LATE_AFTER_HOURS)
        return (
            filter_not_null(logs, "city_id")
            .groupBy("city_id", hour_start("log_time").alias("hour_start"))
            .agg(
                F.count("*").alias("log_count"),
                F.count_if(is_find()).alias("found_count"),
                F.count_if(F.col("received_at") > late_cutoff).alias("late_count"),
            )
            .withColumn("week", week_start("hour_start"))
        )

    def refresh(counts: DataFrame, batch_id: int) -> None:
        weeks = table.partitions_of(counts) if table.is_loaded() else []
        totals = merge_aggregates(
            table.read(weeks).unionByName(counts), table.spec.key, _ACTIVITY_AGGREGATES
        )
        table.replace_partitions(totals.hint("rebalance", "week"), weeks, batch_id)

    change_spec = ChangeLogSpec(CITY_ACTIVITY.schema, aggregate_counts)
    return runner.keep(
        runner.stream("treasure_log"), CITY_ACTIVITY, change_spec, refresh
    ).drop("week")


def follow_hunter_tiers(runner: StreamRunner) -> DataFrame:
    """Maintain one row per hunter with their find statistics and experience tier."""
    found_at = F.when(is_find(), F.col("log_time"))
    totals = (
        filter_not_null(runner.stream("treasure_log"), "hunter_id")
        .groupBy("hunter_id")
        .agg(
            F.count_if(is_find()).alias("found_count"),
            F.min(found_at).alias("first_find"),
            F.max(found_at).alias("last_find"),
        )
        .withColumn("experience_level", experience_level(F.col("found_count")))
    )
    change_spec = ChangeLogSpec(HUNTER_TIERS.schema, state_key="hunter_id")
    return runner.keep(
        totals, HUNTER_TIERS, change_spec, runner.warehouse.table(HUNTER_TIERS).upsert
    )


def stream_outings(runner: StreamRunner) -> DataFrame:
    """Sessionize each hunter's logs into outings; a late log may extend one or merge two.

    A refresh reads only the week partitions in which an outing adjacent to the new logs could have
    started, plus the null partition, which holds the few unusually long outings.
    """
    table = runner.warehouse.table(HUNT_OUTINGS)

    def refresh(segments: DataFrame, batch_id: int) -> None:
        if not table.is_loaded():
            table.upsert(_merge_segments(segments), batch_id)
            return
        earliest_start = (
            F.col("first_log")
            - _outing_gap_interval()
            - _hours_interval(TYPICAL_OUTING_HOURS)
        )
        candidate_weeks = F.array(
            week_start(earliest_start),
            week_start(F.col("last_log") + _outing_gap_interval()),
        )
        weeks = table.partitions_of(
            segments.select(F.explode(candidate_weeks).alias("week"))
        )
        affected_outings = materialize(
            _filter_adjacent_outings(table.read([*weeks, NULL_PARTITION]), segments)
        )
        table.upsert(
            _merge_segments(affected_outings.drop("week").unionByName(segments)),
            batch_id,
            cleared=affected_outings,
        )

    change_spec = ChangeLogSpec(_SEGMENT_SCHEMA, _aggregate_segments)
    return runner.keep(
        runner.stream("treasure_log"), HUNT_OUTINGS, change_spec, refresh
    ).drop("week")


def _aggregate_segments(logs: DataFrame) -> DataFrame:
    """Pre-aggregate each hunter's logs into time buckets too short to contain a session gap.

    This limits skew: even a very active account adds only a few rows a day to the downstream window.
    """
    time_bucket = F.floor(epoch_hour("log_time") / OUTING_GAP_HOURS).alias("slot")
    return (
        filter_not_null(logs, "hunter_id", "log_time")
        .groupBy("hunter_id", time_bucket)
        .agg(
            F.min("log_time").alias("first_log"),
            F.max("log_time").alias("last_log"),
            F.count("*").alias("log_count"),
            F.count_if(is_find()).alias("found_count"),
        )
        .drop("slot")
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge each hunter's segments that overlap or are at most the session gap apart."""
    hunter_window = Window.partitionBy("hunter_id").orderBy("first_log")
    max_prior_end = F.max("last_log").over(
        hunter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = segments.withColumn(
        "after_pause", F.col("first_log") > max_prior_end + _outing_gap_interval()
    )
    sessionized = sessionized.withColumn(
        "outing", F.count_if("after_pause").over(hunter_window)
    )
    has_typical_duration = F.col("last_log") <= F.col("first_log") + _hours_interval(
        TYPICAL_OUTING_HOURS
    )
    outings = merge_aggregates(sessionized, ["hunter_id", "outing"], _OUTING_AGGREGATES)
    return outings.withColumn(
        "week", F.when(has_typical_duration, week_start("first_log"))
    )


def _filter_adjacent_outings(outings: DataFrame, segments: DataFrame) -> DataFrame:
    time_ranges = segments.groupBy("hunter_id").agg(
        (F.min("first_log") - _outing_gap_interval()).alias("since"),
        (F.max("last_log") + _outing_gap_interval()).alias("until"),
    )
    adjacent = outings.join(time_ranges, "hunter_id").filter(
        "last_log >= since AND first_log <= until"
    )
    return adjacent.select(*outings.columns)


def _outing_gap_interval() -> Column:
    return _hours_interval(OUTING_GAP_HOURS)


def _hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))
