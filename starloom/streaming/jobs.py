"""Streaming job entry points. Rerunning on the same `warehouse_dir` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import with_hex_ids
from starloom.plans.hunts.build import load_dimensions
from starloom.sources.operational import Sources
from starloom.sources.scratch import temporary_stages
from starloom.sources.warehouse import Warehouse
from starloom.streaming import hunts, sales, weather
from starloom.streaming.batches import StreamRunner, Pace


def _create_runner(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, pace: Pace
) -> StreamRunner:
    return StreamRunner(Sources(spark, data_dir), Warehouse(spark, warehouse_dir), pace)


@temporary_stages()
def stream_fact_treasure_found(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load finds as they arrive, using a snapshot of the dimensions taken at stream start."""
    runner = _create_runner(spark, data_dir, warehouse_dir, pace)
    lookups = load_dimensions(runner.sources, runner.warehouse)
    return with_hex_ids(hunts.stream_facts(runner, lookups))


def stream_city_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain hourly counts of logs and finds per city."""
    return with_hex_ids(
        hunts.follow_city_activity(_create_runner(spark, data_dir, warehouse_dir, pace))
    )


def stream_hunter_tiers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each hunter's find count and experience tier."""
    return with_hex_ids(
        hunts.follow_hunter_tiers(_create_runner(spark, data_dir, warehouse_dir, pace))
    )


def stream_hunt_outings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each hunter's logs into outings, merging outings connected by a late log."""
    return with_hex_ids(
        hunts.stream_outings(_create_runner(spark, data_dir, warehouse_dir, pace))
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert hourly weather; a newer API response replaces the month it covers."""
    return with_hex_ids(
        weather.stream_weather(_create_runner(spark, data_dir, warehouse_dir, pace))
    )


def stream_sales_rep_scd2(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the SCD Type 2 sales rep dimension as extract rows arrive."""
    return sales.stream_reps(_create_runner(spark, data_dir, warehouse_dir, pace))


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily revenue per sales rep, deduplicating orders by order ID."""
    return sales.follow_daily_revenue(
        _create_runner(spark, data_dir, warehouse_dir, pace)
    )
