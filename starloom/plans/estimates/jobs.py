"""Entry points for the approximate aggregation jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import with_hex_ids
from starloom.plans.estimates import sketches
from starloom.plans.hunts.star import LiveStar
from starloom.session import run_concurrently
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse


def approx_hunters_by_city(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a hunter sketch per city and month, then roll them up to estimate distinct counts."""
    monthly = sketches.hunter_sketches(Sources(spark, data_dir))
    stored = Warehouse(spark, warehouse_dir).replace(sketches.HUNTER_SKETCHES, monthly)
    return with_hex_ids(sketches.hunter_totals(stored))


def approx_survey_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct participants by country and topic."""
    return sketches.participant_reach(Sources(spark, data_dir).read("survey_response"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail hunt durations, since outliers distort the mean."""
    return sketches.duration_percentiles(LiveStar(Sources(spark, data_dir)))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter hunters and treasures in the log, such as shared accounts and landmarks."""
    logs = Sources(spark, data_dir).read("treasure_log")

    def find_heavy_keys(kind: str) -> DataFrame:
        keys = sketches.find_heavy_hitters(logs, f"{kind}_id", share)
        return keys.select(F.lit(kind), "*").toDF("kind", "key_id", "log_estimate")

    results = run_concurrently(
        spark, partial(find_heavy_keys, "hunter"), partial(find_heavy_keys, "treasure")
    )
    return with_hex_ids(reduce(DataFrame.union, results))
