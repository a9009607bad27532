"""Job entry points for hunter analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import with_hex_ids
from starloom.plans.hunters import activity
from starloom.sources.operational import Sources


def tier_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hunter reached each tier, which the user dimension does not record."""
    return with_hex_ids(activity.tier_milestones(Sources(spark, data_dir).finds()))


def hunter_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of hunters grouped by the month of their first find."""
    return activity.cohort_retention(Sources(spark, data_dir).finds())


def country_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top hunters by find count in each home country."""
    return with_hex_ids(activity.country_leaderboard(Sources(spark, data_dir), places))


def finds_between_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finds by the hunter's home country (as of the find) and the treasure's country."""
    return activity.finds_between_countries(Sources(spark, data_dir))


def find_rate_by_rain_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search counts and find rates by rain category and terrain."""
    return activity.find_rate_by_rain_terrain(Sources(spark, data_dir))
