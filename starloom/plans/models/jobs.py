"""Job entry points for the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import with_hex_ids
from starloom.plans.models import forecast, outcomes, recommendations, segments
from starloom.sources.operational import Sources

# Logs before this date are used for training; the rest are held out.
DEFAULT_CUTOFF = date(2024, 2, 1)


def predict_hunt_duration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on finds before `cutoff` and predict the hunt duration of later finds."""
    return with_hex_ids(outcomes.predict_durations(Sources(spark, data_dir), cutoff))


def predict_find_success(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on searches before `cutoff` and predict the find probability of later searches."""
    return with_hex_ids(outcomes.predict_successes(Sources(spark, data_dir), cutoff))


def forecast_daily_finds(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast each city's daily finds from its history and the day of the week."""
    return with_hex_ids(forecast.forecast_finds(Sources(spark, data_dir), cutoff, days))


def recommend_treasures(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend treasures to each hunter based on all hunters' find history."""
    return with_hex_ids(
        recommendations.recommend(Sources(spark, data_dir), cutoff, count)
    )


def hunter_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster hunters by behaviour, as an alternative to tiers based only on find count."""
    return with_hex_ids(
        segments.with_segments(
            segments.hunter_features(Sources(spark, data_dir)), count
        )
    )
