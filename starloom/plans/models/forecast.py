"""Forecast daily finds as each city's recent level times a shared weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.choices import element_at_index
from starloom.functions.dates import local_time
from starloom.operators.rows import filter_not_null
from starloom.plans.logs import with_treasure
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize

# Half-life of the exponential decay weights, which let city levels track seasonal changes.
HALF_LIFE_DAYS = 28


def forecast_finds(sources: Sources, cutoff: date, horizon_days: int) -> DataFrame:
    """Return actual and predicted daily finds for `horizon_days` days starting at `cutoff`.

    Only cities with finds before the cutoff are included.
    """
    end = cutoff + timedelta(days=horizon_days)
    finds = sources.finds().filter(F.col("log_time") < local_time(end))
    daily_counts = materialize(
        filter_not_null(with_treasure(finds, sources, "city_id"), "city_id")
        .groupBy("city_id", F.to_date("log_time").alias("date"))
        .agg(F.count("*").alias("actual_finds"))
    )
    age = F.datediff(F.lit(cutoff), "date")
    weighted_finds = F.col("actual_finds") * F.pow(0.5, age / HALF_LIFE_DAYS)
    history = daily_counts.filter(F.col("date") < cutoff).withColumns(
        {"age": age, "weighted": weighted_finds}
    )

    predicted = F.col("level") * element_at_index(
        F.weekday("date"), _weekday_rates(history, cutoff)
    )
    return (
        history.groupBy("city_id")
        .agg(F.sum("weighted").alias("level"))
        .withColumn(
            "date", F.explode(F.sequence(F.lit(cutoff), F.lit(end - timedelta(days=1))))
        )
        .join(daily_counts.filter(F.col("date") >= cutoff), ["city_id", "date"], "left")
        .select("city_id", "date", "actual_finds", predicted.alias("predicted_finds"))
        .fillna({"actual_finds": 0})
    )


def _weekday_rates(history: DataFrame, cutoff: date) -> list[float]:
    """Return expected daily finds as a fraction of a city's weighted total, Monday to Sunday.

    Each rate is the Poisson maximum-likelihood estimate: the weekday's share of all weighted finds
    divided by its exposure (its total weight in the history, including days with no finds).
    """
    weekday_sums = [
        F.sum(F.when(F.weekday("date") == day, F.col("weighted"))) for day in range(7)
    ]
    history_days, *totals = history.agg(F.max("age"), *weekday_sums).fillna(0).first()
    exposure = [0.0] * 7
    for age in range(1, history_days + 1):
        exposure[(cutoff.weekday() - age) % 7] += 0.5 ** (age / HALF_LIFE_DAYS)
    if not sum(totals):
        return [0.0] * 7
    return [
        total / sum(totals) / weight if weight else 1 / sum(exposure)
        for total, weight in zip(totals, exposure)
    ]
