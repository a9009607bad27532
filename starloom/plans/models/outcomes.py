"""Predict hunt duration and success from treasure features and per-hunter effects."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import duration_seconds, local_time
from starloom.operators.effects import EffectsModel
from starloom.operators.lookup import lookup
from starloom.sources.operational import Sources, is_find, is_search
from starloom.sources.scratch import materialize

# Longer hunts are assumed to be sessions that were left open.
MAX_DURATION_SECONDS = 86_400

_TREASURE_FEATURES = ("difficulty", "terrain", "stage_count")
# A binary outcome is less informative than a duration, so its effects need stronger regularization.
_DURATION_FACTORS = {_TREASURE_FEATURES: 3.0, ("hunter_id",): 5.0}
_SUCCESS_FACTORS = {_TREASURE_FEATURES: 10.0, ("hunter_id",): 20.0}


def predict_durations(sources: Sources, cutoff: date) -> DataFrame:
    """Return the actual and predicted duration in seconds of each find on or after `cutoff`.

    The model is fitted to log duration because difficulty and skill have multiplicative effects.
    """
    duration = duration_seconds(F.col("session_start"), F.col("log_time"))
    finds = sources.finds().withColumn("duration", duration)
    finds = finds.filter(F.col("duration").between(1, MAX_DURATION_SECONDS))
    train, test = _train_test_split(sources, finds, "duration", cutoff)
    train = train.withColumn("target", F.log("duration"))
    model = EffectsModel.fit(train, "target", _DURATION_FACTORS, default=math.log(3600))
    predicted = F.exp("prediction").alias("predicted_duration")
    return model.predict(test, "log_id").select("log_id", "duration", predicted)


def predict_successes(sources: Sources, cutoff: date) -> DataFrame:
    """Return the outcome and predicted find probability of each search on or after `cutoff`."""
    searches = (
        sources.read("treasure_log").filter(is_search()).withColumn("found", is_find())
    )
    train, test = _train_test_split(sources, searches, "found", cutoff)
    train = train.withColumn("target", F.col("found").cast("double"))
    model = EffectsModel.fit(train, "target", _SUCCESS_FACTORS, default=0.5)
    probability = _clamp(F.col("prediction"), 0.0, 1.0).alias("probability")
    return model.predict(test, "log_id").select("log_id", "found", probability)


def _train_test_split(
    sources: Sources, logs: DataFrame, label_column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Inner-join logs to treasure features and split into train (before `cutoff`) and test sets."""
    stages = sources.read("treasure_stages").groupBy("treasure_id")
    treasures = (
        sources.read("treasure")
        .join(stages.agg(F.count("*").alias("stage_count")), "treasure_id", "left")
        .select("treasure_id", *_TREASURE_FEATURES)
        .fillna(-1)
    )
    joined = lookup(logs, treasures, "treasure_id", "inner")
    columns = ["log_id", "hunter_id", *_TREASURE_FEATURES, label_column]
    is_train = F.col("log_time") < local_time(cutoff)
    return joined.filter(is_train).select(*columns), materialize(
        joined.filter(~is_train).select(*columns)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
