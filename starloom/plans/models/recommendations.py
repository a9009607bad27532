"""Popularity-based treasure recommendations for the areas where each hunter is active.

An area is either a city or the global area. A treasure's score in an area is the number of
treasures the hunter found there times the treasure's share of that area's finders. Its final score
is the maximum across areas.

All hunters therefore share the same ranking within an area. If a hunter has found n treasures
there, their top k unseen treasures are among the first n + k. Scoring only those candidates gives
the exact top k at a cost proportional to the number of finds, without a hunter-treasure cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.operators.lookup import lookup
from starloom.operators.numbering import explode_sequence, number_rows
from starloom.operators.rows import top_per_group, filter_not_null
from starloom.plans.logs import with_treasure
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize

# Weight of a hunter's finds in the global area, relative to their weight within the same city.
ROAMING_WEIGHT = 0.2
_GLOBAL_AREA = b""


def recommend(sources: Sources, cutoff: date, top_k: int) -> DataFrame:
    """Return the `top_k` treasures found only by others, per hunter with a find before `cutoff`."""
    finds = filter_not_null(sources.finds(), "hunter_id").filter(
        F.col("log_time") < local_time(cutoff)
    )
    interactions = with_treasure(finds, sources, "city_id").select(
        "hunter_id", "treasure_id", "city_id"
    )
    interactions = materialize(interactions.distinct())
    area = F.explode(F.array("city_id", F.lit(_GLOBAL_AREA)))
    area_interactions = filter_not_null(interactions.withColumn("area", area), "area")

    finder_counts = area_interactions.groupBy("area", "treasure_id").agg(
        F.count("*").alias("finders")
    )
    rankings = number_rows(
        finder_counts, ["area", F.desc("finders"), "treasure_id"], "slot"
    )
    candidates = materialize(_candidate_slots(area_interactions, rankings, top_k))
    scores = (
        lookup(
            candidates, rankings.drop("area"), "slot", "inner", spread_by="hunter_id"
        )
        .groupBy("hunter_id", "treasure_id")
        .agg(F.max(F.col("weight") * F.col("finders")).alias("score"))
        .join(interactions, ["hunter_id", "treasure_id"], "left_anti")
    )
    recommendations = top_per_group(
        scores, "hunter_id", top_k, F.desc("score"), "treasure_id"
    )
    return recommendations.select("hunter_id", "position", "treasure_id", "score")


def _candidate_slots(
    interactions: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the top ranking slots in each hunter's areas, with the score weight per finder."""
    area_stats = rankings.groupBy("area").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("chart_length"),
        F.sum("finders").alias("all_finders"),
    )
    find_counts = materialize(
        interactions.groupBy("hunter_id", "area").agg(F.count("*").alias("found"))
    )
    affinity = F.col("found") * F.when(
        F.col("area") == _GLOBAL_AREA, ROAMING_WEIGHT
    ).otherwise(1.0)
    slot_ranges = lookup(
        find_counts, area_stats, "area", "inner", spread_by="hunter_id"
    ).select(
        "hunter_id",
        "first_slot",
        F.least("chart_length", F.col("found") + top_k).alias("length"),
        (affinity / F.col("all_finders")).alias("weight"),
    )
    slot = (F.col("first_slot") + F.col("step") - 1).alias("slot")
    return explode_sequence(slot_ranges, F.col("length"), "step").select(
        "hunter_id", slot, "weight"
    )
