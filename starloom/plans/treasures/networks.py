"""Route and graph analysis of treasures, based on their stages and hunters' finds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import great_circle_km, is_valid_coordinate
from starloom.operators.components import connected_components
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.numbering import with_previous
from starloom.operators.pagerank import pagerank
from starloom.operators.rows import filter_not_null
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize


def compute_routes(sources: Sources) -> DataFrame:
    """Compute each treasure's route through its distinct stages with valid coordinates, in order."""
    bridge = sources.read("treasure_stages")
    stages = (
        sources.read("stage")
        .filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .select("stage_id", "sequence_number", "latitude", "longitude")
    )
    hot_keys = find_hot_keys(bridge, "stage_id", stages)
    stops = lookup(
        bridge.distinct(),
        stages,
        "stage_id",
        "inner",
        spread_by="treasure_id",
        hot=hot_keys,
    )
    order_by = [F.isnull("sequence_number"), "sequence_number", "stage_id"]
    endpoints = map(
        F.col, ("previous_latitude", "previous_longitude", "latitude", "longitude")
    )
    routes = (
        with_previous(stops, "treasure_id", order_by, ["latitude", "longitude"])
        .groupBy("treasure_id")
        .agg(
            F.count("*").alias("stop_count"),
            F.min_by("stage_id", F.struct(*order_by)).alias("first_stage_id"),
            F.max_by("stage_id", F.struct(*order_by)).alias("last_stage_id"),
            F.sum(great_circle_km(*endpoints)).alias("route_km"),
        )
    )
    treasures = sources.read("treasure").select("treasure_id")
    return treasures.join(routes, "treasure_id", "left").fillna(
        {"stop_count": 0, "route_km": 0.0}
    )


def compute_trails(sources: Sources) -> DataFrame:
    """Assign each treasure to a trail: a connected component of treasures linked by shared stages.

    Treasures that share a stage are linked to the one with the lowest ID rather than pairwise.
    """
    treasures = sources.read("treasure").select("treasure_id")
    bridge = sources.read("treasure_stages")
    hot_keys = {key: find_hot_keys(bridge, key) for key in bridge.columns}
    treasure_stages = lookup(
        bridge.distinct(),
        treasures,
        "treasure_id",
        "left_semi",
        spread_by="stage_id",
        hot=hot_keys["treasure_id"],
    )
    shared_stages = (
        treasure_stages.groupBy("stage_id")
        .agg(F.min("treasure_id").alias("lowest"), F.count("*").alias("treasures"))
        .filter("treasures > 1")
        .join(sources.read("stage"), "stage_id", "left_semi")
    )
    edges = lookup(
        treasure_stages,
        shared_stages,
        "stage_id",
        "inner",
        spread_by="treasure_id",
        hot=hot_keys["stage_id"],
    )
    components = connected_components(treasures, edges.select("treasure_id", "lowest"))
    return components.toDF("treasure_id", "trail_id", "trail_size")


def rank_treasures(sources: Sources, iterations: int, damping: float) -> DataFrame:
    """Compute treasure PageRank, weighting edges by hunters' moves between consecutive finds."""
    # Integer IDs make each iteration cheaper; materialize them so that they stay stable.
    treasures = sources.read("treasure").select("treasure_id")
    nodes = materialize(treasures.withColumn("target", F.monotonically_increasing_id()))
    finds = filter_not_null(sources.finds(), "hunter_id", "log_time")
    finds = lookup(finds, nodes, "treasure_id", "inner")
    order_by = ["log_time", "log_id"]
    edges = materialize(
        with_previous(
            finds.select("hunter_id", *order_by, "target"),
            "hunter_id",
            order_by,
            ["target"],
        )
        .filter("previous_target != target")
        .groupBy(F.col("previous_target").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )
    weighted_in_degrees = edges.groupBy("target").agg(F.sum("weight").alias("moves_in"))
    return (
        nodes.join(
            pagerank(nodes.select("target"), edges, iterations, damping), "target"
        )
        .join(weighted_in_degrees, "target", "left")
        .select(
            "treasure_id", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "score"
        )
    )
