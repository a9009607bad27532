"""Weighted PageRank with a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.lookup import (
    SALT,
    find_hot_keys,
    lookup,
    replicate_hot_keys,
    with_salt,
)
from starloom.operators.measures import sum_or_zero
from starloom.sources.scratch import checkpoint

_EDGES_PER_PARTITION = 5_000_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each node with its PageRank `score`. The scores sum to 1.

    `nodes` has one column of distinct IDs, ideally integers. `edges` has `source`, `target` and
    `weight`, one row per pair, and should be materialized because it is read more than once.
    Dangling nodes (those without outgoing edges) distribute their score evenly across all nodes.

    The edges are partitioned once and cached. Each iteration shuffles only the contributions sent
    along edges; the uniform part of every node's score is tracked as a scalar, `base_score`.
    """
    node_col = nodes.columns[0]
    num_nodes = max(nodes.count(), 1)
    hot_keys = find_hot_keys(edges, "source")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup(
        edges, out_weights, "source", "inner", spread_by="target", hot=hot_keys
    ).select("source", "target", (F.col("weight") / F.col("total")).alias("share"))
    join_keys = ["source", SALT] if hot_keys else ["source"]
    transitions = with_salt(transitions, "source", hot_keys, "target").repartition(
        _choose_partition_count(edges), *join_keys
    )
    transitions = transitions.sortWithinPartitions(*join_keys).persist()

    base_score = 1 / num_nodes
    contribs = nodes.select(
        F.col(node_col).alias("source"), F.lit(0.0).alias("received")
    ).limit(0)
    damped_contrib = damping * F.coalesce("received", F.lit(0.0))
    try:
        for _ in range(iterations):
            observation = Observation()
            # Apply `base_score` afterwards so that every iteration reuses the same generated code.
            inflows = checkpoint(
                transitions.join(
                    replicate_hot_keys(contribs, "source", hot_keys).hint("merge"),
                    join_keys,
                    "left",
                )
                .groupBy(F.col("target").alias("source"))
                .agg(
                    F.sum("share").alias("bases"),
                    F.sum(transitions.share * damped_contrib).alias("rest"),
                )
                .observe(
                    observation,
                    *(sum_or_zero(name).alias(name) for name in ("bases", "rest")),
                )
            )
            contribs = inflows.select(
                "source", (base_score * inflows.bases + inflows.rest).alias("received")
            )
            total_contrib = (
                base_score * observation.get["bases"] + observation.get["rest"]
            )
            base_score = (1 - damping * total_contrib) / num_nodes
    finally:
        transitions.unpersist()
    scores = nodes.join(
        contribs.withColumnRenamed("source", node_col), node_col, "left"
    )
    return scores.select(node_col, (base_score + damped_contrib).alias("score"))


def _choose_partition_count(edges: DataFrame) -> int:
    """Choose a partition count explicitly, as Spark does not adapt it for persisted DataFrames."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, edges.count() // _EDGES_PER_PARTITION)
