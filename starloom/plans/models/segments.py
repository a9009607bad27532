"""K-means segmentation of hunters by find count, treasure ratings and weekend activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import is_weekend
from starloom.operators.rows import filter_not_null
from starloom.plans.logs import with_treasure
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize

# K-means has converged once centroids move by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def hunter_features(sources: Sources) -> DataFrame:
    """Compute each hunter's find count, mean ratings and weekend share, for rated treasures."""
    finds = filter_not_null(sources.finds(), "hunter_id", "log_time")
    finds = with_treasure(finds, sources, "difficulty", "terrain")
    return (
        filter_not_null(finds, "difficulty", "terrain")
        .groupBy("hunter_id")
        .agg(
            F.count("*").alias("found_count"),
            F.avg("difficulty").alias("mean_difficulty"),
            F.avg("terrain").alias("mean_terrain"),
            F.avg(is_weekend("log_time").cast("int")).alias("weekend_share"),
        )
    )


def with_segments(hunters: DataFrame, num_segments: int) -> DataFrame:
    """Cluster the hunters and add a zero-based `segment` label.

    The find count is log-transformed, then all features are standardised before clustering.
    """
    hunters = materialize(hunters)
    features = [F.log("found_count"), *map(F.col, hunters.columns[2:])]
    moments = hunters.agg(
        *(F.array(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if not any(sd for _, sd in moments):
        # No feature has any variance, and k-means fails on fewer than two distinct points.
        return hunters.withColumn("segment", F.lit(0))
    z_scores = [
        (f - mean) / sd if sd else F.lit(0.0)
        for f, (mean, sd) in zip(features, moments)
    ]
    assembled = hunters.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(
        k=num_segments, seed=0, tol=_CONVERGENCE_TOLERANCE, predictionCol="segment"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
