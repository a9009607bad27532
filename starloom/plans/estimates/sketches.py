"""Approximate distinct counts, percentiles and heavy hitters without shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.rows import filter_not_null
from starloom.plans.hunts.star import Star
from starloom.plans.logs import with_treasure
from starloom.plans.surveys.datasets import filter_participants
from starloom.sources.operational import Sources
from starloom.sources.warehouse import TableSpec

# 2^14 HyperLogLog registers take at most 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
# A percentile's rank error is at most 1/2,000 of its group's row count.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HUNTER_SKETCHES = TableSpec(
    "hunter_sketches",
    "city_id binary, month_start date, found_count bigint, hunters binary",
)


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def hunter_sketches(sources: Sources) -> DataFrame:
    """Return the find count and a HyperLogLog sketch of hunter IDs per city and month."""
    finds = with_treasure(
        filter_not_null(sources.finds(), "hunter_id", "log_time"), sources, "city_id"
    )
    return (
        filter_not_null(finds, "city_id")
        .groupBy("city_id", month_start("log_time").alias("month_start"))
        .agg(
            F.count("*").alias("found_count"),
            F.hll_sketch_agg("hunter_id", SKETCH_BITS).alias("hunters"),
        )
    )


def hunter_totals(sketches: DataFrame) -> DataFrame:
    """Roll up finds and estimated distinct hunters by city and month, by city, and overall."""
    return sketches.rollup("city_id", "month_start").agg(
        F.sum("found_count").alias("found_count"),
        _estimate_distinct("hunters").alias("hunter_estimate"),
    )


def participant_reach(responses: DataFrame) -> DataFrame:
    """Count responses and estimate distinct participants over a cube of country and title."""
    return (
        filter_participants(responses)
        .groupBy("country", "title")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_sk", SKETCH_BITS).alias("people"),
        )
        .cube("country", "title")
        .agg(
            F.sum("rows").alias("response_count"),
            _estimate_distinct("people").alias("people_estimate"),
        )
    )


def duration_percentiles(star: Star) -> DataFrame:
    """Estimate median and tail percentiles of hunt duration by difficulty and terrain."""
    percentiles = F.percentile_approx(
        "duration", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        star.finds("difficulty", "terrain", "duration")
        .groupBy("difficulty", "terrain")
        .agg(
            F.count("*").alias("found_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def find_heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return `key_id` and `row_count` for values in at least `min_share` of the non-null rows.

    A frequent-items sketch yields at most `1 / min_share` candidates with no false negatives. A
    second scan counts them and groups all other rows together, so neither pass shuffles raw rows.
    """
    keys = filter_not_null(rows, column).select(
        column, F.xxhash64(column).alias("hash")
    )
    # A single task merges the sketches, so cap them at one per core regardless of the split count.
    coalesced = keys.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    (candidates,) = coalesced.stat.freqItems(["hash"], min_share).first()
    is_candidate = F.expr(f"hash IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = keys.groupBy(F.when(is_candidate, F.col(column)).alias("key_id")).agg(
        F.count("*").alias("row_count")
    )
    with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"), F.sum("row_count").alias("total")
    ).select(F.inline("counts"), "total")
    is_heavy_hitter = F.isnotnull("key_id") & (
        F.col("row_count") / F.col("total") >= min_share
    )
    return with_total.filter(is_heavy_hitter).drop("total")
