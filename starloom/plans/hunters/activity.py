"""Hunter activity metrics: tier milestones, retention, rankings, travel and find rates.

A shared guest account can heavily skew the logs, so no step collects all of a hunter's logs in one
partition: they are pre-aggregated, deduplicated or limited to the top N before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start
from starloom.functions.labels import TIER_THRESHOLDS
from starloom.operators.lookup import find_hot_keys, sample_keys, lookup
from starloom.operators.rows import top_per_group, filter_not_null
from starloom.operators.scd import Scd2, valid_at
from starloom.plans.hunts.users import found_totals_per_user, latest_users, with_address
from starloom.plans.logs import with_treasure
from starloom.plans.weather.hours import get_latest_hourly_rows
from starloom.plans.weather.rain import (
    hot_city_months,
    build_monthly_rain_masks,
    with_rain_category,
)
from starloom.sources.operational import Sources, is_find, is_search
from starloom.sources.scratch import materialize


def tier_milestones(finds: DataFrame) -> DataFrame:
    """Return each hunter's find count and the time at which they reached each tier."""
    finds = filter_not_null(finds, "hunter_id", "log_time").select(
        "hunter_id", "log_time"
    )
    milestone_aggs = [
        F.max(F.when(F.col("position") == threshold, F.col("log_time"))).alias(
            f"{tier.lower()}_at"
        )
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    earliest_finds = top_per_group(
        finds, "hunter_id", max(TIER_THRESHOLDS.values()), "log_time"
    )
    totals = finds.groupBy("hunter_id").agg(F.count("*").alias("found_count"))
    return totals.join(
        earliest_finds.groupBy("hunter_id").agg(*milestone_aggs), "hunter_id"
    )


def cohort_retention(finds: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of hunters grouped by the month of their first find."""
    active_months = filter_not_null(finds, "hunter_id", "log_time").select(
        "hunter_id", month_start("log_time").alias("month")
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_size = F.max("active_hunters").over(Window.partitionBy("cohort_month"))
    return (
        active_months.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("hunter_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_hunters"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_hunters") / F.col("cohort_size"))
    )


def country_leaderboard(sources: Sources, top_n: int) -> DataFrame:
    """Return the top hunters by find count in each home country, breaking ties by lowest id.

    Distinct treasures are counted after ranking, for the top hunters only.
    """
    hunters = latest_users(sources, "number", "street", "city_id")
    hunters = with_address(
        hunters.join(found_totals_per_user(sources), "user_id"), sources
    )
    hunters = hunters.select("country_code", "country_name", "user_id", "found_count")
    countries = sources.read("country").select(F.col("code").alias("country_code"))
    top_hunters = materialize(
        top_per_group(
            hunters, "country_code", top_n, F.desc("found_count"), "user_id"
        ).join(countries, "country_code", "left_semi")
    )
    finds = sources.finds().withColumnRenamed("hunter_id", "user_id")
    return (
        lookup(finds, top_hunters, "user_id", "inner")
        .groupBy("country_code", "country_name", "position", "user_id", "found_count")
        .agg(F.count_distinct("treasure_id").alias("treasure_count"))
    )


def finds_between_countries(sources: Sources) -> DataFrame:
    """Count finds and distinct hunters by home country (as of the find) and treasure country."""

    def with_country(df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        codes = sources.read("city").select(
            "city_id", F.col("country_code").alias(output_column)
        )
        return lookup(df, codes, "city_id", spread_by=id_column).drop("city_id")

    users = sources.read("user_table").selectExpr(
        "user_id AS hunter_id", "city_id", "extracted_at"
    )
    home_history = Scd2("hunter_id", ("home_country",)).versions(
        with_country(users, "hunter_id", "home_country")
    )
    treasures = with_country(
        sources.read("treasure"), "treasure_id", "treasure_country"
    )
    finds = filter_not_null(sources.finds(), "log_time")
    valid_at_log_time = valid_at(F.col("log_time"))
    hot_keys = find_hot_keys(finds, "hunter_id", home_history)
    enriched = lookup(finds, treasures, "treasure_id", "inner")
    enriched = lookup(
        enriched,
        home_history,
        "hunter_id",
        "inner",
        where=valid_at_log_time,
        hot=hot_keys,
    )
    return enriched.groupBy("home_country", "treasure_country").agg(
        F.count("*").alias("found_count"),
        F.count_distinct("hunter_id").alias("hunter_count"),
    )


def find_rate_by_rain_terrain(sources: Sources) -> DataFrame:
    """Compute each terrain's find rate and share of searches within each rain category."""
    searches = filter_not_null(
        sources.read("treasure_log").filter(is_search()), "log_time"
    )
    rain_masks = build_monthly_rain_masks(
        get_latest_hourly_rows(sources.read("weather_response"))
    )
    hot_keys = hot_city_months(sample_keys(searches), sources.read("treasure"))
    searches = with_rain_category(
        with_treasure(searches, sources, "terrain", "city_id"), rain_masks, hot_keys
    )
    category_total = F.sum("search_count").over(Window.partitionBy("rain_category"))
    return (
        searches.groupBy("terrain", "rain_category")
        .agg(
            F.count("*").alias("search_count"),
            F.count_if(is_find()).alias("found_count"),
        )
        .withColumn("find_rate", F.col("found_count") / F.col("search_count"))
        .withColumn("terrain_share", F.col("search_count") / category_total)
    )
