"""Business reports on the treasure-hunt star schema. Averages are truncated to integers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.labels import cache_type
from starloom.functions.text import concat_as_text, last_word
from starloom.operators.measures import cube_with_distinct, truncated_ratio
from starloom.operators.rows import filter_all
from starloom.plans.hunts.star import Star, TotalsProvider
from starloom.plans.weather.rain import WET_ID
from starloom.sources.warehouse import TableSpec

CUBE_ATTRIBUTES = ("difficulty", "weekday", "rain_category", "experience_level")
FINDS_CUBE = TableSpec(
    "finds_cube",
    """difficulty int, weekday string, rain_category string, experience_level string,
    found_count bigint, hunter_count bigint, average_duration bigint""",
)


def _order_by_found_count(totals: DataFrame) -> DataFrame:
    # Most groups share a few low counts; the secondary sort key avoids skewed range partitions.
    return totals.orderBy(F.desc("found_count"), totals.columns[0])


def _sum_found_count_by(totals: DataFrame, group_key: Column) -> DataFrame:
    return totals.groupBy(group_key).agg(F.sum("found_count").alias("found_count"))


def _average_per_find(total_column: str) -> Column:
    return truncated_ratio(F.col(total_column), F.col("found_count"))


def _caches_searched(star: TotalsProvider, *group_by: str) -> DataFrame:
    return star.totals(*group_by).withColumnRenamed(
        "found_count", "total_caches_searched"
    )


def finds_by(star: TotalsProvider, attribute: str) -> DataFrame:
    """Count finds by the given attribute, in descending order of count."""
    return _order_by_found_count(star.totals(attribute))


def duration_by(star: TotalsProvider, attribute: str) -> DataFrame:
    """Return the average hunt duration in seconds, grouped by the given attribute."""
    average = _average_per_find("duration").alias("average_duration")
    return (
        star.totals(attribute, sums=["duration"])
        .select(attribute, average)
        .orderBy(attribute)
    )


def finds_by_difficulty_weekday(star: TotalsProvider) -> DataFrame:
    """Count finds by difficulty and the weekday on which the hunt started."""
    return _caches_searched(star, "difficulty", "weekday").orderBy(
        "difficulty", "weekday"
    )


def finds_by_date_parts(star: TotalsProvider) -> DataFrame:
    """Count finds by day of month, weekday, month and season, aggregated across years."""
    counts = _caches_searched(star, "day_of_month", "weekday", "month_name", "season")
    return counts.orderBy("day_of_month", "month_name", "weekday")


def finds_by_country(star: TotalsProvider) -> DataFrame:
    """Count finds by country, taken as the last word of the hunter's address.

    Countries whose names end in the same word are grouped together.
    """
    return _order_by_found_count(
        _sum_found_count_by(
            star.totals("address"), last_word("address").alias("country")
        )
    )


def finds_by_cache_type(star: TotalsProvider) -> DataFrame:
    """Count finds by cache type (physical or virtual)."""
    type_label = cache_type(F.col("terrain")).alias("cache_type")
    return _order_by_found_count(
        _sum_found_count_by(star.totals("terrain"), type_label)
    )


def finds_by_visibility(star: TotalsProvider, tier: str) -> DataFrame:
    """Count finds by visibility, for hunters whose version at the time has the given tier."""
    totals = star.totals("visibility", "experience_level")
    return _order_by_found_count(
        totals.filter(F.col("experience_level") == tier).drop("experience_level")
    )


def rainy_finds_by_difficulty(star: TotalsProvider) -> DataFrame:
    """Count finds made in the rain, by difficulty.

    `found_count` is the actual measure. `avg_caches_searched` is the mean of the facts' sequential
    surrogate keys, kept because existing dashboards read it.
    """
    average_fact_id = _average_per_find("treasure_found_id").alias(
        "avg_caches_searched"
    )
    return (
        star.totals("difficulty", "rain_id", sums=["treasure_found_id"])
        .filter(F.col("rain_id") == WET_ID)
        .select("difficulty", average_fact_id, "found_count")
        .orderBy("difficulty")
    )


def stages_by_experience(star: TotalsProvider) -> DataFrame:
    """Return average and total stage counts by tier, counting each treasure once per find."""
    return star.totals("experience_level", sums=["size"]).select(
        "experience_level",
        _average_per_find("size").alias("average_num_stages"),
        F.col("size").cast("bigint").alias("total_stages"),
        "found_count",
    )


def standing_reports(star: TotalsProvider) -> DataFrame:
    """Union the eleven standard reports, with one row per `report`, report row and `measure`.

    A report's bigint columns are its measures; the rest are concatenated into `label` with '|'.
    """
    reports = {
        "rainy_finds_by_difficulty": rainy_finds_by_difficulty(star),
        "finds_by_difficulty_weekday": finds_by_difficulty_weekday(star),
        "finds_by_date_parts": finds_by_date_parts(star),
        "duration_by_experience": duration_by(star, "experience_level"),
        "duration_by_rain": duration_by(star, "rain_category"),
        "stages_by_experience": stages_by_experience(star),
        "finds_by_address": finds_by(star, "address"),
        "finds_by_country": finds_by_country(star),
        "finds_by_difficulty": finds_by(star, "difficulty"),
        "finds_by_cache_type": finds_by_cache_type(star),
        "professional_finds_by_visibility": finds_by_visibility(star, "Professional"),
    }
    return reduce(
        DataFrame.union, (_unpivot_measures(*item) for item in reports.items())
    )


def _unpivot_measures(report_name: str, report: DataFrame) -> DataFrame:
    measures = [column for column, dtype in report.dtypes if dtype == "bigint"]
    label = concat_as_text(
        "|", *(column for column in report.columns if column not in measures)
    )
    labelled = report.select(
        F.lit(report_name).alias("report"), label.alias("label"), *measures
    )
    return labelled.unpivot(["report", "label"], measures, "measure", "value")


def drill_through(
    star: Star, conditions: Mapping[str, Any], columns: Sequence[str]
) -> DataFrame:
    """Return the fact rows behind a report cell; see `filter_all` for the `conditions` format."""
    finds = star.finds(*dict.fromkeys([*columns, *conditions]))
    return filter_all(finds, conditions).select(*columns)


def finds_cube(star: Star) -> DataFrame:
    """Build a cube of finds, distinct hunters and average duration over `CUBE_ATTRIBUTES`."""
    finds = star.finds(*CUBE_ATTRIBUTES, "user_id", "duration")
    return cube_with_distinct(finds, CUBE_ATTRIBUTES, "user_id", "duration").select(
        *CUBE_ATTRIBUTES,
        F.col("row_count").alias("found_count"),
        F.col("member_count").alias("hunter_count"),
        truncated_ratio(F.col("total"), F.col("row_count")).alias("average_duration"),
    )
