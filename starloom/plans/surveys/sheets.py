"""Aggregations for the dashboard sheets.

Each sheet rolls up a dataset. Summing distinct counts includes a user once per date or location;
`approx_survey_reach` counts each user only once overall.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.choices import replace_aliases, collapse_to_other
from starloom.operators.measures import sum_by_related_attribute
from starloom.plans.surveys import datasets


def sum_people_by_country(
    responses: DataFrame, map_names: Mapping[str, str]
) -> DataFrame:
    """Sum per-location participant counts by country, adding the country name used by the map."""
    counts = datasets.count_participants_by_location(responses)
    totals = sum_by_related_attribute(
        counts, responses, "location", "country", "engaged_people"
    )
    map_name = replace_aliases(F.col("country"), map_names).alias("map_name")
    return totals.select("country", map_name, "engaged_people")


def sum_people_by_weekday(
    responses: DataFrame, highlighted: Collection[str]
) -> DataFrame:
    """Sum user counts over each weekday's date keys, in descending order of the total."""
    day_group = collapse_to_other(F.col("day_name"), highlighted).alias("day_group")
    return (
        datasets.count_people_by_date(responses)
        .groupBy("day_name")
        .agg(day_group, F.sum("people_count").alias("people_count"))
        .orderBy(F.desc("people_count"))
    )


def rank_topics(responses: DataFrame, highlighted: Collection[str]) -> DataFrame:
    """Sort topics by descending response count, adding the group that sets each bar's colour."""
    title_group = collapse_to_other(F.col("title"), highlighted).alias("title_group")
    counts = datasets.count_responses_by_topic(responses)
    return counts.select("title", title_group, "response_count").orderBy(
        F.desc("response_count")
    )
