"""Job entry points for the survey response dashboard.

Reports read the star schema that `survey_warehouse_build` wrote to `warehouse_dir`, taking response
attributes from the dimensions. Without `warehouse_dir`, they read the flat responses directly.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.surveys import dashboard, datasets, sheets, star
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse

# Default dashboard highlights, and country name aliases for the map.
HIGHLIGHTED_TOPICS = (
    "Safer cycle lanes",
    "Greener night buses",
    "Quieter school yards",
)
HIGHLIGHTED_DAYS = ("Monday", "Sunday")
MAP_COUNTRY_NAMES = {
    "Old Thulmere": "Thulmere",
    "Skorvane (Outer Reach)": "Skorvane",
    "Dravik & Solmeth": "Veldrania",
}


def _read_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *attributes: str,
) -> DataFrame:
    if warehouse_dir:
        return star.read_responses(Warehouse(spark, warehouse_dir), *attributes)
    return Sources(spark, data_dir).read("survey_response")


def survey_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the survey star schema from the flat responses and return totals per dimension member.

    Each member takes its latest response's attributes; `conflicts` counts responses that differ.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star.build_star(_read_responses(spark, data_dir), warehouse)
    return star.compute_member_totals(warehouse)


def survey_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    highlighted_topics: Collection[str] = HIGHLIGHTED_TOPICS,
    highlighted_days: Collection[str] = HIGHLIGHTED_DAYS,
    map_names: Mapping[str, str] = MAP_COUNTRY_NAMES,
) -> DataFrame:
    """Refresh all seven datasets and sheets from the stored star schema, one row per metric value.

    The star schema is built first if it does not exist; otherwise `data_dir` is not read.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.holds(star.FACT_SURVEY):
        star.build_star(_read_responses(spark, data_dir), warehouse)
    return dashboard.refresh(warehouse, highlighted_topics, highlighted_days, map_names)


def people_by_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct users per date key, with the weekday name."""
    return datasets.count_people_by_date(
        _read_responses(spark, data_dir, warehouse_dir, "dayofweek")
    )


def engaged_by_location(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct participants per location, with the city parsed from the location string."""
    responses = _read_responses(spark, data_dir, warehouse_dir, "role", "location")
    return datasets.count_participants_by_location(responses)


def responses_by_topic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    highlighted: Collection[str] = HIGHLIGHTED_TOPICS,
) -> DataFrame:
    """Count participant responses per topic and mark the highlighted topics."""
    responses = _read_responses(spark, data_dir, warehouse_dir, "role", "title")
    return sheets.rank_topics(responses, highlighted)


def responses_by_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count participant responses per hour of the day."""
    responses = _read_responses(spark, data_dir, warehouse_dir, "role", "hoursofday")
    return datasets.count_responses_by_hour(responses)


def survey_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the hour of each date key, for the dashboard's hour axis."""
    return datasets.get_date_key_hours(
        _read_responses(spark, data_dir, warehouse_dir, "hoursofday")
    )


def sheet_people_by_country(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    map_names: Mapping[str, str] = MAP_COUNTRY_NAMES,
) -> DataFrame:
    """Sum participant counts per country for the map; a location with several keys counts once."""
    responses = _read_responses(
        spark, data_dir, warehouse_dir, "role", "location", "country"
    )
    return sheets.sum_people_by_country(responses, map_names)


def sheet_people_by_weekday(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    highlighted: Collection[str] = HIGHLIGHTED_DAYS,
) -> DataFrame:
    """Sum user counts per weekday and mark the highlighted days."""
    responses = _read_responses(spark, data_dir, warehouse_dir, "dayofweek")
    return sheets.sum_people_by_weekday(responses, highlighted)


def diff_from_previous(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the change in each project's filled answers between consecutive active days."""
    responses = _read_responses(
        spark, data_dir, warehouse_dir, "year", "month", "dayofmonth"
    )
    return datasets.count_daily_answers(responses)


def survey_completion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the share of questions that participants answered, per project, flow and topic."""
    return datasets.compute_completion_rates(
        _read_responses(spark, data_dir, warehouse_dir, "role")
    )
