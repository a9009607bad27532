"""Compute all dashboard datasets and sheets from the stored star schema as a single table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import concat_as_text
from starloom.plans.surveys import datasets, sheets, star
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

SURVEY_DASHBOARD = TableSpec(
    "survey_dashboard", "report string, label string, value bigint"
)
_METRIC_COLUMNS = {"people_count", "engaged_people", "response_count"}


@temporary_stages()
def refresh(
    warehouse: Warehouse,
    highlighted_topics: Collection[str],
    highlighted_days: Collection[str],
    map_names: Mapping[str, str],
) -> DataFrame:
    """Write each report row as a metric value and a label built from its remaining columns.

    The fact table is scanned once. The user and location dimensions grow with it, so each is joined
    only once for all reports, and locations only after each user's visits are deduplicated.
    """
    keys = "user_sk", "topic_sk", "location_sk", "date_sk"
    facts = materialize(star.read_responses(warehouse, "role").select(*keys, "role"))
    visits = materialize(facts.select("location_sk", "user_sk", "role").distinct())
    with_location = materialize(
        star.join_dimension_attributes(visits, warehouse, "location", "country")
    )
    with_date = star.join_dimension_attributes(
        facts, warehouse, "hoursofday", "dayofweek"
    )
    with_topic = star.join_dimension_attributes(facts, warehouse, "title")
    reports = {
        "people_by_date": datasets.count_people_by_date(with_date),
        "engaged_by_location": datasets.count_participants_by_location(with_location),
        "responses_by_topic": sheets.rank_topics(with_topic, highlighted_topics),
        "responses_by_hour": datasets.count_responses_by_hour(with_date),
        "survey_hours": datasets.get_date_key_hours(with_date),
        "sheet_people_by_country": sheets.sum_people_by_country(
            with_location, map_names
        ),
        "sheet_people_by_weekday": sheets.sum_people_by_weekday(
            with_date, highlighted_days
        ),
    }
    rows = reduce(
        DataFrame.union,
        (_to_dashboard_rows(name, report) for name, report in reports.items()),
    )
    return warehouse.replace(SURVEY_DASHBOARD, rows)


def _to_dashboard_rows(name: str, report: DataFrame) -> DataFrame:
    metric = F.coalesce(
        *_METRIC_COLUMNS.intersection(report.columns), F.lit(None).cast("bigint")
    )
    label = concat_as_text("|", *report.drop(*_METRIC_COLUMNS).columns)
    return report.select(
        F.lit(name).alias("report"), label.alias("label"), metric.alias("value")
    )
