"""Response and user counts. Each function expects responses with their dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import hour_label, sunday_first_name
from starloom.functions.text import last_two_words
from starloom.operators.measures import difference_from_previous, sum_or_zero
from starloom.operators.rows import filter_not_null

PARTICIPANT = "PARTICIPANT"


def filter_participants(responses: DataFrame) -> DataFrame:
    """Keep responses whose role exactly matches `PARTICIPANT`, excluding staff and misspellings."""
    return responses.filter(F.col("role") == PARTICIPANT)


def count_people_by_date(responses: DataFrame) -> DataFrame:
    """Count distinct users of any role per date key, ordered by weekday starting on Sunday."""
    return (
        responses.groupBy(
            "date_sk", sunday_first_name(F.col("dayofweek")).alias("day_name")
        )
        .agg(
            F.count_distinct("user_sk").alias("people_count"),
            F.min("dayofweek").alias("number"),
        )
        .orderBy(F.asc_nulls_last("number"), "date_sk")
        .drop("number")
    )


def count_participants_by_location(responses: DataFrame) -> DataFrame:
    """Count distinct participants per location string, using its last two words as the city."""
    return (
        filter_participants(responses)
        .groupBy("location")
        .agg(F.count_distinct("user_sk").alias("engaged_people"))
        .select("location", last_two_words("location").alias("city"), "engaged_people")
    )


def count_responses_by_topic(responses: DataFrame) -> DataFrame:
    """Count participant responses per topic title."""
    return (
        filter_participants(responses)
        .groupBy("title")
        .agg(F.count("*").alias("response_count"))
    )


def count_responses_by_hour(responses: DataFrame) -> DataFrame:
    """Count participant responses per hour of the day."""
    label = hour_label(F.col("hoursofday")).alias("time_of_day")
    return (
        filter_participants(responses)
        .groupBy("hoursofday")
        .agg(label, F.count("*").alias("response_count"))
        .orderBy(F.asc_nulls_last("hoursofday"))
    )


def get_date_key_hours(responses: DataFrame) -> DataFrame:
    """Return the distinct date key and hour pairs."""
    return responses.select("date_sk", "hoursofday").distinct()


def count_daily_answers(responses: DataFrame) -> DataFrame:
    """Sum filled answers per project and day, with the change from its previous active day."""
    date_columns = ["year", "month", "dayofmonth"]
    return (
        filter_not_null(responses, *date_columns)
        .groupBy("project_sk", *date_columns)
        .agg(sum_or_zero("answers_filled").alias("answers_filled"))
        .withColumn(
            "difference",
            difference_from_previous("answers_filled", ["project_sk"], date_columns),
        )
    )


def compute_completion_rates(responses: DataFrame) -> DataFrame:
    """Compute the share of questions that participants answered, per project, flow and topic."""
    filled = sum_or_zero("answers_filled")
    skipped = sum_or_zero("answers_not_filled")
    return (
        filter_participants(responses)
        .groupBy("project_sk", "flow_sk", "topic_sk")
        .agg(
            F.count("*").alias("response_count"),
            F.count_distinct("user_sk").alias("people_count"),
            filled.alias("answers_filled"),
            skipped.alias("answers_not_filled"),
            F.try_divide(filled, filled + skipped).alias("completion_rate"),
        )
    )
