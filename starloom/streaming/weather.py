"""Streaming hourly weather table built from weather archive API responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.labels import NO_RAIN, RAIN, UNKNOWN_WEATHER
from starloom.operators.rows import last_per_key
from starloom.plans.weather.hours import REQUEST_KEY, WEATHER_HOURS, explode_hourly_rows
from starloom.sources.operational import SCHEMAS
from starloom.sources.warehouse import TableSpec
from starloom.streaming.batches import ChangeLogSpec, StreamRunner

LIVE_HOURS = replace(
    WEATHER_HOURS, name="live_weather_hours", partition_by="start_date"
)
APPLIED_RESPONSES = TableSpec(
    "live_weather_replies",
    "city_id binary, start_date date, fetched_at timestamp_ntz",
    key=REQUEST_KEY,
    partition_by="start_date",
)

_COUNT_COLUMN_LABELS = {
    "rain_rows": RAIN,
    "dry_rows": NO_RAIN,
    "unknown_rows": UNKNOWN_WEATHER,
}


def stream_weather(runner: StreamRunner) -> DataFrame:
    """Replace each request's hourly rows with its latest response and return counts per request.

    Response timestamps are committed last, so a retried refresh selects the same responses.
    """
    hours_table = runner.warehouse.table(LIVE_HOURS)
    applied_table = runner.warehouse.table(APPLIED_RESPONSES)
    key = list(REQUEST_KEY)

    def filter_newer_responses(
        responses: DataFrame, applied_responses: DataFrame
    ) -> DataFrame:
        return (
            last_per_key(responses, key, "fetched_at")
            .join(
                applied_responses.withColumnRenamed("fetched_at", "applied_at"),
                key,
                "left",
            )
            .filter("applied_at IS NULL OR fetched_at > applied_at")
        )

    def refresh(responses: DataFrame, batch_id: int) -> None:
        applied_responses = applied_table.read(
            applied_table.partitions_of(responses) if applied_table.is_loaded() else []
        )
        updated_requests = filter_newer_responses(
            responses.select(*applied_table.columns), applied_responses
        )
        hours_table.upsert(
            explode_hourly_rows(filter_newer_responses(responses, applied_responses)),
            cleared=updated_requests,
        )
        applied_table.upsert(updated_requests, batch_id)

    change_spec = ChangeLogSpec(SCHEMAS["weather_response"])
    requests = runner.keep(
        runner.stream("weather_response"), APPLIED_RESPONSES, change_spec, refresh
    )
    weather_type = F.col("weather_type")
    counts = [
        F.count_if(weather_type == label).alias(name)
        for name, label in _COUNT_COLUMN_LABELS.items()
    ]
    return requests.join(
        hours_table.read().groupBy(key).agg(*counts), key, "left"
    ).fillna(0)
