"""Hourly weather history for the cities with the most treasure-hunting activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.operators.numbering import number_rows
from starloom.operators.rows import last_per_key, top_rows
from starloom.plans.weather.archive import build_monthly_requests
from starloom.plans.weather.hours import REQUEST_KEY, explode_hourly_rows
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Table, TableSpec

WEATHER_HISTORY = TableSpec(
    "weather_history",
    """id bigint, city string, city_id binary, observed_at timestamp_ntz, day int, hour int,
    weather_code int, weather_type string""",
)


def get_busiest_cities(sources: Sources, limit: int) -> DataFrame:
    """Return the top cities by count of timestamped logs of any type; ties go to the lower ID."""
    log_counts = (
        sources.read("treasure_log")
        .groupBy("treasure_id")
        .agg(F.count("log_time").alias("n"))
    )
    cities = (
        log_counts.join(sources.read("treasure"), "treasure_id")
        .groupBy("city_id")
        .agg(F.sum("n").alias("log_count"))
        .join(sources.read("city"), "city_id")
        .select("city_id", "city_name", "latitude", "longitude", "log_count")
    )
    return top_rows(cities, limit, -F.col("log_count"), "city_id")


@temporary_stages()
def load_history(
    table: Table, sources: Sources, city_count: int, start_year: int, today: date
) -> None:
    """Overwrite the weather history with data through yesterday.

    Requests are joined to the stored responses. A request with no response is treated as failed.
    """
    cities = get_busiest_cities(sources, city_count).select(
        "city_id", F.col("city_name").alias("city")
    )
    requests = materialize(build_monthly_requests(cities, start_year, today))
    matched_responses = lookup(
        sources.read("weather_response"), requests, REQUEST_KEY, "left_semi"
    )
    latest_responses = last_per_key(
        matched_responses.drop("end_date"), REQUEST_KEY, "fetched_at"
    )
    hourly_df = explode_hourly_rows(
        requests.join(latest_responses, list(REQUEST_KEY), "left")
    )
    hourly_df = hourly_df.select(*(name for name in table.columns if name != "id"))
    order_by = ["city_id", "observed_at", "weather_code", "weather_type"]
    table.replace(number_rows(hourly_df, order_by, "id"))
