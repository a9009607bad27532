"""Entry points for the weather enrichment jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import with_hex_ids
from starloom.plans.weather import archive, history, hours, rain
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse
from starloom.sources.web import RetryingHttpTransport, Transport

DEFAULT_START_YEAR = 2020
# Scheduled runs pass their own date. The fixed default keeps other runs reproducible.
DEFAULT_TODAY = date(2024, 3, 15)


def popular_cities(
    spark: SparkSession, data_dir: str, city_count: int = 10
) -> DataFrame:
    """Return the cities whose treasures have the most logs."""
    return with_hex_ids(
        history.get_busiest_cities(Sources(spark, data_dir), city_count)
    )


def weather_requests(
    spark: SparkSession,
    data_dir: str,
    start_year: int = DEFAULT_START_YEAR,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Return the city-months not yet fully covered by a response, with their attempt counts."""
    sources = Sources(spark, data_dir)
    requests = archive.get_pending_requests(
        sources, sources.read("weather_response"), start_year, today
    )
    date_strings = {
        name: F.col(name).cast("string") for name in ("start_date", "end_date")
    }
    return with_hex_ids(requests.withColumns(date_strings))


def fetch_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    archive_url: str,
    start_year: int = DEFAULT_START_YEAR,
    today: date = DEFAULT_TODAY,
    fetched_at: datetime | None = None,
    connections: int = 8,
    transport: Transport = RetryingHttpTransport(),
) -> DataFrame:
    """Send pending requests to the archive, store every response, and return the stored responses.

    A rerun requests only months that are missing, failed, or have gained days since the last fetch.
    `connections` limits the number of concurrent requests. Set `warehouse_dir` to `data_dir` to
    write the responses where the other jobs read them. Responses are stamped with `fetched_at`,
    which defaults to the current UTC time so that daylight saving changes cannot move it backwards.
    Requests with invalid coordinates are quarantined in a separate table and not sent.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(archive.FETCHED_RESPONSES)
    responses = table.read()
    if sources.has("weather_response"):
        responses = responses.unionByName(sources.read("weather_response"))
    requests = archive.get_pending_requests(sources, responses, start_year, today)
    warehouse.replace(
        archive.INVALID_REQUESTS, requests.filter(~archive.has_valid_coordinates())
    )
    fetched_at = fetched_at or datetime.now(UTC).replace(tzinfo=None)
    valid_requests = requests.filter(archive.has_valid_coordinates())
    archive.send_requests(
        valid_requests, table, archive_url, transport, fetched_at, connections
    )
    return with_hex_ids(table.read())


def weather_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the latest response to each request as hourly rows with rain labels."""
    hourly_df = hours.load_hours(
        Sources(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return with_hex_ids(hourly_df.drop("start_date"))


def weather_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city_count: int = 10,
    start_year: int = DEFAULT_START_YEAR,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Store the busiest cities' weather for every month, with placeholders for failed months."""
    table = Warehouse(spark, warehouse_dir).table(history.WEATHER_HISTORY)
    history.load_history(table, Sources(spark, data_dir), city_count, start_year, today)
    return with_hex_ids(table.read())


def city_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather coverage, rainy hours and the longest rain spell per city and month."""
    responses = Sources(spark, data_dir).read("weather_response")
    return with_hex_ids(
        rain.summarize_monthly_rain(
            rain.build_daily_rain_masks(hours.get_latest_hourly_rows(responses))
        )
    )
