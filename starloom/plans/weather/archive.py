"""Build and send weather archive requests, one per city and month."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.functions.text import fill_template
from starloom.operators.rows import filter_not_null
from starloom.plans.weather.hours import HOURLY_SERIES, HTTP_OK, REQUEST_KEY
from starloom.sources.operational import SCHEMAS, Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Table, TableSpec
from starloom.sources.web import Transport, fetch_all

# Every request sets its units explicitly, since the rain threshold is in millimetres.
UNITS = {
    "temperature_unit": "celsius",
    "wind_speed_unit": "kmh",
    "precipitation_unit": "mm",
    "timeformat": "iso8601",
}

# Hourly timestamps make up over half of a response body. Large Zstandard pages store them only once
# for adjacent responses of the same month. No query filters on `body`, so it needs no statistics.
FETCHED_RESPONSES = TableSpec(
    "weather_response",
    SCHEMAS["weather_response"],
    file_options=(
        ("compression", "zstd"),
        ("parquet.page.size", str(8 << 20)),
        ("parquet.column.statistics.enabled#body", "false"),
    ),
)
INVALID_REQUESTS = TableSpec(
    "unsendable_weather_requests",
    "city_id binary, latitude double, longitude double, start_date date, end_date date",
)
REQUESTS_PER_COMMIT = 250_000
_HASH_RANGE = 2**30


def build_monthly_requests(
    cities: DataFrame, start_year: int, today: date
) -> DataFrame:
    """Return one row per city and month through yesterday, with `start_date` and `end_date`."""
    first_day = date(start_year, 1, 1)
    yesterday = today - timedelta(days=1)
    months = F.sequence(
        F.lit(first_day), F.lit(max(first_day, yesterday)), F.expr("INTERVAL 1 MONTH")
    )
    return (
        cities.withColumn("start_date", F.explode(months))
        .filter(F.col("start_date") <= yesterday)
        .withColumn("end_date", F.least(F.last_day("start_date"), F.lit(yesterday)))
    )


def get_pending_requests(
    sources: Sources, replies: DataFrame, start_year: int, today: date
) -> DataFrame:
    """Return requests for cities with treasures whose latest response is missing, failed or partial.

    A month fetched while still in progress is requested again in full once more days are available.
    """
    treasure_cities = sources.read("treasure").select("city_id").distinct()
    cities = filter_not_null(sources.read("city"), "latitude", "longitude")
    cities = cities.join(treasure_cities, "city_id", "left_semi").select(
        "city_id", "latitude", "longitude"
    )
    request_status = replies.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max_by("status_code", "fetched_at").alias("status_code"),
        F.max_by("end_date", "fetched_at").alias("answered_until"),
    )
    is_partial = F.col("answered_until") < F.col("end_date")
    is_pending = ~F.col("status_code").eqNullSafe(HTTP_OK) | is_partial
    return (
        build_monthly_requests(cities, start_year, today)
        .join(request_status, list(REQUEST_KEY), "left")
        .filter(is_pending)
        .select(*cities.columns, "start_date", "end_date", "attempts")
        .fillna({"attempts": 0})
    )


def has_valid_coordinates() -> Column:
    """Check that a request's latitude and longitude are in range; NaN is invalid."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def build_request_url(archive_url: str) -> Column:
    """Build the URL that fetches the hourly series for each request row."""
    series = ",".join(name for name in HOURLY_SERIES if name != "time")
    separator = "&" if "?" in archive_url else "?"
    base_url = archive_url + separator + urlencode({"hourly": series, **UNITS})
    # Cast to decimal so that small coordinates are not formatted in scientific notation.
    coordinates = {
        name: F.col(name).try_cast("decimal(9,6)") for name in ("latitude", "longitude")
    }
    date_range = {name: F.col(name) for name in ("start_date", "end_date")}
    params = {
        name: value.cast("string")
        for name, value in {**coordinates, **date_range}.items()
    }
    template = "".join(f"&{name}={{{name}}}" for name in params)
    return F.concat(F.lit(base_url), fill_template(template, **params))


@temporary_stages()
def send_requests(
    requests: DataFrame,
    replies: Table,
    archive_url: str,
    transport: Transport,
    fetched_at: datetime,
    connections: int,
) -> None:
    """Send the requests and append every result, including failures, to `replies`.

    Commits in batches of about `REQUESTS_PER_COMMIT`, so an interruption loses at most one batch.
    """
    key_hash = F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(_HASH_RANGE)).alias("lot")
    staged = requests.select(
        *REQUEST_KEY, "end_date", build_request_url(archive_url).alias("url"), key_hash
    )
    # Sort by hash to cluster each batch in the files, so its scan can skip the other batches.
    staged = materialize(staged.orderBy("lot"))
    num_batches = math.ceil(staged.count() / REQUESTS_PER_COMMIT)
    for batch_index in range(num_batches):
        start, end = (
            n * _HASH_RANGE // num_batches for n in (batch_index, batch_index + 1)
        )
        batch = staged.filter(F.col("lot").between(start, end - 1))
        responses = fetch_all(batch, transport, connections, order=["start_date"])
        replies.append(responses.withColumn("fetched_at", local_time(fetched_at)))
