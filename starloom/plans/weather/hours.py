"""Parse the weather archive's JSON responses into one labelled row per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.labels import UNKNOWN_WEATHER, weather_type
from starloom.operators.lookup import is_broadcastable
from starloom.operators.rows import last_per_key, repartition_if_single_split
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse

HTTP_OK = 200
REQUEST_KEY = ("city_id", "start_date")
# The parallel arrays in a response's `hourly` object, mapped to their element types.
HOURLY_SERIES = {
    "time": "string",
    "temperature_2m": "double",
    "precipitation": "double",
    "weathercode": "int",
}

WEATHER_HOURS = TableSpec(
    "weather_hours",
    """city_id binary, start_date date, observed_at timestamp_ntz, day int, hour int,
    weather_code int, weather_type string""",
    key=REQUEST_KEY,
)

_ISO_MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def get_latest_hourly_rows(responses: DataFrame) -> DataFrame:
    """Return the hourly rows of the latest response per request. The input must be file-backed.

    Stale and duplicate responses are detected from the key columns and identified by file path and
    row index. Response bodies are therefore never sorted, and are shuffled only if there are too
    many stale row locations to broadcast.
    """
    located_df = responses.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    row_locations = located_df.select(*REQUEST_KEY, "fetched_at", "place")
    latest_df = last_per_key(row_locations, REQUEST_KEY, "fetched_at", "place")
    stale_df = materialize(
        row_locations.select("place").join(latest_df, "place", "left_anti")
    )
    stale_df = stale_df if is_broadcastable(stale_df) else stale_df.hint("shuffle_hash")
    return explode_hourly_rows(
        repartition_if_single_split(located_df)
        .join(stale_df, "place", "left_anti")
        .drop("place")
    )


def explode_hourly_rows(responses: DataFrame) -> DataFrame:
    """Explode each response body into hourly rows, preserving the other columns.

    A valid response yields one row per index that exists in all its arrays and has a parseable
    timestamp. Any other response yields 24 placeholder rows for the first requested day, so the
    gap stays visible.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    hourly = F.get("parsed.items", 1)["hourly"]
    min_length = F.least(*(F.size(hourly[name]) for name in HOURLY_SERIES))
    series = [
        hourly[name].alias(name) for name in ("time", "precipitation", "weathercode")
    ]
    is_valid = F.col("is_good")
    time_str = F.col("reading.time")
    readings = F.when(is_valid, F.slice(F.arrays_zip(*series), 1, min_length))
    readings = readings.otherwise(F.array_repeat(F.lit(None), 24))
    time_from_index = F.expr(
        "CAST(start_date AS timestamp_ntz) + position * INTERVAL 1 HOUR"
    )
    observed_at = F.when(F.col("is_regular") | ~is_valid, time_from_index).when(
        time_str.rlike(_ISO_MINUTE_PATTERN), time_str.try_cast("timestamp_ntz")
    )
    label = F.when(is_valid, weather_type(F.col("reading.precipitation")))
    return (
        responses.withColumn("parsed", _parse_body())
        .withColumn("is_regular", _is_hourly_sequence(hourly["time"]))
        .withColumn("is_good", _is_valid_response(F.col("parsed"), hourly))
        .select(
            *passthrough_cols,
            "is_regular",
            is_valid,
            F.posexplode(readings).alias("position", "reading"),
        )
        .withColumn("observed_at", observed_at)
        .filter("is_regular OR observed_at IS NOT NULL")
        .select(
            *passthrough_cols,
            "observed_at",
            F.dayofmonth("observed_at").alias("day"),
            F.hour("observed_at").alias("hour"),
            F.col("reading.weathercode").alias("weather_code"),
            label.otherwise(UNKNOWN_WEATHER).alias("weather_type"),
        )
    )


def load_hours(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the hourly weather table with rows from the latest responses."""
    return warehouse.replace(
        WEATHER_HOURS, get_latest_hourly_rows(sources.read("weather_response"))
    )


def _parse_body() -> Column:
    # Spark ignores anything after the first JSON value, so wrap the body in an array between two
    # sentinels. The sentinel is the body's own hash, which the body cannot contain, so the array
    # parses as [sentinel, response, sentinel] only if the body is exactly one JSON value.
    sentinel = F.concat(
        F.lit('{"seal":'), F.xxhash64("body").cast("string"), F.lit("}")
    )
    envelope = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, "body", sentinel), F.lit("]}")
    )
    array_fields = ", ".join(
        f"{name}: array<{dtype}>" for name, dtype in HOURLY_SERIES.items()
    )
    schema = f"items array<struct<seal: long, hourly: struct<{array_fields}>>>, unreadable string"
    return F.when(
        F.col("status_code") == HTTP_OK, F.from_json(envelope, schema, _STRICT_JSON)
    )


def _is_hourly_sequence(times: Column) -> Column:
    """Check whether the timestamps are consecutive hours starting at `start_date`.

    This holds for nearly every response. A single string comparison then avoids parsing each
    timestamp, which costs more than parsing the JSON itself.
    """
    day_template = F.lit("".join(f"#T{hour:02d}:00," for hour in range(24)))
    days = F.sequence(
        "start_date", F.date_add("start_date", (F.size(times) / 24).cast("int"))
    )
    expected = F.transform(
        days, lambda day: F.replace(day_template, F.lit("#"), day.cast("string"))
    )
    length = F.size(times) * len("2024-01-31T13:00,") - 1
    return F.array_join(times, ",", "") == F.left(F.array_join(expected, ""), length)


def _is_valid_response(parsed: Column, hourly: Column) -> Column:
    is_well_formed = parsed["unreadable"].isNull() & (F.size(parsed["items"]) == 3)
    for sentinel_index in (0, 2):
        is_well_formed &= F.get(parsed["items"], sentinel_index)["seal"] == F.xxhash64(
            "body"
        )
    for name in HOURLY_SERIES:
        is_well_formed &= hourly[name].isNotNull()
    # Spark coerces any JSON value to a string. A regular hourly sequence can only have come from
    # strings; otherwise, re-parse the times as a variant with the same parser to check their type.
    time_variant = F.from_json("body", "hourly struct<time: variant>", _STRICT_JSON)[
        "hourly"
    ]["time"]
    is_string_array = F.schema_of_variant(time_variant).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    return F.coalesce(
        is_well_formed & (F.col("is_regular") | is_string_array), F.lit(False)
    )
