"""Tests for the weather archive, databases and document exports."""

import io
import json
import random
import uuid
from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlparse
from urllib.response import addinfourl

import pytest
from starloom.plans.sales.jobs import sales_warehouse_run
from starloom.plans.treasures.jobs import treasure_documents
from starloom.plans.weather.archive import (
    UNITS,
    INVALID_REQUESTS,
    build_monthly_requests,
)
from starloom.plans.weather.jobs import fetch_weather, weather_hours
from starloom.sources import web
from starloom.sources.warehouse import Warehouse
from tests.odd_tables import make_weather_body
from tests.support import add_file, assert_same_rows, to_tuples, uid, write_tables


@pytest.mark.parametrize(
    "today, count, last",
    [
        (date(2024, 1, 1), 12, [(date(2023, 12, 1), date(2023, 12, 31))]),
        (date(2024, 3, 15), 15, [(date(2024, 3, 1), date(2024, 3, 14))]),
        (date(2023, 1, 1), 0, []),
    ],
)
def test_monthly_requests_end_yesterday(spark, today, count, last):
    months = to_tuples(build_monthly_requests(spark.range(1), 2023, today).drop("id"))
    assert (len(months), months[-1:]) == (count, last)


@pytest.mark.parametrize(
    "outcomes, reply, pauses",
    [
        ([None, 503, 200], (200, "body"), [1, 2]),
        ([None, None, None], (None, None), [1, 2]),
        ([400], (400, "body"), []),
    ],
)
def test_retries_only_transient_failures(monkeypatch, outcomes, reply, pauses):
    statuses, sleep_calls = iter(outcomes), []

    def fake_urlopen(url, timeout):
        status, body = next(statuses), io.BytesIO(b"body")
        if status == 200:
            return addinfourl(body, {}, url, status)
        raise HTTPError(url, status, "", {}, body) if status else TimeoutError()

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "sleep", sleep_calls.append)
    assert (web.RetryingHttpTransport()("https://archive.invalid"), sleep_calls) == (
        reply,
        pauses,
    )


@pytest.mark.parametrize(
    "header, pauses",
    [("7", [7, 7]), ("86400", []), ("Sun, 06 Nov 1994 08:49:37 GMT", [1, 2])],
)
def test_respects_retry_after_header(monkeypatch, header, pauses):
    def fake_urlopen(url, timeout):
        raise HTTPError(url, 429, "", {"Retry-After": header}, io.BytesIO(b"busy"))

    sleep_calls = []
    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "sleep", sleep_calls.append)
    assert (web.RetryingHttpTransport()("https://archive.invalid"), sleep_calls) == (
        (429, "busy"),
        pauses,
    )


def test_quarantines_requests_with_invalid_coordinates(spark, tmp_path, warehouse_dir):
    latitudes = dict(enumerate([1.0, float("nan"), 1000.0]))
    data_dir = write_tables(
        tmp_path / "data",
        city=[
            {"city_id": uid(n), "latitude": x, "longitude": 1.0}
            for n, x in latitudes.items()
        ],
        treasure=[{"id": uid(n), "city_city_id": uid(n)} for n in latitudes],
    )
    options = {"archive_url": "", "start_year": 2024, "today": date(2024, 1, 2)}
    options["fetched_at"] = datetime(2024, 1, 2, 3)
    responses_df = fetch_weather(
        spark, data_dir, warehouse_dir, transport=lambda url: (200, ""), **options
    )
    assert [row.fetched_at for row in responses_df.collect()] == [options["fetched_at"]]
    invalid_df = Warehouse(spark, warehouse_dir).read(INVALID_REQUESTS)
    assert_same_rows(invalid_df.select("city_id"), [(uid(1),), (uid(2),)])


def test_rerun_fetches_only_failed_requests(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr("starloom.plans.weather.archive.REQUESTS_PER_COMMIT", 2)
    data_dir = write_tables(
        tmp_path / "data",
        city=[{"city_id": uid(1), "latitude": 0.00001, "longitude": -7.5}],
        treasure=[{"id": uid(1), "city_city_id": uid(1)}],
    )

    def fetch(**kwargs):
        options = {
            "archive_url": "data:,",
            "start_year": 2024,
            "today": date(2024, 3, 15),
        }
        responses_df = fetch_weather(
            spark, data_dir, warehouse_dir, **options, **kwargs
        )
        return responses_df.orderBy("fetched_at", "start_date").collect()

    fetch(
        transport=lambda url: (
            (200, "{}") if "start_date=2024-01" in url else (None, None)
        )
    )
    # A `data:` URL echoes its own content, so the response bodies show what was requested.
    fetch(transport=lambda url: (200, web.RetryingHttpTransport(attempts=1)(url)[1]))
    responses = fetch()
    attempts = [
        (response.start_date.month, response.status_code) for response in responses
    ]
    assert attempts == [(1, 200), (2, None), (3, None), (2, 200), (3, 200)]
    assert dict(parse_qsl(urlparse(responses[-1].body).query)) == {
        "hourly": "temperature_2m,precipitation,weathercode",
        "latitude": "0.000010",
        "longitude": "-7.500000",
        "start_date": "2024-03-01",
        "end_date": "2024-03-14",
        **UNITS,
    }


def test_responses_are_compressed_losslessly(spark, tmp_path, warehouse_dir):
    def fake_transport(url):
        """Return a synthetic response for all requested hours, with rainfall seeded by the URL."""
        params = dict(parse_qsl(urlparse(url).query))
        rng = random.Random(url)
        month = params["end_date"][:7]
        days = range(1, int(params["end_date"][8:]) + 1)
        timestamps = [
            f"{month}-{day:02d}T{hour:02d}:00" for day in days for hour in range(24)
        ]
        rain = rng.choices([0.0, 1.5], [50, 1], k=len(timestamps))
        return 200, json.dumps(
            {"url": url, "hourly": {"time": timestamps, "precipitation": rain}}
        )

    data_dir = write_tables(
        tmp_path / "data",
        city=[{"city_id": uid(n), "latitude": n, "longitude": 1.0} for n in range(50)],
        treasure=[{"id": uid(n), "city_city_id": uid(n)} for n in range(50)],
    )
    options = {
        "archive_url": "",
        "start_year": 2023,
        "today": date(2024, 1, 1),
        "connections": 2,
    }
    responses_df = fetch_weather(
        spark, data_dir, warehouse_dir, transport=fake_transport, **options
    )
    bodies = [row.body for row in responses_df.collect()]
    assert len(set(bodies)) == len(bodies) == 600
    assert all(body == fake_transport(json.loads(body)["url"])[1] for body in bodies)
    files = Path(warehouse_dir, "weather_response").rglob("*.parquet")
    assert sum(path.stat().st_size for path in files) < sum(map(len, bodies)) / 30


def test_daily_fetch_into_data_dir_extends_current_month(spark, tmp_path):
    add_file(tmp_path, "city", [{"city_id": uid(1), "latitude": 1.0, "longitude": 1.0}])
    add_file(tmp_path, "treasure", [{"id": uid(1), "city_city_id": uid(1)}])
    data_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="weather_response"):
        weather_hours(spark, data_dir)
    for days in (1, 2):
        options = {
            "archive_url": "",
            "start_year": 2024,
            "today": date(2024, 1, 1 + days),
        }
        response = 200, make_weather_body(datetime(2024, 1, 1), [0.0, 2.0] * 12 * days)
        fetch_weather(
            spark,
            data_dir,
            data_dir,
            transport=lambda url, response=response: response,
            **options,
        )
        hour_counts_df = weather_hours(spark, data_dir).groupBy("weather_type").count()
        assert_same_rows(hour_counts_df, [("NO RAIN", 12 * days), ("RAIN", 12 * days)])


def test_documents_are_nested_preserve_nulls_and_are_range_partitioned(
    spark, data_sets, warehouse_dir
):
    treasure_documents(spark, data_sets["usual"], warehouse_dir, shards=4)
    keys_by_shard = defaultdict(list)
    for part_file in Path(warehouse_dir).glob(
        "exports/treasure_documents/*/shard=*/part-*"
    ):
        for document in map(json.loads, part_file.read_bytes().splitlines()):
            assert len(document) == len(document["stage"]) == 7
            name = document["city_name"]
            keys_by_shard[part_file.parent.name].append((name is not None, name or ""))
    assert len(keys_by_shard) == 4
    assert all(
        max(keys_by_shard[a]) < min(keys_by_shard[b])
        for a, b in pairwise(sorted(keys_by_shard))
    )
