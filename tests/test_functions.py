"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import choices, dates, geo, labels, text

# Falls in the DST gap of the test time zone, where clocks skip from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 900_000)
SUNDAY = date(2023, 9, 3)

CASES = {
    labels.experience_level: (
        "int",
        {None: "Starter", 0: "Starter", 1: "Amateur", 3: "Amateur"}
        | {4: "Professional", 10: "Professional", 11: "Pirate"},
    ),
    labels.weather_type: ("double", {None: "NO RAIN", 0.99: "NO RAIN", 1.0: "RAIN"}),
    labels.cache_type: ("int", {0: "Physical", 1: "Virtual", None: "Virtual"}),
    dates.season: (
        "date",
        {
            date(2024, 2, 29): "Winter",
            date(2024, 3, 1): "Spring",
            date(2024, 8, 31): "Summer",
        }
        | {date(2024, 11, 30): "Autumn", date(2024, 12, 1): "Winter", None: None},
    ),
    dates.weekday_name: ("date", {SUNDAY: "Sunday", None: None}),
    dates.month_name: ("date", {SUNDAY: "September"}),
    dates.sunday_first_name: ("int", {0: "Sunday", 6: "Saturday", 7: None, -1: None}),
    dates.hour_label: (
        "int",
        {0: "00:00", 7: "07:00", 13: "13:00", 100: "100:00", None: None},
    ),
    dates.hour_start: ("timestamp_ntz", {DST_GAP_TIME: datetime(2024, 3, 10, 2)}),
    dates.month_start: ("timestamp_ntz", {DST_GAP_TIME: date(2024, 3, 1)}),
    text.last_word: (
        "string",
        {"1 Elm Costa Rica": "Rica", "Peru": "Peru", "Elm ": ""},
    ),
    text.last_two_words: (
        "string",
        {
            "1 Elm Port Town": "Port Town",
            "Port Town": "Port Town",
            " a b  c ": "a b  c",
        },
    ),
    text.to_number: (
        "string",
        {
            "6.5e+001": 65.0,
            "-.5": -0.5,
            "n/a": None,
            "NaN": None,
            " 1": None,
            "1\n": None,
        },
    ),
    text.decode_id: (
        "string",
        {"A" * 22 + "==": bytes(16), "AAAA": None, "?" * 22 + "==": None},
    ),
    text.sql_literal: ("string", {"L'Anse": "L''Anse", "''": "''''", None: ""}),
}


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_unary_function_returns_expected_values(spark, function):
    data_type, expected = CASES[function]
    values = [
        F.lit(None if value is None else str(value)).cast(data_type)
        for value in expected
    ]
    assert evaluate(spark, *map(function, values)) == list(expected.values())


def test_duration_truncates_toward_zero_and_ignores_dst(spark):
    start, end = map(
        dates.local_time, (DST_GAP_TIME, datetime(2024, 3, 10, 3, 0, 2, 100_000))
    )
    durations = dates.duration_seconds(start, end), dates.duration_seconds(end, start)
    assert evaluate(spark, *durations) == [1801, -1801]


def test_full_address_keeps_separators_for_null_parts(spark):
    assert evaluate(
        spark, text.full_address(*map(F.lit, ("1", None, "Elm", None)))
    ) == ["1  Elm "]


def test_bucket_index_matches_linear_search(spark):
    bounds, values = [2, 4, 6, 8, 10], range(12)
    inclusive = [choices.bucket_index(F.lit(value), bounds) for value in values]
    exclusive = [
        choices.bucket_index(F.lit(value), bounds, inclusive=False) for value in values
    ]
    assert evaluate(spark, *inclusive) == [
        sum(b <= value for b in bounds) for value in values
    ]
    assert evaluate(spark, *exclusive) == [
        sum(b < value for b in bounds) for value in values
    ]


def test_collapse_to_other_and_replace_aliases_accept_empty_collections(spark):
    columns = choices.collapse_to_other(F.lit("x"), []), choices.replace_aliases(
        F.lit("x"), {}
    )
    assert evaluate(spark, *columns) == ["Other", "x"]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    distances = evaluate(
        spark, *(geo.great_circle_km(*map(F.lit, pair)) for pair in point_pairs)
    )
    assert distances == pytest.approx([111.19493, 20015.0868, 0.0])
