"""Test rebuilds, rejected find retries, reports and the survey star against hand-computed rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.dimensions import TREASURE_TYPE_SUMMARY
from starloom.plans.hunts.facts import FACT_TREASURE_FOUND, REJECTED_FINDS, FactLookups
from starloom.plans.hunts.users import DIM_USER
from starloom.plans.surveys import jobs as surveys
from starloom.plans.surveys.star import FACT_SURVEY
from starloom.plans.weather import jobs as weather
from starloom.plans.weather.hours import WEATHER_HOURS
from starloom.sources.warehouse import Warehouse
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    to_hex,
    make_unreadable,
    map_concurrently,
    stopped_after,
    uid,
    write_tables,
)

ADA, BO = uid(1), uid(2)
EASY, LONG = uid(11), uid(12)
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def make_find(number, day, received=JAN, hunter=ADA, treasure=EASY, began=None):
    """Build a find logged at noon on January `day`, started a minute earlier or on day `began`."""
    end = datetime(2024, 1, day, 12)
    start = end.replace(day=began) if began else end - timedelta(minutes=1)
    ids = {"id": uid(number), "hunter_id": hunter, "treasure_id": treasure}
    timestamps = {"log_time": end, "session_start": start}
    return {
        **ids,
        **timestamps,
        "log_type": 2,
        "received_at": datetime(2024, received.month, 20),
    }


def log_id(number):
    return to_hex(uid(number))


@pytest.fixture
def data(tmp_path):
    """Write sources with Bo first extracted in March, a four-stage treasure and a late first find."""
    return write_tables(
        tmp_path / "data",
        user_table=[
            {"id": ADA, "street": "A|B", "extracted_at": datetime(2024, 1, 1)},
            {"id": BO, "street": "A|B", "extracted_at": datetime(2024, 3, 1)},
        ],
        treasure=[{"id": t, "difficulty": 0, "terrain": 0} for t in (EASY, LONG)],
        treasure_stages=[
            {"treasure_id": t, "stages_id": b"s"} for t in [EASY, *[LONG] * 4]
        ],
        stage=[{"id": b"s", "visibility": 0}],
        treasure_log=[
            make_find(1, 10),
            make_find(2, 11, hunter=BO),
            make_find(3, 12, began=5),
            make_find(4, 3, received=FEB),
            make_find(5, 13, treasure=LONG),
        ],
    )


EXPECTED_OUTCOMES = [
    (log_id(1), JAN, None, JAN, date(2024, 1, 10), None),
    (log_id(2), JAN, "user", MAR, date(2024, 1, 11), None),
    (log_id(3), JAN, "day", FEB, date(2024, 1, 5), None),
    (log_id(4), FEB, None, FEB, date(2024, 1, 3), None),
    (log_id(5), JAN, "treasure_type", None, None, "treasure_type"),
]


def test_rejected_finds_load_in_first_run_that_resolves_their_keys(
    spark, data, warehouse_dir
):
    failure_points = [
        ("fact_by_run", 1),
        ("fact_by_run", 2),
        ("known_users", 1),
        ("parked_finds", 1),
    ]
    for failure_point in failure_points:
        with stopped_after(*failure_point):
            hunts.retry_rejected_finds(spark, data, warehouse_dir)
    assert_same_rows(
        hunts.retry_rejected_finds(spark, data, warehouse_dir), EXPECTED_OUTCOMES
    )

    with make_unreadable(Path(data, "treasure_log.parquet")):
        assert_same_rows(
            hunts.retry_rejected_finds(spark, data, warehouse_dir), EXPECTED_OUTCOMES
        )
        add_file(data, "treasure_log", [make_find(6, 2)])
        late_outcome = (log_id(6), JAN, None, MAR, date(2024, 1, 2), None)
        assert_same_rows(
            hunts.retry_rejected_finds(spark, data, warehouse_dir),
            [*EXPECTED_OUTCOMES, late_outcome],
        )


def test_rebuild_recovers_and_rejects_finds_after_repeated_interruptions(
    spark, data, warehouse_dir
):
    def rebuild(**limits):
        facts_df = hunts.hunt_warehouse_rebuild(spark, data, warehouse_dir, **limits)
        key_columns = "treasure_found_id", "log_id", "treasure_type_sk", "day_sk"
        return facts_df.select(*key_columns, "recovered")

    warehouse = Warehouse(spark, warehouse_dir)
    first_day = date(2024, 1, 10)
    hunts.hunt_warehouse_build(spark, data, warehouse_dir)
    folders_before = [
        warehouse.table(spec).folders() for spec in (DIM_USER, WEATHER_HOURS)
    ]
    for table_name in (
        "facts_before_rebuild",
        "fact_treasure_found",
        "dim_treasure_type",
    ):
        with stopped_after(table_name):
            rebuild(first_day=first_day)
    assert warehouse.read(FACT_TREASURE_FOUND).isEmpty()

    expected = [
        (1, log_id(1), 1, 1, False),
        (2, log_id(2), 1, 2, False),
        (3, log_id(5), 10, 4, True),
    ]
    assert_same_rows(rebuild(first_day=first_day), expected)
    assert_same_rows(rebuild(first_day=first_day), expected)
    rejected_df = warehouse.read(REJECTED_FINDS).select("log_id", "reason")
    assert_same_rows(rejected_df, [(uid(3), "day"), (uid(4), "day")])
    assert warehouse.read(TREASURE_TYPE_SUMMARY).first().type_count == 30
    assert folders_before == [
        warehouse.table(spec).folders() for spec in (DIM_USER, WEATHER_HOURS)
    ]
    assert_same_rows(
        rebuild().filter("recovered").select("log_id"), [(log_id(3),), (log_id(4),)]
    )


def test_rebuild_of_empty_warehouse_resolves_lookups_once(
    spark, data, warehouse_dir, monkeypatch
):
    original_resolve = FactLookups.resolve
    resolve_calls = []

    def resolve_spy(lookups, logs, **options):
        resolve_calls.append(logs)
        return original_resolve(lookups, logs, **options)

    monkeypatch.setattr(FactLookups, "resolve", resolve_spy)
    facts_df = hunts.hunt_warehouse_rebuild(
        spark, data, warehouse_dir, first_day=date(2024, 1, 10)
    )
    assert len(resolve_calls) == 1
    assert_same_rows(
        facts_df.select(
            "treasure_found_id", "log_id", "treasure_type_sk", "day_sk", "recovered"
        ),
        [
            (1, log_id(1), 1, 1, False),
            (2, log_id(2), 1, 2, False),
            (3, log_id(5), 10, 4, True),
        ],
    )
    rejected_df = Warehouse(spark, warehouse_dir).read(REJECTED_FINDS)
    assert_same_rows(
        rejected_df.select("log_id", "reason"), [(uid(3), "day"), (uid(4), "day")]
    )
    assert all(row.hunter_id and row.treasure_id for row in rejected_df.collect())


@pytest.mark.parametrize(
    "limits",
    [
        {"last_day": date(1999, 1, 1)},
        {"domains": {"size": range(0)}},
        {"domains": {"x": range(2)}},
    ],
)
def test_invalid_limits_are_rejected_before_any_write(
    spark, data, warehouse_dir, limits
):
    with pytest.raises(ValueError):
        hunts.hunt_warehouse_rebuild(spark, data, warehouse_dir, **limits)
    assert not Path(warehouse_dir).exists()


def test_combined_reports_read_only_stored_star_schema(
    spark, data, warehouse_dir, tmp_path
):
    report_rows = hunts.stored_star_reports(spark, data, warehouse_dir).collect()
    assert (
        "finds_by_difficulty_weekday",
        "0|Wednesday",
        "total_caches_searched",
        2,
    ) in report_rows
    assert (
        "duration_by_rain",
        "Unknown",
        "average_duration",
        (7 * 86400 + 180) // 4,
    ) in report_rows
    (address_row,) = (row for row in report_rows if row.report == "finds_by_address")
    assert "A|B" in address_row.label and address_row.value == 4
    assert "rainy_finds_by_difficulty" not in {row.report for row in report_rows}
    assert_same_rows(
        hunts.stored_star_reports(spark, str(tmp_path / "gone"), warehouse_dir),
        report_rows,
    )


def test_survey_dimension_member_uses_attributes_from_latest_response(
    spark, tmp_path, warehouse_dir
):
    keys = {
        f"{name}_sk": 7
        for name in ("user", "project", "flow", "topic", "location", "date")
    }
    defaults = {**keys, "role": "ADMIN", "flow_type": "f", "title": ""}
    defaults |= {"location": "a", "country": "b"}
    responses = [
        {**defaults, "survey_sk": 3, "role": "ADMIN ", "month": 2, "answers_filled": 4},
        {**defaults, "survey_sk": 1, "month": 2, "year": 2024},
        {**defaults, "survey_sk": 2, "month": 2, "answers_filled": 1},
    ]
    data_dir = write_tables(tmp_path / "data", survey_response=responses)
    with stopped_after("dim_survey_date"):
        surveys.survey_warehouse_build(spark, data_dir, warehouse_dir)
    assert not Warehouse(spark, warehouse_dir).holds(FACT_SURVEY)
    expected = [
        ("user", 7, "ADMIN ", 3, 5, 0, 2),
        ("project", 7, "", 3, 5, 0, 0),
        ("flow", 7, "f", 3, 5, 0, 0),
        ("topic", 7, "", 3, 5, 0, 0),
        ("location", 7, "a|b", 3, 5, 0, 0),
        ("date", 7, "|2|||", 3, 5, 0, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            surveys.survey_warehouse_build(spark, data_dir, warehouse_dir), expected
        )


def test_partially_fetched_month_is_requested_again(spark, tmp_path):
    def make_response(start_date, last_day):
        date_range = {
            "start_date": start_date,
            "end_date": start_date.replace(day=last_day),
        }
        return {
            "city_id": uid(1),
            **date_range,
            "fetched_at": datetime(2024, 3, 1),
            "status_code": 200,
        }

    data_dir = write_tables(
        tmp_path,
        city=[{"city_id": uid(1), "latitude": 1.0, "longitude": 2.0}],
        treasure=[{"id": EASY, "city_city_id": uid(1)}],
        weather_response=[
            make_response(JAN, 31),
            make_response(FEB, 28),
            make_response(MAR, 14),
        ],
    )
    requests_df = weather.weather_requests(spark, data_dir, start_year=2024)
    assert_same_rows(
        requests_df, [(to_hex(uid(1)), 1.0, 2.0, "2024-02-01", "2024-02-29", 1)]
    )


def test_large_table_plans_return_same_rows(spark, data_sets, as_if_large):
    jobs = (
        hunts.retry_rejected_finds,
        hunts.hunt_warehouse_rebuild,
        hunts.stored_star_reports,
    )
    futures = map_concurrently(lambda job: job(spark, data_sets["odd"]).toArrow(), jobs)
    for job, future in futures.items():
        assert_matches_spec(future.result(), job.__name__, data_sets["odd"])
