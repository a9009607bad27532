"""Test that micro-batches access only the state they affect and that streams read landed rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from starloom.operators.rows import with_hex_ids
from starloom.plans.extracts.landing import land_extract
from starloom.plans.weather.jobs import fetch_weather, weather_hours
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs
from starloom.streaming.batches import Pace
from starloom.streaming.weather import LIVE_HOURS
from tests.odd_tables import make_weather_body
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    make_unreadable,
    stopped_after,
    uid,
    write_tables,
)


def make_row(table_name, record_id, month):
    """Build a row for a streaming source table from the given ID and month of 2024."""
    ts = datetime(2024, month, 15)
    return {
        "treasure_log": dict(
            id=uid(record_id), hunter_id=uid(record_id), treasure_id=b"t", log_type=2
        )
        | dict(log_time=ts, received_at=ts),
        "sales_rep": dict(sales_rep_id=record_id, office="East", extracted_at=ts),
        "sales_order": dict(
            order_id=record_id, order_date=ts.date(), sales_rep_id=1, entered_at=ts
        ),
        "weather_response": dict(city_id=b"c", start_date=ts.date(), fetched_at=ts),
    }[table_name]


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_city_activity", "treasure_log"),
        ("stream_hunt_outings", "treasure_log"),
        ("stream_sales_rep_scd2", "sales_rep"),
        ("stream_daily_revenue", "sales_order"),
        ("stream_weather_upsert", "weather_response"),
    ],
)
def test_batch_does_not_read_unaffected_partitions(
    spark, tmp_path, warehouse_dir, name, table
):
    treasures = [{"id": b"t", "city_city_id": b"c"}]
    data_dir = write_tables(
        tmp_path / "data", treasure=treasures, **{table: [make_row(table, 1, 1)]}
    )
    getattr(jobs, name)(spark, data_dir, warehouse_dir)
    add_file(data_dir, table, [make_row(table, 1_000_000, 3)])
    with make_unreadable(Path(warehouse_dir)):
        result_df = getattr(jobs, name)(spark, data_dir, warehouse_dir)
    assert_matches_spec(result_df, name, data_dir)


@pytest.mark.parametrize(
    "name, table, target",
    [
        ("stream_hunter_tiers", "treasure_log", "live_hunter_tiers"),
        ("stream_city_activity", "treasure_log", "live_city_activity"),
        ("stream_hunt_outings", "treasure_log", "live_hunt_outings"),
        ("stream_sales_rep_scd2", "sales_rep", "live_dim_sales_rep"),
        ("stream_daily_revenue", "sales_order", "live_daily_revenue"),
    ],
)
def test_batches_between_refreshes_do_not_read_stored_state(
    spark, tmp_path, name, table, target
):
    def run_stream():
        return getattr(jobs, name)(
            spark, data_dir, str(tmp_path / "stored"), Pace(files_per_batch=1)
        )

    rows = [make_row(table, record_id, 1) for record_id in range(1000)]
    treasures = [{"id": b"t", "city_city_id": b"c"}]
    data_dir = write_tables(tmp_path / "data", treasure=treasures, **{table: rows})
    run_stream()
    for record_id in (7, 1000, 1001):
        add_file(data_dir, table, [make_row(table, record_id, 1)])
    injected_failure = stopped_after(f"{target}_changes", 3, StreamingQueryException)
    with make_unreadable(tmp_path / "stored"), injected_failure:
        run_stream()
    assert_matches_spec(run_stream(), name, data_dir)


def test_late_data_merges_outings_across_weeks_and_backdates_order(spark, tmp_path):
    def make_log(log_id):
        ts = datetime(2024, 1, 7, 20) + log_id * timedelta(hours=2)
        return {"id": uid(log_id), "hunter_id": b"h", "log_time": ts, "received_at": ts}

    data_dir = write_tables(tmp_path / "data")
    for log_ids, month in [
        ((0, 1, 200), 3),
        (range(3, 199), 2),
        ((2,), 4),
        ((199,), 1),
    ]:
        add_file(data_dir, "treasure_log", map(make_log, log_ids))
        add_file(data_dir, "sales_order", [make_row("sales_order", 1, month)])
    for name in ("stream_hunt_outings", "stream_daily_revenue"):
        rows = getattr(jobs, name)(
            spark, data_dir, pace=Pace(1, batches_per_refresh=1)
        ).collect()
        assert_matches_spec(rows, name, data_dir)
        assert len(rows) == 1


def test_stream_processes_committed_landing_writes_exactly_once(
    spark, tmp_path, warehouse_dir
):
    def collect_found_counts():
        tiers_df = jobs.stream_hunter_tiers(spark, data_dir, warehouse_dir)
        return [row.found_count for row in tiers_df.collect()]

    data_dir = write_tables(
        tmp_path / "data", treasure_log=[make_row("treasure_log", 1, 1)]
    )
    assert collect_found_counts() == [1]
    sources = Sources(spark, data_dir)
    logs_df = sources.raw("treasure_log")
    landing_table = sources.landed("treasure_log")
    land_extract(logs_df.drop("received_at"), landing_table, datetime(2024, 2, 1))
    with pytest.raises(PySparkException):
        landing_table.append(
            logs_df.union(logs_df.filter("raise_error('stopped by the test') IS NULL"))
        )
    assert len(list(Path(landing_table.path).glob("write=*"))) == 1
    landing_table.compact()
    assert collect_found_counts() == [2]


def test_stream_accepts_landing_table_overwrite_only_as_first_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", treasure_log=[make_row("treasure_log", 1, 1)]
    )
    sources = Sources(spark, data_dir)
    logs_df = sources.raw("treasure_log")
    landing_table = sources.landed("treasure_log")
    landing_table.replace(logs_df)
    assert jobs.stream_hunter_tiers(spark, data_dir).first().found_count == 2
    landing_table.replace(logs_df)
    with pytest.raises(ValueError, match="cannot follow treasure_log"):
        jobs.stream_hunter_tiers(spark, data_dir)


def test_weather_stream_ingests_fetched_responses(spark, tmp_path, warehouse_dir):
    data_dir = str(tmp_path / "data")
    add_file(data_dir, "city", [{"city_id": uid(1), "latitude": 1.0, "longitude": 1.0}])
    add_file(data_dir, "treasure", [{"id": uid(1), "city_city_id": uid(1)}])
    response = 200, make_weather_body(datetime(2024, 1, 1), [0.0, 2.0] * 12)
    fetch_options = {"archive_url": "", "start_year": 2024, "today": date(2024, 1, 2)}
    fetch_weather(
        spark, data_dir, data_dir, transport=lambda url: response, **fetch_options
    )
    assert (
        jobs.stream_weather_upsert(spark, data_dir, warehouse_dir).first().rain_rows
        == 12
    )
    streamed_df = Warehouse(spark, warehouse_dir).read(LIVE_HOURS).drop("start_date")
    assert_same_rows(with_hex_ids(streamed_df), weather_hours(spark, data_dir))
