"""Tests that fact loads shuffle only the data they store and build shared dimensions once."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.labels import NO_RAIN, RAIN
from starloom.plans.audits import stars
from starloom.plans.audits.jobs import stored_star_audit
from starloom.plans.hunts.facts import FactLookups
from starloom.plans.weather.rain import (
    DRY_ID,
    UNKNOWN_ID,
    WET_ID,
    build_monthly_rain_masks,
    with_rain_category,
)
from starloom.sources.inline import create_literal_df
from starloom.sources.scratch import materialize
from tests.support import assert_same_rows, measured


@pytest.fixture
def small_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_finds_and_lookups(spark, num_users):
    """Build finds for 5,000 hunters and lookups covering the first `num_users` of them.

    A few finds have a null hunter or no matching treasure type.
    """
    finds_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "unhex(md5(string(-id))) AS log_id",
        "if(id < 4, NULL, unhex(md5(string(id div 4)))) AS hunter_id",
        "id % 50 AS treasure_id",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS log_time",
        "TIMESTAMP_NTZ '2024-01-01 11:00:00' AS session_start",
    )
    lookups = FactLookups(
        materialize(
            spark.range(num_users).selectExpr("unhex(md5(string(id))) AS user_id")
        ),
        spark.range(49).selectExpr("id AS treasure_id", "id AS treasure_type_sk"),
        create_literal_df(spark, [(1, date(2024, 1, 1))], "day_sk bigint, date date"),
    )
    return materialize(finds_df), lookups


@pytest.mark.parametrize("users", [4990, 2500])
def test_only_rejected_finds_retain_unstored_columns(spark, small_broadcasts, users):
    finds_df, lookups = make_finds_and_lookups(spark, users)
    unstored_columns = {
        c: F.when(F.isnotnull("reason"), F.col(c)) for c in finds_df.columns[1:]
    }
    expected_df = lookups.resolve(finds_df).withColumns(unstored_columns)
    assert_same_rows(
        lookups.resolve(finds_df, stored=["log_id"]).toArrow(), expected_df.toArrow()
    )


def test_detects_unknown_hunters_without_shuffling_all_finds(spark, small_broadcasts):
    finds_df, lookups = make_finds_and_lookups(spark, 4990)
    with measured(spark) as metrics:
        reasons = (
            lookups.resolve(finds_df, stored=["log_id"]).toArrow()["reason"].to_pylist()
        )
    assert reasons.count("user") == 44
    assert metrics.rows_shuffled < len(reasons) == 20_000


def test_rain_mask_encodes_a_month_in_one_row(spark):
    wet_hour = datetime(2024, 1, 31, 23)
    dry_hour = datetime(2024, 1, 1)
    hours_df = spark.createDataFrame(
        [(1, wet_hour, RAIN), (1, dry_hour, NO_RAIN), (2, None, RAIN)],
        "city_id int, observed_at timestamp_ntz, weather_type string",
    )
    masks_df = build_monthly_rain_masks(hours_df)
    assert masks_df.filter("city_id = 1").count() == 1
    unknown_hours = [datetime(2024, 1, 30, 23), datetime(2024, 3, 31, 23), None]
    expected = [
        (1, wet_hour, WET_ID),
        (1, dry_hour, DRY_ID),
        *((1, hour, UNKNOWN_ID) for hour in unknown_hours),
    ]
    logs_df = spark.createDataFrame(
        [row[:2] for row in expected], "city_id int, log_time timestamp_ntz"
    )
    assert_same_rows(
        with_rain_category(logs_df, masks_df, hot={}).drop("rain_category"), expected
    )


def test_audit_shares_dimensions_between_stream_and_batch_build(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stars.FactLoad, "ensure", lambda *_: None)
    monkeypatch.setattr(
        stars, "audit_stars", lambda loads: {k: w.root for k, w in loads.items()}
    )
    roots = stored_star_audit(spark, "")
    assert roots["stream_fact_treasure_found"] == roots["hunt_warehouse_build"]
    assert len(set(roots.values())) == 5
    roots = stored_star_audit(
        spark, "", load_dirs={"hunt_warehouse_build": str(tmp_path)}
    )
    assert len(set(roots.values())) == 6
