"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.plans.estimates import jobs
from starloom.plans.estimates.sketches import find_heavy_hitters, participant_reach
from starloom.specs import build_spec_sql
from tests.support import assert_same_rows, query_duckdb, to_tuples

DATA_SETS = pytest.mark.parametrize("data_set", ["usual", "odd", "empty"])


def assert_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by the larger of 5% or 2."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in to_tuples(rows)} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


@DATA_SETS
def test_hunters_by_city(spark, data_sets, data_set):
    exact_sql = """
        SELECT hex(city_city_id) AS city, date_trunc('month', log_time)::DATE AS month,
               count(*), count(DISTINCT hunter_id)
        FROM treasure_log l JOIN treasure t ON t.id = l.treasure_id
        WHERE log_type = 2 AND hunter_id NOT NULL AND log_time NOT NULL AND city_city_id NOT NULL
        GROUP BY ROLLUP (city, month) HAVING count(*) > 0"""
    data_dir = data_sets[data_set]
    assert_close(
        jobs.approx_hunters_by_city(spark, data_dir), query_duckdb(data_dir, exact_sql)
    )


@DATA_SETS
def test_participant_reach(spark, data_sets, data_set):
    exact_sql = """
        SELECT country, title, count(*), count(DISTINCT user_sk) FROM survey_response
        WHERE role = 'PARTICIPANT' GROUP BY CUBE (country, title) HAVING count(*) > 0"""
    data_dir = data_sets[data_set]
    assert_close(
        jobs.approx_survey_reach(spark, data_dir), query_duckdb(data_dir, exact_sql)
    )


def test_participants_in_multiple_groups_are_counted_once(spark):
    responses_df = spark.range(400_000).selectExpr(
        "id % 300000 user_sk",
        "'PARTICIPANT' role",
        "'X' country",
        "string(id div 200000) title",
    )
    by_title = [
        ("0", 200_000, 200_000),
        ("1", 200_000, 200_000),
        (None, 400_000, 300_000),
    ]
    expected = [(country, *row) for country in ("X", None) for row in by_title]
    assert_close(participant_reach(responses_df), expected)


@DATA_SETS
def test_duration_percentiles(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    facts_sql = build_spec_sql("fact_rows")
    sql = f"SELECT difficulty, terrain, list_sort(list(duration)) FROM ({facts_sql}) GROUP BY ALL"
    exact = {row[:2]: row[2] for row in to_tuples(query_duckdb(data_dir, sql))}
    rows = jobs.approx_duration_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.found_count for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        durations = exact[row[:2]]
        tolerance = 0.005 * row.found_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.found_count
                <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 ELSE id END AS key"
    df = spark.range(0, 90_000, 1, 8).selectExpr(key_expr)
    assert_same_rows(find_heavy_hitters(df, "key", 0.01), [(-1, 30_000), (-2, 900)])
