"""Test the tables, reports and query plans of the stored treasure-hunt star schema."""

import re
from datetime import datetime

import pytest

from starloom.operators.quality import ConstraintError
from starloom.operators.rows import with_hex_ids
from starloom.operators.scd import METADATA_COLUMNS
from starloom.plans.hunts import dimensions, facts, jobs, users
from starloom.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_spec,
    map_concurrently,
    to_tuples,
    write_tables,
)


def most_found_first(row):
    return -row.found_count


# Expected sort key for each report; None skips the order check.
REPORTS = {
    "finds_by_difficulty_weekday": lambda row: (row.difficulty, row.weekday),
    "finds_by_date_parts": lambda row: (row.day_of_month, row.month_name),
    "finds_by_difficulty": most_found_first,
    "finds_by_address": most_found_first,
    "finds_by_country": most_found_first,
    "finds_by_cache_type": most_found_first,
    "professional_finds_by_visibility": most_found_first,
    "rainy_finds_by_difficulty": lambda row: row.difficulty,
    "duration_by_experience": lambda row: row.experience_level,
    "duration_by_rain": lambda row: row.rain_category,
    "stages_by_experience": None,
    "filter_facts": None,
    "finds_cube": None,
}


@pytest.fixture(scope="module")
def star(spark, data_sets, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("star"))
    jobs.hunt_warehouse_build(spark, data_sets["odd"], warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def reports(spark, star):
    def run_report(name):
        return getattr(jobs, name)(spark, "no sources needed", star.root).collect()

    return map_concurrently(run_report, REPORTS)


def read_public_facts(warehouse):
    facts_df = warehouse.read(facts.FACT_TREASURE_FOUND)
    return with_hex_ids(facts_df.drop(*facts.WORKING_COLUMNS))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_spec_and_sort_order(reports, data_sets, name):
    rows = reports[name].result()
    assert_matches_spec(rows, name, data_sets["odd"])
    assert not REPORTS[name] or rows == sorted(rows, key=REPORTS[name])


def test_full_build_matches_individual_table_loads(star, data_sets):
    data_dir = data_sets["odd"]
    assert_matches_spec(read_public_facts(star), "fact_treasure_found", data_dir)
    assert_matches_spec(
        with_hex_ids(star.read(facts.REJECTED_FINDS)), "rejected_finds", data_dir
    )
    versions_df = star.read(users.DIM_USER).drop(*METADATA_COLUMNS)
    assert_matches_spec(with_hex_ids(versions_df), "dim_user_scd2", data_dir)
    summary_rows = to_tuples(star.read(dimensions.TREASURE_TYPE_SUMMARY))
    assert sorted(summary_rows) == [(d, t, 9, 9.0) for d in range(5) for t in range(5)]
    rain_categories = dict(to_tuples(star.read(dimensions.DIM_RAIN)))
    assert rain_categories == {1: "No Rain", 2: "With Rain", 3: "Unknown"}


def test_date_range_filter_prunes_fact_partitions(spark, star, capsys):
    jobs.filter_facts(spark, "", star.root).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dynamicpruning.*session_month", capsys.readouterr().out
    )


def test_report_joins_only_required_dimensions(spark, star):
    files = jobs.finds_by_difficulty(spark, "", star.root).inputFiles()
    tables = {re.search(r"(\w+)/write=", path)[1] for path in files}
    assert tables == {"fact_treasure_found", "dim_treasure_type"}


def test_build_fails_on_foreign_key_violation(spark, data_sets, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        dimensions.DIM_RAIN, dimensions.load_rain(warehouse).filter("rain_id < 3")
    )
    with pytest.raises(
        ConstraintError, match="foreign_key fact_treasure_found.rain_id"
    ):
        jobs.hunt_warehouse_build(spark, data_sets["odd"], warehouse_dir)


def test_rain_restatement_matches_full_reload(
    spark, data_sets, tmp_path, warehouse_dir
):
    tables = make_edge_case_tables()
    responses = tables.pop("weather_response")
    refetched_at = datetime(2024, 3, 21)
    first_batch = [
        response for response in responses if response["fetched_at"] < refetched_at
    ]
    data_dir = write_tables(tmp_path / "data", weather_response=first_batch, **tables)
    jobs.fact_treasure_found(spark, data_dir, warehouse_dir)
    add_file(
        data_dir,
        "weather_response",
        [response for response in responses if response not in first_batch],
    )
    changes_df = jobs.fact_rain_restatement(spark, data_dir, warehouse_dir)
    assert_matches_spec(changes_df, "fact_rain_restatement", data_dir)
    assert_matches_spec(
        read_public_facts(Warehouse(spark, warehouse_dir)),
        "fact_treasure_found",
        data_dir,
    )
