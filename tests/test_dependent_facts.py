"""Tests that stored facts stay consistent when rebuilds or late-arriving rows change dimensions."""

from itertools import permutations

import pytest

from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.dependents import (
    FACT_BY_ARRIVAL,
    INCREMENTAL_FACTS,
    LIVE_FACTS,
    LIVE_REJECTED_FINDS,
    DEFERRED_FINDS,
)
from starloom.plans.hunts.dimensions import DIM_TREASURE_TYPE
from starloom.plans.hunts.facts import FACT_TREASURE_FOUND
from starloom.plans.hunts.users import DIM_USER
from starloom.plans.sales import jobs as sales
from starloom.plans.sales.loads import DIM_SALES_REP, FACT_SALES, stored_facts
from starloom.sources.warehouse import Warehouse
from starloom.specs import build_spec_sql
from starloom.streaming import jobs as streams
from tests.small_star import (
    ADA,
    BO,
    CY,
    HARD,
    LONG,
    make_find,
    jan,
    order,
    make_rep,
    make_user,
    write_hunts,
)
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    query_duckdb,
    map_concurrently,
    stopped_after,
    uid,
    write_tables,
)

INCREMENTAL_LOADS = (
    hunts.fact_incremental_load,
    hunts.retry_rejected_finds,
    streams.stream_fact_treasure_found,
)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def test_facts_keep_correct_treasure_type_across_rebuilds(spark, tmp_path, warehouse):
    def run_incremental_loads():
        for job in INCREMENTAL_LOADS:
            job(spark, data_dir, warehouse.root)

    def rebuild(**options):
        hunts.hunt_warehouse_rebuild(spark, data_dir, warehouse.root, **options)

    def assert_fact_tables_match(*log_numbers):
        expected_types = {1: (0, 1), 2: (1, 1), 3: (0, 4), 4: (1, 1)}
        for incremental_fact in INCREMENTAL_FACTS:
            types_df = warehouse.read(DIM_TREASURE_TYPE)
            joined_df = warehouse.read(incremental_fact.facts).join(
                types_df, "treasure_type_sk", "left"
            )
            expected = [
                (uid(number), *expected_types[number]) for number in log_numbers
            ]
            assert_same_rows(joined_df.select("log_id", "difficulty", "size"), expected)

    finds = [
        make_find(1, 10),
        make_find(2, 11, treasure=HARD),
        make_find(3, 12, treasure=LONG),
    ]
    data_dir = write_hunts(tmp_path / "data", [make_user(ADA, 1)], finds)
    run_incremental_loads()
    with stopped_after(FACT_BY_ARRIVAL.name):
        rebuild()
    add_file(data_dir, "treasure_log", [make_find(4, 13, treasure=HARD)])
    run_incremental_loads()
    assert_fact_tables_match(1, 2, 3, 4)

    restricted_options = {
        "domains": {"difficulty": range(1, 3)},
        "first_day": jan(12).date(),
    }
    with stopped_after(DEFERRED_FINDS.name):
        rebuild(**restricted_options)
    rebuild(**restricted_options)
    assert_fact_tables_match(4)
    assert warehouse.read(FACT_BY_ARRIVAL).first().treasure_found_id == 1
    for reject_table in (DEFERRED_FINDS, LIVE_REJECTED_FINDS):
        reasons = [
            (uid(1), "treasure_type"),
            (uid(2), "day"),
            (uid(3), "treasure_type"),
        ]
        assert_same_rows(
            warehouse.read(reject_table).select("log_id", "reason"), reasons
        )

    rebuild()
    run_incremental_loads()
    assert_fact_tables_match(1, 2, 3, 4)
    fact_ids_df = warehouse.read(FACT_BY_ARRIVAL).select("treasure_found_id", "log_id")
    assert_same_rows(fact_ids_df, enumerate(map(uid, (4, 1, 2, 3)), 1))


def test_sales_fact_scd_versions_match_full_refresh(spark, tmp_path, warehouse):
    def assert_matches_full_refresh():
        facts_df = stored_facts(warehouse)
        reps_df = warehouse.read(DIM_SALES_REP)
        joined_df = facts_df.join(
            reps_df, ["sales_rep_sk", "sales_rep_id", "scd_version"]
        )
        expected_sql = f"""
            SELECT sales_id, f.scd_version, office FROM ({build_spec_sql("fact_sales")}) f
            JOIN ({build_spec_sql("dim_sales_rep_scd2")}) USING (sales_rep_sk)"""
        assert_same_rows(
            joined_df.select("sales_id", "scd_version", "office"),
            query_duckdb(data_dir, expected_sql),
        )

    reps = [
        make_rep(7, 1, "A"),
        make_rep(7, 3, "C"),
        make_rep(8, 1, "A"),
        make_rep(8, 3, "A"),
        make_rep(9, 2, "A"),
    ]
    orders = [
        order(10 * day + rep_id, 1, day, rep_id) for day in (1, 3) for rep_id in (7, 8)
    ]
    data_dir = write_tables(tmp_path / "data", sales_rep=reps, sales_order=orders)
    sales.fact_sales(spark, data_dir, warehouse.root)
    table = warehouse.table(FACT_SALES)
    folders = table.folders()
    first_run_folders = table.folders(["2024-01-01"])

    # This late extract only renumbers a fact's SCD version, so no facts are rewritten.
    add_file(data_dir, "sales_rep", [make_rep(7, 2, "B")])
    sales.fact_sales(spark, data_dir, warehouse.root)
    assert_matches_full_refresh()
    assert table.folders() == folders

    # This late extract splits an SCD version; the third run's fact maps to the last resulting one.
    add_file(data_dir, "sales_rep", [make_rep(8, 2, "B")])
    with stopped_after("dim_sales_rep_extracts"):
        sales.dim_sales_rep_scd2(spark, data_dir, warehouse.root)
    sales.dim_sales_rep_scd2(spark, data_dir, warehouse.root)
    assert_matches_full_refresh()
    assert table.folders(["2024-01-01"]) == first_run_folders


def test_scd_versions_match_full_refresh_for_any_extract_order(spark, tmp_path):
    # Ada and Bo own treasures, which the initial dimension load does not account for.
    extracts = {
        5: [make_user(ADA, 5), make_user(CY, 5)],
        15: [make_user(ADA, 15), make_user(BO, 15), make_user(CY, 15, "Oak")],
        25: [make_user(ADA, 25), make_user(BO, 25), make_user(CY, 25)],
    }
    finds = [make_find(1, 2), make_find(2, 10, hunter=BO), make_find(3, 20, hunter=CY)]

    def load_extracts(days):
        case_dir = tmp_path / "-".join(map(str, days))
        data_dir = write_hunts(case_dir / "data", [], finds, owners=(ADA, BO, None))
        for day in days:
            add_file(data_dir, "user_table", extracts[day])
            versions_df = hunts.dim_user_scd2(
                spark, data_dir, str(case_dir / "warehouse")
            )
        return versions_df.toArrow(), query_duckdb(
            data_dir, build_spec_sql("dim_user_scd2")
        )

    for future in map_concurrently(load_extracts, permutations(extracts)).values():
        actual, expected = future.result()
        assert_same_rows(
            actual.drop_columns("user_sk"), expected.drop_columns("user_sk")
        )
        assert len(set(actual["user_sk"].to_pylist())) == expected.num_rows == 6


def test_finds_are_rekeyed_when_user_versions_are_split_or_removed(
    spark, tmp_path, warehouse, as_if_large
):
    users = [make_user(ADA, 15), make_user(BO, 15), make_user(BO, 25)]
    finds = [make_find(1, 2), make_find(2, 18), make_find(3, 28, hunter=BO)]
    data_dir = write_hunts(tmp_path / "data", users, finds, owners=(ADA, BO, None))
    hunts.fact_treasure_found(spark, data_dir, warehouse.root)
    streams.stream_fact_treasure_found(spark, data_dir, warehouse.root)

    # Ada's only version splits in two. Bo's second version (surrogate key 3) becomes redundant.
    add_file(data_dir, "user_table", [make_user(ADA, 5), make_user(CY, 30)])
    streamed_df = streams.stream_fact_treasure_found(spark, data_dir, warehouse.root)
    assert_matches_spec(streamed_df, "stream_fact_treasure_found", data_dir)
    versions_df = warehouse.read(DIM_USER).select("user_sk", "user_id", "scd_version")
    assert_same_rows(versions_df, [(4, ADA, 1), (1, ADA, 2), (2, BO, 1), (5, CY, 1)])
    for spec in (FACT_TREASURE_FOUND, LIVE_FACTS):
        facts_df = warehouse.read(spec)
        matched_df = facts_df.join(
            versions_df,
            [name for name in versions_df.columns if name in facts_df.columns],
        )
        assert_same_rows(
            matched_df.select("log_id", "user_sk"), zip(map(uid, (1, 2, 3)), (4, 1, 2))
        )
