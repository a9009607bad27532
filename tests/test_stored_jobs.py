"""Test the audit, user erasure, monthly snapshot and dashboard jobs on stored star schemas."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.plans.audits.stars import audit_stars
from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.erasure import ERASURE_PENDING_CLEANUP
from starloom.plans.hunts.users import ERASED_USERS
from starloom.plans.sales import jobs as sales
from starloom.plans.sales.loads import DIM_SALES_DAY, DIM_SALES_REP, FACT_SALES
from starloom.plans.surveys import jobs as surveys
from starloom.plans.treasures.jobs import treasure_month_snapshot
from starloom.plans.treasures.snapshot import TREASURE_MONTHS
from starloom.sources.warehouse import Warehouse
from tests.small_star import (
    ADA,
    BO,
    CY,
    EASY,
    make_find,
    order,
    make_rep,
    make_user,
    write_hunts,
)
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    to_hex,
    map_concurrently,
    stopped_after,
    uid,
    write_tables,
)

SURVEY_REPORTS = (
    """people_by_date engaged_by_location responses_by_topic responses_by_hour
    survey_hours sheet_people_by_country sheet_people_by_weekday diff_from_previous
    survey_completion""".split()
)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def leavers(tmp_path):
    """Write sources where Ada changes address and only Bo remains in the latest user extract."""
    users = [
        make_user(ADA, 1, "Secret 1"),
        make_user(ADA, 5, "Secret 2"),
        make_user(BO, 1),
        make_user(BO, 9, "Oak"),
    ]
    return write_hunts(
        tmp_path / "data",
        users,
        [make_find(1, 3), make_find(2, 7), make_find(3, 7, hunter=BO)],
    )


def files_with_secrets(warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    return [
        str(path) for path in files if "Secret" in repr(pq.read_table(path).to_pylist())
    ]


def test_audit_counts_all_key_violations_without_writing(spark, tmp_path, warehouse):
    orders = [order(1, 1, 1), order(2, 2, 1), order(3, 2, 1, rep_id=8)]
    reps = [make_rep(rep_id, 1, "East") for rep_id in (7, 8, 9)]
    data_dir = write_tables(tmp_path / "data", sales_rep=reps, sales_order=orders)
    sales.dim_sales_day(spark, data_dir, warehouse.root, last_day=date(2024, 1, 5))
    sales.sales_warehouse_run(spark, data_dir, warehouse.root)
    day_table, rep_table, fact_table = map(
        warehouse.table, (DIM_SALES_DAY, DIM_SALES_REP, FACT_SALES)
    )
    day_table.replace(
        day_table.read().filter("date_sk <> 2").replace(5, None, "date_sk")
    )
    rep_table.append(rep_table.read().filter("sales_rep_id = 7"))
    fact_table.replace(fact_table.read().replace(2, None, "sales_rep_sk"))

    paths_before = set(Path(warehouse.root).rglob("*"))
    audit_df = audit_stars({"sales_warehouse_run": warehouse}).drop("load_name")
    assert_same_rows(audit_df, [("day", 3, 4, 1, 1, 2), ("sales_rep", 3, 4, 2, 1, 1)])
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_erasure_removes_all_pii_and_later_loads_do_not_restore_it(
    spark, leavers, warehouse
):
    erasure_rows = hunts.erase_users(spark, leavers, warehouse.root).collect()
    assert_matches_spec(erasure_rows, "erase_users", leavers)
    assert sorted(
        row.found_count for row in erasure_rows if row.address == "Erased"
    ) == [1, 1]
    add_file(
        leavers,
        "user_table",
        [make_user(ADA, 9, "Secret 3"), make_user(ADA, 12, "Secret 4")],
    )
    hunts.hunt_warehouse_build(spark, leavers, warehouse.root)
    rerun_df = hunts.erase_users(
        spark, leavers, warehouse.root, [to_hex(ADA)] * 2 + [to_hex(CY)]
    )
    assert_same_rows(rerun_df, erasure_rows)
    assert_same_rows(warehouse.read(ERASED_USERS), [(ADA,)])
    assert not files_with_secrets(warehouse)


def test_resumed_erasure_lists_pii_from_earlier_runs_for_cleanup(
    spark, leavers, warehouse
):
    hunts.hunt_warehouse_build(spark, leavers, warehouse.root)
    hunts.dim_user_snapshot(spark, leavers, warehouse.root)
    with stopped_after("dim_user"):
        hunts.erase_users(spark, leavers, warehouse.root)
    assert hunts.finds_by_address(spark, "", warehouse.root).first() == ("Erased", 2)
    resumed_df = hunts.erase_users(spark, leavers, warehouse.root, user_ids=[])
    assert_matches_spec(resumed_df, "erase_users", leavers)
    cleanup_paths = [
        url.removeprefix("file:")
        for (url,) in warehouse.read(ERASURE_PENDING_CLEANUP).collect()
    ]
    pii_files = files_with_secrets(warehouse)
    assert pii_files and all(
        path.startswith(tuple(cleanup_paths)) for path in pii_files
    )


def test_late_arriving_logs_rewrite_only_affected_months(spark, tmp_path, warehouse):
    def make_log(number, month, day, log_type, hunter=ADA):
        overrides = {"log_time": datetime(2023, month, day), "log_type": log_type}
        return make_find(number, 1, hunter) | overrides

    def refresh_and_list_rewritten_months():
        folders_before = set(table.folders(table.partitions()))
        snapshot_df = treasure_month_snapshot(spark, data_dir, warehouse.root)
        assert_matches_spec(snapshot_df, "treasure_month_snapshot", data_dir)
        return sorted(
            folder[-10:-3]
            for folder in set(table.folders(table.partitions())) - folders_before
        )

    logs = [
        make_log(1, 3, 1, 2),
        make_log(2, 3, 1, 1),
        make_log(3, 5, 1, 1),
        make_log(4, 11, 5, 2),
        make_log(5, 11, 6, 1),
    ]
    data_dir = write_hunts(tmp_path / "data", [], logs)
    table = warehouse.table(TREASURE_MONTHS)
    assert (
        len(refresh_and_list_rewritten_months()) == 8
        and not refresh_and_list_rewritten_months()
    )
    (august_row,) = (
        row for row in table.read(["2023-08-01"]).collect() if row.treasure_id == EASY
    )
    assert august_row[2:] == (0, 0, 1, 1, datetime(2023, 3, 1), 1)
    add_file(data_dir, "treasure_log", [make_log(6, 9, 9, 1)])
    assert refresh_and_list_rewritten_months() == ["2023-09", "2023-10"]
    add_file(data_dir, "treasure_log", [make_log(7, 12, 1, 2, hunter=BO)])
    add_file(data_dir, "treasure", [{"id": uid(99)}])
    assert len(refresh_and_list_rewritten_months()) == 8
    may_31 = date(2023, 5, 31)
    assert (
        treasure_month_snapshot(spark, data_dir, warehouse.root, may_31, may_31).count()
        == 4
    )


def test_survey_reports_read_only_stored_star_schema(
    spark, data_sets, warehouse, as_if_large
):
    def run_report(name):
        return getattr(surveys, name)(spark, "gone", warehouse.root).toArrow()

    surveys.survey_warehouse_build(spark, data_sets["usual"], warehouse.root)
    for name, future in map_concurrently(
        run_report, [*SURVEY_REPORTS, "survey_dashboard_refresh"]
    ).items():
        assert_matches_spec(future.result(), name, data_sets["usual"])
