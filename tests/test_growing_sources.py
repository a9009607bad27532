"""Test loads against hand-computed rows when sources are appended to or corrected between runs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.operators.scd import OPEN_END
from starloom.plans.audits import jobs as audits
from starloom.plans.geography import jobs as geography
from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.facts import REJECTED_FINDS
from starloom.plans.sales import jobs as sales
from starloom.plans.sales.loads import REJECTED_ORDERS
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs as streams
from tests.odd_tables import city_element
from tests.small_star import (
    ADA,
    BO,
    CY,
    HARD,
    LONG,
    make_find,
    jan,
    log_id,
    order,
    make_rep,
    make_user,
    write_hunts,
)
from tests.support import (
    add_file,
    assert_same_rows,
    to_hex,
    make_unreadable,
    uid,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    return write_hunts(
        tmp_path / "data",
        [make_user(ADA, 1)],
        [make_find(1, 10), make_find(2, 11, hunter=BO)],
    )


def add_late_arriving_data(data):
    """Add user Bo and three late-arriving finds.

    One find predates the day dimension, and another has no matching treasure type.
    """
    add_file(data, "user_table", [make_user(BO, 2)])
    late_finds = [
        make_find(3, 3, treasure=HARD),
        make_find(4, 10, received=jan(19)),
        make_find(5, 12, treasure=LONG),
    ]
    add_file(data, "treasure_log", late_finds)


def test_full_rebuild_loads_or_rejects_every_find(spark, data, warehouse_dir):
    initial_facts = hunts.fact_treasure_found(spark, data, warehouse_dir, jan(21))
    assert_same_rows(
        initial_facts, [(1, log_id(1), 1, to_hex(ADA), 1, 1, 1, 3, 60, jan(21), 1)]
    )
    add_late_arriving_data(data)
    assert (
        hunts.dim_day(spark, data, warehouse_dir).orderBy("day_sk").first().date.day
        == 3
    )
    report = hunts.finds_by_difficulty_weekday(spark, data, warehouse_dir)
    assert_same_rows(report, [(0, "Wednesday", 1)])

    rebuilt_facts = hunts.fact_treasure_found(spark, data, warehouse_dir, jan(21))
    assert_same_rows(
        rebuilt_facts.select(
            "treasure_found_id", "log_id", "user_sk", "treasure_type_sk", "day_sk"
        ),
        [
            (1, log_id(3), 1, 46, 1),
            (2, log_id(1), 1, 1, 8),
            (3, log_id(4), 1, 1, 8),
            (4, log_id(2), 2, 1, 9),
        ],
    )
    rejected = Warehouse(spark, warehouse_dir).read(REJECTED_FINDS)
    assert_same_rows(rejected, [(uid(5), ADA, LONG, "treasure_type")])


def test_incremental_load_reads_only_new_files_without_losing_finds(
    spark, data, warehouse_dir
):
    def load(**options):
        facts = hunts.fact_incremental_load(spark, data, warehouse_dir, **options)
        return facts.select("treasure_found_id", "log_id", "day_sk")

    assert_same_rows(load(), [(1, log_id(1), 1)])
    with make_unreadable(Path(data, "treasure_log.parquet")):
        add_late_arriving_data(data)
        appended = [(2, log_id(3), 1), (3, log_id(4), 8), (4, log_id(2), 9)]
        assert_same_rows(load(), [(1, log_id(1), 8), *appended])
    assert_same_rows(
        load(rebuild=True), [(1, log_id(3), 1), (2, log_id(1), 8), *appended[1:]]
    )


def test_fact_stream_loads_backdated_and_previously_rejected_finds(
    spark, data, warehouse_dir
):
    def run_fact_stream():
        df = streams.stream_fact_treasure_found(spark, data, warehouse_dir).orderBy(
            "log_id"
        )
        return [row.day_sk or row.reason for row in df.collect()]

    assert run_fact_stream() == [1, "user"]
    add_late_arriving_data(data)
    assert run_fact_stream() == [8, 9, 1, 8, "treasure_type"]


def test_summary_refresh_matches_full_recompute(spark, data, warehouse_dir):
    def refresh():
        rows = hunts.daily_summary_refresh(spark, data, warehouse_dir).collect()
        assert all(row.total_duration == 60 * row.found_count for row in rows)
        return sorted(
            (r.date.day, r.difficulty, r.found_count, r.last_batch.month) for r in rows
        )

    assert refresh() == refresh() == [(10, 0, 1, 1)]
    add_late_arriving_data(data)
    assert refresh() == [(3, 1, 1, 1), (10, 0, 2, 1), (11, 0, 1, 1)]
    with make_unreadable(Path(data, "treasure_log.parquet")):
        add_file(
            data, "treasure_log", [make_find(6, 10, received=datetime(2024, 2, 5))]
        )
        assert refresh() == [(3, 1, 1, 1), (10, 0, 3, 2), (11, 0, 1, 1)]

    (treasure_file,) = Path(data, "treasure.parquet").iterdir()
    pq.write_table(pq.read_table(treasure_file).slice(0, 1), treasure_file)
    assert refresh() == [(10, 0, 3, 2), (11, 0, 1, 1)]


def test_every_order_is_loaded_or_rejected_after_backdated_rows(
    spark, tmp_path, warehouse_dir
):
    def load():
        facts = sales.fact_sales(spark, data, warehouse_dir)
        return facts.select(
            "sales_id", "date_sk", "sales_rep_sk", "revenue_mv", "loaded_at"
        )

    orders = [
        order(1, 20, entered=20),
        order(2, 20, 20, rep_id=8),
        order(3, 22, entered=22),
    ]
    data = write_tables(
        tmp_path / "data", sales_rep=[make_rep(7, 21, "East")], sales_order=orders
    )
    assert_same_rows(load(), [(1, 1, 1, 5, jan(21))])
    with make_unreadable(Path(data, "sales_order.parquet")):
        add_file(data, "sales_rep", [make_rep(7, 25, "West"), make_rep(8, 25, "East")])
        late_orders = [
            order(4, 10, 23),
            order(5, 20, 20),
            order(1, 20, 23, amount=9),
            order(6, 20, 23, 9),
        ]
        add_file(data, "sales_order", late_orders)
        assert_same_rows(
            load(),
            [
                (1, 11, 1, 5, jan(21)),
                (2, 11, 3, 5, jan(25)),
                (3, 13, 2, 5, jan(25)),
                (4, 1, 2, 5, jan(25)),
                (5, 11, 1, 5, jan(21)),
            ],
        )
    expected_rejects = [(6, date(2024, 1, 20), 9, 5, "sales_rep")]
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read(REJECTED_ORDERS), expected_rejects
    )
    assert_same_rows(
        sales.rejected_orders(spark, data, warehouse_dir), expected_rejects
    )
    assert [
        row.order_id for row in audits.unbooked_corrections(spark, data).collect()
    ] == [1]


def test_sales_rep_scd2_merges_late_extract_rows_idempotently(
    spark, tmp_path, warehouse_dir
):
    initial_reps = [
        make_rep(1, 1, "A"),
        make_rep(1, 3, "A"),
        make_rep(2, 1, "A"),
        make_rep(2, 3, "B"),
        make_rep(3, 2, "A"),
    ]
    data = write_tables(tmp_path / "data", sales_rep=initial_reps)
    sales.dim_sales_rep_scd2(spark, data, warehouse_dir)
    add_file(
        data,
        "sales_rep",
        [
            make_rep(1, 2, "B"),
            make_rep(2, 2, "B"),
            make_rep(3, 3, "A"),
            make_rep(4, 3, "C"),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            sales.dim_sales_rep_scd2(spark, data, warehouse_dir).drop("name"),
            [
                (1, 1, "A", jan(1), jan(2), 1, False),
                (5, 1, "B", jan(2), jan(3), 2, False),
                (6, 1, "A", jan(3), OPEN_END, 3, True),
                (2, 2, "A", jan(1), jan(2), 1, False),
                (4, 2, "B", jan(2), OPEN_END, 2, True),
                (3, 3, "A", jan(2), OPEN_END, 1, True),
                (7, 4, "C", jan(3), OPEN_END, 1, True),
            ],
        )


@pytest.mark.parametrize("job", [hunts.dim_user_scd2, hunts.dim_user_snapshot])
def test_user_extract_can_span_two_files(spark, tmp_path, warehouse_dir, job):
    initial_users = [make_user(ADA, 15), make_user(CY, 16)]
    logs = [make_find(1, 10), make_find(2, 11, hunter=BO)]
    data = write_tables(tmp_path / "data", user_table=initial_users, treasure_log=logs)
    job(spark, data, warehouse_dir)
    add_file(data, "user_table", [make_user(BO, 15), make_user(ADA, 16, "Oak")])
    columns = "user_id", "scd_version", "scd_start", "scd_end"
    assert_same_rows(
        job(spark, data, warehouse_dir).select(*columns),
        [
            (to_hex(ADA), 1, jan(10, 12), jan(16)),
            (to_hex(ADA), 2, jan(16), OPEN_END),
            (to_hex(BO), 1, jan(11, 12), OPEN_END),
            (to_hex(CY), 1, jan(16), OPEN_END),
        ],
    )


def test_user_scd2_keeps_history_when_source_has_only_latest_extract(
    spark, data, warehouse_dir
):
    hunts.dim_user_scd2(spark, data, warehouse_dir)
    (old_extract_file,) = Path(data, "user_table.parquet").iterdir()
    add_file(data, "user_table", [make_user(ADA, 15, "Oak")])
    old_extract_file.unlink()
    versions = hunts.dim_user_scd2(spark, data, warehouse_dir)
    experience_levels = versions.select("scd_version", "experience_level")
    assert_same_rows(experience_levels, [(1, "Starter"), (2, "Amateur")])


def test_warehouse_persists_configured_date_range_and_type_domains(
    spark, data, warehouse_dir
):
    add_late_arriving_data(data)
    assert (
        hunts.dim_day(spark, data, warehouse_dir, jan(1).date(), jan(11).date()).count()
        == 11
    )
    assert (
        hunts.dim_treasure_type(
            spark, data, warehouse_dir, {"size": range(1, 5)}
        ).count()
        == 300
    )
    rejected = hunts.rejected_finds(spark, data, warehouse_dir)
    assert_same_rows(rejected.select("log_id", "reason"), [(log_id(5), "day")])
    with pytest.raises(ValueError, match="other domains"):
        hunts.dim_treasure_type(spark, data, warehouse_dir, {"size": range(1, 6)})


def test_audits_report_duplicate_logs_untyped_treasures_and_legacy_gaps(spark, data):
    add_late_arriving_data(data)
    duplicate_logs = audits.resent_logs(spark, data).select(
        "first_log_id", "extra_logs"
    )
    assert_same_rows(duplicate_logs, [(log_id(4), 1)])
    assert_same_rows(
        audits.untyped_treasures(spark, data), [(to_hex(LONG), 0, 0, 4, 0, "size", 1)]
    )
    # The legacy load only ingested logs from hour 0, so it misses all of these finds.
    expected_daily_diff = [
        (jan(day).date(), find_count, 0, find_count)
        for day, find_count in [(3, 1), (10, 2), (11, 1)]
    ]
    assert_same_rows(audits.fact_migration_diff(spark, data), expected_daily_diff)


def test_legacy_script_replaces_apostrophes_with_double_quotes(spark, data):
    document = f'<CountryList><country sc="AA">{city_element(1, "L'Anse")}</country></CountryList>'
    add_file(
        data, "geo_file", [{"file_id": 1, "file_name": "a.xml", "xml_text": document}]
    )
    (row,) = geography.city_script_literal(spark, data).collect()
    assert row[:2] == (1, 1) and """N'L"Anse'""" in row[-1]


def test_drill_through_reads_persisted_star_schema(spark, data):
    facts = hunts.filter_facts(
        spark, data, first_day=jan(1).date(), last_day=jan(31).date()
    )
    assert_same_rows(facts, [(log_id(1), jan(10).date(), 1, 0, 60)])
    assert not [path for path in facts.inputFiles() if "/write=" not in path]
