"""Test that incremental load cost scales with new data rather than stored history."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.operators import membership
from starloom.operators.membership import semi_join_keys, exclude_existing_keys
from starloom.operators.numbering import max_surrogate_key
from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.users import DIM_USER_SNAPSHOT
from starloom.sources.inline import create_literal_df
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse
from tests.small_star import ADA, BO, make_find, make_user, write_hunts
from tests.support import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    make_unreadable,
    measured,
    stopped_after,
    uid,
)

STORED_IDS = 800_000


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a table of even IDs, appended in four runs of two files each."""
    spec = TableSpec(
        "history", "id bigint, day date, run int", partition_by="run", sort_by="id"
    )
    table = Warehouse(spark, tmp_path_factory.mktemp("costs")).table(spec)
    step = STORED_IDS // 2
    for run in range(4):
        ids_df = spark.range(run * step, (run + 1) * step, 2, 2)
        table.append(
            ids_df.withColumns(
                {"day": F.lit(date(2024, 1, run + 1)), "run": F.lit(run)}
            )
        )
    return table


def test_large_batch_shuffles_only_candidate_stored_ids(spark, history, as_if_large):
    batch_df = spark.range(0, 2 * STORED_IDS, 401)
    with measured(spark) as metrics:
        new_rows = exclude_existing_keys(batch_df, history.read(), "id").collect()
    assert_same_rows(new_rows, batch_df.filter("id % 2 = 1"))
    assert metrics.rows_shuffled < STORED_IDS / 20


def test_skips_files_outside_batch_key_ranges(spark, history, as_if_large):
    batch_df = spark.range(2 * STORED_IDS, 2 * STORED_IDS + 3000).union(
        spark.range(10, 12)
    )
    with measured(spark) as metrics:
        new_rows = exclude_existing_keys(batch_df, history.read(), "id").collect()
    assert_same_rows(new_rows, batch_df.filter("id <> 10"))
    assert metrics.rows_read < STORED_IDS / 20


@pytest.mark.parametrize(
    "kind, values",
    [
        ("bigint", [-(2**63), -1000, -1, 0, 1, 2, 999, 2**63 - 2, 2**63 - 1, None]),
        (
            "binary",
            [b"", b"\0", b"\0\0", b"\x7f", b"\x80", b"\x80" * 17, b"\xff" * 20, None],
        ),
        ("string", ["", "a", "é", "😀", None]),
    ],
)
def test_range_and_bloom_filters_keep_matching_keys(
    spark, as_if_large, monkeypatch, kind, values
):
    monkeypatch.setattr(membership, "MAX_RANGES", 3)
    df = materialize(
        create_literal_df(spark, [(value,) for value in values] * 2, f"key {kind}")
    )
    for keys in (values[::2], values[1::2], []):
        keys_df = materialize(
            create_literal_df(spark, [(value,) for value in keys], f"key {kind}")
        )
        assert_same_rows(
            semi_join_keys(df, keys_df), [(v,) for v in keys * 2 if v is not None]
        )


def test_saturated_bloom_filter_keeps_matches_across_key_types(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", 2048)
    keys_df = materialize(spark.range(0, 90_000, 3).selectExpr("int(id) AS id"))
    assert semi_join_keys(spark.range(90_000), keys_df).count() == 30_000


def test_max_surrogate_key_uses_parquet_footer_statistics(spark, history):
    with measured(spark) as metrics:
        assert max_surrogate_key(history, "id") == 2 * STORED_IDS - 2
    assert metrics.rows_read <= len(history.read().inputFiles())
    assert history.bounds("day", ["1", "2"]) == (date(2024, 1, 2), date(2024, 1, 3))
    empty_table = history.beside("empty", "id bigint")
    assert max_surrogate_key(empty_table, "id") == 0
    empty_table.create()
    assert max_surrogate_key(empty_table, "id") == 0


def test_scd2_merge_skips_closed_versions_and_old_extracts(
    spark, tmp_path, warehouse_dir
):
    users = [
        make_user(ADA, 1),
        make_user(BO, 1),
        make_user(ADA, 2, "Oak"),
        make_user(BO, 3, "Oak"),
    ]
    data = write_hunts(tmp_path / "odd name é 100%", users, [make_find(1, 2)])
    hunts.dim_user_scd2(spark, data, warehouse_dir)
    closed_partitions = Path(warehouse_dir).glob("dim_user/*/scd_part=closed*")
    with make_unreadable(Path(data, "user_table.parquet"), *closed_partitions):
        add_file(
            data,
            "user_table",
            [make_user(ADA, 4, "Ash"), make_user(ADA, 5), make_user(BO, 5, "Oak")],
        )
        versions_df = hunts.dim_user_scd2(spark, data, warehouse_dir)
        current_rows = hunts.latest_version(spark, data, warehouse_dir).collect()
    assert_matches_spec(versions_df, "dim_user_scd2", data)
    assert_matches_spec(current_rows, "latest_version", data)


def test_snapshot_load_cost_does_not_grow_with_history(spark, tmp_path, warehouse_dir):
    user_ids, run_metrics = range(1000), []
    data = write_hunts(tmp_path / "data", [], [])
    table = Warehouse(spark, warehouse_dir).table(DIM_USER_SNAPSHOT)
    for day in range(2, 12):
        closed_partitions = {folder for folder in table.folders() if "closed" in folder}
        add_file(data, "user_table", [make_user(uid(n), day) for n in user_ids])
        add_file(
            data,
            "treasure_log",
            [make_find(1000 * day + n, day - 1, uid(n)) for n in user_ids],
        )
        with measured(spark) as metrics:
            versions_df = hunts.dim_user_snapshot(spark, data, warehouse_dir)
        run_metrics.append(metrics)
    # Allow for a few metadata rows per additional source file.
    assert run_metrics[9].rows_read <= run_metrics[1].rows_read + 100
    assert run_metrics[9].rows_shuffled <= run_metrics[1].rows_shuffled
    assert len(closed_partitions) == 8 and closed_partitions < set(table.folders())
    assert_matches_spec(versions_df.toArrow(), "dim_user_snapshot", data)


def test_incremental_merge_does_not_reread_counted_finds(
    spark, tmp_path, warehouse_dir
):
    def append_and_merge(day):
        add_file(
            data, "user_table", [make_user(ADA, day, f"Lane {day}"), make_user(BO, day)]
        )
        add_file(
            data,
            "treasure_log",
            [make_find(day, day - 1), make_find(day + 1, day - 1, BO)],
        )
        return hunts.dim_user_scd2(spark, data, warehouse_dir)

    note_logs = [make_find(100 + n, 1) | {"log_type": 0} for n in range(20)]
    data = write_hunts(tmp_path / "data", [], [make_find(1, 1), *note_logs])
    append_and_merge(2)
    append_and_merge(4)
    with make_unreadable(Path(data, "treasure_log.parquet")):
        versions = append_and_merge(6).toArrow()
    assert "Professional" in versions["experience_level"].to_pylist()
    assert_matches_spec(versions, "dim_user_scd2", data)


@pytest.mark.parametrize(
    "load, dimension, first_tier",
    [
        (hunts.dim_user_snapshot, "dim_user_snapshot", "Amateur"),
        (hunts.dim_user_scd2, "dim_user", "Starter"),
    ],
)
def test_log_totals_handle_early_late_and_deleted_logs(
    spark, tmp_path, warehouse_dir, load, dimension, first_tier
):
    def load_and_get_tier(day, *finds):
        add_file(data, "user_table", [make_user(ADA, day, f"Lane {day}")])
        add_file(data, "treasure_log", finds)
        active_df = load(spark, data, warehouse_dir).filter("scd_active")
        return active_df.first().experience_level

    data = write_hunts(
        tmp_path / "data", [], [make_find(1, 1), make_find(2, 3), make_find(3, 3)]
    )
    assert [load_and_get_tier(2), load_and_get_tier(4)] == [first_tier, "Amateur"]
    with stopped_after(f"{dimension}_log_totals"):
        load_and_get_tier(6, make_find(4, 1))
    assert [load_and_get_tier(8), load_and_get_tier(10)] == [
        "Professional",
        "Professional",
    ]
    Path(data, "treasure_log.parquet", "part-003.parquet").unlink()
    assert load_and_get_tier(12) == "Amateur"
