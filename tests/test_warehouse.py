"""Test warehouse tables and scratch storage."""

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.session import run_concurrently
from starloom.sources import inline
from starloom.sources.inline import collect_batch_labels, create_literal_df
from starloom.sources.scratch import new_scratch_path, materialize, temporary_stages
from starloom.sources.warehouse import NULL_PARTITION, TableSpec, Warehouse
from tests.support import assert_same_rows, make_unreadable

SPEC = TableSpec("things", "key int, value string", key=("key",))


@pytest.fixture
def table(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir).table(SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SPEC.schema)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    assert table.read().isEmpty() and not table.is_loaded()


def test_read_fails_if_table_was_never_loaded(spark, warehouse_dir):
    with pytest.raises(FileNotFoundError, match="things"):
        Warehouse(spark, warehouse_dir).read(SPEC)


def test_fill_once_writes_only_to_empty_table(table, rows):
    table.fill_once(rows())
    table.fill_once(rows((1, "a")))
    table.fill_once(rows((2, "b")))
    assert_same_rows(table.read(), [(1, "a")])


def test_replace_accepts_rows_derived_from_same_table(table, rows):
    table.append(rows((1, "a")))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.upper("value")))
    assert_same_rows(table.read(), [(1, "A")])
    assert_same_rows(original_df, [(1, "a")])


def test_append_skips_replayed_or_older_position(table, rows):
    for day in (2, 2, 1, 3):
        table.append(rows((day, "a")), datetime(1969, 1, day))
    assert_same_rows(table.read(), [(2, "a"), (3, "a")])
    assert table.loaded_until() == datetime(1969, 1, 3)


def test_failed_write_preserves_previous_state_and_can_be_retried(spark, table, rows):
    table.replace(rows((1, "a")), position=1)
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id key", "IF(id = 7, raise_error('x'), '') value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, position=2)
    assert_same_rows(table.read(), [(1, "a")])
    table.replace(rows((2, "b")), position=2)
    assert_same_rows(table.read(), [(2, "b")])


def test_files_without_success_marker_are_not_read(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((2, "b")), position=5)
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [(1, "a")])
    assert not table.has_reached(5) and len(table.obsolete_folders()) == 1


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.upsert(rows((1, "f"), (4, "g"), (None, "h")))
    table.upsert(rows((4, "i"), (4, "j")), cleared=rows((2, None), (4, None)))
    table.upsert(rows(), cleared=rows((1, None)))
    assert_same_rows(table.read(), [(3, "d"), (4, "i"), (4, "j"), (None, "h")])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse_dir, rows):
    table = Warehouse(spark, warehouse_dir).table(replace(SPEC, partition_by="value"))
    table.append(rows((1, "a"), (2, "b=1: /"), (3, None), (4, "kept")))
    table.append(rows((5, "a")))
    with make_unreadable(*Path(table.path).glob("*/value=kept")):
        table.upsert(
            rows((2, "a"), (6, None)), position=7, cleared=rows((2, "b=1: /"), (1, "a"))
        )
    table.append(rows((7, "a")))
    expected = [(2, "a"), (3, None), (4, "kept"), (5, "a"), (6, None), (7, "a")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read([NULL_PARTITION, "b=1: /"]), [(3, None), (6, None)])

    assert len(obsolete_folders := table.obsolete_folders()) == 4
    for folder in obsolete_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(table.read(), expected)
    assert table.position() == 7


def test_run_removes_only_its_own_obsolete_writes(spark, table, rows, warehouse_dir):
    table.replace(rows((1, "a")))
    first_run_folders = table.folders()
    second_run_table = Warehouse(spark, warehouse_dir).table(SPEC)
    for value in "bc":
        second_run_table.replace(rows((1, value)))
    second_run_table.remove_own_obsolete()
    assert second_run_table.obsolete_folders() == first_run_folders
    assert_same_rows(second_run_table.read(), [(1, "c")])


def test_compact_preserves_rows_and_position_and_truncate_clears_both(table, rows):
    table.append(rows((1, "a")), position=1)
    table.append(rows((1, "b")), position=2)
    table.compact()
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])
    assert table.has_reached(2) and len(table.obsolete_folders()) == 2
    table.truncate()
    assert table.read().isEmpty() and table.read().columns == ["key", "value"]
    assert not table.has_reached(1)


def test_temporary_stages_removes_only_files_created_in_its_scope(spark, rows):
    retained_df = materialize(rows((1, "a")))
    with temporary_stages():
        staged_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, lambda: materialize(retained_df)),
        ]
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in staged_dfs]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert_same_rows(retained_df, [(1, "a")])


def test_cluster_requires_shared_scratch_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_collect_batch_labels_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(inline, "MAX_BATCHES", 3)
    assert collect_batch_labels(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        collect_batch_labels(spark.range(4), "id")
