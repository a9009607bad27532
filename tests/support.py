"""Helpers to write input tables and to compare results."""

import math
import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.sources.operational import SCHEMAS
from starloom.sources.warehouse import Table
from starloom.specs import build_spec_sql

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}


def uid(number):
    """Encode a number as a 16-byte ID that preserves sort order."""
    return number.to_bytes(16, "big")


def to_hex(value):
    return None if value is None else value.hex().upper()


def add_file(folder, table, rows):
    """Add one Parquet file to a table. Rows are dicts, and missing columns are null."""
    columns = re.findall(r"(\w+) (\w+)", SCHEMAS[table])
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / name)


def write_tables(folder, **tables):
    """Write all operational tables; those not given are empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def query_duckdb(folder, sql):
    """Run a DuckDB query over the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def to_tuples(result):
    """Convert the rows of a DataFrame, Arrow table or list to plain tuples."""
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [
        tuple(row)
        for row in (result.collect() if hasattr(result, "collect") else result)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_rows(result):
        def sort_key(row):
            return repr(
                [
                    round(value, 5) if isinstance(value, float) else value
                    for value in row
                ]
            )

        return sorted(to_tuples(result), key=sort_key)

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                or math.isnan(a)
                and math.isnan(b)
            )
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(result, spec_name, folder):
    assert_same_rows(result, query_duckdb(folder, build_spec_sql(spec_name)))


@contextmanager
def planned_as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs get large-input plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def make_unreadable(*folders):
    """Temporarily zero out the Parquet files under `folders` to prove that nothing reads them.

    File sizes and timestamps are preserved, so directory listings are unchanged.
    """

    def overwrite(path, content):
        file_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    paths = [list(folder.rglob("*.parquet")) for folder in folders]
    assert paths and all(paths)
    contents = {path: path.read_bytes() for path in chain(*paths)}
    for path, content in contents.items():
        overwrite(path, bytes(len(content)))
    yield
    for path, content in contents.items():
        overwrite(path, content)


@contextmanager
def measured(spark):
    """Yield an object populated on exit with input and shuffle metrics for the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    store, stages = jvm_context.statusStore(), {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long sessions evict skipped stages first. Every stage that ran must still be retained.
        retained_stages = {
            n: store.lastStageAttempt(n)
            for n in job.stageIds
            if tracker.getStageInfo(n)
        }
        completed = sum(
            stage.status().name() == "COMPLETE" for stage in retained_stages.values()
        )
        assert completed >= store.job(job.jobId).numCompletedStages()
        stages |= retained_stages
    stages = list(stages.values())
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    assert stages


@contextmanager
def stopped_after(table_name, commits=1, error=InterruptedError):
    """Inject a failure after `commits` commits to the table and assert the block raises `error`."""
    original_save, committed = Table._save, []

    def save_and_maybe_fail(table, *args):
        original_save(table, *args)
        if table.spec.name == table_name:
            committed.append(table)
            if len(committed) == commits:
                raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped by the test"
    ):
        patch.setattr(Table, "_save", save_and_maybe_fail)
        yield


def map_concurrently(func, cases):
    """Run `func` per case and return futures by case. Uses threads, as small Spark jobs mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}
