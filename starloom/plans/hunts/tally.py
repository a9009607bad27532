"""Incremental per-user log counts that avoid a full log scan on every load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.operators.loads import LoadSchedule
from starloom.operators.measures import merge_aggregates
from starloom.operators.rows import filter_not_null
from starloom.sources.file_marks import (
    file_fingerprint,
    is_in_files,
    get_file_fingerprints,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Table


def logs_per_load(logs: DataFrame, schedule: LoadSchedule) -> DataFrame:
    """Return `log_count` and `first_log` since the previous load, by `user_id` and `extracted_at`.

    Pre-aggregating avoids skew in the running totals: each user has at most one row per load.
    """
    logs = schedule.with_next_load(logs, "log_time", "extracted_at", same_instant=False)
    return (
        filter_not_null(logs, "hunter_id")
        .groupBy(F.col("hunter_id").alias("user_id"), "extracted_at")
        .agg(F.count("*").alias("log_count"), F.min("log_time").alias("first_log"))
    )


class LogCountCache:
    """Cached per-user counts of logs before a dimension's last load, and their source files.

    The cache is only an optimization. It falls back to a full recount if a processed file has
    changed or a run was interrupted between the writes to its two tables.
    """

    def __init__(self, dimension: Table, logs: DataFrame):
        self._totals = dimension.beside(
            "log_totals", "user_id binary, log_count bigint, first_log timestamp_ntz"
        )
        self._files = dimension.beside(
            "log_files", "file bigint, last_log timestamp_ntz"
        )
        self._logs = logs

    def advance(
        self, schedule: LoadSchedule, load_times: Sequence[datetime]
    ) -> DataFrame:
        """Return the `logs_per_load` counts and advance the cache's watermark to the last load.

        Previously cached totals are included with a null `extracted_at`. Reads only new files and
        processed files that contain logs at or after the previous watermark.
        """
        watermark, processed_files = self._totals.loaded_until(), {}
        if (
            watermark is not None
            and watermark <= load_times[0]
            and watermark == self._files.loaded_until()
        ):
            processed_files = dict(
                zip(*self._files.read().toArrow().to_pydict().values())
            )
        if processed_files and not processed_files.keys() <= get_file_fingerprints(
            self._logs
        ):
            processed_files = {}
        pending_logs = self._logs.filter(~is_in_files(processed_files))
        file_stats = pending_logs.groupBy(file_fingerprint()).agg(
            F.max("log_time").alias("last_log")
        )
        if processed_files:
            partial_files = [
                file
                for file, last_log in processed_files.items()
                if last_log and last_log >= watermark
            ]
            is_pending = F.col("log_time") >= local_time(watermark)
            remaining_logs = self._logs.filter(is_in_files(partial_files) & is_pending)
            pending_logs = pending_logs.union(remaining_logs)
            file_stats = file_stats.union(self._files.read())
        activity = materialize(logs_per_load(pending_logs, schedule))
        if processed_files:
            activity = activity.unionByName(
                self._totals.read(), allowMissingColumns=True
            )
        totals = merge_aggregates(
            activity, ["user_id"], {"log_count": F.sum, "first_log": F.min}
        )
        if not self._totals.has_reached(load_times[-1]):
            self._totals.replace(totals, load_times[-1])
            self._files.replace(file_stats, load_times[-1])
        return activity
