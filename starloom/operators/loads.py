"""Single-pass processing of a backlog of loads, each identified by its extract timestamp."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from operator import le, lt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.choices import bucket_index, element_at_index
from starloom.functions.dates import local_time
from starloom.operators.lookup import lookup
from starloom.operators.numbering import number_rows
from starloom.operators.rows import filter_not_null
from starloom.sources.file_marks import (
    file_fingerprint,
    is_in_files,
    get_file_fingerprints,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Table

# Maximum number of load timestamps to inline as literals. Above this, a join is used.
MAX_LITERAL_LOADS = 100
_COUNTS_SCHEMA = "file bigint, extracted_at timestamp_ntz, count bigint"


class Backlog:
    """Tracks which extracts in a source's files have been merged into a table.

    `loads` lists all extract timestamps, `pending` those after the table's watermark, and `grown`
    the merged ones that have since received late-arriving rows, such as a second file. `first` is
    the earliest extract ever seen, even if the source no longer retains it. If an earlier one
    arrives, the previous first counts as grown, because the initial load is handled differently.

    `record` persists row counts per file and extract in a sidecar table. A file that has already
    been counted is only read again when the rows of one of its loads are requested.
    """

    def __init__(self, table: Table, extracts: DataFrame):
        self._record = table.beside("extracts", _COUNTS_SCHEMA)
        self._extracts = extracts
        self._recorded = (
            _collect_load_counts(self._record.read())
            if self._record.is_loaded()
            else {}
        )
        current_files = get_file_fingerprints(extracts) if self._recorded else set()
        unchanged_counts = {
            key: n for key, n in self._recorded.items() if key[0] in current_files
        }
        uncounted_df = extracts.filter(
            ~is_in_files({file for file, _ in unchanged_counts})
        )
        new_counts = _collect_load_counts(
            uncounted_df.groupBy(file_fingerprint(), "extracted_at").count()
        )
        self._counts = unchanged_counts | new_counts

        totals = _rows_per_extract(self._counts)
        recorded_totals = _rows_per_extract(self._recorded)
        watermark = table.loaded_until()
        previous_first = min(recorded_totals, default=None)
        self.loads = sorted(totals)
        self.first = min([*totals, *recorded_totals], default=None)
        self.pending = [
            load for load in self.loads if watermark is None or load > watermark
        ]
        self.merged = self.loads[: len(self.loads) - len(self.pending)]
        self._displaced = None if previous_first == self.first else previous_first
        self.grown = [
            load
            for load in self.merged
            if totals[load] > recorded_totals[load] or load == self._displaced
        ]

    def rows_of(self, loads: Sequence[datetime]) -> DataFrame:
        """Return the rows of the given consecutive loads."""
        files = {file for file, load in self._counts if loads[0] <= load <= loads[-1]}
        in_range = F.col("extracted_at").between(
            *load_time_literals(loads[0], loads[-1])
        )
        return self._extracts.filter(is_in_files(files) & in_range)

    def late_rows(self) -> DataFrame:
        """Return rows of `grown` extracts in new files, plus all of a superseded initial load."""
        files = {
            file
            for file, load in self._counts
            if (file, load) not in self._recorded or load == self._displaced
        }
        in_grown_load = F.col("extracted_at").isin(load_time_literals(*self.grown))
        return self._extracts.filter(is_in_files(files) & in_grown_load)

    def record(self) -> None:
        """Persist the extracts' row counts. Call this after they have been merged."""
        counts = {(None, self.first): 0} | self._counts
        if self.first and counts != self._recorded:
            files, loads = zip(*counts)
            columns = [
                pa.array(files, pa.int64()),
                pa.array(loads),
                pa.array(counts.values()),
            ]
            arrow_table = pa.table(columns, self._record.columns)
            counts_df = self._record.spark.createDataFrame(arrow_table, _COUNTS_SCHEMA)
            self._record.replace(counts_df.coalesce(1))


def _collect_load_counts(rows: DataFrame) -> dict[tuple[int | None, datetime], int]:
    records = zip(*rows.toArrow().to_pydict().values())
    return {(file, load): count for file, load, count in records if load is not None}


def _rows_per_extract(counts: dict[tuple[int | None, datetime], int]) -> Counter:
    totals = Counter()
    for (_, load), count in counts.items():
        totals[load] += count
    return totals


def load_time_literals(*loads: datetime) -> list[Column]:
    """Convert load timestamps to literal columns."""
    return [local_time(load) for load in loads]


def load_sequence(extracts: DataFrame) -> DataFrame:
    """Return each distinct `extracted_at`, its 1-based index `_load` and successor `_following`."""
    loads_df = number_rows(
        extracts.select("extracted_at").distinct(), ["extracted_at"], "_load"
    )
    next_df = loads_df.select(
        (F.col("_load") - 1).alias("_load"), F.expr("extracted_at AS _following")
    )
    return materialize(loads_df.join(next_df, "_load", "left"))


class LoadSchedule:
    """Timestamps of any number of extracts. `earliest` has the first few, or all `known_loads`."""

    def __init__(
        self, extracts: DataFrame, known_loads: Sequence[datetime] | None = None
    ):
        self._extracts = extracts
        self.earliest = known_loads
        if known_loads is None:
            load_times_df = (
                extracts.select("extracted_at").distinct().orderBy("extracted_at")
            )
            self.earliest = [
                time for (time,) in load_times_df.take(MAX_LITERAL_LOADS + 1)
            ]

    def with_next_load(
        self,
        rows: DataFrame,
        timestamp_col: str,
        output_col: str,
        *,
        same_instant: bool,
    ) -> DataFrame:
        """Add the time of the first load after `timestamp_col`, dropping rows that have none.

        If `same_instant` is set, a load at exactly that timestamp also matches.
        """
        ts = F.col(timestamp_col)
        if len(self.earliest) <= MAX_LITERAL_LOADS:
            load_times = load_time_literals(*self.earliest)
            next_load = element_at_index(
                bucket_index(ts, load_times, inclusive=not same_instant), load_times
            )
        else:
            # Bin the range join by day: explode each interval between loads into the days it spans.
            precedes = lt if same_instant else le
            first_load = local_time(self.earliest[0])
            start = F.col("_since")
            end = F.col("_following")
            intervals_df = load_sequence(self._extracts).selectExpr(
                "extracted_at _since", "_following"
            )
            date_range = F.sequence(F.to_date(start), F.to_date(end))
            days_df = materialize(
                intervals_df.withColumn("_day", F.explode(date_range))
            )
            in_interval = precedes(start, ts) & ~precedes(end, ts)
            rows = lookup(
                rows.withColumn("_day", F.to_date(ts)),
                days_df,
                "_day",
                where=in_interval,
            )
            next_load = F.when(precedes(first_load, ts), end).otherwise(first_load)
        assigned_df = rows.withColumn(output_col, next_load.cast("timestamp_ntz"))
        return filter_not_null(assigned_df, timestamp_col, output_col).drop(
            "_day", "_since", "_following"
        )


class StagedLoads:
    """Rows materialized once and partitioned by load, so each load scans only its own partition.

    `load_col` must contain one of `loads` or null, and `loads` must be in ascending order.
    """

    def __init__(self, rows: DataFrame, load_col: str, loads: Sequence[datetime]):
        indexed_df = rows.withColumn(
            "load", bucket_index(F.col(load_col), load_time_literals(*loads))
        )
        self.rows = materialize(indexed_df, partition_by="load")
        self._loads = [None, *loads]

    def of(self, load: datetime | None) -> DataFrame:
        """Return the rows of one load, or the unassigned rows if `load` is None."""
        return self.rows.filter(F.col("load") == self._loads.index(load))

    def loads_with_rows(self) -> list[datetime]:
        """Return the loads that have a partition directory, in ascending order."""
        partition_dirs = {path.split("/")[-2] for path in self.rows.inputFiles()}
        load_indices = {
            int(dirname.removeprefix("load=")) for dirname in partition_dirs
        }
        return [self._loads[index] for index in sorted(load_indices - {0})]
