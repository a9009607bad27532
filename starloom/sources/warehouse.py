"""Warehouse tables stored as plain Parquet directories with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, so a failure in
between loses the table. Instead, each write goes to a staging subdirectory and is committed by a
rename once Spark has written its `_SUCCESS` marker. An interrupted load leaves the previous state
readable, and streaming readers never see a partial write. A write appends rows, replaces the whole
table or replaces whole partitions, so a read is always a plain scan of a set of directories.

A write may record a position: the high-water mark of its input, or a streaming batch ID. A write
is skipped if the table has already reached its position, which makes replays idempotent.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources import files
from starloom.sources.footers import read_column_bounds
from starloom.sources.inline import collect_batch_labels, create_literal_df
from starloom.sources.scratch import new_scratch_path, materialize, temporary_stages

log = logging.getLogger(__name__)

Position = datetime | int

# Partitions are identified by their value as a string; this is Spark's placeholder for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, upsert key and storage layout.

    Files are sorted by the `sort_by` column, so filters on it can skip most Parquet pages.
    `file_options` holds Parquet writer options as (name, value) pairs.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None
    file_options: tuple[tuple[str, str], ...] = ()


class _Write(NamedTuple):
    number: int
    mode: str
    position: int | None
    folder: str

    @classmethod
    def of(cls, folder: str) -> _Write:
        number, mode, position, _ = _parse_write_name(folder).split("_")
        if mode not in ("append", "replace", "partitions", "compact"):
            raise ValueError(
                f"{folder} is in a format that is no longer read; load the table anew"
            )
        return cls(int(number), mode, int(position) if position else None, folder)


def _parse_write_name(folder: str) -> str:
    return folder.rpartition("/write=")[2].partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _position_to_int(position: Position) -> int:
    return (
        (position - _EPOCH) // _MICROSECOND
        if isinstance(position, datetime)
        else position
    )


class Table:
    """A warehouse table. `own_writes` collects the names of the writes committed by this run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        own_writes: set | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.names
        self._made = set() if own_writes is None else own_writes

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        if not (folders := self.folders(partitions)):
            return create_literal_df(self.spark, [], self.spec.schema)
        reader = self.spark.read.schema(f"{self.spec.schema}, write string")
        return (
            reader.option("basePath", self.path).parquet(*folders).select(*self.columns)
        )

    def bounds(
        self, column: str, partitions: Collection[str] | None = None
    ) -> tuple[Any, Any]:
        """Return the min and max of a key or date column from Parquet footer statistics."""
        if not (folders := self.folders(partitions)):
            return None, None
        file_schema = StructType(
            [f for f in self.schema if f.name != self.spec.partition_by]
        )
        return tuple(
            read_column_bounds(self.spark, folders, file_schema, column).first()
        )

    def is_loaded(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def position(self) -> int | None:
        """Return the latest committed position as an integer, or None if there is none."""
        writes = self._writes()
        return writes[-1].position if writes else None

    def has_reached(self, position: Position) -> bool:
        """Return whether the latest committed position is at or past `position`."""
        last_position = self.position()
        return last_position is not None and _position_to_int(position) <= last_position

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark of a table with timestamp positions, or None if unset."""
        last_position = self.position()
        return None if last_position is None else _EPOCH + last_position * _MICROSECOND

    def has_only_grown(self) -> bool:
        """Return whether the write history is complete and append-only, ignoring compactions."""
        writes = self._writes()
        is_complete = not writes or writes[-1].number == len(writes)
        return is_complete and all(
            write.mode in ("append", "compact") for write in writes[1:]
        )

    def beside(self, suffix: str, schema: str) -> Table:
        """Return a sidecar table that holds bookkeeping data for this table."""
        spec = TableSpec(f"{self.spec.name}_{suffix}", schema)
        return Table(self.spark, f"{self.path}_{suffix}", spec, self._made)

    def create(self) -> None:
        """Create an empty table if nothing has been loaded, so readers can still find it."""
        if not self.is_loaded():
            self.truncate()

    def fill_once(self, rows: DataFrame) -> None:
        """Write the rows only if the table is missing or empty."""
        if not self.is_loaded() or self.read().isEmpty():
            self.replace(rows)

    def append(self, rows: DataFrame, position: Position | None = None) -> None:
        """Append the rows to the table."""
        self._write(rows, "append", position)

    def replace(self, rows: DataFrame, position: Position | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._write(rows, "replace", position)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        position: Position | None = None,
    ) -> None:
        """Overwrite the given partitions, plus any other partitions present in `rows`."""
        self._write(rows, "partitions", position, partitions)

    @temporary_stages()
    def upsert(
        self,
        rows: DataFrame,
        position: Position | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Insert the rows, replacing any existing rows with the same key.

        Keys in `cleared` are deleted even if `rows` has no replacement for them. Only partitions
        present in `rows` or `cleared` are read and rewritten, so a row that moves to another
        partition must appear in `cleared` with its old partition value.
        """
        key = self.spec.key
        partition_col = self.spec.partition_by
        if not key:
            raise ValueError(f"{self.spec.name} has no key to upsert on")
        rows = self._conform(rows)
        affected_partitions = ()
        if self.is_loaded():
            rows = materialize(rows)
            delete_keys = rows.select(*{*key, partition_col} - {None})
            if cleared is not None:
                delete_keys = delete_keys.union(
                    materialize(cleared.select(*delete_keys.columns))
                )
            affected_partitions = (
                self.partitions_of(delete_keys) if partition_col else None
            )
            join_condition = [
                F.col(f"old.{name}").eqNullSafe(F.col(f"gone.{name}")) for name in key
            ]
            unchanged_rows = (
                self.read(affected_partitions)
                .alias("old")
                .join(delete_keys.alias("gone"), join_condition, "left_anti")
            )
            rows = unchanged_rows.union(rows)
        if partition_col:
            self.replace_partitions(
                rows.hint("rebalance", partition_col), affected_partitions, position
            )
        else:
            self.replace(rows, position)

    def truncate(self) -> None:
        """Remove all rows, keeping the schema, and reset the position so loads start over."""
        self._save(create_literal_df(self.spark, [], self.spec.schema), "replace", None)

    def compact(self) -> None:
        """Compact all live writes into a single write."""
        if len(self._live_writes()) > 1:
            self._write(self.read(), "compact", None)

    def partitions(self) -> set[str]:
        """Return the table's current partition values."""
        return set(map(_parse_partition_value, self._partition_folders()[0]))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition values in `rows`, which must include the partition column."""
        partition_value = F.coalesce(
            F.col(self.spec.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return collect_batch_labels(
            rows.select(partition_value.alias("partition")), "partition"
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current Parquet directories of the table or the given partitions."""
        writes = self._live_writes()
        if partitions is None and all(write.mode != "partitions" for write in writes):
            return [write.folder for write in writes]
        current, _ = self._partition_folders()
        return [
            f
            for f in current
            if partitions is None or _parse_partition_value(f) in partitions
        ]

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories.

        A retention job may delete them, but only while no load is running.
        """
        all_folders = files.glob_paths(
            self.spark, f"{self.path}/{{write,_unfinished}}=*"
        )
        live_folders = [write.folder for write in self._live_writes()]
        current, superseded = self._partition_folders()
        if self.spec.partition_by:
            # The first live write supersedes earlier ones and the last holds the position, so
            # both must be retained.
            live_folders = {
                *live_folders[:1],
                *live_folders[-1:],
                *(folder.rpartition("/")[0] for folder in current),
            }
        stale_subfolders = [
            folder for folder in superseded if folder.rpartition("/")[0] in live_folders
        ]
        return sorted([*set(all_folders).difference(live_folders), *stale_subfolders])

    def remove_own_obsolete(self) -> None:
        """Delete superseded directories written by this run, leaving those of other runs."""
        for folder in self.obsolete_folders():
            if _parse_write_name(folder) in self._made:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)

    def _writes(self) -> list[_Write]:
        markers = files.glob_paths(self.spark, f"{self.path}/write=*/_SUCCESS")
        return [_Write.of(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _live_writes(self) -> list[_Write]:
        writes = self._writes()
        full_write_indices = [
            i for i, write in enumerate(writes) if write.mode in ("replace", "compact")
        ]
        return writes[max(full_write_indices, default=0) :]

    def _partition_folders(self) -> tuple[list[str], list[str]]:
        """Return the (current, superseded) partition directories of the live writes."""
        current = []
        superseded = []
        replaced_partitions = set()
        for write in reversed(self._live_writes() if self.spec.partition_by else []):
            folders = files.glob_paths(self.spark, f"{write.folder}/*=*")
            for folder in folders:
                (
                    superseded
                    if _parse_partition_value(folder) in replaced_partitions
                    else current
                ).append(folder)
            if write.mode == "partitions":
                replaced_partitions.update(map(_parse_partition_value, folders))
        return current, superseded

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns).to(self.schema)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        position: Position | None,
        replaced_partitions: Collection[str] = (),
    ) -> None:
        if position is None:
            self._save(self._conform(rows), mode, self.position(), replaced_partitions)
        elif not self.has_reached(position):
            self._save(
                self._conform(rows),
                mode,
                _position_to_int(position),
                replaced_partitions,
            )
        else:
            log.info("%s: already holds %s, nothing written", self.spec.name, position)

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        position: int | None,
        replaced_partitions: Collection[str] = (),
    ) -> None:
        number = max((write.number for write in self._writes()), default=0) + 1
        name = f"{number:09d}_{mode}_{'' if position is None else position}_{uuid.uuid4().hex[:8]}"
        staging_path = f"{self.path}/_unfinished={name}"
        partition_col = self.spec.partition_by
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [partition_col, self.spec.sort_by])
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**dict(self.spec.file_options)).parquet(
            staging_path, partitionBy=partition_col
        )
        if replaced_partitions:
            # Supersede each partition that has no rows left with an empty directory.
            written_partitions = map(
                _parse_partition_value,
                files.glob_paths(self.spark, f"{staging_path}/*=*"),
            )
            for value in set(replaced_partitions).difference(written_partitions):
                files.make_folder(
                    self.spark,
                    f"{staging_path}/{partition_col}={quote(value, safe='')}",
                )
        files.rename(self.spark, staging_path, f"{self.path}/write={name}")
        self._made.add(name)
        log.info("%s: committed write %d (%s)", self.spec.name, number, mode)


class Warehouse:
    """A directory of tables. `root` defaults to a new, empty scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._made: set[str] = set()

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`. It reads as empty until it is loaded."""
        path = f"{self.root}/{spec.name}"
        files.make_folder(self.spark, path)
        return Table(self.spark, path, spec, self._made)

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has been loaded."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec).is_loaded()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table that an upstream job must already have loaded."""
        if not self.holds(spec):
            raise FileNotFoundError(f"{spec.name} has not been loaded into {self.root}")
        return self.table(spec).read()

    def replace(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return the stored result."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()

    def fill_once(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Load a static table if it is missing or empty, and return the stored rows."""
        table = self.table(spec)
        table.fill_once(rows)
        return table.read()

    def export_folder(self, name: str) -> str:
        """Return a unique directory path for files exported to an external system."""
        return f"{self.root}/exports/{name}/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, next to the tables that record its batch IDs."""
        return f"{self.root}/streams/{name}"
