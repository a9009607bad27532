"""Track the pending input of an incremental load: unprocessed files and rows deferred for retry.

Progress is tracked by file rather than by arrival time, so late-arriving and backdated rows are
never missed. It is committed after the target tables are written, so an interrupted load
reprocesses the same rows and must be idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.sources.operational import Sources
from starloom.sources.warehouse import Table


def _get_processed_files_table(target: Table) -> Table:
    return target.beside("files", "file string, size bigint, modified bigint")


def get_retry_table(sources: Sources, name: str, target: Table) -> Table:
    """Return the table of source rows to retry on the next load of the target."""
    return target.beside("waiting", sources.read(name).schema.toDDL())


def reset_incremental_load(target: Table) -> None:
    """Truncate the target and its processed-files table, so the next load is a full load."""
    _get_processed_files_table(target).truncate()
    target.truncate()


class IncrementalBatch:
    """The rows of a source table that have not yet been loaded into a given target table.

    `is_whole` is true for a full load: on the first run, or after a file was modified or deleted.
    Otherwise `new` holds the rows of unprocessed files and `waiting` the rows deferred for retry.
    """

    def __init__(self, sources: Sources, name: str, target: Table):
        self.new = sources.read(name)
        self._record = _get_processed_files_table(target)
        self._unread = sources.files(name)
        self._set_aside = get_retry_table(sources, name, target)
        self.is_whole, self.waiting = True, self.new.limit(0)
        if (
            not self._record.is_loaded()
            or (processed_files := self._record.read()).isEmpty()
        ):
            return
        if processed_files.subtract(self._unread).isEmpty():
            self._unread = self._unread.subtract(processed_files)
            self.new = sources.read_files(name, self._unread)
            self.is_whole, self.waiting = False, self._set_aside.read()

    def rows(self, key: str | None = None) -> DataFrame:
        """Return the new and retry rows. A row in both appears twice unless `key` is given."""
        if self.is_whole:
            return self.new
        retry_df = (
            self.waiting.join(self.new, key, "left_anti") if key else self.waiting
        )
        return self.new.unionByName(retry_df)

    def finish(self, retry_df: DataFrame | None = None) -> None:
        """Mark the batch as processed, saving `retry_df` to be retried on the next load."""
        if retry_df is not None:
            self._set_aside.replace(retry_df)
        (self._record.replace if self.is_whole else self._record.append)(self._unread)
