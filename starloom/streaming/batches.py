"""Run a stream in micro-batches and refresh a target table from their change log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import last_per_key
from starloom.sources.operational import Sources
from starloom.sources.scratch import temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

# Callback that takes the changes from one or more batches and the latest of their batch IDs.
Refresh = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and refresh settings for a stream.

    By default the stream processes all available files and then stops. With an `interval` such as
    "1 minute" it runs until stopped. `files_per_batch` limits the size of a micro-batch.

    Rewriting a partition costs the same for one change as for many, so tables that are not
    append-only are refreshed every `batches_per_refresh` batches and when the stream ends. The
    default is every batch if `interval` is set, and every 16 batches otherwise.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    batches_per_refresh: int | None = None

    def refresh_period(self) -> int:
        """Return the number of batches per refresh."""
        return self.batches_per_refresh or (1 if self.interval else 16)


@dataclass(frozen=True)
class ChangeLogSpec:
    """Definition of the change log that buffers changes until the next refresh.

    `of` transforms a micro-batch into change rows matching `schema`. Set `state_key` if each row
    holds the full new state of that key; only the latest row per key is then applied.
    """

    schema: str
    of: Callable[[DataFrame], DataFrame] = lambda rows: rows
    state_key: str | None = None


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries from the source tables into a warehouse."""

    sources: Sources
    warehouse: Warehouse
    pace: Pace = Pace()
    _followed: set[str] = field(default_factory=set, init=False)

    def stream(self, source: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        self._followed.add(source)
        return self.sources.stream(source, self.pace.files_per_batch)

    def run(
        self,
        rows: DataFrame,
        target: TableSpec,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

        Progress is checkpointed per target. The last batch may be replayed after a restart.
        """

        @temporary_stages()
        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for source in self._followed:
                self.sources.check_streamable(source)
            process_batch(batch_df, batch_id)

        interval = self.pace.interval
        query = (
            rows.writeStream.outputMode("update")
            .foreachBatch(validate_and_process)
            .option("checkpointLocation", self.warehouse.stream_checkpoint(target.name))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep(
        self,
        rows: DataFrame,
        target: TableSpec,
        change_spec: ChangeLogSpec,
        refresh: Refresh,
    ) -> DataFrame:
        """Incrementally update the target table from a stream and return its rows.

        Each batch appends its changes to a sidecar change log without reading either table.
        `refresh` must finish by writing the target with the given batch ID as its position. The
        first batch has no existing data to merge with, so it is written directly to the target.
        """
        table = self.warehouse.table(target)
        change_log = table.beside("changes", f"{change_spec.schema}, batch bigint")

        @temporary_stages()
        def refresh_if_due(min_batches: int) -> None:
            last_applied = table.position()
            last_logged = change_log.position()
            if last_logged is None or last_logged - last_applied < min_batches:
                return
            pending = change_log.read().filter(F.col("batch") > last_applied)
            if change_spec.state_key:
                pending = last_per_key(pending, [change_spec.state_key], "batch")
            refresh(pending.drop("batch"), last_logged)
            change_log.truncate()
            change_log.remove_own_obsolete()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_reached(batch_id) or change_log.has_reached(batch_id):
                # A replayed batch must still be evaluated for the state store to commit it.
                batch_df.write.format("noop").mode("append").save()
            elif table.position() is None:
                refresh(change_spec.of(batch_df), batch_id)
            else:
                change_log.append(
                    change_spec.of(batch_df).withColumn("batch", F.lit(batch_id)),
                    batch_id,
                )
            refresh_if_due(self.pace.refresh_period())

        self.run(rows, target, process_batch)
        refresh_if_due(1)
        return table.read()
