"""Type 2 slowly changing dimensions (SCD2), which keep an effective-dated version per change.

The input is extracts: rows with a natural key, attributes and `extracted_at`, unique per key and
timestamp. Windows are partitioned by natural key, so each holds at most one row per extract.

A dimension table has one partition for active versions, plus one per extract for the versions it
closed. A merge overwrites the active partition and appends to the closed ones, so its cost does
not grow with the history. Only late-arriving rows for merged extracts require reading the history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.operators.loads import (
    Backlog,
    StagedLoads,
    load_sequence,
    load_time_literals,
)
from starloom.operators.lookup import lookup
from starloom.operators.membership import semi_join_keys
from starloom.operators.numbering import max_surrogate_key, number_rows
from starloom.operators.rows import first_per_key
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Table, TableSpec

# Sentinel end date for active versions.
OPEN_END = datetime(2040, 1, 1)
VERSION_SCHEMA = "scd_start timestamp_ntz, scd_end timestamp_ntz, scd_version int, scd_active boolean"
VERSION_COLUMNS = ("scd_start", "scd_end", "scd_version", "scd_active")
# Each version also stores its partition and the time of the extract that opened it, used to order
# late rows. The maximum `highest_sk` across active versions is the surrogate key high-water mark.
METADATA_COLUMNS = {
    "opened_at": "timestamp_ntz",
    "highest_sk": "bigint",
    "scd_part": "string",
}
ACTIVE_PART = "active"


def current_rows(table: Table) -> DataFrame:
    """Read the active versions of a dimension without scanning its closed partitions."""
    return table.read([ACTIVE_PART])


@dataclass(frozen=True)
class Scd2:
    """SCD2 versioning rules for one dimension.

    A change in a `tracked` column opens a new version; comparison is case-sensitive and null-safe.
    Tracking `extracted_at` opens one for every extract. Keys missing from an extract are left
    unchanged. Version 1 starts at the `first_start` column, later versions at their extract time.
    """

    key: str
    tracked: tuple[str, ...]
    surrogate_key: str | None = None
    first_start: str = "extracted_at"

    def table_spec(self, name: str, columns_ddl: str) -> TableSpec:
        """Build the table spec for this dimension from the DDL of its keys and attributes."""
        metadata_ddl = ", ".join(map(" ".join, METADATA_COLUMNS.items()))
        schema = f"{columns_ddl}, {VERSION_SCHEMA}, {metadata_ddl}"
        return TableSpec(name, schema, key=(self.key,), partition_by="scd_part")

    def versions(
        self, extracts: DataFrame, active: DataFrame | None = None
    ) -> DataFrame:
        """Build versions from any number of extracts in one pass, without assigning surrogate keys.

        Numbering continues from the stored `active` versions. These are also returned, closed if
        superseded, and can be identified by a null `extracted_at`.
        """
        if active is None:
            df = extracts.withColumns({name: F.lit(None) for name in VERSION_COLUMNS})
        else:
            df = extracts.unionByName(active, allowMissingColumns=True)
        window = Window.partitionBy(self.key).orderBy(F.asc_nulls_first("extracted_at"))
        tracked = F.struct(*self.tracked)
        is_changed = ~tracked.eqNullSafe(F.lag(tracked).over(window))
        version_offset = F.coalesce(F.first("scd_version").over(window), F.lit(1)) - 1
        sequence_cols = {
            "scd_version": version_offset + F.row_number().over(window),
            "_next_start": F.lead("extracted_at").over(window),
        }
        initial_start = F.when(F.col("scd_version") == 1, F.col(self.first_start))
        return (
            df.withColumn("_opens", is_changed)
            .filter("_opens")
            .withColumns(sequence_cols)
            .withColumn(
                "scd_start", F.coalesce("scd_start", initial_start, "extracted_at")
            )
            .withColumns(
                {"scd_end": self._end(), "scd_active": F.isnull("_next_start")}
            )
            .drop("_opens", "_next_start")
        )

    def catch_up(
        self,
        table: Table,
        backlog: Backlog,
        read_extracts: Callable[[Sequence[datetime]], DataFrame],
        *,
        stepwise: bool = True,
        frozen: DataFrame | None = None,
    ) -> DataFrame:
        """Apply late-arriving rows, `merge` the pending extracts, and return the dimension.

        `read_extracts` returns the rows for the given backlog loads, with all derived attributes.
        Versions of `frozen` keys are left unchanged. Call `repoint` afterwards.
        """

        def exclude_frozen(df: DataFrame) -> DataFrame:
            return df if frozen is None else df.join(frozen, self.key, "left_anti")

        if backlog.grown:
            replay_loads = [
                load_time
                for load_time in backlog.merged
                if load_time >= backlog.grown[0]
            ]
            self._amend(
                table,
                read_extracts(replay_loads),
                exclude_frozen(backlog.late_rows().select(self.key)),
            )
        if backlog.pending:
            extracts = exclude_frozen(read_extracts(backlog.pending))
            self.merge(table, extracts, backlog.pending, stepwise=stepwise)
        table.create()
        backlog.record()
        return table.read().drop(*METADATA_COLUMNS)

    @temporary_stages()
    def merge(
        self,
        table: Table,
        extracts: DataFrame,
        load_times: Sequence[datetime],
        *,
        stepwise: bool = True,
    ) -> None:
        """Merge the extracts taken at `load_times`, which must all be after the table's watermark.

        The whole backlog is compared with the active versions in one pass rather than once per
        extract. If `stepwise`, each extract is committed separately, so an interrupted run leaves
        the table consistent as of one extract. Otherwise all are written in a single commit.
        """
        active = current_rows(table) if table.is_loaded() else None
        versions = self.versions(extracts, active)
        missing_fields = [
            field for field in table.schema if field.name not in versions.columns
        ]
        versions = versions.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
        versions = versions.withColumn(
            "opened_at", F.coalesce("extracted_at", "opened_at")
        )
        if self.surrogate_key:
            versions = self._with_keys(
                versions, max_surrogate_key(table, "highest_sk", [ACTIVE_PART])
            )
            highest_sk = F.coalesce("highest_sk", self.surrogate_key)
            versions = versions.withColumn("highest_sk", highest_sk)
        if not stepwise or len(load_times) == 1:
            table.replace_partitions(
                _with_scd_partition(versions), [ACTIVE_PART], load_times[-1]
            )
            return
        states = _with_scd_partition(_version_states_per_load(versions, load_times))
        batches = StagedLoads(
            states.select(*table.columns, "stored_at"), "stored_at", load_times
        )
        for load_time in load_times:
            table.replace_partitions(batches.of(load_time), [ACTIVE_PART], load_time)

    @temporary_stages()
    def repoint(self, table: Table, fact_tables: Mapping[Table, str]) -> None:
        """Update fact foreign keys after late-arriving rows have changed the dimension history.

        `fact_tables` maps each fact table, which needs both the natural and surrogate key, to its
        event time column. Only partitions with changed facts are rewritten. Affected keys are
        recorded before their versions change, so a later run can recover from any interruption.
        """
        amended = self._amended(table)
        if not amended.is_loaded() or amended.read().isEmpty():
            return
        keys = materialize(amended.read().distinct())
        versions = semi_join_keys(table.read(), keys).select(
            self.key, self.surrogate_key, *VERSION_COLUMNS
        )
        versions = materialize(versions)
        for fact, time_col in fact_tables.items():
            dim_cols = [
                name
                for name in (self.surrogate_key, "scd_version")
                if name in fact.columns
            ]
            stored = (
                semi_join_keys(fact.read(), keys)
                .withColumn("_stored", F.struct(*dim_cols))
                .drop(*dim_cols)
            )
            resolved = lookup(
                stored, versions, self.key, "inner", where=valid_at(F.col(time_col))
            )
            updates = materialize(
                resolved.filter(F.col("_stored") != F.struct(*dim_cols)).select(
                    *fact.columns
                )
            )
            if not updates.isEmpty():
                fact.upsert(updates)
        amended.truncate()

    def with_version_numbers(self, facts: DataFrame, table: Table) -> DataFrame:
        """Add `scd_version` to each fact by looking up its surrogate key.

        Late-arriving rows renumber versions, so long-lived facts store only the surrogate key.
        """
        version_numbers = table.read().select(self.surrogate_key, "scd_version")
        return lookup(facts, version_numbers, self.surrogate_key)

    @temporary_stages()
    def _amend(self, table: Table, extracts: DataFrame, late_keys: DataFrame) -> None:
        """Rebuild the history of `late_keys` as if their rows in `extracts` had arrived on time.

        Those rows use their currently derived attributes. A stored version is included only if its
        source row is not among them. Each rebuilt version inherits the surrogate key of the first
        stored version opened in its validity interval. Keys not inherited are never reused.
        """
        late_keys = materialize(late_keys.distinct())
        existing = materialize(semi_join_keys(table.read(), late_keys))
        recomputed = materialize(semi_join_keys(extracts, late_keys))
        stored_extracts = existing.withColumn(
            self.first_start, F.col("scd_start")
        ).withColumn("extracted_at", F.col("opened_at"))
        retained = stored_extracts.join(
            recomputed, [self.key, "extracted_at"], "left_anti"
        )
        rebuilt = self.versions(
            recomputed.unionByName(retained.select(*recomputed.columns))
        )
        rebuilt = rebuilt.withColumns(
            {"opened_at": F.col("extracted_at"), "highest_sk": F.lit(None)}
        )
        if self.surrogate_key:
            assigned_keys = existing.select(
                self.key, self.surrogate_key, F.col("opened_at").alias("_given_at")
            )
            matched = lookup(
                rebuilt,
                assigned_keys,
                self.key,
                where=valid_at(F.col("_given_at")),
                hot={},
            )
            matched = first_per_key(matched, [self.key, "scd_version"], "_given_at")
            sk_offset = max_surrogate_key(table, "highest_sk", [ACTIVE_PART])
            highest_sk = F.max(self.surrogate_key).over(Window.partitionBy(self.key))
            rebuilt = self._with_keys(matched.drop("highest_sk"), sk_offset)
            rebuilt = rebuilt.withColumn(
                "highest_sk", F.greatest(highest_sk, F.lit(sk_offset))
            )
            self._amended(table).append(late_keys)
        table.upsert(_with_scd_partition(rebuilt), cleared=existing)

    def _amended(self, table: Table) -> Table:
        key_type = table.schema[self.key].dataType.simpleString()
        return table.beside("amended", f"{self.key} {key_type}")

    def _end(self) -> Column:
        next_start = F.col("_next_start")
        error_message = f"an extract repeats a {self.key} or is older than the version that it closes"
        opened_at = F.coalesce("extracted_at", "scd_start")
        return (
            F.when(next_start.isNull(), local_time(OPEN_END))
            .when(next_start > opened_at, next_start)
            .otherwise(F.raise_error(error_message))
        )

    def _with_keys(self, versions: DataFrame, sk_offset: int) -> DataFrame:
        order_by = [F.isnotnull(self.surrogate_key), "extracted_at", self.key]
        numbered = number_rows(versions, order_by, "_number", sk_offset)
        return numbered.withColumn(
            self.surrogate_key, F.coalesce(self.surrogate_key, "_number")
        )


def _with_scd_partition(versions: DataFrame) -> DataFrame:
    closed_partition = F.concat(
        F.lit("closed-"), F.translate(F.col("scd_end").cast("string"), " :", "T")
    )
    partition = F.when(F.col("scd_active"), ACTIVE_PART).otherwise(closed_partition)
    return versions.withColumn("scd_part", partition)


def _version_states_per_load(
    versions: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Explode each version into one row per load while active, plus a closed row if superseded."""
    opened_at = F.col("extracted_at")
    closed_at = F.when(~F.col("scd_active"), F.col("scd_end"))

    def is_in_range(load_time: Column) -> Column:
        return load_time.between(
            F.coalesce(opened_at, load_time), F.coalesce(closed_at, load_time)
        )

    stored_at = F.explode(
        F.filter(F.array(*load_time_literals(*load_times)), is_in_range)
    )
    is_active = ~F.col("stored_at").eqNullSafe(closed_at)
    scd_end = F.when(is_active, local_time(OPEN_END)).otherwise(F.col("scd_end"))
    return versions.withColumn("stored_at", stored_at).withColumns(
        {"scd_end": scd_end, "scd_active": is_active}
    )


def valid_at(moment: Column) -> Column:
    """Build a point-in-time join condition that matches exactly one version per key.

    Version 1 also covers earlier and null timestamps, and the active version covers all later ones.
    """
    is_first = F.col("scd_version") == 1
    has_started = is_first | (F.col("scd_start") <= moment)
    not_expired = F.col("scd_active") | (moment < F.col("scd_end"))
    return F.when(moment.isNull(), is_first).otherwise(has_started & not_expired)


def diff_extracts(extracts: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the keys inserted, deleted or changed between consecutive extracts.

    `changed_columns` lists which of `columns` differ. A single window per key detects all three
    change types, since a key counts as deleted when it is missing from the next extract.
    """
    loads = load_sequence(extracts)
    current_load = F.col("extracted_at")
    next_load = F.col("_following")
    window = Window.partitionBy(key).orderBy(current_load)
    column_diffs = [
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(window)), c) for c in columns
    ]
    compared = lookup(extracts, loads, "extracted_at", spread_by=key).select(
        key,
        "_load",
        current_load,
        next_load,
        F.lag(next_load).over(window).eqNullSafe(current_load).alias("_was_there"),
        F.lead(current_load).over(window).eqNullSafe(next_load).alias("_stays"),
        F.concat_ws(",", *column_diffs).alias("_differing"),
    )

    def build_change(
        condition: Column, load_time: Column, kind: str, detail: Column | None = None
    ) -> Column:
        detail = F.lit(detail).cast("string").alias("changed_columns")
        fields = load_time.alias("extracted_at"), F.lit(kind).alias("change"), detail
        return F.when(condition, F.struct(*fields))

    has_previous_load = F.col("_load") > 1
    in_previous_load = F.col("_was_there")
    changed_cols = F.col("_differing")
    changes = F.array(
        build_change(has_previous_load & ~in_previous_load, current_load, "inserted"),
        build_change(
            in_previous_load & (changed_cols != ""),
            current_load,
            "changed",
            changed_cols,
        ),
        build_change(~F.col("_stays"), next_load, "deleted"),
    )
    return compared.select(key, F.inline(changes)).filter("change IS NOT NULL")
