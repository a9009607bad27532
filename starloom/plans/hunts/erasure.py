"""Erase the names and addresses (PII) of selected users from all their dimension versions.

Users are first recorded in the erasure registry, so later loads leave their versions unchanged.
Each dimension then replaces the affected partitions in a single write, so an interrupted erasure
leaves it readable and can be rerun. Keys and facts are not modified.

Obsolete folders still contain the old values. Those created by this run are deleted. The library
deletes nothing else, so folders left by earlier runs are listed in the `erasure_leftovers` table:
the erasure is complete only once your retention job has deleted them.
"""

from __future__ import annotations

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.operators.membership import semi_join_keys
from starloom.operators.scd import current_rows
from starloom.plans.hunts.facts import FACT_TREASURE_FOUND
from starloom.plans.hunts.users import DIM_USER, DIM_USER_SNAPSHOT, ERASED_USERS
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

ERASED = "Erased"
PERSONAL_COLUMNS = {
    DIM_USER: ("first_name", "last_name", "address"),
    DIM_USER_SNAPSHOT: (
        "first_name",
        "last_name",
        "number",
        "street",
        "city",
        "country",
    ),
}
ERASURE_PENDING_CLEANUP = TableSpec("erasure_leftovers", "folder string")


def find_deleted_users(extracts: DataFrame) -> DataFrame:
    """Return the `user_id` of each user missing from the latest extract."""
    latest = extracts.agg(F.max("extracted_at")).first()[0]
    last_seen = extracts.groupBy("user_id").agg(
        F.max("extracted_at").alias("last_seen")
    )
    is_deleted = (
        F.lit(False) if latest is None else F.col("last_seen") < local_time(latest)
    )
    return last_seen.filter(is_deleted).select("user_id")


@temporary_stages()
def erase(warehouse: Warehouse, users: DataFrame) -> None:
    """Mask the PII of `users`, ignoring unknown IDs, and complete any interrupted erasure."""
    tables = [
        warehouse.table(spec) for spec in PERSONAL_COLUMNS if warehouse.holds(spec)
    ]
    registry = warehouse.table(ERASED_USERS)
    requested = materialize(users.select("user_id").subtract(registry.read()))
    matched = (
        semi_join_keys(current_rows(table).select("user_id"), requested)
        for table in tables
    )
    registry.append(reduce(DataFrame.union, matched, requested.limit(0)).distinct())

    for table in tables:
        masks = dict.fromkeys(PERSONAL_COLUMNS[table.spec], F.lit(ERASED))
        is_masked = F.array(*masks).eqNullSafe(F.array(*masks.values()))
        versions = semi_join_keys(table.read(), registry.read())
        unmasked_ids = materialize(
            versions.filter(~is_masked).select("user_id").distinct()
        )
        if not unmasked_ids.isEmpty():
            table.upsert(semi_join_keys(table.read(), unmasked_ids).withColumns(masks))
        table.remove_own_obsolete()

    obsolete = [folder for table in tables for folder in table.obsolete_folders()]
    cleanup_rows = pa.table({"folder": pa.array(obsolete, pa.string())})
    warehouse.table(ERASURE_PENDING_CLEANUP).replace(
        warehouse.spark.createDataFrame(cleanup_rows)
    )
    if obsolete:
        log.warning(
            "delete the %d folders in erasure_leftovers to finish erasing",
            len(obsolete),
        )


def versions_after_erasure(warehouse: Warehouse) -> DataFrame:
    """Return every stored user version with an `erased` flag and its fact count."""
    erased = warehouse.read(ERASED_USERS).withColumn("erased", F.lit(True))
    facts_by_version = warehouse.read(FACT_TREASURE_FOUND).groupBy("user_sk")
    output_columns = (
        *PERSONAL_COLUMNS[DIM_USER],
        "experience_level",
        "scd_start",
        "scd_end",
    )
    return (
        warehouse.read(DIM_USER)
        .join(erased, "user_id", "left")
        .join(
            facts_by_version.agg(F.count("*").alias("found_count")), "user_sk", "left"
        )
        .select("user_id", "scd_version", *output_columns, "erased", "found_count")
        .fillna({"erased": False, "found_count": 0})
    )
