"""Entry points for the audit jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import count_violations, foreign_key, not_null, unique
from starloom.operators.rows import with_hex_ids
from starloom.operators.scd import diff_extracts
from starloom.plans.audits import losses, stars
from starloom.session import run_concurrently
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse

SOURCE_RULES = (
    unique("treasure_log.id"),
    unique("sales_order.order_id"),
    not_null("user_table.first_name"),
    not_null("user_table.last_name"),
    not_null("treasure.difficulty"),
    not_null("treasure.terrain"),
    foreign_key("city.country_code", "country.code"),
    foreign_key("user_table.city_city_id", "city.city_id"),
    foreign_key("treasure.city_city_id", "city.city_id"),
    foreign_key("treasure.owner_id", "user_table.id"),
    foreign_key("treasure_log.hunter_id", "user_table.id"),
    foreign_key("treasure_log.treasure_id", "treasure.id"),
    foreign_key("treasure_stages.treasure_id", "treasure.id"),
    foreign_key("treasure_stages.stages_id", "stage.id"),
)
USER_COLUMNS = ("first_name", "last_name", "number", "street", "city_city_id")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each unique, not-null and foreign key constraint."""
    return count_violations(Sources(spark, data_dir).raw, SOURCE_RULES)


def stored_star_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check referential integrity of the facts from full, incremental, streaming and retry loads.

    Each load uses its entry in `load_dirs`, falling back to `warehouse_dir` and then to a new
    directory, which the batch build and the stream share because they have the same dimensions.
    A load is run first if its fact table is missing; the audit itself is read-only.
    """
    dirs = dict.fromkeys(stars.FACT_LOADS, warehouse_dir) | dict(load_dirs or {})
    if len(dirs) != len(stars.FACT_LOADS):
        raise ValueError(f"the loads with facts are {', '.join(stars.FACT_LOADS)}")
    warehouses = {name: Warehouse(spark, path) for name, path in dirs.items()}
    if not (dirs["hunt_warehouse_build"] or dirs["stream_fact_treasure_found"]):
        warehouses["stream_fact_treasure_found"] = warehouses["hunt_warehouse_build"]

    def load_missing_facts(root: str) -> None:
        for name, warehouse in warehouses.items():
            if warehouse.root == root:
                stars.FACT_LOADS[name].ensure(data_dir, warehouse)

    roots = {warehouse.root for warehouse in warehouses.values()}
    run_concurrently(spark, *(partial(load_missing_facts, root) for root in roots))
    return stars.audit_stars(warehouses)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users inserted, deleted or changed between extracts, with the changed columns."""
    users = (
        Sources(spark, data_dir).raw("user_table").withColumnRenamed("id", "user_id")
    )
    return with_hex_ids(diff_extracts(users, "user_id", USER_COLUMNS))


def resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hunts logged under multiple IDs, which are overcounted in the fact table."""
    return with_hex_ids(
        losses.find_duplicate_logs(Sources(spark, data_dir).read("treasure_log"))
    )


def untyped_treasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report treasures that match no type, with their invalid attributes and dropped finds."""
    return with_hex_ids(losses.find_untyped_treasures(Sources(spark, data_dir)))


def unbooked_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source order corrections that are missing from the insert-only sales fact table."""
    return losses.find_unbooked_corrections(Sources(spark, data_dir))


def fact_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fact row counts between the legacy and current loads."""
    return losses.migration_differences(Sources(spark, data_dir))
