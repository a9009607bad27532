"""Job entry points for treasures and their stages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import with_hex_ids
from starloom.plans.treasures import documents, networks, snapshot
from starloom.sources.exports import read_sharded_json, write_sharded_json
from starloom.sources.operational import Sources
from starloom.sources.warehouse import Warehouse


def treasure_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    shards: int = 3,
) -> DataFrame:
    """Export a JSON document per treasure and stage, sharded by city name, and read it back."""
    export_dir = Warehouse(spark, warehouse_dir).export_folder("treasure_documents")
    stage_documents = documents.build_stage_documents(Sources(spark, data_dir))
    write_sharded_json(stage_documents, export_dir, "city_name", shards)
    exported = read_sharded_json(spark, export_dir, documents.DOCUMENT_SCHEMA)
    return with_hex_ids(documents.flatten_documents(exported.drop("shard")))


def treasure_month_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = date(2023, 8, 1),
    last_month: date = date(2024, 3, 1),
) -> DataFrame:
    """Load the monthly snapshot, which shows the treasures that are inactive or no longer found.

    Any date within a month selects that month. Later runs correct months affected by late logs.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return with_hex_ids(
        snapshot.load_snapshot(sources, warehouse, first_month, last_month)
    )


def treasure_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the route through each treasure's stages."""
    return with_hex_ids(networks.compute_routes(Sources(spark, data_dir)))


def treasure_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the treasures into trails that are connected through shared stages."""
    return with_hex_ids(networks.compute_trails(Sources(spark, data_dir)))


def treasure_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank treasures by PageRank over hunters' transitions between consecutive finds."""
    return with_hex_ids(
        networks.rank_treasures(Sources(spark, data_dir), iterations, damping)
    )
