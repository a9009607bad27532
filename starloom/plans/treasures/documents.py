"""Build nested documents for a document store, one per treasure and stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import find_hot_keys, lookup
from starloom.sources.operational import Sources

STAGE_FIELDS = {
    "container_size": "int",
    "description": "string",
    "latitude": "double",
    "longitude": "double",
    "sequence_number": "int",
    "type": "int",
    "visibility": "int",
}
DOCUMENT_SCHEMA = f"""
    treasure_id binary, difficulty int, terrain int, city_name string, country_name string,
    country_code string,
    stage struct<{", ".join(f"{name}: {data_type}" for name, data_type in STAGE_FIELDS.items())}>"""


def build_stage_documents(sources: Sources) -> DataFrame:
    """Build a document for each bridge table row whose treasure, stage, city and country all exist.

    `country_code` is the three-letter code. Stages contain long descriptions, so they are joined
    last to shuffle them only once.
    """
    countries = sources.read("country").toDF("country_code", "code3", "country_name")
    cities = sources.read("city").select("city_id", "city_name", "country_code")
    cities = lookup(cities, countries, "country_code", "inner", spread_by="city_id")
    treasures = sources.read("treasure")
    treasures = lookup(treasures, cities, "city_id", "inner", spread_by="treasure_id")
    stages = sources.read("stage").select(
        "stage_id", F.struct(*STAGE_FIELDS).alias("stage")
    )
    joined = bridge = sources.read("treasure_stages")
    for table, key in ((treasures, "treasure_id"), (stages, "stage_id")):
        joined = lookup(
            joined, table, key, "inner", hot=find_hot_keys(bridge, key, table)
        )
    return joined.select(
        "treasure_id",
        "difficulty",
        "terrain",
        "city_name",
        "country_name",
        F.col("code3").alias("country_code"),
        "stage",
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the `stage` struct into `stage_<field>` columns."""
    fields = {f"stage_{name}": F.col("stage")[name] for name in STAGE_FIELDS}
    return documents.withColumns(fields).drop("stage")
