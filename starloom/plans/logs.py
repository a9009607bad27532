"""The log-to-treasure join shared by most treasure log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.lookup import lookup
from starloom.sources.operational import Sources


def with_treasure(logs: DataFrame, sources: Sources, *columns: str) -> DataFrame:
    """Add the given treasure columns to the logs, dropping logs with no matching treasure."""
    treasures = sources.read("treasure").select("treasure_id", *columns)
    return lookup(logs, treasures, "treasure_id", "inner")
