"""The survey star schema: six dimensions and one fact table, built from flat responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import concat_as_text
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.measures import sum_or_zero
from starloom.session import run_concurrently
from starloom.sources.warehouse import Table, TableSpec, Warehouse

# Each dimension's key and attributes.
_DIMENSION_SCHEMAS = {
    "user": "user_sk bigint, role string",
    "project": "project_sk bigint",
    "flow": "flow_sk bigint, flow_type string",
    "topic": "topic_sk bigint, title string",
    "location": "location_sk bigint, location string, country string",
    "date": "date_sk bigint, year int, month int, dayofmonth int, hoursofday int, dayofweek int",
}
# `conflicts` counts the responses whose attributes differ from those stored for the member.
DIMENSIONS = {
    name: TableSpec(f"dim_survey_{name}", f"{columns}, conflicts bigint")
    for name, columns in _DIMENSION_SCHEMAS.items()
}
FACT_SURVEY = TableSpec(
    "fact_survey",
    """survey_sk bigint, user_sk bigint, project_sk bigint, flow_sk bigint, topic_sk bigint,
    location_sk bigint, date_sk bigint, answers_filled int, answers_not_filled int""",
)
_MEASURES = ("answers_filled", "answers_not_filled")


def build_star(responses: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the dimensions and then the fact table, so an interrupted build can be rerun."""
    tables = map(warehouse.table, DIMENSIONS.values())
    run_concurrently(
        warehouse.spark,
        *(partial(_load_dimension, responses, table) for table in tables),
    )
    warehouse.table(FACT_SURVEY).replace(responses)


def _load_dimension(responses: DataFrame, table: Table) -> None:
    """Load a dimension with the attributes from the latest response for each key.

    Responses are pre-aggregated by key and attribute values, which reduces hot keys before the
    shuffle and yields the conflict count without a join back to the responses.
    """
    key, *attributes, _ = table.columns
    variants = responses.groupBy(key, *attributes).agg(
        F.count("*").alias("responses"), F.max("survey_sk").alias("last_response")
    )
    latest_attributes = (
        F.max_by(name, "last_response").alias(name) for name in attributes
    )
    conflicts = F.sum("responses") - F.max_by("responses", "last_response")
    table.replace(
        variants.groupBy(key).agg(*latest_attributes, conflicts.alias("conflicts"))
    )


def read_responses(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Read the fact table, denormalized with the requested dimension attributes."""
    return join_dimension_attributes(
        warehouse.read(FACT_SURVEY), warehouse, *attributes
    )


def join_dimension_attributes(
    facts: DataFrame, warehouse: Warehouse, *attributes: str
) -> DataFrame:
    """Add the requested attributes to `facts`, joining only the dimensions that provide them."""
    joined = facts
    for spec in DIMENSIONS.values():
        key, *columns = StructType.fromDDL(spec.schema).names
        if selected_columns := [name for name in attributes if name in columns]:
            members = warehouse.read(spec).select(key, *selected_columns)
            joined = lookup(
                joined, members, key, "inner", hot=find_hot_keys(facts, key, members)
            )
    return joined


def compute_member_totals(warehouse: Warehouse) -> DataFrame:
    """Return each dimension member with its attributes as text, fact totals and conflict count."""

    def read_members(name: str) -> DataFrame:
        dimension = warehouse.read(DIMENSIONS[name])
        key, *attributes, conflicts = dimension.columns
        projected = dimension.select(
            F.lit(name), key, concat_as_text("|", *attributes), conflicts
        )
        return projected.toDF("dimension", "member_sk", "attributes", "conflicts")

    keys = [F.col(f"{name}_sk").alias(name) for name in DIMENSIONS]
    totals = (
        warehouse.read(FACT_SURVEY)
        .unpivot(list(_MEASURES), keys, "dimension", "member_sk")
        .groupBy("dimension", "member_sk")
        .agg(
            F.count("*").alias("response_count"),
            *(sum_or_zero(m).alias(m) for m in _MEASURES),
        )
    )
    members = reduce(DataFrame.union, map(read_members, DIMENSIONS))
    return members.join(totals, ["dimension", "member_sk"]).select(
        "dimension",
        "member_sk",
        "attributes",
        "response_count",
        *_MEASURES,
        "conflicts",
    )
