"""Copy the operational database to a landing directory for downstream jobs.

The database holds only current state. Rows are timestamped on ingestion to provide the extract
and arrival times that the SCD and incremental loads rely on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.functions.dates import local_time
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.sources.database import Database
from starloom.sources.operational import SCHEMAS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Table

ARRIVAL_COLUMNS = {
    "user_table": "extracted_at",
    "sales_rep": "extracted_at",
    "treasure_log": "received_at",
    "sales_order": "entered_at",
}

# The survey star schema in the source database: the fact, and each dimension's key and attributes.
RESPONSE_FACT = "factusersurvey"
RESPONSE_DIMENSIONS = {
    "dimuser": ("user_sk", "role"),
    "dimflow": ("flow_sk", "flow_type"),
    "dimtopic": ("topic_sk", "title"),
    "dimlocation": ("location_sk", "location", "country"),
    "dimdate": ("date_sk", "year", "month", "dayofmonth", "hoursofday", "dayofweek"),
}


def source_table_schema(table_name: str) -> str:
    """Return an operational table's schema as DDL, excluding the ingestion timestamp."""
    fields = StructType.fromDDL(SCHEMAS[table_name])
    return StructType(
        [f for f in fields if f.name != ARRIVAL_COLUMNS.get(table_name)]
    ).toDDL()


def land_extract(rows: DataFrame, table: Table, load_time: datetime) -> None:
    """Write a source snapshot to its landing table. Idempotent per `load_time`.

    Users and sales reps are appended as full snapshots. Logs append only new IDs, and orders only
    previously unseen rows, including corrections. All other tables are overwritten.
    """
    table_name = table.spec.name
    if table_name not in ARRIVAL_COLUMNS:
        table.replace(rows, load_time)
        return
    if table_name == "treasure_log":
        rows = rows.join(table.read(), "id", "left_anti")
    elif table_name == "sales_order":
        rows = rows.subtract(table.read().select(*rows.columns))
    table.append(
        rows.withColumn(ARRIVAL_COLUMNS[table_name], local_time(load_time)), load_time
    )


def read_joined_responses(database: Database, num_readers: int) -> DataFrame:
    """Read the survey facts joined to their dimension attributes, null for unmatched keys."""
    fields = StructType.fromDDL(SCHEMAS["survey_response"])

    def fetch_table(table: str, key: str, *columns: str) -> DataFrame:
        schema = StructType([fields[name] for name in (key, *columns)]).toDDL()
        return materialize(database.read_table(table, schema, key, num_readers))

    attributes = {
        name for _, *dim_cols in RESPONSE_DIMENSIONS.values() for name in dim_cols
    }
    joined = fact = fetch_table(
        RESPONSE_FACT, *(name for name in fields.names if name not in attributes)
    )
    for table, (key, *dim_cols) in RESPONSE_DIMENSIONS.items():
        dimension = fetch_table(table, key, *dim_cols)
        hot_keys = find_hot_keys(fact, key, dimension)
        joined = lookup(joined, dimension, key, spread_by="survey_sk", hot=hot_keys)
    return joined
