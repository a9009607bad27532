"""Load incoming countries and cities, quarantining rejected records in separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.operators.rows import last_per_key, filter_not_null
from starloom.plans.geography import documents
from starloom.session import run_concurrently
from starloom.sources.operational import SCHEMAS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse

_ELEMENT_KEY_SCHEMA = "file_id bigint, position int"
_CITY_LOOKUP_SCHEMA = (
    f"{_ELEMENT_KEY_SCHEMA}, {SCHEMAS['city']}, country_name string, status string"
)

MALFORMED_DOCUMENTS = TableSpec(
    "malformed_documents", "file_id bigint, file_name string"
)
IMPORTED_COUNTRIES = TableSpec(
    "imported_countries", f"{_ELEMENT_KEY_SCHEMA}, {SCHEMAS['country']}"
)
IMPORTED_CITIES = TableSpec(
    "imported_cities", f"{_ELEMENT_KEY_SCHEMA}, {SCHEMAS['city']}"
)
GEOGRAPHY_CITIES = TableSpec("geography_cities", _CITY_LOOKUP_SCHEMA)
AMBIGUOUS_CITIES = TableSpec("ambiguous_cities", _CITY_LOOKUP_SCHEMA)
UNIDENTIFIED_CITIES = TableSpec("unidentified_cities", IMPORTED_CITIES.schema)
MERGED_CITIES = TableSpec("merged_cities", SCHEMAS["city"], key=("city_id",))


def validate_documents(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse the files once, record the malformed ones and return the valid documents."""
    parsed = materialize(documents.parse_documents(files))
    warehouse.table(MALFORMED_DOCUMENTS).replace(parsed.filter("countries IS NULL"))
    return parsed.filter("countries IS NOT NULL")


def with_country_code(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up each city's `country_code` by `country_name` and add the lookup `status`.

    The status is `ok` if the name maps to exactly one code, otherwise `missing` or `ambiguous`.
    """
    codes = (
        filter_not_null(countries, "name", "code")
        .groupBy(F.col("name").alias("country_name"))
        .agg(
            F.min("code").alias("code"),
            (F.min("code") == F.max("code")).alias("is_unique"),
        )
    )
    is_unique = F.col("is_unique")
    status = F.when(is_unique, "ok").when(~is_unique, "ambiguous").otherwise("missing")
    return (
        lookup(cities, codes, "country_name", spread_by=["file_id", "position"])
        .withColumns(
            {"country_code": F.when(is_unique, F.col("code")), "status": status}
        )
        .drop("code", "is_unique")
    )


def load_geography(valid_docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the countries, then the cities that reference them by name, and return all cities."""
    countries = warehouse.replace(
        IMPORTED_COUNTRIES, documents.extract_countries(valid_docs)
    )
    cities = with_country_code(documents.extract_cities(valid_docs), countries)
    loaded, ambiguous = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            GEOGRAPHY_CITIES, cities.filter("status != 'ambiguous'")
        ),
        lambda: warehouse.replace(
            AMBIGUOUS_CITIES, cities.filter("status = 'ambiguous'")
        ),
    )
    return loaded.union(ambiguous)


def merge_cities(
    existing: DataFrame, incoming: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest incoming record for each city into the stored copy of `existing`.

    Returns the merged table with the `action` taken on each city.
    """
    table = warehouse.table(MERGED_CITIES)
    run_concurrently(
        warehouse.spark,
        lambda: table.fill_once(existing),
        lambda: warehouse.table(UNIDENTIFIED_CITIES).replace(
            incoming.filter("city_id IS NULL")
        ),
    )
    values = F.struct(*(name for name in table.columns if name != "city_id"))
    stored = table.read().select("city_id", values.alias("stored"))
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    latest = last_per_key(
        filter_not_null(incoming, "city_id"), ["city_id"], "file_id", "position"
    )
    latest = latest.join(stored, "city_id", "left").select(
        *table.columns, action.alias("action")
    )
    latest = materialize(latest)
    table.upsert(latest.filter("action != 'unchanged'"))
    actions = latest.select("city_id", "action")
    return table.read().join(actions, "city_id", "left").fillna({"action": "kept"})
