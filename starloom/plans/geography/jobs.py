"""Job entry points for the geography import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import reconcile
from starloom.operators.rows import with_hex_ids
from starloom.plans.geography import deliveries, documents, imports, places, scripts
from starloom.sources.exports import write_lines
from starloom.sources.operational import Sources
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Warehouse

_COUNTRY_COLUMNS = ("code", "code3", "name")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("geo_file")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(_files(spark, data_dir))


def _export_script(
    script: DataFrame, name: str, warehouse_dir: str | None
) -> DataFrame:
    *sort_columns, text_column = script.columns
    folder = Warehouse(script.sparkSession, warehouse_dir).export_folder(name)
    write_lines(script, text_column, sort_columns, folder)
    return script


@temporary_stages()
def xml_countries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import every country element from the source documents."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_docs = imports.validate_documents(_files(spark, data_dir), warehouse)
    return warehouse.replace(
        imports.IMPORTED_COUNTRIES, documents.extract_countries(valid_docs)
    )


@temporary_stages()
def xml_cities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import every city element from the source documents, decoding ids and coordinates."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_docs = imports.validate_documents(_files(spark, data_dir), warehouse)
    return with_hex_ids(
        warehouse.replace(imports.IMPORTED_CITIES, documents.extract_cities(valid_docs))
    )


@temporary_stages()
def xml_geography(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import countries and cities together, looking up each city's country by name."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_docs = imports.validate_documents(_files(spark, data_dir), warehouse)
    cities = imports.load_geography(valid_docs, warehouse).select(
        "file_id",
        "position",
        "city_id",
        "city_name",
        "country_name",
        "country_code",
        "status",
    )
    return with_hex_ids(cities)


def xml_folder_import(
    spark: SparkSession,
    xml_dir: str,
    warehouse_dir: str | None = None,
    subfolders: bool = False,
) -> DataFrame:
    """Import new XML files from a delivery folder and return a report of all imported files.

    Files must be named by id, e.g. 17.xml; any other XML file name fails the run before anything
    is landed. Files that are empty or not well-formed UTF-8 XML are quarantined. If `subfolders`
    is set, subfolders (e.g. one per day) are also listed, in parallel.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries.import_folder(xml_dir, warehouse, subfolders)
    return deliveries.file_report(warehouse)


def city_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming cities into the stored city table and return each city with its action."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    incoming = documents.extract_cities(
        imports.validate_documents(sources.read("geo_file"), warehouse)
    )
    return with_hex_ids(imports.merge_cities(sources.read("city"), incoming, warehouse))


def country_script(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str = "geo",
    table: str = "country2",
) -> DataFrame:
    """Export each document's countries as one multi-row INSERT script."""
    script = scripts.country_script(
        materialize(_read_documents(spark, data_dir)), database, table
    )
    return _export_script(script, "country_script", warehouse_dir)


def city_script(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "city2",
) -> DataFrame:
    """Export one INSERT statement per incoming city."""
    script = scripts.city_script(materialize(_read_documents(spark, data_dir)), table)
    return _export_script(script, "city_script", warehouse_dir)


def city_script_literal(
    spark: SparkSession, data_dir: str, table: str = "city2"
) -> DataFrame:
    """Generate city INSERTs with legacy name quoting, for comparison with older scripts."""
    return scripts.city_script(_read_documents(spark, data_dir), table, legacy=True)


def geography_script(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each document as one script that inserts its countries and then its cities."""
    script = scripts.geography_script(materialize(_read_documents(spark, data_dir)))
    return _export_script(script, "geography_script", warehouse_dir)


def reconcile_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts for the incoming countries against the country table."""
    incoming = documents.extract_countries(_read_documents(spark, data_dir))
    return reconcile(
        Sources(spark, data_dir).read("country"), incoming, _COUNTRY_COLUMNS
    )


def reconcile_countries_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile countries as the legacy database did, ignoring case and trailing spaces."""
    existing = Sources(spark, data_dir).read("country")
    incoming = documents.extract_countries(_read_documents(spark, data_dir))
    return reconcile(existing, incoming, _COUNTRY_COLUMNS, legacy=True)


def reconcile_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts for incoming cities against the city table, by id and name."""
    incoming = documents.extract_cities(_read_documents(spark, data_dir))
    return reconcile(
        Sources(spark, data_dir).read("city"), incoming, ["city_id", "city_name"]
    )


def nearest_weather_city(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """For each city, find the nearest city with weather data within the radius."""
    return with_hex_ids(
        places.nearest_weather_cities(Sources(spark, data_dir), radius_km)
    )


def city_town_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Cluster nearby cities with the same name and country into towns."""
    return with_hex_ids(
        places.cluster_into_towns(Sources(spark, data_dir).read("city"), radius_km)
    )
