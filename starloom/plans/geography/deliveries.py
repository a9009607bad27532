"""Incrementally import XML files named `<file_id>.xml` from a delivery folder, each file once.

The new files in a run form one delivery. It is landed in a single write, and downstream tables are
loaded from that copy under the delivery number, so an interrupted import resumes the same delivery
even if more files have arrived since. Files must be fully written before they get their final name.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.plans.geography import documents, imports
from starloom.session import run_concurrently
from starloom.sources.folders import list_files, with_content
from starloom.sources.operational import SCHEMAS
from starloom.sources.scratch import materialize, temporary_stages
from starloom.sources.warehouse import Table, TableSpec, Warehouse

# `xml_text` is null if the file is not UTF-8. `digest` is the SHA-256 of its bytes.
LANDED_FILES = TableSpec(
    "delivered_files",
    f"{SCHEMAS['geo_file']}, byte_count bigint, digest binary, delivery int",
    partition_by="delivery",
)
FILE_OUTCOMES = TableSpec(
    "delivered_outcomes",
    "file_id bigint, status string, country_count bigint, city_count bigint",
)
MALFORMED_FILES = replace(imports.MALFORMED_DOCUMENTS, name="delivered_malformed")
COUNTRIES = replace(imports.IMPORTED_COUNTRIES, name="delivered_countries")
CITIES = replace(imports.IMPORTED_CITIES, name="delivered_cities")


@temporary_stages()
def import_folder(folder: str, warehouse: Warehouse, subfolders: bool = False) -> None:
    """Resume the last delivery if it was interrupted, then land and import any new files."""
    landing_table = warehouse.table(LANDED_FILES)
    last_delivery = landing_table.position() or 0
    if last_delivery and not warehouse.table(FILE_OUTCOMES).has_reached(last_delivery):
        _import_delivery(warehouse, last_delivery)
    if (files := _find_new_files(folder, landing_table, subfolders)) is not None:
        landing_table.append(
            files.withColumn("delivery", F.lit(last_delivery + 1)), last_delivery + 1
        )
        _import_delivery(warehouse, last_delivery + 1)


def file_report(warehouse: Warehouse) -> DataFrame:
    """Summarize each imported file. For duplicates, `same_as` is the lowest id with that digest."""
    files = (
        warehouse.table(LANDED_FILES).read().select("file_id", "byte_count", "digest")
    )
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original"))
    same_as = F.nullif("original", "file_id").alias("same_as")
    return (
        lookup(files, originals, "digest", spread_by="file_id")
        .join(warehouse.table(FILE_OUTCOMES).read(), "file_id")
        .select(
            "file_id", "byte_count", "status", "country_count", "city_count", same_as
        )
    )


def _find_new_files(
    folder: str, landing_table: Table, subfolders: bool
) -> DataFrame | None:
    """Return the files whose id has not been landed, or None. Only those files are opened."""
    file_id = F.regexp_extract("file_name", r"^(0|-?[1-9][0-9]*)\.xml$", 1).try_cast(
        "bigint"
    )
    new_files = list_files(landing_table.spark, folder, ".xml", subfolders).withColumn(
        "file_id", file_id
    )
    if landing_table.is_loaded():
        new_files = materialize(
            new_files.join(landing_table.read(), "file_id", "left_anti")
        )
    name_counts = new_files.groupBy("file_name", "file_id").count()
    if invalid_file := name_counts.filter("file_id IS NULL OR count > 1").first():
        raise ValueError(
            f"{invalid_file.file_name} is not named by a file id of its own, like 17.xml"
        )
    if new_files.isEmpty():
        return None
    content = F.col("content")
    return with_content(new_files).select(
        "file_id",
        "file_name",
        F.try_validate_utf8(content.cast("string")).alias("xml_text"),
        F.length(content).alias("byte_count"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )


@temporary_stages()
def _import_delivery(warehouse: Warehouse, delivery: int) -> None:
    files = warehouse.read(LANDED_FILES).filter(F.col("delivery") == delivery)
    parsed = materialize(documents.parse_documents(files, any_root=True))
    is_malformed = F.isnull("countries")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(MALFORMED_FILES).append(
            parsed.filter(is_malformed), delivery
        ),
        lambda: warehouse.table(COUNTRIES).append(
            documents.extract_countries(parsed), delivery
        ),
        lambda: warehouse.table(CITIES).append(
            documents.extract_cities(parsed), delivery
        ),
    )
    outcomes = parsed.select(
        "file_id",
        F.when(is_malformed, "malformed").otherwise("imported").alias("status"),
        F.array_size("countries").alias("country_count"),
        F.array_size(F.flatten(F.array_compact("countries.city"))).alias("city_count"),
    )
    warehouse.table(FILE_OUTCOMES).append(outcomes.fillna(0), delivery)
