"""Reading delivered XML documents of the form CountryList/country/city/geo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import decode_id, null_if_empty, to_number
from starloom.operators.numbering import number_rows
from starloom.plans.geography.strict_xml import parse_strictly
from starloom.sources.folders import list_files, with_content

# Read all values as strings to keep leading zeros in postal codes and export coordinates verbatim.
DOCUMENT_SCHEMA = """
    country array<struct<
        _sc: string, _lc: string, _co_name: string,
        city: array<struct<
            _city_id: string, _ci_name: string, _post: string,
            geo: array<struct<lat: array<string>, long: array<string>>>>>>>,
    unreadable string"""
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _element_pattern(name: str, attributes: str, content: str) -> str:
    """Build a regex that matches one element with the given attribute names and content."""
    # Spark parses the literal string "null" as a null value.
    attr_pattern = (
        rf'(?:\s++(?:{attributes})="(?!null")[^"<]*+")*+' if attributes else ""
    )
    return rf"<{name}{attr_pattern}\s*+(?:/>|>{content}</{name}>)\s*+"


# Spark's parser is lenient: it accepts any root, ignores case and stops at the root's closing tag.
# Use it only for documents in this plain form, with known names and nothing but elements.
_COORDINATES_PATTERN = "|".join(
    _element_pattern(name, "", "(?!null<)[^<]*+") for name in ("lat", "long")
)
_GEO_PATTERN = _element_pattern("geo", "", rf"\s*+(?:{_COORDINATES_PATTERN})*+")
_CITY_PATTERN = _element_pattern(
    "city", "ci_name|city_id|post", rf"\s*+(?:{_GEO_PATTERN})*+"
)
_COUNTRY_PATTERN = _element_pattern(
    "country", "co_name|sc|lc", rf"\s*+(?:{_CITY_PATTERN})*+"
)
_DECLARATION_PATTERN = (
    r'<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="yes")? ?\?>'
)
_ROOT_PATTERN = _element_pattern("CountryList", "", rf"\s*+(?:{_COUNTRY_PATTERN})*+")
_PLAIN_DOCUMENT_PATTERN = (
    rf"^\x{{FEFF}}?(?:{_DECLARATION_PATTERN})?\s*+{_ROOT_PATTERN}\z".replace(
        r"\s", r"[ \t\r\n]"
    )
)


def read_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `*.xml` files as `geo_file` rows, numbered by modification time and name.

    `xml_text` is null for files that are not valid UTF-8.
    """
    numbered = number_rows(
        list_files(spark, folder, ".xml"), ["modified", "file_name"], "file_id"
    )
    text = F.try_validate_utf8(F.col("content").cast("string")).alias("xml_text")
    return with_content(numbered).select("file_id", "file_name", text)


def parse_documents(files: DataFrame, *, any_root: bool = False) -> DataFrame:
    """Parse each file into `countries`, which is null unless it is one well-formed CountryList.

    With `any_root`, well-formed documents with another root yield an empty array instead of null.
    """
    text = F.col("xml_text")
    has_root_end = text.contains("</CountryList") | text.rlike("<CountryList[^<]*/>")
    needs_strict_parser = F.ifnull(
        (has_root_end | F.lit(any_root)) & ~text.rlike(_PLAIN_DOCUMENT_PATTERN),
        F.lit(False),
    )
    # Parsing costs far more than a shuffle, and XML compresses so well that a scan has few tasks.
    # The explode blocks pushdown of both filters below the shuffle, so both parsers reuse it.
    flagged = files.select(
        "file_id", "file_name", text, needs_strict_parser.alias("is_unusual")
    )
    repartitioned = flagged.repartition("file_id", "file_name")
    repartitioned = repartitioned.withColumn(
        "is_unusual", F.explode(F.array("is_unusual"))
    )
    plain_files = repartitioned.filter("NOT is_unusual")
    fallback_files = repartitioned.filter("is_unusual")
    document = F.when(has_root_end, F.from_xml(text, DOCUMENT_SCHEMA, _XML_OPTIONS))
    is_well_formed = F.isnotnull("document") & F.isnull("document.unreadable")
    countries = F.when(is_well_formed, F.coalesce("document.country", F.array()))
    # The explode ensures each document is parsed once. With a plain projection, every
    # pushed-down filter would parse it again.
    parsed = plain_files.select(
        "file_id", "file_name", F.explode(F.array(document)).alias("document")
    )
    parsed = parsed.select("file_id", "file_name", countries.alias("countries"))
    return parsed.union(
        parse_strictly(fallback_files, parsed.schema["countries"].dataType, any_root)
    )


def country_elements(documents: DataFrame) -> DataFrame:
    """Return one row per country element, with its `position` in the document and raw values."""
    return documents.select("file_id", F.posexplode("countries")).select(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        *(F.col(f"col._{name}").alias(name) for name in ("sc", "lc", "co_name")),
    )


def city_elements(documents: DataFrame) -> DataFrame:
    """Return one row per city element, with its `position` in the document and raw values."""

    def build_city_structs(country: Column) -> Column:
        country_fields = [country[f"_{name}"].alias(name) for name in ("sc", "co_name")]
        return F.transform(
            country["city"], lambda city: F.struct(city.alias("city"), *country_fields)
        )

    def get_first_value(column_name: str) -> Column:
        return F.get(F.flatten(F.array_compact(column_name)), 0)

    cities = F.flatten(F.array_compact(F.transform("countries", build_city_structs)))
    return documents.select("file_id", F.posexplode(cities)).select(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        *(
            F.col(f"col.city._{name}").alias(name)
            for name in ("city_id", "ci_name", "post")
        ),
        *(
            get_first_value(f"col.city.geo.{name}").alias(name)
            for name in ("lat", "long")
        ),
        "col.sc",
        "col.co_name",
    )


def extract_countries(documents: DataFrame) -> DataFrame:
    """Extract country rows, keeping duplicates and converting empty values to null."""
    return country_elements(documents).select(
        "file_id",
        "position",
        null_if_empty("sc").alias("code"),
        null_if_empty("lc").alias("code3"),
        null_if_empty("co_name").alias("name"),
    )


def extract_cities(documents: DataFrame) -> DataFrame:
    """Extract city rows, converting values that cannot be decoded to null."""
    return city_elements(documents).select(
        "file_id",
        "position",
        decode_id(F.col("city_id")).alias("city_id"),
        null_if_empty("ci_name").alias("city_name"),
        to_number(F.col("lat")).alias("latitude"),
        to_number(F.col("long")).alias("longitude"),
        null_if_empty("post").alias("postal_code"),
        null_if_empty("sc").alias("country_code"),
        null_if_empty("co_name").alias("country_name"),
    )
