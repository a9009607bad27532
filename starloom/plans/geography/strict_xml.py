"""Standards-compliant fallback XML parser for the few documents that are not in plain form."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_strictly(
    files: DataFrame, countries_type: DataType, any_root: bool
) -> DataFrame:
    """Parse files with Expat, returning `file_id`, `file_name` and `countries`.

    Internal entities are expanded; external entities are never fetched.
    """
    arrow_type = to_arrow_type(countries_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                countries = pa.array(
                    [_parse_countries(content.as_py() or b"", any_root)], arrow_type
                )
                file_row = batch.slice(index, 1).drop_columns("content")
                yield file_row.append_column("countries", countries)

    contents = files.select(
        "file_id", "file_name", F.expr("binary(xml_text) AS content")
    )
    schema = (
        f"file_id bigint, file_name string, countries {countries_type.simpleString()}"
    )
    return contents.mapInArrow(parse_batches, schema)


def _parse_countries(content: bytes, any_root: bool) -> list[dict] | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    if root.tag != "CountryList":
        return [] if any_root else None
    return list(map(_parse_country, root.findall("country")))


def _parse_country(element: Element) -> dict:
    return _parse_attributes(element) | {
        "city": list(map(_parse_city, element.findall("city")))
    }


def _parse_city(element: Element) -> dict:
    coordinates = {name: [element.findtext(f"geo/{name}")] for name in ("lat", "long")}
    return _parse_attributes(element) | {"geo": [coordinates]}


def _parse_attributes(element: Element) -> dict:
    return {f"_{name}": value for name, value in element.attrib.items()}
