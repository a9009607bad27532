"""Test the XML jobs against reference implementations built on ElementTree."""

import base64
import re
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from xml.etree import ElementTree

import pytest
from starloom.plans.geography import imports, jobs
from starloom.sources.warehouse import Warehouse
from tests.odd_tables import city_element
from tests.support import (
    assert_same_rows,
    to_hex,
    read_rows,
    map_concurrently,
    to_tuples,
    write_tables,
)

NUMBER_PATTERN = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?")
CITY_VALUES = ("city_name", "latitude", "longitude", "postal_code", "country_code")


def parse_documents(folder):
    for file in read_rows(folder, "geo_file"):
        try:
            root = ElementTree.fromstring(file["xml_text"].encode())
        except ElementTree.ParseError:
            continue
        if root.tag == "CountryList":
            yield file["file_id"], root.findall("country")


def extract_city_texts(folder):
    """Yield each city's file ID, position and raw fields; missing fields are empty strings."""
    for file_id, countries in parse_documents(folder):
        cities = [
            (country, city) for country in countries for city in country.findall("city")
        ]
        for position, (country, city) in enumerate(cities, 1):
            geo = {name: city.findtext(f"geo/{name}", "") for name in ("lat", "long")}
            yield file_id, position, defaultdict(
                str, country.attrib | city.attrib | geo
            )


def escape_quotes(fields):
    return defaultdict(
        str, {name: text.replace("'", "''") for name, text in fields.items()}
    )


def xml_countries(folder):
    for file_id, countries in parse_documents(folder):
        for position, country in enumerate(countries, 1):
            yield file_id, position, *(
                country.get(a) or None for a in ("sc", "lc", "co_name")
            )


def xml_cities(folder):
    for file_id, position, city in extract_city_texts(folder):
        is_valid_id = re.fullmatch(r"[A-Za-z0-9+/]{22}==", city["city_id"])
        city_id = to_hex(base64.b64decode(city["city_id"])) if is_valid_id else None
        geo = [
            float(city[a]) if NUMBER_PATTERN.fullmatch(city[a]) else None
            for a in ("lat", "long")
        ]
        name, postal_code, country_code = (
            city[a] or None for a in ("ci_name", "post", "sc")
        )
        yield file_id, position, city_id, name, *geo, postal_code, country_code


def xml_geography(folder):
    countries = list(xml_countries(folder))
    for row, (_, _, city) in zip(xml_cities(folder), extract_city_texts(folder)):
        codes = {
            code for *_, code, _, name in countries if code and name == city["co_name"]
        }
        status = ["missing", "ok", "ambiguous"][min(len(codes), 2)]
        yield *row[:4], city["co_name"] or None, (
            min(codes) if status == "ok" else None
        ), status


def city_upsert(folder):
    old = {
        to_hex(c["city_id"]): tuple(map(c.get, CITY_VALUES))
        for c in read_rows(folder, "city")
    }
    new = {row[2]: row[3:] for row in sorted(xml_cities(folder)) if row[2]}
    for city_id, values in (old | new).items():
        if city_id in old and city_id in new:
            yield city_id, *values, "unchanged" if values == old[city_id] else "updated"
        else:
            yield city_id, *values, "kept" if city_id in old else "inserted"


def country_script(folder):
    pad = " " * 11
    header = (
        f"USE [geo]\nGO\n\nINSERT INTO [dbo].[country2]\n{pad}([code]\n{pad},[code3]\n"
    )
    for file_id, countries in parse_documents(folder):
        values = [escape_quotes(country.attrib) for country in countries]
        rows = [
            f"{pad}('{c['sc']}'{pad},'{c['lc']}'{pad},'{c['co_name']}')" for c in values
        ]
        script = (
            f"{header}{pad},[name])\n     VALUES\n" + "\n     ,\n\n".join(rows) + "\nGO"
        )
        yield from (
            (file_id, *line) for line in enumerate(script.split("\n"), 1) if rows
        )


def city_script(folder, apostrophe="''"):
    for file_id, position, fields in extract_city_texts(folder):
        city, name = escape_quotes(fields), fields["ci_name"].replace("'", apostrophe)
        lat, long = (
            city[a] if NUMBER_PATTERN.fullmatch(city[a]) else "NULL"
            for a in ("lat", "long")
        )
        statement = (
            "INSERT INTO [dbo].[city2] ([city_id], [city_name], [latitude], [longitude], "
            "[postal_code], [country_code]) VALUES (CONVERT(VARBINARY(MAX), CONVERT(XML, '')."
            f"value('xs:base64Binary(\"{city['city_id']}\")', 'VARBINARY(MAX)'), 2), N'{name}', "
            f"{lat}, {long}, N'{city['post']}', N'{city['sc']}');"
        )
        yield file_id, position, statement


def geography_script(folder):
    for file_id, countries in parse_documents(folder):
        rows = [
            "\n('{sc}', '{lc}', '{co_name}')".format_map(escape_quotes(c.attrib))
            for c in countries
        ]
        if rows:
            yield file_id, 0, f"INSERT INTO country0 (code, code3, name) VALUES{','.join(rows)};"
    template = (
        "INSERT INTO city0 (city_id, city_name, latitude, longitude, postal_code, country_code) "
        "VALUES(CAST(\n        CONVERT(VARBINARY(MAX), '0x' + CONVERT(VARCHAR(MAX), CAST(N'' AS "
        "XML).value('xs:base64Binary(\"{city_id}\")', 'VARBINARY(MAX)'), 2), 1) AS BINARY(16)), "
        "N'{ci_name}', '{lat}', '{long}', '{post}', (SELECT code FROM country0 WHERE name = "
        "'{co_name}'));"
    )
    for file_id, position, fields in extract_city_texts(folder):
        yield file_id, position, template.format_map(escape_quotes(fields))


def expected_reconciliation(
    existing, imported, fold=lambda text: text, whole=lambda row: row
):
    sides = [[row for row in rows if None not in row] for rows in (existing, imported)]
    a, b = (Counter(tuple(map(fold, row)) for row in rows) for rows in sides)
    yield sum(a[row] * b[row] for row in a), *(
        len({fold(whole(r)) for r in s}) for s in sides
    )


def reconcile_countries(folder, **equality):
    existing = [tuple(country.values()) for country in read_rows(folder, "country")]
    return expected_reconciliation(
        existing, [row[2:] for row in xml_countries(folder)], **equality
    )


def reconcile_cities(folder):
    existing = [
        (to_hex(city["city_id"]), city["city_name"])
        for city in read_rows(folder, "city")
    ]
    return expected_reconciliation(existing, [row[2:4] for row in xml_cities(folder)])


EXPECTED = {
    "xml_countries": xml_countries,
    "xml_cities": xml_cities,
    "xml_geography": xml_geography,
    "city_upsert": city_upsert,
    "country_script": country_script,
    "city_script": city_script,
    "city_script_literal": partial(city_script, apostrophe='"'),
    "geography_script": geography_script,
    "reconcile_countries": reconcile_countries,
    "reconcile_countries_literal": partial(
        reconcile_countries, fold=lambda text: text.lower().rstrip(" "), whole="".join
    ),
    "reconcile_cities": reconcile_cities,
}


@pytest.fixture(scope="module")
def results(spark, data_sets):
    def run_job(case):
        name, data_set = case
        return getattr(jobs, name)(spark, data_sets[data_set]).collect()

    return map_concurrently(
        run_job, [(name, data_set) for name in EXPECTED for data_set in data_sets]
    )


@pytest.mark.parametrize("data_set", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_reference_implementation(results, data_sets, name, data_set):
    assert_same_rows(
        results[name, data_set].result(), list(EXPECTED[name](data_sets[data_set]))
    )


def test_city_upsert_is_idempotent_and_quarantines_invalid_records(
    spark, data_sets, warehouse_dir
):
    folder = data_sets["odd"]
    warehouse = Warehouse(spark, warehouse_dir)
    first_df = jobs.city_upsert(spark, folder, warehouse_dir)
    second_df = jobs.city_upsert(spark, folder, warehouse_dir)
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert {row.action for row in second_df.collect()} == {"kept", "unchanged"}
    malformed_ids = {
        row.file_id for row in warehouse.read(imports.MALFORMED_DOCUMENTS).collect()
    }
    source_ids = {file["file_id"] for file in read_rows(folder, "geo_file")}
    assert malformed_ids == source_ids - dict(parse_documents(folder)).keys()
    cities_without_id = [row for row in xml_cities(folder) if row[2] is None]
    assert_same_rows(warehouse.read(imports.UNIDENTIFIED_CITIES), cities_without_id)


def test_script_export_preserves_line_order(
    spark, data_sets, warehouse_dir, as_if_large
):
    script_df = jobs.country_script(
        spark, data_sets["usual"], warehouse_dir, "a]b", "Länder"
    )
    part_files = sorted(Path(warehouse_dir).glob("exports/country_script/*/part-*"))
    written = "".join(path.read_text(encoding="utf-8") for path in part_files)
    assert len(part_files) > 1
    assert written.startswith("USE [a]]b]\nGO\n\nINSERT INTO [dbo].[Länder]\n")
    assert written == "".join(
        f"{line}\n" for _, _, line in sorted(to_tuples(script_df))
    )


def test_xml_cities_parses_all_cities_in_large_document(spark, tmp_path):
    cities = "\n".join(map(city_element, range(20_000)))
    xml = f'<CountryList><country sc="AA">{cities}</country></CountryList>'
    folder = write_tables(
        tmp_path, geo_file=[{"file_id": 1, "file_name": "a", "xml_text": xml}]
    )
    assert_same_rows(jobs.xml_cities(spark, folder).toArrow(), list(xml_cities(folder)))
