"""Tests for XML folder ingestion. All documents are synthetic; malformed ones are intentional."""

from xml.etree import ElementTree

import pytest
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from starloom.plans.geography import deliveries, jobs
from starloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, read_rows, stopped_after

COUNTRY_LIST_XML = (
    b'<CountryList><country sc="AA"><city/><city/></country><country/></CountryList>'
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def write_xml_files(folder, contents):
    for file_id, content in contents.items():
        (folder / f"{file_id}.xml").write_bytes(content)


def expected_report(contents):
    for file_id, content in contents.items():
        original_id = min(
            other_id for other_id in contents if contents[other_id] == content
        )
        try:
            root = ElementTree.fromstring(content)
            paths = "country", "country/city"
            parse_result = "imported", *(
                len(root.findall(p)) * (root.tag == "CountryList") for p in paths
            )
        except ElementTree.ParseError:
            parse_result = "malformed", 0, 0
        yield file_id, len(content), *parse_result, (
            None if original_id == file_id else original_id
        )


@pytest.mark.parametrize("data_set", ["usual", "odd", "empty"])
def test_import_report_matches_reference_parser(spark, data_sets, folder, data_set):
    rows = read_rows(data_sets[data_set], "geo_file")
    contents = {row["file_id"]: row["xml_text"].encode() for row in rows}
    write_xml_files(folder, contents)
    assert_same_rows(
        jobs.xml_folder_import(spark, str(folder)), expected_report(contents)
    )


def test_imports_each_file_exactly_once_across_batches_and_failures(
    spark, folder, warehouse_dir, as_if_large
):
    def run_import():
        return jobs.xml_folder_import(spark, str(folder), warehouse_dir)

    first_batch = {9: COUNTRY_LIST_XML, 8: b"", 7: b"\xff<a/>"}
    second_batch = {-2: COUNTRY_LIST_XML, 3: b"\xef\xbb\xbf" + COUNTRY_LIST_XML}
    write_xml_files(folder, first_batch)
    with stopped_after("delivered_files"):
        run_import()
    write_xml_files(folder, second_batch)
    with stopped_after("delivered_cities"):
        run_import()
    assert_same_rows(run_import(), expected_report(first_batch | second_batch))

    # Imported files are not read again, so zeroing one out has no effect.
    write_xml_files(folder, {9: bytes(len(COUNTRY_LIST_XML)), 1: b""})
    for _ in range(2):
        assert_same_rows(
            run_import(), expected_report(first_batch | second_batch | {1: b""})
        )
    read_table = Warehouse(spark, warehouse_dir).read
    assert (
        read_table(deliveries.CITIES).count()
        == read_table(deliveries.COUNTRIES).count()
        == 6
    )
    assert_same_rows(
        read_table(deliveries.MALFORMED_FILES), [(n, f"{n}.xml") for n in (1, 7, 8)]
    )
    row_with_bom = read_table(deliveries.LANDED_FILES).where("file_id = 3").first()
    assert row_with_bom.xml_text.encode() == second_batch[3]


def test_import_fails_on_invalid_file_id(spark, folder):
    write_xml_files(folder, {1: COUNTRY_LIST_XML, "01": COUNTRY_LIST_XML})
    with pytest.raises(ValueError, match="01.xml"):
        jobs.xml_folder_import(spark, str(folder))


def test_recursive_import_is_opt_in_and_rejects_duplicate_ids(spark, folder):
    contents = {1: COUNTRY_LIST_XML, 2: b"", 3: COUNTRY_LIST_XML}
    for subdir, file_id in [("", 1), ("día 1/a%20b", 2), ("day 2", 3), ("_hidden", 4)]:
        (folder / subdir).mkdir(parents=True, exist_ok=True)
        write_xml_files(folder / subdir, {file_id: contents.get(file_id, b"")})
    assert_same_rows(
        jobs.xml_folder_import(spark, str(folder)),
        expected_report({1: COUNTRY_LIST_XML}),
    )
    recursive_report_df = jobs.xml_folder_import(spark, str(folder), subfolders=True)
    assert_same_rows(recursive_report_df, expected_report(contents))
    write_xml_files(folder, {3: COUNTRY_LIST_XML})
    with pytest.raises(ValueError, match="3.xml"):
        jobs.xml_folder_import(spark, str(folder), subfolders=True)


def test_file_listing_is_not_collected_to_python_driver(spark, folder, warehouse_dir):
    def collect_at_most_one_row(df):
        assert len(rows := original_collect(df)) <= 1
        return rows

    original_collect, contents = DataFrame.collect, {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "collect", collect_at_most_one_row)
        for name in ("inputFiles", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(DataFrame, name, None)
        patch.setattr(SparkSession, "createDataFrame", None)
        patch.setattr(DataFrameReader, "load", None)
        for first_id in (0, 100):
            contents |= {
                first_id + number: COUNTRY_LIST_XML * (number % 3)
                for number in range(100)
            }
            write_xml_files(folder, contents)
            report_df = jobs.xml_folder_import(spark, str(folder), warehouse_dir)
    assert_same_rows(report_df, expected_report(contents))
