"""Render parsed documents as T-SQL INSERT scripts for manually loaded databases.

Values keep their source text, with single quotes escaped. The target database decodes the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fill_template, is_number, sql_literal
from starloom.plans.geography.documents import city_elements

# These templates must match the format expected by the target databases exactly.
COUNTRY_SCRIPT_HEADER = """\
USE [{database}]
GO

INSERT INTO [dbo].[{table}]
           ([code]
           ,[code3]
           ,[name])
     VALUES"""
COUNTRY_SCRIPT_ROW = "           ('{sc}'           ,'{lc}'           ,'{co_name}')"
COUNTRY_SCRIPT_SEPARATOR = ["     ,", ""]
COUNTRY_SCRIPT_END = ["GO"]
CITY_STATEMENT = (
    "INSERT INTO [dbo].[{table}] ([city_id], [city_name], [latitude], [longitude], [postal_code], "
    "[country_code]) VALUES (CONVERT(VARBINARY(MAX), CONVERT(XML, '')"
    ".value('xs:base64Binary(\"{city_id}\")', 'VARBINARY(MAX)'), 2), "
    "N'{ci_name}', {lat}, {long}, N'{post}', N'{sc}');"
)
GEOGRAPHY_COUNTRIES = "INSERT INTO country0 (code, code3, name) VALUES{rows};"
GEOGRAPHY_COUNTRY_ROW = "\n('{sc}', '{lc}', '{co_name}')"
GEOGRAPHY_CITY = (
    "INSERT INTO city0 (city_id, city_name, latitude, longitude, postal_code, country_code) "
    "VALUES(CAST(\n"
    "        CONVERT(VARBINARY(MAX), '0x' + CONVERT(VARCHAR(MAX), CAST(N'' AS XML)"
    ".value('xs:base64Binary(\"{city_id}\")', 'VARBINARY(MAX)'), 2), 1) AS BINARY(16)), "
    "N'{ci_name}', '{lat}', '{long}', '{post}', "
    "(SELECT code FROM country0 WHERE name = '{co_name}'));"
)


def country_script(documents: DataFrame, database: str, table: str) -> DataFrame:
    """Render one multi-row INSERT, as numbered lines, for each document that has countries."""

    def render_country_lines(country: Column, index: Column) -> Column:
        is_last = index == F.size("countries") - 1
        suffix = F.when(is_last, F.lit(COUNTRY_SCRIPT_END))
        suffix = suffix.otherwise(F.lit(COUNTRY_SCRIPT_SEPARATOR))
        return F.array_prepend(suffix, _format_country_row(COUNTRY_SCRIPT_ROW, country))

    header = COUNTRY_SCRIPT_HEADER.format(
        database=_escape_identifier(database), table=_escape_identifier(table)
    )
    lines = F.concat(
        F.lit(header.split("\n")),
        F.flatten(F.transform("countries", render_country_lines)),
    )
    return (
        documents.filter(F.size("countries") > 0)
        .select("file_id", F.posexplode(lines).alias("index", "line"))
        .select("file_id", (F.col("index") + 1).alias("line_no"), "line")
    )


def city_script(documents: DataFrame, table: str, *, legacy: bool = False) -> DataFrame:
    """Render one INSERT per city, using NULL for non-numeric coordinates.

    `legacy` reproduces older scripts, which replaced apostrophes in names with double quotes.
    """
    statement = fill_template(
        CITY_STATEMENT,
        table=F.lit(_escape_identifier(table)),
        ci_name=sql_literal("ci_name", '"' if legacy else "''"),
        **{name: sql_literal(name) for name in ("city_id", "post", "sc")},
        **{name: _number_or_null(F.col(name)) for name in ("lat", "long")},
    )
    return city_elements(documents).select(
        "file_id", "position", statement.alias("statement")
    )


def geography_script(documents: DataFrame) -> DataFrame:
    """Render each document's country INSERT at position 0, followed by its city INSERTs.

    Each city INSERT looks up its country code with a subquery.
    """
    rows = F.transform(
        "countries", lambda country: _format_country_row(GEOGRAPHY_COUNTRY_ROW, country)
    )
    country_inserts = documents.filter(F.size("countries") > 0).select(
        "file_id",
        F.lit(0).alias("position"),
        fill_template(GEOGRAPHY_COUNTRIES, rows=F.array_join(rows, ",")).alias(
            "statement"
        ),
    )
    fields = ("city_id", "ci_name", "lat", "long", "post", "co_name")
    statement = fill_template(
        GEOGRAPHY_CITY, **{name: sql_literal(name) for name in fields}
    )
    return country_inserts.union(
        city_elements(documents).select("file_id", "position", statement)
    )


def _format_country_row(template: str, country: Column) -> Column:
    values = {
        name: sql_literal(country[f"_{name}"]) for name in ("sc", "lc", "co_name")
    }
    return fill_template(template, **values)


def _number_or_null(text: Column) -> Column:
    return F.when(is_number(text), text).otherwise("NULL")


def _escape_identifier(name: str) -> str:
    """Escape a T-SQL identifier for use inside square brackets."""
    return name.replace("]", "]]")
