"""Column expressions for formatting, parsing and decoding strings."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z` matches only at the end of the string; `$` would also match before a trailing newline.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BASE64_OF_16_BYTES = r"^[A-Za-z0-9+/]{22}==\z"
_LAST_TWO_WORDS = r" ([^ ]++ [^ ]++)\z"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def full_address(*parts: Column | str) -> Column:
    """Join address parts with single spaces; a null part becomes empty but keeps its separator."""
    return F.concat_ws(" ", *map(or_empty, parts))


def last_word(text: Column | str) -> Column:
    """Return the substring after the last space, or the whole string if it has no spaces."""
    return F.substring_index(text, " ", -1)


def last_two_words(text: Column | str) -> Column:
    """Return the last two words if a space precedes each, otherwise the whole string, trimmed."""
    return F.coalesce(
        null_if_empty(F.regexp_extract(text, _LAST_TWO_WORDS, 1)), F.trim(text)
    )


def is_number(text: Column) -> Column:
    """Check whether the entire string is a decimal number, with optional sign and exponent."""
    return text.rlike(_DECIMAL_NUMBER)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double; null for other strings, even if a cast accepts them."""
    return F.when(is_number(text), text.try_cast("double"))


def decode_id(text: Column) -> Column:
    """Decode a base64-encoded 16-byte id; return null for any other string."""
    return F.when(text.rlike(_BASE64_OF_16_BYTES), F.unbase64(text))


def sql_literal(text: Column | str, apostrophe: str = "''") -> Column:
    """Escape single quotes for use in a SQL string literal; null becomes an empty string."""
    return F.replace(or_empty(text), F.lit("'"), F.lit(apostrophe))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with its column; null if any substituted value is null."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(values[field_name])
    return F.concat(*parts)


def concat_as_text(separator: str, *columns: str) -> Column:
    """Concatenate columns as a delimited string, writing nulls as empty fields."""
    string_cols = (F.ifnull(F.col(name).cast("string"), F.lit("")) for name in columns)
    return F.concat_ws(separator, *string_cols)
