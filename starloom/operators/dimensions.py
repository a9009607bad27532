"""Generated dimension tables: calendars and junk dimensions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_name, season, weekday_name
from starloom.sources.inline import create_literal_df
from starloom.sources.warehouse import Table

CALENDAR_END = date(2100, 1, 1)
# Keeps junk dimensions small enough to broadcast safely.
MAX_COMBINATIONS = 100_000


def build_calendar(
    events: DataFrame, date_col: str, key_col: str, end: date = CALENDAR_END
) -> DataFrame:
    """Build a date dimension with one row per day from the earliest `date_col` through `end`.

    `key_col` is a surrogate key starting at 1. The result is empty if there are no dates or the
    earliest is after `end`. The start is clamped to year 1, which bounds the size for any input
    and makes the result safe to broadcast.
    """
    start_df = _calendar_start(events, date_col).filter(F.col("first_day") <= end)
    days = start_df.select(
        F.posexplode(F.sequence("first_day", F.lit(end))).alias("offset", "date")
    )
    return days.select(
        (F.col("offset") + 1).cast("bigint").alias(key_col),
        "date",
        F.dayofmonth("date").alias("day_of_month"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.weekday("date").alias("day_of_week"),
        F.dayofyear("date").alias("day_of_year"),
        weekday_name("date").alias("weekday"),
        month_name("date").alias("month_name"),
        season("date").alias("season"),
        F.quarter("date").alias("quarter"),
    )


def extend_calendar(
    table: Table,
    events: DataFrame,
    date_col: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Extend the stored calendar back to cover the earliest event and `start`, and return it.

    Early dates are never removed, and the end date is kept unless `end` is given. The surrogate
    key in the first column is numbered from the start date and shifts when that changes, so fact
    tables should store the date instead.
    """
    stored_range = (
        table.read().agg(F.min("date"), F.max("date")).first()
        if table.is_loaded()
        else None
    )
    stored_start, stored_end = stored_range or (None, None)
    candidates = start, stored_start, _calendar_start(events, date_col).first()[0]
    new_start = min(filter(None, candidates), default=None)
    new_end = end or stored_end or CALENDAR_END
    if (new_start, new_end) != stored_range:
        replace_calendar(table, new_start, new_end)
    return table.read()


def replace_calendar(table: Table, start: date | None, end: date) -> None:
    """Overwrite the table with dates `start` through `end`, keyed from 1 in the first column."""
    start_df = create_literal_df(table.spark, [(start,)], "day date")
    table.replace(build_calendar(start_df, "day", table.columns[0], end))


def with_day_key(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace the `date` column of `facts` with the calendar's surrogate key."""
    key_col = calendar.columns[0]
    joined = facts.join(F.broadcast(calendar.select("date", key_col)), "date", "left")
    return joined.select(
        *(key_col if name == "date" else name for name in facts.columns)
    )


def _calendar_start(events: DataFrame, date_col: str) -> DataFrame:
    earliest = F.to_date(F.min(date_col))
    lower_bound = F.expr("DATE '0001-01-01'")
    return events.agg(
        F.when(earliest < lower_bound, lower_bound)
        .otherwise(earliest)
        .alias("first_day")
    )


def build_junk_dimension(
    spark: SparkSession, domains: Mapping[str, range], key_col: str
) -> DataFrame:
    """Build the Cartesian product of the domains, with a surrogate key `key_col` starting at 1.

    Values are decoded from the key as mixed-radix digits, with the last domain varying fastest.
    """
    count = math.prod(len(values) for values in domains.values())
    if not 0 < count <= MAX_COMBINATIONS:
        raise ValueError(
            f"{count} combinations; a dimension takes 1 to {MAX_COMBINATIONS}"
        )
    columns, stride = [], count
    for name, values in domains.items():
        stride //= len(values)
        digit = F.expr(f"id div {stride}") % len(values)
        columns.append((values.start + digit * values.step).cast("int").alias(name))
    return spark.range(0, count, 1, 1).select(
        (F.col("id") + 1).alias(key_col), *columns
    )
