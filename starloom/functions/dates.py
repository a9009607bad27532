"""Calendar expressions for dates and timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert a `timestamp_ntz` through the
session time zone, which shifts times near a DST transition. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.choices import element_at_index

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def local_time(moment: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal; plain `F.lit` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def week_start(moment: Column | str) -> Column:
    """Return the Monday that starts the week."""
    return F.date_sub(F.to_date(moment), F.weekday(F.to_date(moment)))


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def epoch_hour(moment: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive wall-clock hours differ by one."""
    return F.unix_date(F.to_date(moment)).cast("bigint") * 24 + F.hour(moment)


def month_index(moment: Column | str) -> Column:
    """Return whole months since year 0, so consecutive calendar months differ by one."""
    return F.year(moment) * 12 + F.month(moment) - 1


def duration_seconds(start: Column, end: Column) -> Column:
    """Return elapsed seconds, truncated toward zero; negative if `end` precedes `start`."""
    return (end - start).cast("bigint")


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return element_at_index(F.weekday(day), DAY_NAMES)


def sunday_first_name(number: Column) -> Column:
    """Return the day name for 0 (Sunday) through 6 (Saturday), or null for any other number."""
    return element_at_index(number, DAY_NAMES[-1:] + DAY_NAMES[:-1])


def month_name(day: Column | str) -> Column:
    """Return the full English name of the month."""
    return element_at_index(F.month(day) - 1, MONTH_NAMES)


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def season(day: Column | str) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    month = F.month(day)
    return (
        F.when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Autumn")
        .when(month.isNotNull(), "Winter")
    )


def hour_label(hour: Column) -> Column:
    """Format an hour number like `07:00` or `13:00`, preserving nulls."""
    padding = F.when(hour.between(0, 9), "0").otherwise("")
    return F.concat(padding, hour.cast("string"), F.lit(":00"))
