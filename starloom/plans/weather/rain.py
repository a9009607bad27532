"""Rain lookups by city and hour.

Hourly rows are packed into two 24-bit masks per city and day before the shuffle. The lookup table
stores one month of masks per row to minimize the space taken up by join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.choices import element_at_index
from starloom.functions.dates import month_start
from starloom.functions.labels import RAIN, UNKNOWN_WEATHER
from starloom.operators.lookup import HotKeys, hot_keys_of_sample, lookup

# The members of the rain dimension.
DRY_ID, WET_ID, UNKNOWN_ID = 1, 2, 3
RAIN_CATEGORIES = {DRY_ID: "No Rain", WET_ID: "With Rain", UNKNOWN_ID: "Unknown"}

_CITY_MONTH = ("city_id", "weather_month")


def _hour_bit(timestamp_col: str) -> Column:
    """Return the hour's bit in a daily mask. Hour 0 is the highest, so bits read in time order."""
    return F.call_function("shiftleft", F.lit(1), 23 - F.hour(timestamp_col))


def build_daily_rain_masks(hourly_df: DataFrame) -> DataFrame:
    """Build bitmasks of the hours with any rain and with any known weather, per city and day."""

    def build_mask(condition: Column) -> Column:
        return F.bit_or(F.when(condition, _hour_bit("observed_at")).otherwise(0))

    label = F.col("weather_type")
    return hourly_df.groupBy(
        "city_id", F.to_date("observed_at").alias("weather_date")
    ).agg(
        build_mask(label == RAIN).alias("wet_mask"),
        build_mask(label != UNKNOWN_WEATHER).alias("known_mask"),
    )


def build_monthly_rain_masks(hourly_df: DataFrame) -> DataFrame:
    """Collect the daily masks into 31-element arrays per city and month; missing days are 0."""

    def build_mask_array(mask_name: str) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(31)),
            lambda day: F.coalesce(F.try_element_at("masks", day)[mask_name], F.lit(0)),
        ).alias(f"{mask_name}s")

    # Placeholder rows for a response without a date have a null day, and map keys cannot be null.
    day_of_month = F.coalesce(F.dayofmonth("weather_date"), F.lit(0))
    entry = F.struct(day_of_month, F.struct("wet_mask", "known_mask"))
    return (
        build_daily_rain_masks(hourly_df)
        .groupBy("city_id", month_start("weather_date").alias("weather_month"))
        .agg(F.map_from_entries(F.collect_list(entry)).alias("masks"))
        .select(
            *_CITY_MONTH, build_mask_array("wet_mask"), build_mask_array("known_mask")
        )
    )


def with_rain_category(
    logs: DataFrame,
    monthly_masks: DataFrame,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `rain_id` and `rain_category` for each log's `city_id` and `log_time`; see `lookup`."""
    logs_with_month = logs.withColumn("weather_month", month_start("log_time"))
    day = F.dayofmonth("log_time")
    bit = _hour_bit("log_time")
    rain_id = (
        F.when(F.element_at("wet_masks", day).bitwiseAND(bit) != 0, WET_ID)
        .when(F.element_at("known_masks", day).bitwiseAND(bit) != 0, DRY_ID)
        .otherwise(UNKNOWN_ID)
    )
    category = element_at_index(rain_id - 1, list(RAIN_CATEGORIES.values()))
    return (
        lookup(
            logs_with_month, monthly_masks, _CITY_MONTH, spread_by=spread_by, hot=hot
        )
        .withColumns({"rain_id": rain_id.cast("bigint"), "rain_category": category})
        .drop("weather_month", "wet_masks", "known_masks")
    )


def hot_city_months(sample: DataFrame, treasures: DataFrame) -> HotKeys:
    """Find the hot city-month keys for `with_rain_category` from a `sample_keys` sample of logs.

    The sample is pre-aggregated by treasure and month, so a hot treasure does not skew the join
    that looks up its city.
    """
    counts = sample.groupBy(
        "treasure_id", month_start("log_time").alias("weather_month")
    ).count()
    counts_with_city = counts.join(treasures, "treasure_id", "left")
    return hot_keys_of_sample(counts_with_city, _CITY_MONTH, F.col("count"))


def summarize_monthly_rain(daily_masks: DataFrame) -> DataFrame:
    """Compute known-weather hours, rainy hours and the longest rain spell per city and month.

    The month's daily masks (at most 31) are concatenated into one bit string, in which a rain
    spell is a run of consecutive ones.
    """
    monthly_df = daily_masks.groupBy(
        "city_id", month_start("weather_date").alias("month_start")
    ).agg(
        F.sum(F.bit_count("known_mask")).alias("known_hours"),
        F.sum(F.bit_count("wet_mask")).alias("rain_hours"),
        F.map_from_entries(
            F.collect_list(F.struct(F.dayofmonth("weather_date"), "wet_mask"))
        ).alias("masks"),
    )
    day_bits = F.transform(
        F.sequence(F.lit(1), F.lit(31)),
        lambda day: F.lpad(
            F.bin(F.coalesce(F.try_element_at("masks", day), F.lit(0))), 24, "0"
        ),
    )
    longest_run = F.length(F.array_max(F.split(F.array_join(day_bits, ""), "0+")))
    return monthly_df.withColumn("longest_rain_spell", longest_run.cast("bigint")).drop(
        "masks"
    )
