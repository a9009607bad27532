"""Business rules that map numeric values to report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default experience tier, and the minimum number of finds for each higher tier.
FIRST_TIER = "Starter"
TIER_THRESHOLDS = {"Amateur": 1, "Professional": 4, "Pirate": 11}

# Hourly weather labels, and the minimum precipitation for an hour to count as rainy.
RAIN = "RAIN"
NO_RAIN = "NO RAIN"
UNKNOWN_WEATHER = "UNKNOWN"
RAIN_THRESHOLD_MM = 1.0


def experience_level(finds: Column) -> Column:
    """Map a find count to its experience tier, treating null as zero."""
    level = F.lit(FIRST_TIER)
    for tier, threshold in TIER_THRESHOLDS.items():
        level = F.when(finds >= threshold, tier).otherwise(level)
    return level


def weather_type(millimetres: Column) -> Column:
    """Label hourly precipitation as rainy or dry, treating a missing measurement as dry."""
    return F.when(millimetres >= RAIN_THRESHOLD_MM, RAIN).otherwise(NO_RAIN)


def cache_type(terrain: Column) -> Column:
    """Label a treasure `Physical` if its terrain is 0, and `Virtual` otherwise."""
    return F.when(terrain == 0, "Physical").otherwise("Virtual")


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as `Yes` or `No`, treating null as `No`."""
    return F.when(flag, "Yes").otherwise("No")
