"""Lookup, bucketing and mapping expressions over small lists of constants."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_at_index(index: Column, values: Sequence[Any]) -> Column:
    """Return `values[index]` (zero-based), or null if the index is out of range."""
    return F.get(F.array(*map(F.lit, values)), index)


def bucket_index(
    value: Column, bounds: Sequence[Any], *, inclusive: bool = True
) -> Column:
    """Count the ascending `bounds` that are <= `value`, or < `value` if `inclusive` is false.

    The comparisons are nested as a binary search. A null value maps to bucket 0.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        in_upper_half = value >= bounds[mid] if inclusive else value > bounds[mid]
        return F.when(in_upper_half, binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return binary_search(0, len(bounds))


def collapse_to_other(
    value: Column, categories: Collection[str], other: str = "Other"
) -> Column:
    """Keep values in `categories` and replace the rest, including null, with `other`."""
    return F.when(value.isin(list(categories)), value).otherwise(other)


def replace_aliases(value: Column, aliases: Mapping[str, str]) -> Column:
    """Map values through `aliases`, leaving unmapped values unchanged."""
    return F.coalesce(
        *(F.when(value == name, alias) for name, alias in aliases.items()), value
    )
