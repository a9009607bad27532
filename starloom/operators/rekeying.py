"""Re-key stored facts after a dimension is rebuilt with new surrogate keys.

Each build of the dimension is an edition, and each fact records the edition its key belongs to.
Re-keying is therefore idempotent, and a fact can advance several editions in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class DimensionEditions:
    """A dimension with a natural key (`attributes`) and a surrogate `key` per `edition`."""

    key: str
    edition: str
    attributes: tuple[str, ...]

    def key_map(self, previous: DataFrame, current: DataFrame) -> DataFrame:
        """Map the keys of all editions to `new_key` and `new_edition`, null for removed members."""
        new_keys = current.select(
            *self.attributes,
            F.col(self.key).alias("new_key"),
            F.col(self.edition).alias("new_edition"),
        )
        members = previous.unionByName(current).distinct()
        return members.join(new_keys, list(self.attributes), "left").drop(
            *self.attributes
        )

    def rekeyed(
        self, facts: DataFrame, previous: DataFrame, current: DataFrame
    ) -> DataFrame:
        """Return the facts with their current key and edition, both null if unmatched."""
        mapped = lookup(
            facts,
            materialize(self.key_map(previous, current)),
            [self.edition, self.key],
        )
        updates = {self.key: F.col("new_key"), self.edition: F.col("new_edition")}
        return mapped.withColumns(updates).select(*facts.columns)
