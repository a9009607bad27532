"""Referential integrity checks for the fact tables written by each load."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import Reference, audit_references
from starloom.plans.hunts import jobs as hunts
from starloom.plans.hunts.dependents import FACT_BY_ARRIVAL, FACT_BY_RUN, LIVE_FACTS
from starloom.plans.hunts.dimensions import DIM_DAY, DIM_RAIN, DIM_TREASURE_TYPE
from starloom.plans.hunts.facts import FACT_TREASURE_FOUND
from starloom.plans.hunts.users import DIM_USER
from starloom.plans.sales import jobs as sales
from starloom.plans.sales.loads import DIM_SALES_DAY, DIM_SALES_REP, FACT_SALES
from starloom.plans.surveys import jobs as surveys
from starloom.plans.surveys.star import DIMENSIONS, FACT_SURVEY
from starloom.sources.warehouse import TableSpec, Warehouse
from starloom.streaming import jobs as streams


@dataclass(frozen=True)
class FactLoad:
    """A load job with its fact table and dimensions. Each dimension's first column is its key."""

    job: Callable[[SparkSession, str, str], DataFrame]
    fact: TableSpec
    dimensions: Mapping[str, TableSpec]

    def ensure(self, data_dir: str, warehouse: Warehouse) -> None:
        """Run the job if its fact table is missing from the warehouse."""
        if not warehouse.holds(self.fact):
            self.job(warehouse.spark, data_dir, warehouse.root)

    def audit(self, warehouse: Warehouse) -> DataFrame:
        """Run `audit_references` on the stored tables. Facts without a day key match on date."""
        facts = warehouse.read(self.fact)

        def build_reference(dimension: TableSpec) -> Reference:
            members = warehouse.read(dimension)
            key = members.columns[0]
            return Reference(key if key in facts.columns else "date", members, key)

        references = {
            name: build_reference(spec) for name, spec in self.dimensions.items()
        }
        load_name = F.lit(self.job.__name__).alias("load_name")
        return audit_references(facts, references).select(load_name, "*")


_DAY_DIMENSION = {"day": DIM_DAY}
_TYPE_AND_DAY_DIMENSIONS = {"treasure_type": DIM_TREASURE_TYPE, **_DAY_DIMENSION}
_HUNT_DIMENSIONS = {"user": DIM_USER, **_TYPE_AND_DAY_DIMENSIONS, "rain": DIM_RAIN}
_SALES_DIMENSIONS = {"day": DIM_SALES_DAY, "sales_rep": DIM_SALES_REP}
FACT_LOADS = {
    load.job.__name__: load
    for load in (
        FactLoad(hunts.hunt_warehouse_build, FACT_TREASURE_FOUND, _HUNT_DIMENSIONS),
        FactLoad(streams.stream_fact_treasure_found, LIVE_FACTS, _HUNT_DIMENSIONS),
        FactLoad(
            hunts.fact_incremental_load, FACT_BY_ARRIVAL, _TYPE_AND_DAY_DIMENSIONS
        ),
        FactLoad(hunts.retry_rejected_finds, FACT_BY_RUN, _DAY_DIMENSION),
        FactLoad(sales.sales_warehouse_run, FACT_SALES, _SALES_DIMENSIONS),
        FactLoad(surveys.survey_warehouse_build, FACT_SURVEY, DIMENSIONS),
    )
}


def audit_stars(warehouses: Mapping[str, Warehouse]) -> DataFrame:
    """Audit each load's warehouse (read-only) and return one row per load and dimension."""
    audits = (
        FACT_LOADS[name].audit(warehouse) for name, warehouse in warehouses.items()
    )
    return reduce(DataFrame.union, audits)
