"""Constraint checks and table reconciliation, since Parquet does not enforce constraints.

All checks pre-aggregate counts per value before the shuffle and then compare those counts. This
avoids joining the data and is robust to skew, even if one value makes up a third of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from starloom.operators.measures import merge_aggregates, sum_or_zero
from starloom.operators.rows import filter_not_null
from starloom.sources.inline import create_literal_df

TableReader = Callable[[str], DataFrame]


class ConstraintError(ValueError):
    """Raised when stored tables violate a constraint that the warehouse depends on."""


@dataclass(frozen=True)
class Rule:
    """A constraint on one column; build it with `unique`, `not_null` or `foreign_key`."""

    kind: str
    column: str
    parent: str | None = None


def unique(column: str) -> Rule:
    """Require `table.column` to be unique; each extra duplicate or null counts as a violation."""
    return Rule("unique", column)


def not_null(column: str) -> Rule:
    """Require `table.column` to be non-null."""
    return Rule("not_null", column)


def foreign_key(column: str, parent: str) -> Rule:
    """Require every non-null value of `table.column` to exist in the `parent` column."""
    return Rule("foreign_key", column, parent)


def count_violations(read_table: TableReader, rules: Sequence[Rule]) -> DataFrame:
    """Return the number of violating rows per rule; `read_table` loads a table by name."""
    read_table = cache(read_table)
    rule_dfs = [
        _rule_value_counts(read_table, rule_id, rule)
        for rule_id, rule in enumerate(rules)
    ]
    value_counts = merge_aggregates(
        reduce(DataFrame.union, rule_dfs),
        ["rule", "value"],
        {"uses": F.sum, "allowed": F.max},
    )
    excess = F.col("uses") - F.col("allowed")
    violations = (
        value_counts.filter(excess > 0)
        .groupBy("rule")
        .agg(F.sum(excess).alias("violations"))
    )
    rule_labels = create_literal_df(
        violations.sparkSession,
        [
            (rule_id, rule.kind, *rule.column.split("."))
            for rule_id, rule in enumerate(rules)
        ],
        "rule int, kind string, table_name string, column_name string",
    )
    return (
        rule_labels.join(violations, "rule", "left")
        .fillna({"violations": 0})
        .drop("rule")
    )


def enforce(read_table: TableReader, rules: Sequence[Rule]) -> None:
    """Raise a `ConstraintError` listing the violated rules, if there are any."""
    violations = (
        count_violations(read_table, rules).filter("violations > 0").take(len(rules))
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{kind} {table}.{column}: {n} rows"
                for kind, table, column, n in violations
            )
        )


def _rule_value_counts(read_table: TableReader, rule_id: int, rule: Rule) -> DataFrame:
    """Return unaggregated rows with the actual and allowed occurrence counts of each value."""

    def select_values(column: str) -> DataFrame:
        table, name = column.split(".")
        is_binary = read_table(table).schema[name].dataType == BinaryType()
        value = F.col(name) if is_binary else F.col(name).cast("string").cast("binary")
        return read_table(table).select(
            F.lit(rule_id).alias("rule"), value.alias("value")
        )

    def with_counts(df: DataFrame, uses: str, allowed: str) -> DataFrame:
        return df.selectExpr(
            "*", f"bigint({uses}) AS uses", f"bigint({allowed}) AS allowed"
        )

    values = select_values(rule.column)
    if rule.kind == "unique":
        return with_counts(values, "1", "IF(value IS NULL, 0, 1)")
    if rule.kind == "not_null":
        return with_counts(values.filter("value IS NULL"), "1", "0")
    parent_values = with_counts(select_values(rule.parent), "0", str(2**63 - 1))
    return with_counts(filter_not_null(values, "value"), "1", "0").union(parent_values)


@dataclass(frozen=True)
class Reference:
    """A dimension (`members`), its integer or date join `column`, and its surrogate `key`."""

    column: str
    members: DataFrame
    key: str


def audit_references(
    facts: DataFrame, references: Mapping[str, Reference]
) -> DataFrame:
    """Check referential integrity against each `dimension` in a single scan of the facts.

    Returns counts of `fact_rows`, `members`, `members_used` (referenced by a fact), `bad_keys`
    (null or duplicate surrogate keys) and `orphans` (facts with a null or unmatched foreign key).
    """

    def tag_value(dimension: str, kind: str, df: DataFrame, column: str) -> Column:
        is_date = df.schema[column].dataType == DateType()
        value = (F.unix_date(column) if is_date else F.col(column)).cast("bigint")
        labels = F.lit(dimension).alias("dimension"), F.lit(kind).alias("kind")
        return F.struct(*labels, value.alias("value"))

    foreign_keys = [
        tag_value(name, "fact", facts, ref.column) for name, ref in references.items()
    ]
    tagged = facts.select(F.inline(F.array(*foreign_keys)))
    for name, ref in references.items():
        dim_keys = tag_value(name, "member", ref.members, ref.column), tag_value(
            name, "key", ref.members, ref.key
        )
        tagged = tagged.union(ref.members.select(F.inline(F.array(*dim_keys))))
    placeholders = [(name, "", None) for name in references]
    tagged = tagged.union(
        create_literal_df(facts.sparkSession, placeholders, tagged.schema.toDDL())
    )
    counts = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("fact", "member", "key")
    )
    has_value = F.isnotnull("value")
    is_matched = has_value & (F.col("fact") > 0) & (F.col("member") > 0)
    return (
        tagged.groupBy("dimension", "value")
        .agg(*counts)
        .groupBy("dimension")
        .agg(
            F.sum("fact").alias("fact_rows"),
            F.sum("member").alias("members"),
            sum_or_zero(F.when(is_matched, F.col("member"))).alias("members_used"),
            (F.sum("member") - F.count_if(has_value & (F.col("key") > 0))).alias(
                "bad_keys"
            ),
            sum_or_zero(F.when(~is_matched, F.col("fact"))).alias("orphans"),
        )
    )


def reconcile(
    existing: DataFrame,
    imported: DataFrame,
    columns: Sequence[str],
    *,
    legacy: bool = False,
) -> DataFrame:
    """Return one row counting the row pairs that match on `columns` and each side's distinct rows.

    Rows with a null in `columns` are excluded. With `legacy`, string comparison ignores case and
    trailing spaces, as in a typical SQL database, and distinct counts are based on the
    concatenated column values.
    """

    def tag_source(df: DataFrame, is_existing: int) -> DataFrame:
        flags = F.lit(is_existing).alias("existing"), F.lit(1 - is_existing).alias(
            "imported"
        )
        return filter_not_null(df, *columns).select(*columns, *flags)

    combined = tag_source(existing, 1).union(tag_source(imported, 0))
    sums = {"existing": F.sum, "imported": F.sum}
    match_count = sum_or_zero(F.col("existing") * F.col("imported")).alias(
        "identical_rows"
    )
    distinct_counts = [
        F.count_if(F.col(name) > 0).alias(f"distinct_{name}") for name in sums
    ]
    counts = merge_aggregates(combined, columns, sums)
    if not legacy:
        return counts.agg(match_count, *distinct_counts)

    normalized = counts.withColumns({name: F.rtrim(F.lower(name)) for name in columns})
    concatenated = counts.withColumn("_text", F.rtrim(F.lower(F.concat(*columns))))
    metrics = (
        merge_aggregates(normalized, columns, sums)
        .agg(match_count)
        .unionByName(
            merge_aggregates(concatenated, ["_text"], sums).agg(*distinct_counts),
            allowMissingColumns=True,
        )
    )
    return merge_aggregates(metrics, [], dict.fromkeys(metrics.columns, F.max))
