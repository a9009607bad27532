"""Test join, numbering, SCD2, measure and data quality operators against reference results."""

import re
from datetime import date, datetime
from functools import partial
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions.dates import local_time
from starloom.operators import measures, numbering, quality
from starloom.operators.dimensions import build_calendar, build_junk_dimension
from starloom.operators.effects import EffectsModel
from starloom.operators.loads import Backlog, LoadSchedule, load_time_literals
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.measures import (
    cube_with_distinct,
    sum_by_related_attribute,
    truncated_mean,
)
from starloom.operators.rows import filter_all, first_per_key, last_per_key, top_rows
from starloom.operators.scd import OPEN_END, Scd2, valid_at
from starloom.sources.inline import create_literal_df
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, to_tuples

OFFICE_SCD2 = Scd2("key", ("office",), "sk")
DIMENSION = OFFICE_SCD2.table_spec(
    "offices", "sk bigint, key int, name string, office string"
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(0, 60_000, 1, 4).selectExpr("id", key_expr)


def largest_partition_share(rows):
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_extracts_df(spark, *rows):
    extract_rows = [
        (key, name, office, f"2024-01-0{day}") for day, key, name, office in rows
    ]
    schema = "key int, name string, office string, extracted_at timestamp_ntz"
    return create_literal_df(spark, extract_rows, schema)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(4000).selectExpr("int(id % 3000) AS key", "id AS value")
    assert len(find_hot_keys(skewed, "key")) == 2
    salted_df = lookup(skewed, lookup_df, "key", how, spread_by="id")
    expected_df = skewed.join(lookup_df, "key", how).select(*salted_df.columns)
    assert_same_rows(salted_df.toArrow(), expected_df.toArrow())


def test_lookup_reduces_partition_skew_from_hot_key(skewed, as_if_large):
    totals_df = skewed.groupBy("key").agg(F.count("*").alias("total"))
    assert largest_partition_share(skewed.join(totals_df, "key")) > 0.4
    assert largest_partition_share(lookup(skewed, totals_df, "key", "inner")) < 0.25


@pytest.mark.parametrize("first_join", [lookup, partial(lookup, hot={})])
def test_lookup_salts_duplicate_rows_by_file_position(skewed, as_if_large, first_join):
    duplicates_df = materialize(skewed.drop("id"))
    totals_df = duplicates_df.groupBy("key").agg(F.count("*").alias("total"))
    joined_df = lookup(
        first_join(duplicates_df, totals_df.select("key"), "key", "inner"),
        totals_df,
        "key",
    )
    assert largest_partition_share(joined_df) < 0.25
    assert_same_rows(
        joined_df.toArrow(), duplicates_df.join(totals_df, "key").toArrow()
    )


def test_rows_are_numbered_in_order_across_partitions(skewed, as_if_large):
    numbered_df = numbering.number_rows(skewed, ["key", "id"], "n", after=10)
    expected_df = skewed.withColumn(
        "n", 10 + F.row_number().over(Window.orderBy("key", "id"))
    )
    assert len(numbered_df.inputFiles()) == 8
    assert_same_rows(numbered_df.toArrow(), expected_df.toArrow())


def test_with_previous_matches_lag_across_block_boundaries(skewed, as_if_large):
    previous_id = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        numbering.with_previous(skewed, "key", ["id"], ["id"]).toArrow(),
        skewed.withColumn("previous_id", previous_id).toArrow(),
    )


def test_explode_sequence_handles_empty_and_multi_block_sequences(spark):
    lengths = [0, 1, numbering.BLOCK_ROWS, numbering.BLOCK_ROWS + 1]
    lengths_df = create_literal_df(
        spark, [(length,) for length in lengths], "length bigint"
    )
    expected = [(length, step) for length in lengths for step in range(1, length + 1)]
    assert_same_rows(
        numbering.explode_sequence(lengths_df, F.col("length"), "step"), expected
    )


def test_row_operators_deduplicate_rank_and_filter_whole_rows(spark):
    rows = [(1, 1, None), (1, 2, "b"), (None, 3, "c")]
    df = create_literal_df(spark, rows, "key int, at int, value string")
    assert_same_rows(first_per_key(df, ["key"], "at"), rows[::2])
    assert_same_rows(last_per_key(df, ["key"], "at"), rows[1:])
    assert to_tuples(top_rows(df, 2, -F.col("at"))) == [(1, *rows[2]), (2, *rows[1])]
    assert to_tuples(filter_all(df, {"key": 1, "at": (2, 3)})) == [rows[1]]
    assert to_tuples(filter_all(df, {"key": None, "value": ["b", "c"]})) == [rows[2]]


def test_calendar_includes_both_bounds_and_is_empty_for_inverted_range(spark):
    events_df = create_literal_df(
        spark, [("2024-02-28 10:00",), (None,)], "at timestamp_ntz"
    )
    days_df = build_calendar(events_df, "at", "sk", date(2024, 3, 1)).select(
        "sk", "day_of_month", "weekday"
    )
    assert to_tuples(days_df) == [
        (1, 28, "Wednesday"),
        (2, 29, "Thursday"),
        (3, 1, "Friday"),
    ]
    assert build_calendar(events_df, "at", "sk", date(2024, 2, 27)).isEmpty()


def test_junk_dimension_assigns_keys_in_cartesian_product_order(spark):
    domains = {"a": range(2), "b": range(10, 40, 10), "c": range(1, 3)}
    expected = [
        (key, *values) for key, values in enumerate(product(*domains.values()), 1)
    ]
    assert to_tuples(build_junk_dimension(spark, domains, "sk")) == expected
    with pytest.raises(ValueError, match="combinations"):
        build_junk_dimension(spark, {"a": range(1000), "b": range(1000)}, "sk")


@pytest.mark.parametrize("stepwise", [True, False])
def test_scd2_creates_versions_only_when_tracked_columns_change(
    spark, warehouse_dir, stepwise
):
    history = [
        *[(1, 5, "Ada", None), (2, 5, "Ada B", None), (3, 5, "Ada C", "x")],
        *[(1, 6, "Bo", "x"), (2, 6, "Bo", "X"), (3, 6, "Bo", "x")],
        *[(1, 7, "Cy", "y"), (3, 7, "Cy", "y"), (3, 7, "Cy", "y"), (2, 1, "Di", "z")],
    ]
    table = Warehouse(spark, warehouse_dir).table(DIMENSION)
    for last_day in (1, 3, 3):
        extracts_df = materialize(
            make_extracts_df(spark, *(row for row in history if row[0] <= last_day))
        )
        versions_df = OFFICE_SCD2.catch_up(
            table,
            Backlog(table, extracts_df),
            lambda loads: extracts_df.filter(
                F.col("extracted_at").isin(load_time_literals(*loads))
            ),
            stepwise=stepwise,
        )
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    assert to_tuples(versions_df.orderBy("sk")) == [
        (1, 5, "Ada", None, jan_1, jan_3, 1, False),
        (2, 6, "Bo", "x", jan_1, jan_2, 1, False),
        (3, 7, "Cy", "y", jan_1, OPEN_END, 1, True),
        (4, 1, "Di", "z", jan_2, OPEN_END, 1, True),
        (5, 6, "Bo", "X", jan_2, jan_3, 2, False),
        (6, 5, "Ada C", "x", jan_3, OPEN_END, 2, True),
        (7, 6, "Bo", "x", jan_3, OPEN_END, 3, True),
    ]


@pytest.mark.parametrize("literal_loads", [1, 100])
@pytest.mark.parametrize("same_instant", [True, False])
def test_next_load_is_found_above_and_below_literal_limit(
    spark, monkeypatch, literal_loads, same_instant
):
    monkeypatch.setattr("starloom.operators.loads.MAX_LITERAL_LOADS", literal_loads)
    time_expr = "timestamp_ntz'2024-01-01' + id * INTERVAL 1 HOUR AS "
    loads_df = (
        spark.range(200)
        .filter("id IN (30, 40, 130)")
        .selectExpr(time_expr + "extracted_at")
    )
    events_df = (
        spark.range(200)
        .selectExpr("nullif(id, 0) AS id")
        .selectExpr("id", time_expr + "at")
    )
    assigned_df = LoadSchedule(loads_df).with_next_load(
        events_df, "at", "load", same_instant=same_instant
    )
    eligible_loads = {
        n: [t for t in (30, 40, 130) if t > n - same_instant] for n in range(1, 200)
    }
    actual_df = assigned_df.selectExpr("id", "id + timestampdiff(HOUR, at, load)")
    assert_same_rows(
        actual_df, [(n, loads[0]) for n, loads in eligible_loads.items() if loads]
    )


def test_scd2_rejects_conflicting_duplicates_and_out_of_order_extracts(spark):
    with pytest.raises(PySparkException, match="repeats a key"):
        OFFICE_SCD2.versions(
            make_extracts_df(spark, (1, 5, "Ada", "x"), (1, 5, "Ada", "y"))
        ).collect()
    active_df = OFFICE_SCD2.versions(make_extracts_df(spark, (2, 5, "Ada", "x"))).drop(
        "extracted_at"
    )
    with pytest.raises(PySparkException, match="is older"):
        OFFICE_SCD2.versions(
            make_extracts_df(spark, (1, 5, "Ada", "y")), active_df
        ).collect()


def test_exactly_one_version_is_valid_at_any_timestamp(spark):
    versions_df = OFFICE_SCD2.versions(
        make_extracts_df(spark, (2, 5, "Ada", "x"), (4, 5, "Ada", "y"))
    )
    timestamps = [
        datetime(1970, 1, 1),
        datetime(2024, 1, 3),
        datetime(2024, 1, 4),
        date(2050, 1, 1),
    ]
    timestamps = [*map(local_time, timestamps), F.lit(None)]
    validity_df = versions_df.orderBy("scd_version").select(*map(valid_at, timestamps))
    assert to_tuples(validity_df) == [
        (True, True, False, False, True),
        (False, False, True, True, False),
    ]


def test_means_truncate_toward_zero_and_do_not_overflow(spark):
    rows = [(1, 1), (1, 2), (2, -1), (2, -2), (3, None), (4, 2**63 - 1), (4, 2**63 - 1)]
    df = create_literal_df(spark, rows, "key int, value bigint")
    expected = [(1, 1), (2, -1), (3, None), (4, 2**63 - 1)]
    assert_same_rows(df.groupBy("key").agg(truncated_mean("value")), expected)


def test_sum_by_related_attribute_avoids_double_counting(spark):
    people_df = create_literal_df(
        spark, [("a", 3), ("b", 4)], "place string, people int"
    )
    related_df = create_literal_df(
        spark, ["aX", "aX", "aY", "bX"], "place string, country string"
    )
    totals_df = sum_by_related_attribute(
        people_df, related_df, "place", "country", "people"
    )
    assert_same_rows(totals_df, [("X", 7), ("Y", 3)])


def test_cube_with_distinct_matches_builtin_cube(spark):
    df = spark.range(500).selectExpr("id", "id % 2 a", "id % 3 b", "id % 35 AS member")
    expected_df = df.cube("a", "b").agg(
        F.count("*"), F.sum("id"), F.count_distinct("member")
    )
    assert_same_rows(cube_with_distinct(df, ["a", "b"], "member", "id"), expected_df)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_cube_partition_count_scales_with_input_size(
    spark, monkeypatch, capsys, tasks_per_core
):
    monkeypatch.setattr(measures, "CUBE_ROWS_PER_TASK", 400)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_tasks).selectExpr(
        "id", "id % 2 a", "id % 3 b", "id div 5 AS member"
    )
    cube_df = cube_with_distinct(df, ["a", "b"], "member", "id")
    cube_df.explain()
    assert re.search(
        rf"hashpartitioning\(member#\w+, {num_tasks}\)", capsys.readouterr().out
    )
    expected_df = df.cube("a", "b").agg(
        F.count("*"), F.sum("id"), F.count_distinct("member")
    )
    assert_same_rows(cube_df, expected_df)


def test_constraint_violations_are_counted_and_reported(spark):
    tables = {
        "child": create_literal_df(
            spark, [(1,), (1,), (2,), (2,), (2,), (None,)], "parent_id int"
        ),
        "parent": create_literal_df(spark, [(1,), (3,)], "id bigint"),
    }
    constraints = [
        quality.unique("parent.id"),
        quality.not_null("child.parent_id"),
        quality.foreign_key("child.parent_id", "parent.id"),
    ]
    violations_df = quality.count_violations(tables.get, constraints).select(
        "kind", "violations"
    )
    assert dict(violations_df.collect()) == {
        "unique": 0,
        "not_null": 1,
        "foreign_key": 3,
    }
    with pytest.raises(
        quality.ConstraintError, match="foreign_key child.parent_id: 3 rows"
    ):
        quality.enforce(tables.get, constraints)


def test_reconcile_fans_out_duplicates_and_legacy_mode_matches_loosely(spark):
    existing_df = create_literal_df(
        spark, [("ab", "c"), ("ab", "c"), ("a", None)], "x string, y string"
    )
    imported_df = create_literal_df(
        spark, [("ab", "c"), ("AB", "c "), ("a", "bc")], "x string, y string"
    )
    assert to_tuples(quality.reconcile(existing_df, imported_df, "xy")) == [(2, 1, 3)]
    assert to_tuples(
        quality.reconcile(existing_df, imported_df, "xy", legacy=True)
    ) == [(4, 1, 1)]


def test_effects_model_shrinks_toward_mean_and_predicts_mean_for_unseen_categories(
    spark,
):
    train_df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("b", 7), ("b", 7)], "kind string, y double"
    )
    model = EffectsModel.fit(train_df, "y", {("kind",): 2.0}, default=0.0)
    test_df = create_literal_df(
        spark, [("a",), ("b",), ("new",), (None,)], "kind string"
    )
    expected = [("a", 2.5), ("b", 5.5), ("new", 4.0), (None, 4.0)]
    assert_same_rows(model.predict(test_df, "kind"), expected)
