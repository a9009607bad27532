"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Points have an `id`, a valid `latitude` and `longitude`, and a `group` within which they are
compared. They are indexed in a 3D grid of cubes, so the poles and the antimeridian need no special
handling. A sparse cube lists its points individually. A dense cube is summarized by its bounding
box and one representative point, and is subdivided only for searches the summary cannot resolve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from starloom.operators.lookup import lookup
from starloom.operators.rows import first_per_key
from starloom.sources.scratch import materialize

# A cube is dense above this many distinct positions. The top level has a higher limit so that
# typical data needs only one level.
MAX_SITES_PER_TOP_CUBE = 16
MAX_SITES_PER_INNER_CUBE = 4
_SUBDIVISIONS_PER_AXIS = 4
# Distances are compared at micrometre precision, and cubes are not subdivided below that size.
_RESOLUTION_KM = 1e-9
_AXES = ("x", "y", "z")


class _GridLevel(NamedTuple):
    """One level of the grid index. Each row has a `site` and a bounding box from `low` to `high`.

    `cube` is null for an individual site; otherwise it is the `parent` of rows on the next level.
    """

    rows: DataFrame
    is_last: bool


def nearest_within(points: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return `id`, `site_id` and `distance_km` for each point's nearest site within the radius.

    Points with no site in range are dropped. Ties are broken by the lowest site ID.
    """
    points = _with_cartesian_coordinates(points)
    levels = _cube_levels(
        _distinct_positions(_with_cartesian_coordinates(sites)), radius_km
    )
    level = next(levels)
    candidates, leaf_candidates = _candidate_pairs(points, level.rows, radius_km), []
    while not level.is_last:
        chord_km = _vector_norm(
            *(F.col(axis) - F.col(f"site.{axis}") for axis in _AXES)
        )
        upper_bound = F.min(chord_km).over(Window.partitionBy("id"))
        pruned_df = materialize(
            candidates.withColumn("best", upper_bound).filter(
                _box_within_distance(F.col("best"))
            )
        )
        leaf_candidates.append(pruned_df.filter("cube IS NULL"))
        level = next(levels)
        candidates = _expand_dense_cubes(
            pruned_df, [*points.columns, "best"], level.rows, F.col("best")
        )
    pair_dfs = [
        df.select(
            "id", F.col("site.id").alias("site_id"), _distance().alias("distance_km")
        )
        for df in [*leaf_candidates, candidates]
    ]
    in_radius_df = reduce(DataFrame.union, pair_dfs).filter(
        F.col("distance_km") <= radius_km
    )
    return first_per_key(
        in_radius_df, ["id"], F.rint(F.col("distance_km") / _RESOLUTION_KM), "site_id"
    )


def edges_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Return a sparse edge list with the same connected components as all pairs within the radius.

    Top-level cubes are small enough that all their points are within the radius of each other, so
    each point is linked to the cube's lowest ID, its `anchor`. A single pair within the radius is
    enough to connect two cubes.
    """
    points = _with_cartesian_coordinates(points).withColumn(
        "cube", _cube_index(_top_cube_side(radius_km))
    )
    anchors = points.groupBy("group", "cube").agg(F.min("id").alias("anchor"))
    points = materialize(
        lookup(points, anchors, ["group", "cube"], spread_by="id").drop("cube")
    )
    positions = _distinct_positions(points)
    levels = _cube_levels(positions, radius_km)
    level = next(levels)

    def get_anchor_edges(candidates: DataFrame) -> DataFrame:
        in_radius_df = candidates.filter(_distance() <= radius_km)
        return in_radius_df.select(
            "anchor", F.col("site.anchor").alias("other")
        ).distinct()

    edge_dfs = [points.select("id", "anchor")]
    candidates = _candidate_pairs(positions, level.rows, radius_km).filter(
        "anchor < site.anchor"
    )
    while not level.is_last:
        edge_dfs.append(materialize(get_anchor_edges(candidates)))
        dense_df = candidates.filter("cube IS NOT NULL").withColumn(
            "other", F.col("site.anchor")
        )
        join_keys = ["anchor", "other"]
        unresolved_df = materialize(
            lookup(dense_df, edge_dfs[-1], join_keys, "left_anti", spread_by="id")
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        level = next(levels)
        candidates = _expand_dense_cubes(
            unresolved_df, positions.columns, level.rows, F.lit(radius_km)
        )
    return reduce(DataFrame.union, [*edge_dfs, get_anchor_edges(candidates)])


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Normalize the longitude at the poles and the antimeridian, then add x, y and z."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    longitude = (
        F.when(F.abs(latitude) == 90, 0)
        .when(longitude == -180, 180)
        .otherwise(longitude)
    )
    coordinates = dict(zip(_AXES, cartesian_km(latitude, longitude)))
    return points.withColumns({"longitude": longitude, **coordinates})


def _distinct_positions(points: DataFrame) -> DataFrame:
    return points.groupBy(*(c for c in points.columns if c != "id")).agg(
        F.min("id").alias("id")
    )


def _top_cube_side(radius_km: float) -> float:
    """Return the side length of a cube whose diagonal is just under the radius."""
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    return max(chord_km / math.sqrt(3) - _RESOLUTION_KM, _RESOLUTION_KM)


def _cube_index(side_km: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side_km).alias(axis) for axis in _AXES))


def _cube_levels(sites: DataFrame, radius_km: float) -> Iterator[_GridLevel]:
    """Lazily yield the grid levels from coarsest to finest."""
    site = F.struct(
        "id", *(c for c in sites.columns if c not in ("id", "group"))
    ).alias("site")
    point_bbox = F.struct(*_AXES).alias("low"), F.struct(*_AXES).alias("high")

    def to_leaf_rows(rows: DataFrame) -> DataFrame:
        null_cube = F.when(F.lit(False), _cube_index(1.0)).alias("cube")
        return rows.select("group", "parent", null_cube, site, *point_bbox)

    side_km = _top_cube_side(radius_km)
    max_sites = MAX_SITES_PER_TOP_CUBE
    sites = sites.withColumn("parent", F.lit(0))
    while side_km > _RESOLUTION_KM:
        sites = sites.withColumn("cube", _cube_index(side_km))
        cubes = sites.groupBy("group", "parent", "cube").agg(
            F.min(site).alias("site"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            (F.count("*") > max_sites).alias("is_crowded"),
        )
        dense_cubes = materialize(cubes.filter("is_crowded"))
        extent = F.greatest(*(F.expr(f"high.{axis} - low.{axis}") for axis in _AXES))
        (max_extent,) = dense_cubes.agg(F.max(extent)).first()
        if max_extent is None:
            break
        dense_flags = dense_cubes.select("group", "cube", "is_crowded")
        sites = materialize(
            lookup(sites, dense_flags, ["group", "cube"], spread_by="id")
        )
        leaf_rows = to_leaf_rows(sites.filter("is_crowded IS NULL"))
        yield _GridLevel(leaf_rows.union(dense_cubes.drop("is_crowded")), is_last=False)
        sites = (
            sites.filter("is_crowded")
            .withColumn("parent", F.col("cube"))
            .drop("is_crowded")
        )
        side_km = side_km / _SUBDIVISIONS_PER_AXIS
        max_sites = MAX_SITES_PER_INNER_CUBE
        # Skip cube sizes that are too coarse to split even the widest dense cluster.
        while side_km > max(max_extent, _RESOLUTION_KM):
            side_km /= _SUBDIVISIONS_PER_AXIS
    yield _GridLevel(to_leaf_rows(sites), is_last=True)


def _candidate_pairs(
    points: DataFrame, top_level_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join points to top-level rows within the radius, replicating each row to nearby areas."""
    side_km = 3 * max(radius_km, _RESOLUTION_KM)
    for axis in _AXES:
        min_index = F.floor((F.col(f"low.{axis}") - radius_km) / side_km)
        max_index = F.floor((F.col(f"high.{axis}") + radius_km) / side_km)
        top_level_df = top_level_df.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    top_level_df = top_level_df.withColumn("area", F.struct(*_AXES)).drop(
        "parent", *_AXES
    )
    points = points.withColumn("area", _cube_index(side_km))
    in_radius = _box_within_distance(F.lit(radius_km))
    return lookup(
        points,
        top_level_df,
        ["group", "area"],
        "inner",
        spread_by="id",
        where=in_radius,
    )


def _expand_dense_cubes(
    candidates: DataFrame, point_cols: list[str], level_df: DataFrame, max_km: Column
) -> DataFrame:
    """Expand the dense cubes among the candidates into their children within `max_km`."""
    points = candidates.filter("cube IS NOT NULL").select(
        *point_cols, F.col("cube").alias("parent")
    )
    return lookup(
        points,
        level_df,
        ["group", "parent"],
        "inner",
        spread_by="id",
        where=_box_within_distance(max_km),
    )


def _box_within_distance(max_km: Column) -> Column:
    """Check whether the bounding box could contain a site within `max_km` of the point.

    Euclidean distance is a safe lower bound because a chord is never longer than its arc.
    """
    gaps = [
        F.expr(f"greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0)")
        for axis in _AXES
    ]
    return _vector_norm(*gaps) <= max_km + 2 * _RESOLUTION_KM


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def _distance() -> Column:
    coordinate_cols = "latitude", "longitude", "site.latitude", "site.longitude"
    return great_circle_km(*map(F.col, coordinate_cols))
