"""Geospatial matching and clustering of cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import is_valid_coordinate
from starloom.operators.components import connected_components
from starloom.operators.proximity import edges_within_radius, nearest_within
from starloom.operators.rows import filter_not_null
from starloom.plans.weather.hours import HTTP_OK
from starloom.sources.operational import Sources


def _as_places(cities: DataFrame, group_key: Column) -> DataFrame:
    valid_cities = cities.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    return valid_cities.select(
        valid_cities.city_id.alias("id"),
        "latitude",
        "longitude",
        group_key.alias("group"),
    )


def nearest_weather_cities(sources: Sources, radius_km: float) -> DataFrame:
    """Match each city with valid coordinates to the nearest with weather data within the radius."""
    places = _as_places(sources.read("city"), F.lit(0))
    ok_responses = sources.read("weather_response").filter(
        F.col("status_code") == HTTP_OK
    )
    weather_sites = places.join(
        ok_responses.select(F.col("city_id").alias("id")).distinct(), "id", "left_semi"
    )
    nearest = places.select("id").join(
        nearest_within(places, weather_sites, radius_km), "id", "left"
    )
    return nearest.toDF("city_id", "weather_city_id", "distance_km")


def cluster_into_towns(cities: DataFrame, radius_km: float) -> DataFrame:
    """Assign each city to a town using connected components.

    Two cities are connected if they share a name and country and are within the radius.
    """
    group_key = F.struct("country_code", F.lower(F.trim("city_name")).alias("name"))
    places = _as_places(filter_not_null(cities, "country_code", "city_name"), group_key)
    components = connected_components(
        cities.select("city_id"), edges_within_radius(places, radius_km)
    )
    return components.toDF("city_id", "town_id", "town_size")
