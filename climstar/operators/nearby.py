"""Pairs of places that lie close together on the globe."""

from __future__ import annotations

from itertools import product
from math import asin, hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the great circle (haversine), from degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = (half_sine(lat_a, lat_b)
         + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(side_km: float) -> list[Column]:
    """The cube of space, ``side_km`` wide, that holds a place."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(EARTH_KM / side_km * axis).cast("int") for axis in (
        F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def valid_places(places: DataFrame) -> DataFrame:
    return places.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


CUBES_PER_REACH = 4


def with_cube(places: DataFrame, km: float) -> DataFrame:
    """Places with a valid position and their ``cube``: any two places of one cube are
    at most ``km`` apart."""
    return valid_places(places).withColumn("cube", F.array(*_cube(km / CUBES_PER_REACH)))


def cubes_within(cubes: DataFrame, km: float) -> DataFrame:
    """(cube, near_cube, all_near): pairs of the given cubes (:func:`with_cube`) that may
    hold places at most ``km`` apart, each pair once.

    ``all_near`` tells that all their places are, so that none need be compared.
    """
    side, reach = km / CUBES_PER_REACH, range(-CUBES_PER_REACH - 1, CUBES_PER_REACH + 2)
    steps = []
    for step in product(reach, repeat=3):
        closest = side * hypot(*[max(abs(s) - 1, 0) for s in step])
        farthest = side * hypot(*[abs(s) + 1 for s in step])
        if step > (0, 0, 0) and closest <= km * (1 + 1e-9):
            ground = 2 * EARTH_KM * asin(min(1.0, farthest / (2 * EARTH_KM)))
            steps.append((*step, ground <= km * (1 - 1e-9)))
    moves = cubes.sparkSession.createDataFrame(steps, "x int, y int, z int, all_near boolean")
    moved = F.array(*[F.col("cube")[i] + F.col(axis) for i, axis in enumerate("xyz")])
    distinct = cubes.select("cube").distinct()
    return (distinct.crossJoin(F.broadcast(moves))
            .select("cube", moved.alias("near_cube"), "all_near")
            .join(distinct.toDF("near_cube"), "near_cube", "left_semi"))


def pairs_within(places: DataFrame, key: str, km: float) -> DataFrame:
    """(key, near, km) for all pairs of places at most ``km`` apart, both ways round.

    ``places`` has one row per ``key``, with latitude and longitude in degrees; places
    without a valid position have no partner. A straight line is never longer than the
    way along the ground, so partners lie in the same or adjoining cubes of space: each
    place is only compared with those, also across the poles and the date line.
    """
    here = valid_places(places).select(key, "latitude", "longitude", F.array(*_cube(km)).alias("cube"))
    around = F.array(*[F.array(*[F.col("cube")[axis] + step for axis, step in enumerate(steps)])
                       for steps in ((x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1)
                                     for z in (-1, 0, 1))])
    others = here.select(F.col(key).alias("near"), F.col("latitude").alias("_lat"),
                         F.col("longitude").alias("_lon"), F.explode(around).alias("cube"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"),
                               F.col("_lat"), F.col("_lon"))
    return (here.join(others, "cube").where(F.col(key) != F.col("near"))
            .select(key, "near", distance.alias("km")).where(F.col("km") <= km))
