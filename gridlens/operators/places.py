"""Search by distance on the Earth, without comparing every place with every other.

Places are points of a sphere in space, where a cube of side s holds all points within s of its middle and
the 26 cubes around it. So there are no seams at the poles or the date line, and straight distances rise with those
along the surface.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.sources.tables import Staged

EARTH_KM = 6371.0
AXES = ("_x", "_y", "_z")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def straight_km(surface_km: float) -> float:
    """Distance through the Earth of two places that are ``surface_km`` apart on it."""
    return 2 * EARTH_KM * math.sin(min(surface_km / (2 * EARTH_KM), math.pi / 2))


def in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates in kilometres from the Earth's centre, as columns ``AXES``."""
    lat, lon = F.radians(lat), F.radians(lon)
    return dict(zip(AXES, (EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat))))


def cube(side: float) -> Column:
    """The cube that a point lies in."""
    return F.struct(*[F.floor(F.col(axis) / side).alias(axis) for axis in AXES])


def cubes_around(side: float, reach: int = 1) -> Column:
    """The cube that a point lies in and those around it, ``reach`` deep."""
    near = [F.array(*[F.floor(F.col(axis) / side) + i for i in range(-reach, reach + 1)]) for axis in AXES]
    return F.flatten(F.flatten(F.transform(near[0], lambda x: F.transform(near[1], lambda y: F.transform(
        near[2], lambda z: F.struct(x.alias("_x"), y.alias("_y"), z.alias("_z")))))))


def nearest(points: DataFrame, targets: DataFrame, key: str, target_id: str, carried: Sequence[str] = (), first_km: float = 1.0) -> DataFrame:
    """Every point with the nearest of ``targets``: its id, the ``carried`` columns of the target, and ``distancia_km``.

    Both sides have columns ``latitude`` and ``longitude``, in range and not null; ``key`` is unique among the points. Ties go
    to the smallest id. Each pass looks at the cubes around a point. A target found there is certain to be the nearest if it is nearer than
    a cube is wide; other points go on to cubes four times as wide. Every pass that is needed is checked
    for points left over, and the last one spans the Earth. Without targets there are no rows.
    """
    left = points.withColumns(in_space(F.col("latitude"), F.col("longitude")))
    target = F.struct(F.col(target_id).alias("id"), *[F.col(c) for c in carried], "latitude", "longitude")
    where = targets.withColumns(in_space(F.col("latitude"), F.col("longitude"))).select(*AXES, target.alias("_t"))
    side, found = first_km, []
    while True:
        everything = side > 2 * EARTH_KM
        near = where.withColumn("_cube", F.explode(cubes_around(side))).select("_cube", "_t")
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("_t.latitude"), F.col("_t.longitude"))
        best = (left.select(key, "latitude", "longitude", cube(side).alias("_cube")).join(near, "_cube")
                .groupBy(key).agg(F.min_by(F.struct(away.alias("km"), "_t"), F.struct(away.alias("km"), "_t.id")).alias("_best")))
        # A straight line is shorter than the way along the surface, so this errs on the safe side.
        certain = F.lit(everything) | (2 * EARTH_KM * F.sin(F.col("_best.km") / (2 * EARTH_KM)) < side)
        looked = left.join(best, key, "left").withColumn("_done", F.coalesce(certain, F.lit(everything)))
        looked = Staged(looked, "nearest").table
        found.append(looked.where(F.col("_done") & F.col("_best").isNotNull()))
        left = looked.where(~F.col("_done")).drop("_best", "_done")
        if everything or left.isEmpty():
            break
        side *= 4
    whole = reduce(DataFrame.unionByName, found)
    return whole.select(*points.columns, F.col("_best._t.id").alias(target_id), *[F.col(f"_best._t.{c}").alias(c) for c in carried],
                        F.col("_best.km").alias("distancia_km"))
