"""Exact nearest known point on the globe, at any distance.

Points become positions in space, where the straight line between two of them
grows with the way along the surface, and neither poles nor the date line need
care.  Space is cut into cubes, and those into smaller ones.  A search goes
down from large to small cubes and drops each cube that lies farther away than
some point already known, so a point meets few others however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.geo import EARTH_KM
from fieldbook.sources.workspace import stable

CUBE_SIDES_KM = (1024.0, 128.0, 16.0, 2.0, 0.25, 0.03125)
AXES = ("x", "y", "z")
AXIS_BITS = 19  # enough for the smallest cubes along the globe's diameter
SLACK = 1e-9  # keeps cubes whose distance differs from the best one by rounding only


def with_position(points: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Append the position in space (x, y, z in km) of each point."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return points.withColumns({"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM})


def _cube(side: float, point: str = "") -> Column:
    """Number of the cube that holds a position: its places along the axes, put together."""
    x, y, z = (F.floor(F.col(point + a) / side) + 2 ** (AXIS_BITS - 1) for a in AXES)
    return (x * 2**AXIS_BITS + y) * 2**AXIS_BITS + z


def _squares(parts) -> Column:
    first, *others = [p * p for p in parts]
    return sum(others, first)


def _to_point(point: Column) -> Column:
    """Squared distance to another position."""
    return _squares(F.col(a) - point[a] for a in AXES)


def _to_cube(cube: Column, side: float) -> Column:
    """Squared distance to the nearest place in a cube."""

    def gap(i, a):
        place = F.shiftright(cube, AXIS_BITS * (2 - i)).bitwiseAND(F.lit(2**AXIS_BITS - 1)) - 2 ** (AXIS_BITS - 1)
        low = place * side
        return F.greatest(low - F.col(a), F.col(a) - low - side, F.lit(0.0))

    return _squares(gap(i, a) for i, a in enumerate(AXES))


def _within(cube: Column, side: float) -> Column:
    """Whether a cube may hold a place as near as the best one known."""
    return _to_cube(cube, side) <= F.col("best") * (1 + SLACK) + SLACK


def nearest_known(points: DataFrame, known: DataFrame, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """(id, distance_km, nearest_key) for each point that has a known one in its group.

    ``points`` has a unique ``id``, and ``known`` a ``key``; both have ``group``
    and finite coordinates in degrees.  Of several known points at the same
    distance, the smallest key is given.
    """
    places = known.groupBy("group", latitude, longitude).agg(F.min("key").alias("key"))
    places = stable(with_position(places, latitude, longitude).drop(latitude, longitude))
    left = stable(with_position(points, latitude, longitude).select("id", "group", *AXES, F.lit(float("inf")).alias("best")))
    on = ["group"]
    for level, side in enumerate(CUBE_SIDES_KM):
        cubes = places.groupBy("group", _cube(side).alias("cube")).agg(F.min(F.struct(*AXES)).alias("sample"))
        if level:
            cubes = cubes.withColumn("parent", _cube(CUBE_SIDES_KM[level - 1], "sample."))
        # The best distance of the level above rules out most cubes before any row is shuffled.
        met = left.join(cubes, on).where(_within(F.col("cube"), side))
        met = met.select("id", "group", *AXES, "cube", F.least("best", _to_point(F.col("sample"))).alias("best"))
        met = met.withColumn("best", F.min("best").over(Window.partitionBy("id"))).where(_within(F.col("cube"), side))
        left = met.select("id", "group", *AXES, "best", F.col("cube").alias("parent"))
        on = ["group", "parent"]
    ends = places.select("group", _cube(CUBE_SIDES_KM[-1]).alias("parent"), F.struct(*AXES).alias("place"), "key")
    closest = left.join(ends, on).groupBy("id").agg(F.min(F.struct(_to_point(F.col("place")).alias("squared"), "key")).alias("found"))
    half = F.least(F.sqrt("found.squared") / (2 * EARTH_KM), F.lit(1.0))
    return closest.select("id", (F.asin(half) * 2 * EARTH_KM).alias("distance_km"), F.col("found.key").alias("nearest_key"))
