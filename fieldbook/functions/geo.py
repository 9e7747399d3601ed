"""Coordinate expressions: plausibility classes and one-degree grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0  # mean radius


def is_finite(c: Column) -> Column:
    """Not NULL, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def in_world_range(lat: Column, lon: Column) -> Column:
    """Finite latitude in [-90, 90] and longitude in [-180, 180]."""
    return (
        is_finite(lat)
        & is_finite(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def coordinate_problem(lat: Column, lon: Column) -> Column:
    """First matching problem: missing, nan, out_of_range, zero, else ok."""
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def grid_cell(c: Column) -> Column:
    """Index of the one-degree cell holding a coordinate."""
    return F.floor(c).cast("int")
