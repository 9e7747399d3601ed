"""Where species live: extent, occupied area and how complete surveys are.

Points are mapped to a plane that keeps areas, in kilometres.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import EARTH_KM
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.places import with_boxes
from fieldbook.sources.workspace import reuse

SQUARE_KM = 2


def accepted_species(taxa: DataFrame) -> DataFrame:
    """(accepted_key, canonicalName) of all taxa of species rank."""
    return taxa.where("taxonRank = 'SPECIES'").select(F.col("taxonKey").alias("accepted_key"), "canonicalName")


def hull(points) -> list[tuple[float, float]]:
    """Corners of the smallest convex polygon holding all points, in order around it."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered

    def side(sequence):
        kept = []
        for x, y in sequence:
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    return side(ordered) + side(reversed(ordered))


def area(corners: list[tuple[float, float]]) -> float:
    """Area of a polygon given by its corners in order; 0 for fewer than three."""
    if len(corners) < 3:
        return 0.0
    ox, oy = corners[0]
    moved = [(x - ox, y - oy) for x, y in corners]
    return abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(moved, moved[1:]))) / 2


def _outer_corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hull of each species' points in a batch, as a flat list of x and y in turn."""
    for rows in batches:
        points = defaultdict(list)
        for key, x, low, high in rows.itertuples(index=False, name=None):
            points[key] += (x, low), (x, high)
        if points:
            yield pd.DataFrame({"accepted_key": list(points), "corners": [list(chain.from_iterable(hull(p))) for p in points.values()]})


def _extents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"accepted_key": rows["accepted_key"], "extent": [area(hull(zip(c[::2], c[1::2]))) for c in rows["corners"]]})


def species_ranges(clean: DataFrame, taxa: DataFrame, provinces: DataFrame, latitude: str = "decimalLatitude", longitude: str = "decimalLongitude") -> DataFrame:
    """Records, extent and occupied area of each species within the provinces' boxes.

    Of points with equal longitude only the outer two can be corners, so Spark
    first keeps those.  Sorted by species and place, they are then reduced to
    the corners of each batch, and each species' corners once more.  A common
    species is thereby spread over many tasks.
    """
    x = F.radians(longitude) * EARTH_KM
    y = F.sin(F.radians(latitude)) * EARTH_KM
    names = accepted_species(taxa)
    inside = with_boxes(clean.where("accepted_key IS NOT NULL"), provinces, latitude, longitude).where(F.size("boxes") > 0)
    points = join_dimension(inside.select("accepted_key", x.alias("x"), y.alias("y")), names.select("accepted_key"), "accepted_key", "inner")
    square = [F.floor(F.col(axis) / SQUARE_KM).alias(name) for axis, name in (("x", "column"), ("y", "row"))]
    outer = reuse(points.groupBy("accepted_key", "x", *square).agg(F.min("y").alias("low"), F.max("y").alias("high"), F.count(F.lit(1)).alias("n")))
    sizes = (
        outer.groupBy("accepted_key", "column", "row")
        .agg(F.sum("n").alias("n"))
        .groupBy("accepted_key")
        .agg(F.sum("n").alias("records"), (F.count(F.lit(1)) * SQUARE_KM**2).alias("occupied_km2"))
    )
    placed = outer.select("accepted_key", "x", "low", "high").repartitionByRange("accepted_key", "x").sortWithinPartitions("accepted_key", "x")
    corners = placed.mapInPandas(_outer_corners, "accepted_key long, corners array<double>")
    whole = corners.groupBy("accepted_key").agg(F.flatten(F.collect_list("corners")).alias("corners"))
    extents = whole.mapInPandas(_extents, "accepted_key long, extent double")
    return join_dimension(sizes.join(extents, "accepted_key"), names, "accepted_key").select(
        "accepted_key", "canonicalName", "records", F.round("extent", 3).alias("extent_km2"), "occupied_km2"
    )


def survey_completeness(clean: DataFrame, taxa: DataFrame) -> DataFrame:
    """Species found and estimated per province, from those seen on one or two days only.

    Many species seen just once mean that more remain unseen (the estimate is
    known as Chao2).  Only records that name a full day count.
    """
    full_day = clean.where("province_code IS NOT NULL AND accepted_key IS NOT NULL AND event_date IS NOT NULL AND length(event_date_raw) = 10")
    species = accepted_species(taxa).select("accepted_key")
    seen = reuse(join_dimension(full_day, species, "accepted_key", "inner").select("province_code", "accepted_key", "event_date").distinct())
    days = seen.select("province_code", "event_date").distinct().groupBy("province_code").agg(F.count(F.lit(1)).alias("survey_days"))
    found = (
        seen.groupBy("province_code", "accepted_key")
        .agg(F.count(F.lit(1)).alias("days"))
        .groupBy("province_code")
        .agg(F.count(F.lit(1)).alias("species"), F.count_if(F.col("days") == 1).alias("once"), F.count_if(F.col("days") == 2).alias("twice"))
    )
    once, all_days = F.col("once"), F.col("survey_days")
    unseen = (all_days - 1) / all_days * once * (once - 1) / (2 * (F.col("twice") + 1))
    estimated = F.col("species") + unseen
    return days.join(found, "province_code").select(
        "province_code", "survey_days", "species", "once", "twice",
        F.round(estimated, 4).alias("estimated_species"), F.round(F.col("species") / estimated * 100, 4).alias("completeness_pct"),
    )
