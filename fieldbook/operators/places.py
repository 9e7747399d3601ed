"""Finding the province whose bounding box holds a point.

Boxes are spread over the one-degree cells they touch, and the boxes of a cell
are kept in one list.  A point then meets one list through an equality join on
its cell, so rows are neither repeated nor compared with every box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import grid_cell, is_finite
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.names import region_mapping
from fieldbook.operators.quality import validate
from fieldbook.operators.roles import Roles


def boxes_by_cell(provinces: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, boxes): the province boxes that touch each one-degree cell."""

    def cells(low: str, high: str):
        return F.explode(F.sequence(grid_cell(F.col(low)), grid_cell(F.col(high))))

    usable = provinces.where("min_lat <= max_lat AND min_lon <= max_lon")
    box = F.struct("province_code", "name", "min_lat", "max_lat", "min_lon", "max_lon")
    return (
        usable.select("*", cells("min_lat", "max_lat").alias("cell_lat"))
        .select("*", cells("min_lon", "max_lon").alias("cell_lon"))
        .groupBy("cell_lat", "cell_lon")
        .agg(F.collect_list(box).alias("boxes"))
    )


def with_boxes(rows: DataFrame, provinces: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Append ``boxes``: those that hold the point, bounds inside.

    The list is null or empty if there are none, or if a coordinate is null or
    not a finite number.
    """
    lat, lon = F.col(latitude), F.col(longitude)
    known = is_finite(lat) & is_finite(lon)
    celled = rows.withColumns({"cell_lat": F.when(known, grid_cell(lat)), "cell_lon": F.when(known, grid_cell(lon))})
    holding = F.filter("boxes", lambda b: lat.between(b["min_lat"], b["max_lat"]) & lon.between(b["min_lon"], b["max_lon"]))
    return join_dimension(celled, boxes_by_cell(provinces), ["cell_lat", "cell_lon"]).withColumn("boxes", holding).drop("cell_lat", "cell_lon")


def locate(rows: DataFrame, provinces: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Append ``found``: the (province_code, name) of the one province box holding the point, null if none or several do."""
    box = F.col("boxes")[0]
    single = F.when(F.size("boxes") == 1, F.struct(box["province_code"].alias("province_code"), box["name"].alias("name")))
    return with_boxes(rows, provinces, latitude, longitude).withColumn("found", single).drop("boxes")


def recover_missing_regions(occ: DataFrame, provinces: DataFrame) -> DataFrame:
    """Rows without a known region, the province found from their point, and validity before and after."""
    roles = Roles.resolve(occ)
    needed = [roles.region, roles.entity, roles.date, roles.country, roles.latitude, roles.longitude]
    rows = occ.select("recordKey", "lastInterpreted", *[c for c in needed if c])
    known = region_mapping(rows, provinces, roles.region).where("province_code IS NOT NULL").select(roles.region)
    located = locate(rows.join(known, roles.region, "left_anti"), provinces, roles.latitude, roles.longitude)
    before = validate(located).withColumnsRenamed({"is_valid": "is_valid_before", roles.region: "_written"})
    after = validate(before.withColumn(roles.region, F.coalesce("found.name", "_written")))
    return after.select(
        "recordKey",
        "lastInterpreted",
        F.col("_written").alias(roles.region),
        F.col("found.province_code").alias("province_code"),
        "is_valid_before",
        F.col("is_valid").alias("is_valid_after"),
    )
