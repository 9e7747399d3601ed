"""Near-duplicate observations across datasets and record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.geo import is_finite
from fieldbook.operators import clusters as C
from fieldbook.operators import quality as Q
from fieldbook.operators import versions as V
from fieldbook.operators.names import with_folded
from fieldbook.plans.quality import occurrences, valid_records
from fieldbook.sources.workspace import stable


def cluster_points(occ: DataFrame) -> DataFrame:
    """Current, valid, dated rows with finite coordinates as clustering points."""
    current = Q.validate(V.latest_rows(occ))
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    rows = current.where(
        F.col("is_valid") & F.col("event_date").isNotNull() & is_finite(lat) & is_finite(lon)
    )
    # Read twice, for the distinct names and the points: find the current rows once.
    points = stable(rows.select("recordKey", "scientificName", "event_date", lat.alias("lat"), lon.alias("lon")))
    return with_folded(points, "scientificName", "name_key").select("recordKey", "name_key", "event_date", "lat", "lon")


def duplicate_cluster_components(spark: SparkSession, tables: str) -> DataFrame:
    return C.duplicate_clusters(cluster_points(occurrences(spark, tables)))


def cross_dataset_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Observations (folded name, date, 3-decimal point) published by several datasets."""
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    rows = valid_records(spark, tables).where(
        F.col("event_date").isNotNull() & is_finite(lat) & is_finite(lon)
    )
    keyed = with_folded(rows, "scientificName", "name_key").select(
        "name_key", "event_date", F.round(lat, 3).alias("lat3"), F.round(lon, 3).alias("lon3"), "datasetKey"
    )
    per_dataset = keyed.groupBy("name_key", "event_date", "lat3", "lon3", "datasetKey").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_dataset.groupBy("name_key", "event_date", "lat3", "lon3")
        .agg(F.count("datasetKey").alias("datasets"), F.sum("n").cast("bigint").alias("records"))
        .where(F.col("datasets") >= 2)
    )
