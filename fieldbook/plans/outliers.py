"""Records lying far from their species' typical location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.geo import in_world_range
from fieldbook.operators import taxonomy as TX
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.order_stats import exact_median
from fieldbook.plans.quality import valid_records
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import stable

MIN_ROWS = 10
MAD_SCALE = 1.4826
MAD_FLOOR = 0.01
CUTOFF = 3.0


def species_points(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows with plausible coordinates and an accepted species key."""
    taxa = read_table(spark, tables, "taxa")
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    rows = valid_records(spark, tables).where(in_world_range(lat, lon) & F.col("taxonKey").isNotNull())
    species = TX.species_keys(taxa, TX.resolve_synonyms(taxa))
    return join_dimension(rows, species, "taxonKey", "inner").select(
        "recordKey", "lastInterpreted", "accepted_key", "decimalLatitude", "decimalLongitude"
    )


def robust_centres(points: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per species with enough rows: medians and median absolute deviations of both axes.

    Latitude and longitude are stacked into one (species, axis, value) table
    so each median pass sorts the data once for both axes.
    """
    counts = points.groupBy("accepted_key").agg(F.count(F.lit(1)).alias("n"))
    enough = counts.where(F.col("n") >= min_rows).select("accepted_key")
    kept = points.join(enough, "accepted_key", "left_semi")
    stacked = kept.select(
        "accepted_key",
        F.explode(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("decimalLatitude").alias("v")),
                F.struct(F.lit("lon").alias("axis"), F.col("decimalLongitude").alias("v")),
            )
        ).alias("p"),
    ).select("accepted_key", "p.axis", "p.v")
    keys = ["accepted_key", "axis"]
    med = stable(exact_median(stacked, keys, "v", "med"))
    dev = stacked.join(med, keys).select(*keys, F.abs(F.col("v") - F.col("med")).alias("d"))
    mad = exact_median(dev, keys, "d", "mad")
    both = med.join(mad, keys)
    return both.groupBy("accepted_key").agg(
        F.max(F.when(F.col("axis") == "lat", F.col("med"))).alias("med_lat"),
        F.max(F.when(F.col("axis") == "lon", F.col("med"))).alias("med_lon"),
        F.max(F.when(F.col("axis") == "lat", F.col("mad"))).alias("mad_lat"),
        F.max(F.when(F.col("axis") == "lon", F.col("mad"))).alias("mad_lon"),
    )


def species_coordinate_outliers(spark: SparkSession, tables: str) -> DataFrame:
    points = species_points(spark, tables)
    centres = robust_centres(points)

    def far(value, centre, mad):
        spread = F.greatest(F.lit(MAD_SCALE) * F.col(mad), F.lit(MAD_FLOOR))
        return F.abs(F.col(value) - F.col(centre)) > F.lit(CUTOFF) * spread

    return (
        points.join(centres, "accepted_key")
        .where(far("decimalLatitude", "med_lat", "mad_lat") | far("decimalLongitude", "med_lon", "mad_lon"))
        .select(
            "recordKey", "lastInterpreted", "accepted_key", "decimalLatitude", "decimalLongitude", "med_lat", "med_lon"
        )
    )
