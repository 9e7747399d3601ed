"""Trends of species' shares over the years.

Survey effort grows, so counts alone rise for every species.  A species' share
of all records of a year removes that effect, and the slope of a least-squares
line through the yearly shares is its trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.joins import join_dimension
from fieldbook.operators.taxonomy import resolve_synonyms, species_keys


def species_trends(valid: DataFrame, taxa: DataFrame) -> DataFrame:
    """Records, years present and yearly change of share (percentage points) per accepted species.

    The slope is the sum of (year - mean year) * share over the sum of squared
    (year - mean year).  A year without the species has share 0 and adds nothing
    to the upper sum, so no rows are made up for it.
    """
    dated = valid.where("event_date IS NOT NULL AND taxonKey IS NOT NULL")
    per_taxon = dated.groupBy("taxonKey", F.year("event_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    species = species_keys(taxa, resolve_synonyms(taxa))
    yearly = join_dimension(per_taxon, species, "taxonKey", "inner").groupBy("accepted_key", "year").agg(F.sum("n").alias("n"))
    # One row per calendar year: few enough for a window over all of them.
    every_year = Window.partitionBy()
    years = (
        yearly.groupBy("year")
        .agg(F.sum("n").alias("all"))
        .withColumn("offset", F.col("year") - F.avg("year").over(every_year))
        .withColumn("spread", F.sum(F.col("offset") * F.col("offset")).over(every_year))
    )
    rise = F.sum(F.col("offset") * F.col("n") * 100 / F.col("all")) / F.first("spread")
    per_species = join_dimension(yearly, years, "year", "inner").groupBy("accepted_key").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("years"),
        F.round(F.when(F.first("spread") > 0, rise), 9).alias("trend"),
    )
    names = taxa.select(F.col("taxonKey").alias("accepted_key"), "canonicalName")
    return join_dimension(per_species, names, "accepted_key").select("accepted_key", "canonicalName", "records", "years", "trend")
