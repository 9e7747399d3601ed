"""Matching written names to canonical lists.

Regions and scientific names are written many ways.  Folding (see
:mod:`fieldbook.functions.text`) gives each a key; keys are computed for the
distinct written values only, which are few, and the small mapping is joined
back to aggregated counts or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import folded_name
from fieldbook.operators.joins import join_dimension
from fieldbook.sources.workspace import reuse


def province_aliases(provinces: DataFrame) -> DataFrame:
    """Folded alias -> (province_code, name): each name and alt name of each province.

    An alias shared by several provinces maps to the smallest code.
    """
    names = provinces.select(
        "province_code", "name", F.explode(F.array_union(F.array("name"), "alt_names")).alias("alias")
    )
    return (
        names.withColumn("key", folded_name(F.col("alias")))
        .groupBy("key")
        .agg(F.min(F.struct("province_code", "name")).alias("p"))
        .select("key", "p.province_code", "p.name")
    )


def region_mapping(regions: DataFrame, provinces: DataFrame, column: str = "stateProvince") -> DataFrame:
    """Distinct written region values of ``regions`` mapped to a province (NULL if none)."""
    distinct = regions.select(column).distinct().where(F.col(column).isNotNull())
    keyed = distinct.withColumn("key", folded_name(F.col(column)))
    mapping = join_dimension(keyed, province_aliases(provinces), "key", "left").select(
        column, "province_code", "name"
    )
    # The mapping is read from every (aggregated) fact row: compute it once.
    return reuse(mapping)


def canonical_region_totals(valid: DataFrame, provinces: DataFrame) -> DataFrame:
    """Valid records per province after mapping written region names to provinces."""
    # Counts per written value are read twice (for the mapping and the join).
    per_value = reuse(valid.groupBy("stateProvince").agg(F.count(F.lit(1)).alias("n")))
    mapping = region_mapping(per_value, provinces)
    return (
        join_dimension(per_value, mapping, "stateProvince", "left")
        .groupBy("province_code", "name")
        .agg(F.sum("n").cast("bigint").alias("records"), F.count("stateProvince").alias("variants"))
    )


def taxon_name_match(occ: DataFrame, taxa: DataFrame) -> DataFrame:
    """Each written scientific name matched to the backbone: full, canonical or none."""
    per_name = (
        occ.where(F.col("scientificName").isNotNull())
        .groupBy(F.col("scientificName").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    keyed = per_name.withColumn("key", folded_name(F.col("raw_name")))
    full = (
        taxa.select(folded_name(F.col("scientificName")).alias("key"), "taxonKey")
        .groupBy("key")
        .agg(F.min("taxonKey").alias("full_key"))
    )
    canonical = (
        taxa.select(folded_name(F.col("canonicalName")).alias("key"), "taxonKey")
        .groupBy("key")
        .agg(F.min("taxonKey").alias("canonical_key"))
    )
    matched = join_dimension(join_dimension(keyed, full, "key"), canonical, "key")
    return matched.select(
        "raw_name",
        F.when(F.col("full_key").isNotNull(), F.lit("full"))
        .when(F.col("canonical_key").isNotNull(), F.lit("canonical"))
        .otherwise(F.lit("none"))
        .alias("match_type"),
        F.coalesce("full_key", "canonical_key").alias("taxon_key"),
        "records",
    )


def with_folded(df: DataFrame, column: str, out: str) -> DataFrame:
    """Append the folded key of ``column``, computed once per distinct value."""
    distinct = df.select(column).distinct().where(F.col(column).isNotNull())
    keys = distinct.withColumn(out, folded_name(F.col(column)))
    return join_dimension(df, keys, column, "left", derived=True)
