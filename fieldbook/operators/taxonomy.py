"""Taxonomic backbone: synonym resolution, ancestry and roll-ups.

The backbone is a forest of taxa linked by ``parentKey`` (next higher rank)
and, for synonyms, by ``acceptedKey``.  Links are followed with iterative
joins, one hop per iteration, until no walk is still moving; every walk carries
the keys it has visited, so a loop ends it instead of running forever.
Occurrence rows are aggregated per taxonKey before they meet the backbone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.joins import join_dimension
from fieldbook.sources.workspace import stable

SYNONYM = "SYNONYM"


def resolve_synonyms(taxa: DataFrame) -> DataFrame:
    """Each taxon's accepted taxon and the number of synonym hops to reach it.

    A walk starts at a taxon and, while the current taxon is a SYNONYM, moves
    to its ``acceptedKey``.  A NULL or dangling link, or a revisit, gives a
    NULL accepted_key and hops.
    """
    links = taxa.select(
        F.col("taxonKey").alias("cur"),
        F.col("taxonomicStatus").alias("cur_status"),
        F.col("acceptedKey").alias("next"),
    )
    walks = taxa.select(
        "taxonKey",
        "taxonomicStatus",
        F.col("taxonKey").alias("cur"),
        F.lit(0).alias("hops"),
        F.array(F.col("taxonKey")).alias("path"),
    )
    finished = []
    while True:
        step = walks.join(links, "cur", "left")
        moving = F.col("cur_status") == F.lit(SYNONYM)
        broken = F.col("cur_status").isNull() | (
            moving & (F.col("next").isNull() | F.array_contains("path", F.col("next")))
        )
        step = stable(
            step.withColumn(
                "state",
                F.when(broken, F.lit("broken")).when(moving, F.lit("moving")).otherwise(F.lit("done")),
            )
        )
        finished.append(
            step.where(F.col("state") != "moving").select(
                "taxonKey",
                "taxonomicStatus",
                F.when(F.col("state") == "done", F.col("cur")).alias("accepted_key"),
                F.when(F.col("state") == "done", F.col("hops")).cast("int").alias("hops"),
            )
        )
        walks = step.where(F.col("state") == "moving").select(
            "taxonKey",
            "taxonomicStatus",
            F.col("next").alias("cur"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array(F.col("next"))).alias("path"),
        )
        if walks.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def ancestry(taxa: DataFrame) -> DataFrame:
    """Pairs (taxonKey, ancestor_key) for every taxon and each taxon above it, itself included.

    Walks follow ``parentKey`` until it is NULL, points to no taxon, or would
    revisit a taxon.
    """
    parents = taxa.select(F.col("taxonKey").alias("cur"), F.col("parentKey").alias("next"))
    known = taxa.select(F.col("taxonKey").alias("next"))
    pairs = [taxa.select("taxonKey", F.col("taxonKey").alias("ancestor_key"))]
    walks = taxa.select("taxonKey", F.col("taxonKey").alias("cur"), F.array("taxonKey").alias("path"))
    while True:
        step = walks.join(parents, "cur").join(known, "next")
        step = stable(step.where(~F.array_contains("path", F.col("next"))))
        if step.isEmpty():
            break
        pairs.append(step.select("taxonKey", F.col("next").alias("ancestor_key")))
        walks = step.select(
            "taxonKey", F.col("next").alias("cur"), F.concat("path", F.array("next")).alias("path")
        )
    out = pairs[0]
    for part in pairs[1:]:
        out = out.unionByName(part)
    return out


def counts_by_taxon(valid: DataFrame) -> DataFrame:
    """Valid rows per non-null taxonKey; the only step that reads occurrence rows."""
    return (
        valid.where(F.col("taxonKey").isNotNull())
        .groupBy("taxonKey")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accepted_counts(taxon_counts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Row counts moved from matched taxa to their accepted taxa (unresolved dropped)."""
    res = resolved.where(F.col("accepted_key").isNotNull()).select("taxonKey", "accepted_key")
    return (
        join_dimension(taxon_counts, res, "taxonKey", "inner")
        .groupBy("accepted_key")
        .agg(F.sum("n").cast("bigint").alias("records"))
    )


def accepted_taxon_totals(valid: DataFrame, taxa: DataFrame) -> DataFrame:
    """Valid record counts per accepted taxon with its name and rank."""
    per_accepted = accepted_counts(counts_by_taxon(valid), resolve_synonyms(taxa))
    names = taxa.select(F.col("taxonKey").alias("accepted_key"), "canonicalName", "taxonRank")
    return join_dimension(per_accepted, names, "accepted_key").select(
        "accepted_key", "canonicalName", "taxonRank", "records"
    )


def species_keys(taxa: DataFrame, resolved: DataFrame) -> DataFrame:
    """taxonKey -> accepted_key for taxa whose accepted taxon has rank SPECIES."""
    species = taxa.where(F.col("taxonRank") == "SPECIES").select(F.col("taxonKey").alias("accepted_key"))
    return resolved.where(F.col("accepted_key").isNotNull()).select("taxonKey", "accepted_key").join(
        species, "accepted_key"
    )


def taxonomy_rollup(valid: DataFrame, taxa: DataFrame) -> DataFrame:
    """Records counted at each accepted taxon and at every ancestor above it."""
    direct = stable(
        accepted_counts(counts_by_taxon(valid), resolve_synonyms(taxa)).withColumnRenamed(
            "accepted_key", "taxonKey"
        )
    )
    up = join_dimension(direct, ancestry(taxa), "taxonKey", "inner")
    rolled = up.groupBy(F.col("ancestor_key").alias("taxonKey")).agg(
        F.sum("records").cast("bigint").alias("records")
    )
    info = taxa.select("taxonKey", "taxonRank", "canonicalName")
    return (
        rolled.join(direct.withColumnRenamed("records", "direct"), "taxonKey", "left")
        .join(info, "taxonKey", "left")
        .select(
            "taxonKey",
            "taxonRank",
            "canonicalName",
            F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
            "records",
        )
    )
