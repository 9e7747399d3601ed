"""Closest names by edit distance.

Comparing every name with every other one is avoided by a bound that needs no
comparison: replacing a character changes the number of at most two different
letters, inserting or deleting one changes one.  So two names whose letter
counts differ by b need at least b edits.  The search looks for neighbours
within a small radius first and widens it only for names that found none.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import folded_name
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.names import taxon_name_match
from fieldbook.sources.workspace import reuse, stable

#: Letters counted one by one; all other characters are counted together.
LETTERS = "aeiourslnthcpm"

FIRST_RADIUS = 3


def letter_counts(name: Column) -> list[Column]:
    """How often each of the counted letters, and any other character, stands in a name."""
    single = [F.length(name) - F.length(F.replace(name, F.lit(x), F.lit(""))) for x in LETTERS]
    return [*single, F.length(name) - functools.reduce(operator.add, single)]


def _profiled(names: DataFrame, name: str, prefix: str) -> DataFrame:
    counts = letter_counts(F.col(name))
    return names.withColumns({f"{prefix}len": F.length(name)} | {f"{prefix}{i}": c for i, c in enumerate(counts)})


def _edits_at_least(a: str, b: str) -> Column:
    """Least number of edits between two names, by their letter counts alone."""
    gaps = [F.col(f"{a}{i}") - F.col(f"{b}{i}") for i in range(len(LETTERS) + 1)]
    more = functools.reduce(operator.add, [F.greatest(g, F.lit(0)) for g in gaps])
    fewer = functools.reduce(operator.add, [F.greatest(-g, F.lit(0)) for g in gaps])
    return F.greatest(more, fewer)


def closest_terms(names: DataFrame, terms: DataFrame) -> DataFrame:
    """(name, term_key, distance) of the closest term for each row of ``names``.

    ``names`` has a column ``name``, ``terms`` has ``term`` and ``term_key``.
    Ties go to the smallest key.  However far a name is from all terms, it gets
    an answer; without terms it gets nulls.
    """
    terms = reuse(_profiled(terms.select("term", "term_key"), "term", "t"))
    shortest, longest = terms.agg(F.min("tlen"), F.max("tlen")).first()
    if shortest is None:
        return names.select("name", F.lit(None).cast("long").alias("term_key"), F.lit(None).cast("int").alias("distance"))
    # A name longer or shorter than all terms needs at least the missing edits.
    outside = F.greatest(F.col("nlen") - longest, F.lit(shortest) - F.col("nlen"), F.lit(0))
    left = stable(_profiled(names.select("name"), "name", "n").withColumn("radius", outside + FIRST_RADIUS))
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = []
    while not left.isEmpty():
        lengths = F.sequence(
            F.greatest(F.col("nlen") - F.col("radius"), F.lit(shortest)), F.least(F.col("nlen") + F.col("radius"), F.lit(longest))
        )
        # A few names make many pairs: spread them before they are joined.
        spread = left.repartition(tasks, "name").withColumn("tlen", F.explode(lengths))
        near = join_dimension(spread, terms, "tlen", "inner").where(_edits_at_least("n", "t") <= F.col("radius"))
        best = near.withColumn("distance", F.levenshtein("name", "term")).where("distance <= radius").groupBy("name").agg(F.min(F.struct("distance", "term_key")).alias("best"))
        searched = stable(left.join(best, "name", "left"))
        found.append(searched.where("best IS NOT NULL").select("name", "best.term_key", "best.distance"))
        left = searched.where("best IS NULL").drop("best").withColumn("radius", F.ceil(F.col("radius") * 1.3).cast("int"))
    return functools.reduce(DataFrame.union, found, names.sparkSession.createDataFrame([], "name string, term_key long, distance int"))


def taxon_name_suggestions(occ: DataFrame, taxa: DataFrame) -> DataFrame:
    """The closest taxon for each written name that matches none, blank names left out."""
    unknown = taxon_name_match(occ, taxa).where("match_type = 'none'")
    names = stable(
        unknown.groupBy(folded_name(F.col("raw_name")).alias("name"))
        .agg(F.sum("records").cast("bigint").alias("records"))
        .where("name != ''")
    )
    written = taxa.select(F.explode(F.array("scientificName", "canonicalName")).alias("written"), "taxonKey")
    terms = written.groupBy(folded_name(F.col("written")).alias("term")).agg(F.min("taxonKey").alias("term_key")).where("term IS NOT NULL")
    return names.join(closest_terms(names, terms), "name", "left").select(
        F.col("name").alias("name_key"), "records", F.col("term_key").alias("suggested_key"), "distance"
    )
