"""Grouped reports over validated occurrence rows.

Every report is one grouped aggregate.  Spark computes counts partially on
each map task before the shuffle, so a region or entity holding a large share
of all rows costs one row per task in the exchange, not a hot partition.
Orderings break ties by key ascending so that reports are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.ratios import percentage

MISSING_REGION_LABEL = "SIN_REGION"


def region_bucket(region: Column, label: str = MISSING_REGION_LABEL) -> Column:
    """Region as written, NULL becoming ``label``."""
    return F.coalesce(region, F.lit(label))


def region_totals(valid: DataFrame, region: str = "stateProvince") -> DataFrame:
    """Valid records per region as written, largest first."""
    return (
        valid.groupBy(region_bucket(F.col(region)).alias("region"))
        .agg(F.count(F.lit(1)).alias("total_registros"))
        .orderBy(F.desc("total_registros"), F.asc("region"))
    )


def top_entities(valid: DataFrame, entity: str = "scientificName", n: int = 10) -> DataFrame:
    """The ``n`` entities with most valid records; ties by name, NULL last.

    Sort and limit stay adjacent so Spark plans a per-partition top-n
    (TakeOrderedAndProject) instead of a full sort.
    """
    return (
        valid.groupBy(F.col(entity).alias("entidad"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("entidad"))
        .limit(n)
    )


def _rate(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.withColumn("pct_invalidas", percentage(F.col("invalidas"), F.col("total"))).orderBy(
        *order
    )


def invalid_rate_by_region(annotated: DataFrame, region: str = "stateProvince") -> DataFrame:
    """Share of invalid rows per region bucket, over all rows, in one aggregate."""
    agg = annotated.groupBy(region_bucket(F.col(region)).alias("region")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("is_valid")).alias("invalidas"),
    )
    return _rate(agg, [F.desc("pct_invalidas"), F.asc("region")])


def invalid_rate_two_tables(
    totals: DataFrame, rejects: DataFrame, region: str = "stateProvince"
) -> DataFrame:
    """Invalid percentage from a table of all rows and a separate table of rejects.

    Both sides are aggregated to one row per bucket before the left join, so
    the join sees two small tables whatever the input size; buckets without
    rejects get 0.
    """
    all_rows = totals.groupBy(region_bucket(F.col(region)).alias("region")).agg(
        F.count(F.lit(1)).alias("total")
    )
    failed = rejects.groupBy(region_bucket(F.col(region)).alias("region")).agg(
        F.count(F.lit(1)).alias("failed")
    )
    joined = all_rows.join(failed, "region", "left").select(
        "region", "total", F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("invalidas")
    )
    return _rate(joined, [F.desc("pct_invalidas"), F.asc("region")])


def invalid_reason_by_region(annotated: DataFrame, region: str = "stateProvince") -> DataFrame:
    """Invalid rows per region bucket and reason code."""
    return (
        annotated.where(~F.col("is_valid"))
        .groupBy(region_bucket(F.col(region)).alias("region"), "invalid_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def invalid_rate_by_key(annotated: DataFrame, *keys: Column | str) -> DataFrame:
    """Total, invalid count and invalid percentage per arbitrary grouping key."""
    agg = annotated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("is_valid")).alias("invalidas"),
    )
    return agg.withColumn("pct_invalidas", percentage(F.col("invalidas"), F.col("total")))


def top_entities_per_region(
    valid: DataFrame, region: str = "stateProvince", entity: str = "scientificName", n: int = 10
) -> DataFrame:
    """The ``n`` most recorded entities of each region, ranked without gaps.

    Counts are aggregated first, so the window sees one row per (region,
    entity); Spark pushes the rank filter below the shuffle as a per-task
    group limit.
    """
    counts = valid.groupBy(F.col(region).alias("region"), F.col(entity).alias("entidad")).agg(
        F.count(F.lit(1)).alias("total")
    )
    w = Window.partitionBy("region").orderBy(F.desc("total"), F.asc_nulls_last("entidad"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("region", "rank", "entidad", "total")
    )


def distinct_entities_per_region(
    valid: DataFrame, region: str = "stateProvince", entity: str = "scientificName"
) -> DataFrame:
    """Distinct entity names and records per region.

    Counted in two aggregation levels, (region, entity) then region, so a hot
    region is spread over tasks by entity before it is reduced.
    """
    per_pair = valid.groupBy(F.col(region).alias("region"), F.col(entity).alias("entity")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_pair.groupBy("region").agg(
        F.count("entity").alias("entities"), F.sum("n").cast("bigint").alias("records")
    )


def entity_first_last_dates(valid: DataFrame, entity: str = "scientificName") -> DataFrame:
    """Earliest and latest event date per entity over dated valid rows."""
    return (
        valid.where(F.col("event_date").isNotNull())
        .groupBy(F.col(entity).alias("entidad"))
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def recorder_activity(valid: DataFrame, observers: str = "recordedBy", entity: str = "scientificName") -> DataFrame:
    """Valid records, distinct entities and first and last event date per observer.

    ``observers`` may name several people joined by " | "; each is credited
    once per record.  Counts go through (observer, entity) first, so a
    prolific observer is reduced on every task before the shuffle.
    """
    names = F.array_distinct(
        F.filter(F.transform(F.split(F.col(observers), r" \| "), lambda x: F.trim(x)), lambda x: x != "")
    )
    per_pair = (
        valid.where(F.col(observers).isNotNull())
        .select(F.explode(names).alias("observer"), F.col(entity).alias("entity"), "event_date")
        .groupBy("observer", "entity")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    return per_pair.groupBy("observer").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("entity").alias("entities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
