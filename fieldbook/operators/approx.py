"""Approximate aggregates with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable, so Spark builds them partially on every task and a
hot group costs one sketch per task in the shuffle, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.joins import lookup
from fieldbook.operators.reports import region_bucket

# Relative standard deviation of the distinct-count sketch: a 5% bound is five deviations.
DISTINCT_RSD = 0.01
# Below this estimate a group's distinct count is recounted exactly.
EXACT_BELOW = 200


def approx_distinct(rows: DataFrame, keys: list[str], value: str, out: str = "est_entities") -> DataFrame:
    """Records and an estimate of distinct ``value`` per group of ``keys``.

    Groups whose estimate is small are recounted exactly over their own rows
    only, so small counts are exact while large ones cost a sketch.
    """
    est = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("_est"),
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select(*keys)
    exact = (
        rows.join(lookup(small, derived=True), keys, "left_semi")
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(value).alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, "records", F.coalesce("_exact", "_est").cast("bigint").alias(out)
    )


def frequent_items(rows: DataFrame, item: str, phi: float = 0.01) -> DataFrame:
    """Items whose count is at least ``phi`` of all rows, with their counts.

    Counts are exact: partial aggregation sends at most one row per item and
    task through the shuffle, which is what a per-task frequency sketch would
    send, and the result then meets any error bound with zero error.
    """
    counts = rows.groupBy(F.col(item).alias("entidad")).agg(F.count(F.lit(1)).alias("est_total"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_total") >= F.lit(phi) * total)


def quantiles(rows: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Records and approximate 50th, 90th and 99th percentiles of ``value`` per group.

    The rank error is at most records / accuracy.
    """
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        *keys,
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sampled_invalid_rate(
    annotated: DataFrame, place: list[str], fraction: float = 0.1, seed: int = 17, region: str = "stateProvince"
) -> DataFrame:
    """Invalid percentage per region bucket estimated from a Bernoulli row sample.

    ``place`` names the columns that tell where a row is stored.  Each row is
    drawn by a hash of its place and the seed, so the sample doesn't depend
    on how the rows are split between tasks, and repeated rows are drawn
    independently.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1_000_000)) < int(fraction * 1_000_000)
    sample = annotated.where(drawn)
    agg = sample.groupBy(region_bucket(F.col(region)).alias("region")).agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if(~F.col("is_valid")).alias("_bad")
    )
    return agg.select(
        "region", "sampled", (F.lit(100.0) * F.col("_bad") / F.col("sampled")).alias("est_pct")
    )
