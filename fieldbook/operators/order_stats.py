"""Exact medians per group without gathering a group in one task.

A group (a species, say) may hold a large share of all rows, and one value (a
default coordinate) a large share of its group.  So rows are first counted per
(group, value), which Spark does partly before the shuffle.  The distinct values
are then split by range, which spreads a hot group over many partitions, and a
running count gives the ranks that each value holds.  Counts per partition form
a table of at most (partitions + groups) rows.  The values at the middle ranks
give the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.sources.workspace import stable


def value_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each group's distinct values with the 1-based ranks ``_from`` to ``_to`` they hold, and its size ``_n``."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    # Written once: partition numbers must not change between the two reads.
    placed = stable(counted.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy(*keys, "_part")
        .agg(F.sum("_rows").alias("_held"))
        .withColumns({"_before": F.coalesce(F.sum("_held").over(earlier), F.lit(0)), "_n": F.sum("_held").over(group)})
        .drop("_held")
    )
    running = F.sum("_rows").over(
        Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = F.col("_before") + F.col("_running")
    return (
        placed.withColumn("_running", running)
        .join(parts, [*keys, "_part"])
        .select(*keys, value, (last - F.col("_rows") + 1).alias("_from"), last.alias("_to"), "_n")
    )


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Median of ``value`` per group: the middle value, or the mean of the two middle ones."""
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    middle = lower.between(F.col("_from"), F.col("_to")) | upper.between(F.col("_from"), F.col("_to"))
    return value_ranks(df, keys, value).where(middle).groupBy(*keys).agg(F.avg(value).alias(out))
