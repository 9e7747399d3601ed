"""What drives a monthly spike: the values that brought more records than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.timeseries import DEFAULT_K, month_groups, spikes
from fieldbook.sources.workspace import reuse

MONTH = ["y", "m"]
VALUE = ["dimension", "value"]


def spike_drivers(valid: DataFrame, dimensions: dict[str, Column], k: float = DEFAULT_K, n: int = 10) -> DataFrame:
    """The ``n`` values of each dimension with the greatest excess in each spike month.

    A value's usual number of records is its mean over all months of the
    series, those without it included.  Excesses are compared as whole numbers
    (records times months), so ties are exact; they are broken by value.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), c.alias("value")) for name, c in dimensions.items()])
    exploded = valid.select("event_date", "event_date_raw", F.inline(pairs))
    counts = reuse(month_groups(exploded, *VALUE, aggs=[F.count(F.lit(1)).alias("records")]))
    series = counts.where(F.col("dimension") == next(iter(dimensions))).groupBy(*MONTH).agg(F.sum("records").alias("total"))
    # One row per calendar month: few enough for a window over all of them.
    peaks = spikes(series.withColumn("months", F.count(F.lit(1)).over(Window.partitionBy())), k).select(*MONTH, "months")
    everywhere = counts.withColumn("all", F.sum("records").over(Window.partitionBy(*VALUE)))
    lift = F.col("records") * F.col("months") - F.col("all")
    order = Window.partitionBy(*MONTH, "dimension").orderBy(F.desc("lift"), F.asc("value"))
    return (
        everywhere.join(peaks, MONTH)
        .withColumn("lift", lift)
        .where("lift > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*MONTH, "dimension", "rank", "value", "records", (F.col("all") / F.col("months")).alias("usual"), (F.col("lift") / F.col("months")).alias("excess"))
    )
