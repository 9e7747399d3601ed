"""Seasonal forecasts of monthly record counts per region.

Each region's monthly series is completed with zeros between its first and
last month (a month without records had none).  A month's expected count is
the trailing twelve-month mean scaled by that calendar month's seasonal
index, the ratio of its average to the overall average.  Months whose count
is more than ``z`` residual standard deviations from expectation are
flagged, and the next ``horizon`` months are forecast from the latest level.
All steps work on the aggregated series, a few hundred rows per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_index(y, m):
    return y * 12 + (m - 1)


def seasonal_forecast(series: DataFrame, key: str, horizon: int = 12, z: float = 3.0) -> DataFrame:
    """History with expectations and flags, then ``horizon`` forecast months.

    ``series`` holds (key, y, m, total).  Output: key, y, m, kind ('history'
    or 'forecast'), total (NULL for forecasts), expected and flagged.
    """
    idx = series.withColumn("t", _month_index(F.col("y"), F.col("m")))
    span = idx.groupBy(key).agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    months = span.select(key, F.explode(F.sequence("t0", "t1")).alias("t"))
    filled = months.join(idx.select(key, "t", "total"), [key, "t"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0)).cast("double")
    ).withColumn("moy", (F.col("t") % 12) + 1)

    by_region = Window.partitionBy(key)
    by_month = Window.partitionBy(key, "moy")
    trailing = Window.partitionBy(key).orderBy("t").rowsBetween(-12, -1)
    seasonal = filled.withColumns(
        {
            "_season": F.avg("total").over(by_month) / F.avg("total").over(by_region),
            "_level": F.avg("total").over(trailing),
        }
    ).withColumn("expected", F.col("_level") * F.coalesce(F.col("_season"), F.lit(1.0)))
    resid = seasonal.withColumn("_sigma", F.stddev_samp(F.col("total") - F.col("expected")).over(by_region))
    history = resid.select(
        key,
        (F.floor(F.col("t") / 12)).cast("int").alias("y"),
        F.col("moy").cast("int").alias("m"),
        F.lit("history").alias("kind"),
        F.col("total").cast("bigint").alias("total"),
        "expected",
        F.coalesce(
            F.abs(F.col("total") - F.col("expected")) > F.lit(z) * F.col("_sigma"), F.lit(False)
        ).alias("flagged"),
    )

    last = Window.partitionBy(key).orderBy(F.desc("t"))
    latest = (
        filled.withColumn("_r", F.row_number().over(last))
        .where(F.col("_r") <= 12)
        .groupBy(key)
        .agg(F.avg("total").alias("_level"), F.max("t").alias("_t1"))
    )
    season = seasonal.select(key, "moy", "_season").distinct()
    ahead = latest.select(key, "_level", F.explode(F.sequence(F.col("_t1") + 1, F.col("_t1") + horizon)).alias("t"))
    ahead = ahead.withColumn("moy", (F.col("t") % 12) + 1).join(season, [key, "moy"], "left")
    forecast = ahead.select(
        key,
        (F.floor(F.col("t") / 12)).cast("int").alias("y"),
        F.col("moy").cast("int").alias("m"),
        F.lit("forecast").alias("kind"),
        F.lit(None).cast("bigint").alias("total"),
        (F.col("_level") * F.coalesce(F.col("_season"), F.lit(1.0))).alias("expected"),
        F.lit(False).alias("flagged"),
    )
    return history.unionByName(forecast)
