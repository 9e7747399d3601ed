"""Monthly series and spike detection.

A month is a spike when its total reaches mean + k sample standard
deviations of the series it belongs to, spikes included.  Rows are first
reduced to one per (group, year, month); statistics are then taken over those
few rows, so the window that attaches them never sees raw records.  Months
without records are absent and do not lower the mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import fallback_month, fallback_year

DEFAULT_K = 2.0


def with_year_month(annotated: DataFrame) -> DataFrame:
    """Append y and m: of the parsed date, else of exact YYYY-MM text."""
    return annotated.withColumns(
        {
            "y": fallback_year(F.col("event_date"), F.col("event_date_raw")),
            "m": fallback_month(F.col("event_date"), F.col("event_date_raw")),
        }
    )


def has_month(df: DataFrame):
    return F.col("y").isNotNull() & F.col("m").isNotNull()


def month_groups(annotated: DataFrame, *keys: str, aggs=None) -> DataFrame:
    """Aggregates per (keys..., y, m) over rows with a year and month.

    Rows are grouped by one year-month number (y * 100 + m) so the date
    derivation appears once in the plan; the undated NULL group is dropped
    and y and m are split out after aggregation, on one row per month.
    """
    aggs = aggs or [F.count(F.lit(1)).alias("total")]
    ym = fallback_year(F.col("event_date"), F.col("event_date_raw")) * 100 + fallback_month(
        F.col("event_date"), F.col("event_date_raw")
    )
    grouped = annotated.groupBy(*keys, ym.alias("_ym")).agg(*aggs).where(F.col("_ym").isNotNull())
    names = [c for c in grouped.columns if c not in (*keys, "_ym")]
    return grouped.select(
        *keys,
        (F.col("_ym") / 100).cast("int").alias("y"),
        (F.col("_ym") % 100).cast("int").alias("m"),
        *names,
    )


def monthly_counts(valid: DataFrame, *keys: str) -> DataFrame:
    """Records per (keys..., y, m); no zero filling; ordered by keys, y, m."""
    return month_groups(valid, *keys).orderBy(*keys, "y", "m")


def series_stats(series: DataFrame) -> DataFrame:
    """Months, mean and sample standard deviation of a global monthly series."""
    return series.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("total").cast("double")).alias("mu"),
        F.stddev_samp(F.col("total").cast("double")).alias("sigma"),
    )


def spikes(series: DataFrame, k: float = DEFAULT_K, *keys: str) -> DataFrame:
    """Months with total >= mu + k * sigma within each series (keys) or globally.

    mu and sigma are window aggregates over the already aggregated series, so
    the plan stays lazy and scans the input once.  A series with fewer than
    two months has a NULL sigma and yields nothing; a constant one flags every
    month.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    total = F.col("total").cast("double")
    with_stats = series.withColumns(
        {"mu": F.avg(total).over(w), "sigma": F.stddev_samp(total).over(w)}
    )
    return with_stats.where(
        F.col("sigma").isNotNull() & (total >= F.col("mu") + F.lit(float(k)) * F.col("sigma"))
    )


def monthly_spikes(series: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Global spikes of a (y, m, total) series, largest first."""
    return (
        spikes(series, k)
        .select("y", "m", "total")
        .orderBy(F.desc("total"), F.asc("y"), F.asc("m"))
    )


def region_year_rollup(valid: DataFrame, region: str = "stateProvince") -> DataFrame:
    """Counts per (region, year), with per-region subtotals and a grand total."""
    per_year = (
        with_year_month(valid)
        .groupBy(F.col(region).alias("region"), "y")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("y").isNotNull())
    )
    # Subtotals are rolled up from the per-year counts, not from records.
    agg = per_year.rollup("region", "y").agg(
        F.sum("n").cast("bigint").alias("total"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("region_year"))
        .when(F.col("gid") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "region", F.col("y").cast("int").alias("y"), "total")


def seasonal_profile(valid: DataFrame, entity: str = "scientificName") -> DataFrame:
    """Share of each entity's dated records falling in each calendar month.

    At most twelve aggregated rows per entity reach the window.
    """
    counts = (
        with_year_month(valid)
        .groupBy(F.col(entity).alias("entidad"), "m")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("m").isNotNull())
    )
    w = Window.partitionBy("entidad")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(w))
