"""Report jobs over validated occurrence rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.geo import grid_cell, in_world_range
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.plans.quality import VALIDATED_SQL, valid_records, validated


def region_totals(spark: SparkSession, tables: str) -> DataFrame:
    return R.region_totals(valid_records(spark, tables))


def top_entities(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_entities(valid_records(spark, tables))


def invalid_rate_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return R.invalid_rate_by_region(validated(spark, tables))


def invalid_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    rate = R.invalid_rate_by_key(TS.with_year_month(validated(spark, tables)), "y", "m")
    return rate.where(TS.has_month(rate)).select("y", "m", "total", "invalidas", "pct_invalidas")


def monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    return TS.monthly_counts(valid_records(spark, tables))


def monthly_stats(spark: SparkSession, tables: str) -> DataFrame:
    return TS.series_stats(TS.monthly_counts(valid_records(spark, tables)))


def monthly_spikes(spark: SparkSession, tables: str, k: float = TS.DEFAULT_K) -> DataFrame:
    return TS.monthly_spikes(TS.monthly_counts(valid_records(spark, tables)), k)


def region_monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    valid = valid_records(spark, tables).withColumnRenamed("stateProvince", "region")
    return TS.monthly_counts(valid, "region")


def region_monthly_spikes(spark: SparkSession, tables: str, k: float = TS.DEFAULT_K) -> DataFrame:
    valid = valid_records(spark, tables).withColumnRenamed("stateProvince", "region")
    return TS.spikes(TS.month_groups(valid, "region"), k, "region").select("region", "y", "m", "total", "mu", "sigma")


def entity_monthly_spikes(spark: SparkSession, tables: str, k: float = TS.DEFAULT_K) -> DataFrame:
    valid = valid_records(spark, tables).withColumnRenamed("scientificName", "entidad")
    return TS.spikes(TS.month_groups(valid, "entidad"), k, "entidad").select("entidad", "y", "m", "total", "mu", "sigma")


def top_entities_per_region(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_entities_per_region(valid_records(spark, tables))


def distinct_entities_per_region(spark: SparkSession, tables: str) -> DataFrame:
    return R.distinct_entities_per_region(valid_records(spark, tables))


def entity_first_last_dates(spark: SparkSession, tables: str) -> DataFrame:
    return R.entity_first_last_dates(valid_records(spark, tables))


def region_year_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return TS.region_year_rollup(valid_records(spark, tables))


def seasonal_profile(spark: SparkSession, tables: str) -> DataFrame:
    return TS.seasonal_profile(valid_records(spark, tables))


def mapped_valid_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows with plausible coordinates and their one-degree cell."""
    valid = valid_records(spark, tables)
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    return valid.where(in_world_range(lat, lon)).withColumns(
        {"cell_lat": grid_cell(lat), "cell_lon": grid_cell(lon)}
    )


def grid_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records and distinct names per one-degree cell, in two aggregation levels."""
    per_name = mapped_valid_cells(spark, tables).groupBy("cell_lat", "cell_lon", "scientificName").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_name.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("bigint").alias("records"), F.count("scientificName").alias("entities")
    )


# Expected results as SQL (DuckDB dialect) for the reports above.
REGION_TOTALS_SQL = "WITH " + VALIDATED_SQL + """
SELECT coalesce(stateProvince, 'SIN_REGION') AS region, count(*) AS total_registros
FROM valid GROUP BY 1 ORDER BY total_registros DESC, region"""

TOP_ENTITIES_SQL = "WITH " + VALIDATED_SQL + """
SELECT scientificName AS entidad, count(*) AS total
FROM valid GROUP BY 1 ORDER BY total DESC, entidad NULLS LAST LIMIT 10"""

INVALID_RATE_BY_REGION_SQL = "WITH " + VALIDATED_SQL + """
SELECT region, total, invalidas, round(invalidas / total * 100, 4) AS pct_invalidas FROM (
  SELECT coalesce(stateProvince, 'SIN_REGION') AS region, count(*) AS total,
    CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalidas
  FROM validated GROUP BY 1)
ORDER BY pct_invalidas DESC, region"""

INVALID_RATE_BY_MONTH_SQL = "WITH " + VALIDATED_SQL.replace(
    "FROM valid\n)", "FROM validated\n)"
) + """
SELECT y, m, total, invalidas, round(invalidas / total * 100, 4) AS pct_invalidas FROM (
  SELECT y, m, count(*) AS total, CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalidas
  FROM valid_ym WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m)"""

MONTHLY_COUNTS_SQL = "WITH " + VALIDATED_SQL + """
SELECT y, m, count(*) AS total FROM valid_ym
WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m ORDER BY y, m"""

MONTHLY_STATS_SQL = "WITH " + VALIDATED_SQL + """
, series AS (SELECT y, m, count(*) AS total FROM valid_ym
             WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m)
SELECT count(*) AS months, avg(total) AS mu, stddev_samp(total) AS sigma FROM series"""

MONTHLY_SPIKES_SQL = "WITH " + VALIDATED_SQL + """
, series AS (SELECT y, m, count(*) AS total FROM valid_ym
             WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m),
stats AS (SELECT avg(total) AS mu, stddev_samp(total) AS sigma FROM series)
SELECT y, m, total FROM series, stats
WHERE sigma IS NOT NULL AND total >= mu + 2.0 * sigma
ORDER BY total DESC, y, m"""

REGION_MONTHLY_COUNTS_SQL = "WITH " + VALIDATED_SQL + """
SELECT stateProvince AS region, y, m, count(*) AS total FROM valid_ym
WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY ALL"""

REGION_MONTHLY_SPIKES_SQL = "WITH " + VALIDATED_SQL + """
, series AS (SELECT stateProvince AS region, y, m, count(*) AS total FROM valid_ym
             WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
stats AS (SELECT region, avg(total) AS mu, stddev_samp(total) AS sigma FROM series GROUP BY region)
SELECT region, y, m, total, mu, sigma FROM series JOIN stats USING (region)
WHERE sigma IS NOT NULL AND total >= mu + 2.0 * sigma"""

ENTITY_MONTHLY_SPIKES_SQL = "WITH " + VALIDATED_SQL + """
, series AS (SELECT scientificName AS entidad, y, m, count(*) AS total FROM valid_ym
             WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
stats AS (SELECT entidad, avg(total) AS mu, stddev_samp(total) AS sigma FROM series GROUP BY entidad)
SELECT entidad, y, m, total, mu, sigma FROM series JOIN stats USING (entidad)
WHERE sigma IS NOT NULL AND total >= mu + 2.0 * sigma"""

TOP_ENTITIES_PER_REGION_SQL = "WITH " + VALIDATED_SQL + """
SELECT region, CAST(rank AS INTEGER) AS rank, entidad, total FROM (
  SELECT region, entidad, total,
    row_number() OVER (PARTITION BY region ORDER BY total DESC, entidad NULLS LAST) AS rank
  FROM (SELECT stateProvince AS region, scientificName AS entidad, count(*) AS total
        FROM valid GROUP BY ALL))
WHERE rank <= 10"""

DISTINCT_ENTITIES_PER_REGION_SQL = "WITH " + VALIDATED_SQL + """
SELECT stateProvince AS region, count(DISTINCT scientificName) AS entities, count(*) AS records
FROM valid GROUP BY 1"""

ENTITY_FIRST_LAST_DATES_SQL = "WITH " + VALIDATED_SQL + """
SELECT scientificName AS entidad, min(event_date) AS first_date, max(event_date) AS last_date,
  count(*) AS records
FROM valid WHERE event_date IS NOT NULL GROUP BY 1"""

REGION_YEAR_ROLLUP_SQL = "WITH " + VALIDATED_SQL + """
SELECT CASE grouping(region, y) WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'all' END AS level,
  region, y, count(*) AS total
FROM (SELECT stateProvince AS region, y FROM valid_ym WHERE y IS NOT NULL)
GROUP BY ROLLUP (region, y)"""

SEASONAL_PROFILE_SQL = "WITH " + VALIDATED_SQL + """
SELECT entidad, m, records, records / sum(records) OVER (PARTITION BY entidad) AS share FROM (
  SELECT scientificName AS entidad, m, count(*) AS records FROM valid_ym
  WHERE m IS NOT NULL GROUP BY ALL)"""

GRID_CELL_COUNTS_SQL = "WITH " + VALIDATED_SQL + """
SELECT CAST(floor(decimalLatitude) AS INTEGER) AS cell_lat, CAST(floor(decimalLongitude) AS INTEGER) AS cell_lon,
  count(*) AS records, count(DISTINCT scientificName) AS entities
FROM valid
WHERE NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude)
  AND decimalLatitude BETWEEN -90 AND 90 AND decimalLongitude BETWEEN -180 AND 180
GROUP BY 1, 2"""


def recorder_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records, distinct entities and event-date span per observer."""
    return R.recorder_activity(valid_records(spark, tables))


RECORDER_ACTIVITY_SQL = "WITH " + VALIDATED_SQL + """
SELECT observer, count(*) AS records, count(DISTINCT scientificName) AS entities,
  min(event_date) AS first_date, max(event_date) AS last_date
FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(recordedBy, ' | '), lambda x: trim(x)),
                                              lambda x: x <> ''))) AS observer,
             scientificName, event_date
      FROM valid WHERE recordedBy IS NOT NULL)
GROUP BY observer"""
