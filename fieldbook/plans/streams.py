"""Streaming jobs run to completion over the occurrence table.

Each job streams the table's files through its checkpointed query with an
available-now trigger and returns the result table it keeps current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.ratios import percentage
from fieldbook.operators.live_reports import read_reports
from fieldbook.plans.quality import VALIDATED_SQL
from fieldbook.sources.tables import read_table
from fieldbook.streaming import jobs as S
from fieldbook.streaming.source import file_stream, table_glob


def occurrence_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, tables, "occurrence").schema
    return file_stream(spark, table_glob(tables, "occurrence"), schema, max_files_per_trigger)


def streaming_validation(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-validation", out)
    S.validate_stream(occurrence_stream(spark, tables), out)
    cols = ["recordKey", "lastInterpreted", "event_date", "is_valid", "invalid_reason"]
    valid = S.written_rows(spark, os.path.join(out, "valid"))[0].select(*cols)
    bad = S.written_rows(spark, os.path.join(out, "quarantine"))[0].select(*cols)
    return valid.unionByName(bad)


def streaming_region_totals(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-region-totals", out)
    S.snapshot_stream(S.region_totals_aggregate(occurrence_stream(spark, tables)), out)
    return S.latest_snapshot(spark, os.path.join(out, "result"))


def streaming_invalid_rate(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-invalid-rate", out)
    S.snapshot_stream(S.invalid_rate_aggregate(occurrence_stream(spark, tables)), out)
    snap = S.latest_snapshot(spark, os.path.join(out, "result"))
    return snap.withColumn("pct_invalidas", percentage(F.col("invalidas"), F.col("total")))


def streaming_monthly_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-monthly", out)
    S.snapshot_stream(S.monthly_aggregate(occurrence_stream(spark, tables)), out)
    return S.latest_snapshot(spark, os.path.join(out, "result"))


def streaming_spike_alerts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-spikes", out)
    S.spike_alert_stream(occurrence_stream(spark, tables), out)
    return S.latest_snapshot(spark, os.path.join(out, "spikes"))


def streaming_current_versions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    out = S.default_out(spark, "stream-versions", out)
    rows = occurrence_stream(spark, tables)
    S.current_versions_stream(rows, out)
    return S.read_current_versions(spark, out, rows.columns)


def live_report_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The five reports over current records, kept up to date while the table streams in."""
    out = S.default_out(spark, "live-reports", out)
    S.live_reports_stream(occurrence_stream(spark, tables), out)
    return read_reports(spark, os.path.join(out, "table"))


# Expected result as SQL (DuckDB dialect): the reports over each recordKey's only newest row.
LIVE_REPORT_JOB_SQL = """
WITH versions AS (SELECT DISTINCT * FROM occurrence),
newest AS (SELECT * FROM versions QUALIFY lastInterpreted = max(lastInterpreted) OVER (PARTITION BY recordKey)),
single AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY recordKey) = 1),
""" + VALIDATED_SQL.replace("FROM occurrence", "FROM single") + """,
months AS (SELECT y, m, count(*) AS total FROM valid_ym WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m),
regions AS (
  SELECT coalesce(stateProvince, 'SIN_REGION') AS region, count(*) AS total,
    CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalidas
  FROM validated GROUP BY 1),
top AS (SELECT scientificName, count(*) AS total FROM valid GROUP BY 1 ORDER BY total DESC, scientificName LIMIT 10)
SELECT '01_total_por_region' AS dataset, region AS label, CAST(NULL AS INTEGER) AS y, CAST(NULL AS INTEGER) AS m,
  total - invalidas AS total, CAST(NULL AS BIGINT) AS invalidas, CAST(NULL AS DOUBLE) AS pct_invalidas
FROM regions WHERE total > invalidas
UNION ALL SELECT '02_top10_entidades', scientificName, NULL, NULL, total, NULL, NULL FROM top
UNION ALL SELECT '03_pct_invalidas_por_region', region, NULL, NULL, total, invalidas, round(invalidas / total * 100, 4) FROM regions
UNION ALL SELECT '04_conteo_mensual', NULL, y, m, total, NULL, NULL FROM months
UNION ALL SELECT '05_spikes_mensuales', NULL, y, m, total, NULL, NULL FROM months
WHERE total >= (SELECT avg(total) + 2 * stddev_samp(total) FROM months)"""
