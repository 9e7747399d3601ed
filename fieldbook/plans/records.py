"""Jobs about datasets, record versions, duplicates and curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import datasets as D
from fieldbook.operators import timeseries as TS
from fieldbook.operators import versions as V
from fieldbook.plans.quality import VALIDATED_SQL, occurrences, valid_records, validated
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir


def basis_of_record_mix(spark: SparkSession, tables: str) -> DataFrame:
    return D.basis_of_record_mix(occurrences(spark, tables), read_table(spark, tables, "datasets"))


def issue_flag_counts(spark: SparkSession, tables: str) -> DataFrame:
    return D.issue_flag_counts(occurrences(spark, tables))


def invalid_rate_by_dataset(spark: SparkSession, tables: str) -> DataFrame:
    return D.invalid_rate_by_dataset(validated(spark, tables), read_table(spark, tables, "datasets"))


def dataset_quality_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    annotated = TS.with_year_month(validated(spark, tables))
    return D.quality_scorecard(annotated, read_table(spark, tables, "datasets"))


def publication_lag_by_dataset(spark: SparkSession, tables: str) -> DataFrame:
    return D.publication_lag(valid_records(spark, tables))


def exact_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    return V.exact_duplicates(occurrences(spark, tables))


def repeated_record_ids(spark: SparkSession, tables: str) -> DataFrame:
    return V.repeated_record_ids(occurrences(spark, tables))


def occurrence_current_versions(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Upsert every occurrence row into a current table and read it back.

    Upserting into an existing table keeps stored rows unless a strictly
    newer version arrives, so running the job again changes nothing.
    """
    table = table or fresh_dir(spark, "current-versions")
    occ = occurrences(spark, tables)
    V.upsert_current(spark, table, occ)
    return V.read_current(spark, table).select(*occ.columns, "versions")


def curation_verdict_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Flags and flagged records per (dataset of the record's current row, verdict)."""
    flags = read_table(spark, tables, "curation_flags")
    occ = occurrences(spark, tables)
    flagged = occ.join(flags.select("recordKey").distinct(), "recordKey", "left_semi")
    current = flagged.groupBy("recordKey").agg(
        F.max_by("datasetKey", V.recency(occ.columns)).alias("datasetKey")
    )
    return (
        flags.join(current, "recordKey", "left")
        .groupBy("datasetKey", "verdict")
        .agg(F.count(F.lit(1)).alias("flags"), F.count_distinct("recordKey").alias("records"))
    )


# Expected results as SQL (DuckDB dialect) for the jobs above.
BASIS_OF_RECORD_MIX_SQL = """
SELECT c.datasetKey, c.basisOfRecord, d.title, c.records,
  c.records / sum(c.records) OVER (PARTITION BY c.datasetKey) AS share
FROM (SELECT datasetKey, basisOfRecord, count(*) AS records FROM occurrence GROUP BY ALL) c
LEFT JOIN datasets d USING (datasetKey)"""

ISSUE_FLAG_COUNTS_SQL = """
SELECT issue, count(*) AS records, count(DISTINCT datasetKey) AS datasets
FROM (SELECT DISTINCT recordKey, datasetKey, rid, unnest(issue) AS issue
      FROM (SELECT *, row_number() OVER () AS rid FROM occurrence))
GROUP BY issue"""

INVALID_RATE_BY_DATASET_SQL = "WITH " + VALIDATED_SQL + """
SELECT c.datasetKey, d.title, c.total, c.invalidas, round(c.invalidas / c.total * 100, 4) AS pct_invalidas
FROM (SELECT datasetKey, count(*) AS total, CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalidas
      FROM validated GROUP BY 1) c
LEFT JOIN datasets d USING (datasetKey)"""

DATASET_QUALITY_SCORECARD_SQL = "WITH " + VALIDATED_SQL.replace(
    "FROM valid\n)", "FROM validated\n)"
) + """
SELECT c.datasetKey, d.title, c.* EXCLUDE (datasetKey) FROM (
  SELECT datasetKey, count(*) AS total,
    CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid,
    CAST(count(*) FILTER (WHERE NOT is_valid AND invalid_reason = 'MISSING_REGION') AS BIGINT) AS missing_region,
    CAST(count(*) FILTER (WHERE NOT is_valid AND invalid_reason = 'MISSING_ENTITY') AS BIGINT) AS missing_entity,
    CAST(count(*) FILTER (WHERE NOT is_valid AND invalid_reason = 'NOT_EC') AS BIGINT) AS not_ec,
    CAST(count(*) FILTER (WHERE NOT is_valid AND invalid_reason = 'MISSING_COORDS') AS BIGINT) AS missing_coords,
    CAST(count(*) FILTER (WHERE NOT is_valid AND invalid_reason IS NULL) AS BIGINT) AS null_country_only,
    CAST(count(*) FILTER (WHERE is_valid AND y IS NULL) AS BIGINT) AS undated_valid
  FROM valid_ym GROUP BY 1) c
LEFT JOIN datasets d USING (datasetKey)"""

PUBLICATION_LAG_BY_DATASET_SQL = "WITH " + VALIDATED_SQL + """
SELECT datasetKey, count(*) AS records, CAST(min(lag) AS INTEGER) AS min_lag_days,
  CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS avg_lag_days
FROM (SELECT datasetKey,
        date_diff('day', event_date, CAST(timezone('UTC', lastInterpreted) AS DATE)) AS lag
      FROM valid WHERE event_date IS NOT NULL)
GROUP BY 1"""



OCCURRENCE_COLUMNS = (
    "recordKey", "datasetKey", "occurrenceID", "basisOfRecord", "institutionCode", "catalogNumber",
    "recordedBy", "kingdom", "family", "genus", "species", "scientificName", "taxonRank", "taxonKey",
    "countryCode", "stateProvince", "locality", "decimalLatitude", "decimalLongitude",
    "coordinateUncertaintyInMeters", "eventDate", "year", "month", "day", "issue", "lastInterpreted",
)


# Newest version first; rows tied on time ordered by their other columns, NULL last.
RECENCY_ORDER_SQL = "lastInterpreted DESC NULLS LAST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in OCCURRENCE_COLUMNS if c not in ("recordKey", "lastInterpreted")
)

EXACT_DUPLICATE_ROWS_SQL = """
SELECT recordKey, lastInterpreted, count(*) AS copies FROM occurrence
GROUP BY """ + ", ".join(OCCURRENCE_COLUMNS) + """ HAVING count(*) >= 2"""

CURATION_VERDICT_SUMMARY_SQL = """
WITH current AS (
  SELECT recordKey, datasetKey FROM occurrence
  QUALIFY row_number() OVER (PARTITION BY recordKey ORDER BY """ + RECENCY_ORDER_SQL + """) = 1)
SELECT c.datasetKey, f.verdict, count(*) AS flags, count(DISTINCT f.recordKey) AS records
FROM curation_flags f LEFT JOIN current c USING (recordKey)
GROUP BY ALL"""


def _changed_sql(column: str) -> str:
    return (
        f"CASE WHEN count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{column}' END"
    )


REPEATED_RECORD_IDS_SQL = """
SELECT recordKey, count(*) AS versions, min(lastInterpreted) AS first_interpreted,
  max(lastInterpreted) AS last_interpreted,
  list_filter([""" + ", ".join(
    _changed_sql(c) for c in sorted(c for c in OCCURRENCE_COLUMNS if c not in ("recordKey", "lastInterpreted"))
) + """], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT * FROM occurrence)
GROUP BY recordKey HAVING count(*) >= 2"""

OCCURRENCE_CURRENT_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM occurrence)
SELECT *, count(*) OVER (PARTITION BY recordKey) AS versions FROM d
QUALIFY row_number() OVER (PARTITION BY recordKey ORDER BY """ + RECENCY_ORDER_SQL + """) = 1"""


def dataset_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Share of missing values per publishing dataset and column."""
    return D.completeness(occurrences(spark, tables))


def _missing_sql(column: str) -> str:
    if column in ("decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters"):
        return f"{column} IS NULL OR isnan({column})"
    if column == "issue":
        return f"{column} IS NULL OR len({column}) = 0"
    if column in ("recordKey", "taxonKey", "year", "month", "day", "lastInterpreted"):
        return f"{column} IS NULL"
    return f"{column} IS NULL OR trim({column}) = ''"


DATASET_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT datasetKey, count(*) AS rows, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS share FROM occurrence GROUP BY datasetKey"
    for c in OCCURRENCE_COLUMNS
    if c != "datasetKey"
)
