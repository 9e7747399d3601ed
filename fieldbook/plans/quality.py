"""Validation jobs over the occurrence table and the partner export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import date_shape
from fieldbook.functions.geo import coordinate_problem
from fieldbook.operators import quality as Q
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.operators.roles import Roles, project_roles
from fieldbook.sources.tables import read_table


def occurrences(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "occurrence")


def validated(spark: SparkSession, tables: str, rules: Q.QualityRules = Q.DEFAULT_RULES) -> DataFrame:
    """The occurrence table with derived dates, is_valid and invalid_reason."""
    return Q.validate(occurrences(spark, tables), rules)


def resolve_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrence and partner rows stacked in one role-based shape."""
    occ = project_roles(read_table(spark, tables, "occurrence"), "occurrence")
    partner = project_roles(read_table(spark, tables, "partner_records"), "partner_records")
    return occ.unionByName(partner)


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    return Q.with_event_dates(occurrences(spark, tables)).select(
        "recordKey", "eventDate", "event_date_raw", "event_date_norm", "event_date"
    )


def validate_records(spark: SparkSession, tables: str) -> DataFrame:
    return validated(spark, tables).select("recordKey", "lastInterpreted", "is_valid", "invalid_reason")


def validate_with_date_rule(spark: SparkSession, tables: str) -> DataFrame:
    rules = Q.QualityRules(require_eventdate=True)
    return validated(spark, tables, rules).select(
        "recordKey", "eventDate", "event_date", "is_valid", "invalid_reason"
    )


def validate_with_rule_switches(spark: SparkSession, tables: str) -> DataFrame:
    return Q.rule_switch_outcomes(occurrences(spark, tables))


def valid_records(spark: SparkSession, tables: str) -> DataFrame:
    return validated(spark, tables).where(F.col("is_valid"))


def invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    return validated(spark, tables).where(~F.col("is_valid"))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    return Q.quality_summary(validated(spark, tables))


def invalid_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    return Q.reason_counts(validated(spark, tables))


def invalid_reason_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return R.invalid_reason_by_region(validated(spark, tables))


def year_month_fallback(spark: SparkSession, tables: str) -> DataFrame:
    return TS.with_year_month(valid_records(spark, tables)).select(
        "recordKey", "event_date_raw", "y", "m"
    )


def date_format_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Shapes of raw date text and how many of each parse to a date."""
    return (
        Q.with_event_dates(occurrences(spark, tables))
        .groupBy(date_shape(F.col("eventDate")).alias("shape"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("event_date").alias("dated"),
        )
    )


def coordinate_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinate problem classes per publishing dataset."""
    occ = occurrences(spark, tables)
    return occ.groupBy(
        "datasetKey",
        coordinate_problem(F.col("decimalLatitude"), F.col("decimalLongitude")).alias("problem"),
    ).agg(F.count(F.lit(1)).alias("records"))


def partner_invalid_rate_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid rate per region for the partner export; roles resolve by name."""
    partner = read_table(spark, tables, "partner_records")
    annotated = Q.validate(partner)
    return R.invalid_rate_by_region(annotated, region="provincia")


# Expected results as SQL (DuckDB dialect) stating what the jobs above return, over
# views named after the tables.  Tests run it and compare.
EVENT_DATES_SQL = """
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_date_norm, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(event_date_norm, '%Y-%m-%d') AS DATE) END AS event_date
  FROM (
    SELECT *,
      CASE length(event_date_raw)
        WHEN 10 THEN event_date_raw
        WHEN 7 THEN event_date_raw || '-01'
        WHEN 4 THEN event_date_raw || '-01-01' END AS event_date_norm
    FROM (SELECT *, trim(split_part(eventDate, '/', 1)) AS event_date_raw FROM occurrence)
  )
)"""

VALIDATED_SQL = EVENT_DATES_SQL + """,
validated AS (
  SELECT *,
    coalesce(stateProvince IS NOT NULL AND scientificName IS NOT NULL AND countryCode = 'EC'
             AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL, false) AS is_valid,
    CASE WHEN stateProvince IS NULL THEN 'MISSING_REGION'
         WHEN scientificName IS NULL THEN 'MISSING_ENTITY'
         WHEN countryCode <> 'EC' THEN 'NOT_EC'
         WHEN decimalLatitude IS NULL OR decimalLongitude IS NULL THEN 'MISSING_COORDS' END
      AS invalid_reason
  FROM dated
),
valid AS (SELECT * FROM validated WHERE is_valid),
valid_ym AS (
  SELECT *,
    CASE WHEN event_date IS NOT NULL THEN CAST(year(event_date) AS INTEGER)
         WHEN regexp_full_match(event_date_raw, '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN CAST(substr(event_date_raw, 1, 4) AS INTEGER) END AS y,
    CASE WHEN event_date IS NOT NULL THEN CAST(month(event_date) AS INTEGER)
         WHEN regexp_full_match(event_date_raw, '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN CAST(substr(event_date_raw, 6, 2) AS INTEGER) END AS m
  FROM valid
)"""

NORMALIZE_DATES_SQL = "WITH " + EVENT_DATES_SQL + """
SELECT recordKey, eventDate, event_date_raw, event_date_norm, event_date FROM dated"""

VALIDATE_RECORDS_SQL = "WITH " + VALIDATED_SQL + """
SELECT recordKey, lastInterpreted, is_valid, invalid_reason FROM validated"""

VALIDATE_WITH_DATE_RULE_SQL = "WITH " + VALIDATED_SQL + """
SELECT recordKey, eventDate, event_date, is_valid AND event_date IS NOT NULL AS is_valid,
  coalesce(invalid_reason, CASE WHEN event_date IS NULL THEN 'BAD_DATE' END) AS invalid_reason
FROM validated"""

QUALITY_SUMMARY_SQL = "WITH " + VALIDATED_SQL + """
SELECT count(*) AS raw_records, CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_records,
  CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_records
FROM validated"""

INVALID_REASON_COUNTS_SQL = "WITH " + VALIDATED_SQL + """
SELECT invalid_reason, count(*) AS records FROM validated WHERE NOT is_valid GROUP BY invalid_reason"""

INVALID_REASON_BY_REGION_SQL = "WITH " + VALIDATED_SQL + """
SELECT coalesce(stateProvince, 'SIN_REGION') AS region, invalid_reason, count(*) AS records
FROM validated WHERE NOT is_valid GROUP BY ALL"""

YEAR_MONTH_FALLBACK_SQL = "WITH " + VALIDATED_SQL + """
SELECT recordKey, event_date_raw, y, m FROM valid_ym"""

DATE_FORMAT_PROFILE_SQL = "WITH " + EVENT_DATES_SQL + """
SELECT shape, count(*) AS records, count(event_date) AS dated FROM (
  SELECT event_date, CASE
    WHEN trim(eventDate) IS NULL OR trim(eventDate) = '' THEN 'missing'
    WHEN contains(trim(eventDate), '/') AND regexp_matches(trim(eventDate), '^[0-9]{4}-') THEN 'range'
    WHEN contains(trim(eventDate), '/') THEN 'slashed'
    WHEN regexp_matches(trim(eventDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T.') THEN 'iso_datetime'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}-[0-9]{2}') THEN 'iso_month'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}') THEN 'iso_year'
    ELSE 'other' END AS shape
  FROM dated)
GROUP BY shape"""

COORDINATE_RANGE_CHECK_SQL = """
SELECT datasetKey, CASE
    WHEN decimalLatitude IS NULL OR decimalLongitude IS NULL THEN 'missing'
    WHEN isnan(decimalLatitude) OR isnan(decimalLongitude) THEN 'nan'
    WHEN decimalLatitude NOT BETWEEN -90 AND 90 OR decimalLongitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
    WHEN decimalLatitude = 0 AND decimalLongitude = 0 THEN 'zero'
    ELSE 'ok' END AS problem,
  count(*) AS records
FROM occurrence GROUP BY ALL"""

PARTNER_INVALID_RATE_BY_REGION_SQL = """
SELECT region, total, invalidas, round(invalidas / total * 100, 4) AS pct_invalidas FROM (
  SELECT coalesce(provincia, 'SIN_REGION') AS region, count(*) AS total,
    CAST(count(*) FILTER (WHERE NOT coalesce(provincia IS NOT NULL AND taxon IS NOT NULL
      AND countryCode = 'EC' AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL, false))
      AS BIGINT) AS invalidas
  FROM partner_records GROUP BY 1)"""

RESOLVE_ROLES_SQL = """
SELECT 'occurrence' AS source, stateProvince AS region, scientificName AS entity, eventDate AS date_text,
  countryCode, decimalLatitude, decimalLongitude FROM occurrence
UNION ALL
SELECT 'partner_records', provincia, taxon, fecha, countryCode, decimalLatitude, decimalLongitude
FROM partner_records"""

STREAMED_VALIDATION_SQL = "WITH " + VALIDATED_SQL + """
SELECT recordKey, lastInterpreted, event_date, is_valid, invalid_reason FROM validated"""

VALID_RECORDS_SQL = "WITH " + VALIDATED_SQL + """
SELECT * FROM validated WHERE is_valid"""

INVALID_RECORDS_SQL = "WITH " + VALIDATED_SQL + """
SELECT * FROM validated WHERE NOT is_valid"""

VALIDATE_WITH_RULE_SWITCHES_SQL = "WITH " + EVENT_DATES_SQL + """,
switches AS (
  SELECT e.e AS require_entity, c.c AS require_country_ec, k.k AS require_coords, d.d AS require_eventdate
  FROM (VALUES (true), (false)) e(e), (VALUES (true), (false)) c(c),
       (VALUES (true), (false)) k(k), (VALUES (true), (false)) d(d)),
marked AS (
  SELECT s.*,
    coalesce(stateProvince IS NOT NULL
      AND (NOT require_entity OR scientificName IS NOT NULL)
      AND (NOT require_country_ec OR countryCode = 'EC')
      AND (NOT require_coords OR (decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL))
      AND (NOT require_eventdate OR event_date IS NOT NULL), false) AS is_valid,
    CASE WHEN stateProvince IS NULL THEN 'MISSING_REGION'
         WHEN require_entity AND scientificName IS NULL THEN 'MISSING_ENTITY'
         WHEN require_country_ec AND countryCode <> 'EC' THEN 'NOT_EC'
         WHEN require_coords AND (decimalLatitude IS NULL OR decimalLongitude IS NULL) THEN 'MISSING_COORDS'
         WHEN require_eventdate AND event_date IS NULL THEN 'BAD_DATE' END AS invalid_reason
  FROM dated, switches s)
SELECT require_entity, require_country_ec, require_coords, require_eventdate, is_valid, invalid_reason,
  count(*) AS records
FROM marked GROUP BY ALL"""


def _rule_outcome(spark: SparkSession, tables: str, code: str) -> DataFrame:
    """Per row, the outcome of one quality rule: true, false, or NULL when undecidable."""
    occ = occurrences(spark, tables)
    roles = Roles.resolve(occ)
    preds = dict(Q.rule_predicates(roles, Q.QualityRules(require_eventdate=True)))
    return Q.with_event_dates(occ, roles).select("recordKey", "lastInterpreted", preds[code].alias("passed"))


def rule_region(spark: SparkSession, tables: str) -> DataFrame:
    """Region present (stateProvince not NULL); the rule that always applies."""
    return _rule_outcome(spark, tables, Q.MISSING_REGION)


def rule_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Entity present (scientificName not NULL)."""
    return _rule_outcome(spark, tables, Q.MISSING_ENTITY)


def rule_country(spark: SparkSession, tables: str) -> DataFrame:
    """Country code exactly "EC"; NULL when the code is missing."""
    return _rule_outcome(spark, tables, Q.NOT_EC)


def rule_coords(spark: SparkSession, tables: str) -> DataFrame:
    """Both coordinates present; no range check."""
    return _rule_outcome(spark, tables, Q.MISSING_COORDS)


def rule_date(spark: SparkSession, tables: str) -> DataFrame:
    """Event date usable under the length rule."""
    return _rule_outcome(spark, tables, Q.BAD_DATE)


RULE_REGION_SQL = "SELECT recordKey, lastInterpreted, stateProvince IS NOT NULL AS passed FROM occurrence"
RULE_ENTITY_SQL = "SELECT recordKey, lastInterpreted, scientificName IS NOT NULL AS passed FROM occurrence"
RULE_COUNTRY_SQL = "SELECT recordKey, lastInterpreted, countryCode = 'EC' AS passed FROM occurrence"
RULE_COORDS_SQL = """
SELECT recordKey, lastInterpreted, decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL AS passed
FROM occurrence"""
RULE_DATE_SQL = "WITH " + EVENT_DATES_SQL + """
SELECT recordKey, lastInterpreted, event_date IS NOT NULL AS passed FROM dated"""
