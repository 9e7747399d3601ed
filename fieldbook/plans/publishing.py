"""Jobs that publish tables, recover regions and correct names, and their expected results as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import datasets as D
from fieldbook.operators import places as PL
from fieldbook.operators import publishing as P
from fieldbook.operators import suggestions as SG
from fieldbook.operators import trends as T
from fieldbook.plans.quality import VALIDATED_SQL, occurrences, valid_records
from fieldbook.plans.records import OCCURRENCE_COLUMNS
from fieldbook.plans.taxonomy import PROVINCE_ALIASES_SQL, RESOLVED_SQL, TAXON_NAME_MATCH_SQL, folded_sql
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir


def taxon_name_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """The closest backbone taxon for every written name that matches none."""
    return SG.taxon_name_suggestions(occurrences(spark, tables), read_table(spark, tables, "taxa"))


def recover_missing_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Provinces found from coordinates for records whose written region is missing or unknown."""
    return PL.recover_missing_regions(occurrences(spark, tables), read_table(spark, tables, "provinces"))


def species_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly change of each species' share of all valid records."""
    return T.species_trends(valid_records(spark, tables), read_table(spark, tables, "taxa"))


def dataset_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Records first seen and seen again per dataset and month, with running totals."""
    return D.growth(occurrences(spark, tables))


def publish_clean_occurrences(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Publish the valid current records and read the published side."""
    table = table or fresh_dir(spark, "published")
    P.publish_current(occurrences(spark, tables), read_table(spark, tables, "taxa"), read_table(spark, tables, "provinces"), table)
    return P.read_side(spark, table, "published")


def merge_partner_export(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Merge the partner's export into ``table`` and read the outcome of each record."""
    table = table or fresh_dir(spark, "partner-merge")
    matched = P.match_partner(
        read_table(spark, tables, "partner_records"),
        occurrences(spark, tables),
        read_table(spark, tables, "taxa"),
        read_table(spark, tables, "provinces"),
    )
    P.merge_partner(matched, table)
    return P.read_merged(spark, table)


TAXON_NAME_SUGGESTIONS_SQL = f"""
WITH names AS (
  SELECT {folded_sql('raw_name')} AS name_key, CAST(sum(records) AS BIGINT) AS records
  FROM ({TAXON_NAME_MATCH_SQL}) WHERE match_type = 'none' GROUP BY 1),
terms AS (
  SELECT taxonKey, {folded_sql('scientificName')} AS term FROM taxa
  UNION SELECT taxonKey, {folded_sql('canonicalName')} FROM taxa)
SELECT name_key, any_value(records) AS records,
  min({{'d': levenshtein(name_key, term), 'k': taxonKey}}).k AS suggested_key,
  CAST(min(levenshtein(name_key, term)) AS INTEGER) AS distance
FROM names CROSS JOIN terms WHERE name_key <> '' GROUP BY name_key"""

RECOVER_MISSING_REGIONS_SQL = "WITH " + VALIDATED_SQL + ", " + PROVINCE_ALIASES_SQL + f""",
lost AS (
  SELECT row_number() OVER () AS id, v.* FROM validated v LEFT JOIN aliases a ON a.k = {folded_sql('v.stateProvince')}
  WHERE a.k IS NULL),
held AS (
  SELECT l.id, min(province_code) AS province_code, count(*) AS boxes
  FROM lost l JOIN provinces p ON l.decimalLatitude BETWEEN min_lat AND max_lat AND l.decimalLongitude BETWEEN min_lon AND max_lon
  WHERE NOT isnan(l.decimalLatitude) AND NOT isnan(l.decimalLongitude)
  GROUP BY 1)
SELECT recordKey, lastInterpreted, stateProvince, h.province_code, is_valid AS is_valid_before,
  coalesce((stateProvince IS NOT NULL OR h.province_code IS NOT NULL) AND scientificName IS NOT NULL AND countryCode = 'EC'
    AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL, false) AS is_valid_after
FROM lost LEFT JOIN held h ON h.id = lost.id AND h.boxes = 1"""

SPECIES_TRENDS_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + """,
found AS (
  SELECT r.accepted_key, t.canonicalName, year(v.event_date) AS year, count(*) AS n
  FROM valid v JOIN resolved r ON r.taxonKey = v.taxonKey
  JOIN taxa t ON t.taxonKey = r.accepted_key AND t.taxonRank = 'SPECIES'
  WHERE v.event_date IS NOT NULL GROUP BY ALL),
years AS (SELECT year, sum(n) AS total FROM found GROUP BY 1),
shares AS (
  SELECT s.accepted_key, s.canonicalName, y.year, coalesce(f.n, 0) AS n, coalesce(f.n, 0) * 100.0 / y.total AS share
  FROM (SELECT DISTINCT accepted_key, canonicalName FROM found) s CROSS JOIN years y
  LEFT JOIN found f ON f.accepted_key = s.accepted_key AND f.year = y.year)
SELECT accepted_key, canonicalName, CAST(sum(n) AS BIGINT) AS records, count(*) FILTER (WHERE n > 0) AS years,
  round(regr_slope(share, year), 9) AS trend
FROM shares GROUP BY ALL"""

DATASET_GROWTH_SQL = """
WITH seen AS (
  SELECT datasetKey, timezone('UTC', lastInterpreted) AS stamp, recordKey,
    min(timezone('UTC', lastInterpreted)) OVER (PARTITION BY datasetKey, recordKey) AS first
  FROM occurrence),
months AS (
  SELECT datasetKey, CAST(year(stamp) AS INTEGER) AS y, CAST(month(stamp) AS INTEGER) AS m,
    count(DISTINCT recordKey) FILTER (WHERE stamp = first) AS new_records,
    count(DISTINCT recordKey) FILTER (WHERE stamp > first) AS reinterpreted
  FROM seen GROUP BY ALL)
SELECT *, CAST(sum(new_records) OVER (PARTITION BY datasetKey ORDER BY y, m) AS BIGINT) AS total_records FROM months"""

CLEAN_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + ", " + PROVINCE_ALIASES_SQL + f""",
versions AS (SELECT DISTINCT {', '.join(OCCURRENCE_COLUMNS)}, event_date, event_date_raw, is_valid FROM validated),
newest AS (SELECT * FROM versions QUALIFY lastInterpreted = max(lastInterpreted) OVER (PARTITION BY recordKey)),
single AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY recordKey) = 1),
clean AS (
  SELECT s.recordKey, s.datasetKey, s.lastInterpreted, s.event_date, a.p.code AS province_code, r.accepted_key, t.canonicalName,
    s.decimalLatitude, s.decimalLongitude, s.event_date_raw, t.taxonRank
  FROM single s
  LEFT JOIN aliases a ON a.k = {folded_sql('s.stateProvince')}
  LEFT JOIN resolved r ON r.taxonKey = s.taxonKey
  LEFT JOIN taxa t ON t.taxonKey = r.accepted_key
  WHERE s.is_valid)"""

PUBLISH_CLEAN_OCCURRENCES_SQL = CLEAN_SQL + " SELECT * EXCLUDE (event_date_raw, taxonRank) FROM clean"

MERGE_PARTNER_EXPORT_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + ", " + PROVINCE_ALIASES_SQL + f""",
known AS (
  SELECT a.p.code AS province_code, v.event_date AS event_day, r.accepted_key, min(v.recordKey) AS known_as
  FROM valid v JOIN aliases a ON a.k = {folded_sql('v.stateProvince')} JOIN resolved r ON r.taxonKey = v.taxonKey
  WHERE length(v.event_date_raw) = 10 AND v.event_date IS NOT NULL AND r.accepted_key IS NOT NULL
  GROUP BY ALL),
terms AS (
  SELECT k, min({{'level': level, 'taxonKey': taxonKey}}).taxonKey AS taxonKey FROM (
    SELECT {folded_sql('scientificName')} AS k, 1 AS level, taxonKey FROM taxa
    UNION ALL SELECT {folded_sql('canonicalName')}, 2, taxonKey FROM taxa)
  GROUP BY k),
sent AS (
  SELECT *, trim(split_part(fecha, '/', 1), ' ') AS day_text,
    coalesce(provincia IS NOT NULL AND taxon IS NOT NULL AND countryCode = 'EC'
      AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL, false) AS is_valid
  FROM (SELECT DISTINCT ON (record_id) * FROM partner_records)),
placed AS (
  SELECT s.record_id, s.is_valid, a.p.code AS province_code, r.accepted_key,
    CASE WHEN regexp_full_match(day_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(day_text AS DATE) END AS event_day
  FROM sent s LEFT JOIN aliases a ON a.k = {folded_sql('s.provincia')}
  LEFT JOIN terms t ON t.k = {folded_sql('s.taxon')} LEFT JOIN resolved r ON r.taxonKey = t.taxonKey)
SELECT p.record_id, p.province_code, p.accepted_key, p.event_day, CASE WHEN p.is_valid THEN k.known_as END AS known_as,
  CASE WHEN NOT p.is_valid THEN 'invalid' WHEN k.known_as IS NOT NULL THEN 'known' ELSE 'new' END AS outcome
FROM placed p LEFT JOIN known k USING (province_code, event_day, accepted_key)"""
