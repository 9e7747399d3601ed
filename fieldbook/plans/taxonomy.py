"""Jobs joining occurrence rows with the taxonomic backbone and the province list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.geo import is_finite
from fieldbook.operators import names as N
from fieldbook.operators import taxonomy as TX
from fieldbook.operators.joins import join_dimension
from fieldbook.plans.quality import VALIDATED_SQL, occurrences, valid_records
from fieldbook.plans.reports import mapped_valid_cells
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import reuse


def synonym_resolution(spark: SparkSession, tables: str) -> DataFrame:
    return TX.resolve_synonyms(read_table(spark, tables, "taxa"))


def accepted_taxon_totals(spark: SparkSession, tables: str) -> DataFrame:
    return TX.accepted_taxon_totals(valid_records(spark, tables), read_table(spark, tables, "taxa"))


def taxonomy_rollup_counts(spark: SparkSession, tables: str) -> DataFrame:
    return TX.taxonomy_rollup(valid_records(spark, tables), read_table(spark, tables, "taxa"))


def taxon_name_match(spark: SparkSession, tables: str) -> DataFrame:
    return N.taxon_name_match(occurrences(spark, tables), read_table(spark, tables, "taxa"))


def canonical_region_totals(spark: SparkSession, tables: str) -> DataFrame:
    return N.canonical_region_totals(valid_records(spark, tables), read_table(spark, tables, "provinces"))


def coordinates_outside_province(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows whose point lies outside the box of the province their region names."""
    provinces = read_table(spark, tables, "provinces")
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    rows = valid_records(spark, tables).where(is_finite(lat) & is_finite(lon))
    mapping = N.region_mapping(rows, provinces).where(F.col("province_code").isNotNull())
    boxes = provinces.select("province_code", "min_lat", "max_lat", "min_lon", "max_lon")
    matched = join_dimension(join_dimension(rows, mapping, "stateProvince", "inner"), boxes, "province_code")
    outside = ~lat.between(F.col("min_lat"), F.col("max_lat")) | ~lon.between(
        F.col("min_lon"), F.col("max_lon")
    )
    return matched.where(outside).select(
        "recordKey", "lastInterpreted", "stateProvince", "province_code", "decimalLatitude", "decimalLongitude"
    )


def species_richness_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct accepted species and records per province."""
    taxa = read_table(spark, tables, "taxa")
    provinces = read_table(spark, tables, "provinces")
    per_pair = reuse(
        valid_records(spark, tables)
        .where(F.col("taxonKey").isNotNull())
        .groupBy("stateProvince", "taxonKey")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mapping = N.region_mapping(per_pair, provinces).where(F.col("province_code").isNotNull())
    species = TX.species_keys(taxa, TX.resolve_synonyms(taxa))
    joined = join_dimension(join_dimension(per_pair, mapping, "stateProvince", "inner"), species, "taxonKey", "inner")
    return joined.groupBy("province_code").agg(
        F.count_distinct("accepted_key").alias("species"), F.sum("n").cast("bigint").alias("records")
    )


def grid_cell_richness(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct accepted species and records per one-degree cell."""
    taxa = read_table(spark, tables, "taxa")
    per_taxon = (
        mapped_valid_cells(spark, tables)
        .where(F.col("taxonKey").isNotNull())
        .groupBy("cell_lat", "cell_lon", "taxonKey")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    species = TX.species_keys(taxa, TX.resolve_synonyms(taxa))
    joined = join_dimension(per_taxon, species, "taxonKey", "inner")
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("accepted_key").alias("species"), F.sum("n").cast("bigint").alias("records")
    )


# Expected results as SQL (DuckDB dialect).  Folding is NFC, white space collapsed and
# trimmed, then lower case, which equals case folding for these names.
_FOLD = "lower(trim(regexp_replace(nfc_normalize({0}), '\\s+', ' ', 'g')))"


def folded_sql(column: str) -> str:
    """A column folded as :func:`fieldbook.functions.text.fold_text` does, as SQL."""
    return _FOLD.format(column)



TAXON_NAME_MATCH_SQL = f"""
WITH names AS (
  SELECT scientificName AS raw_name, count(*) AS records FROM occurrence
  WHERE scientificName IS NOT NULL GROUP BY 1),
full_names AS (SELECT {_FOLD.format('scientificName')} AS k, min(taxonKey) AS fk FROM taxa GROUP BY 1),
canonical_names AS (SELECT {_FOLD.format('canonicalName')} AS k, min(taxonKey) AS ck FROM taxa GROUP BY 1)
SELECT raw_name,
  CASE WHEN fk IS NOT NULL THEN 'full' WHEN ck IS NOT NULL THEN 'canonical' ELSE 'none' END AS match_type,
  coalesce(fk, ck) AS taxon_key, records
FROM (SELECT *, {_FOLD.format('raw_name')} AS k FROM names) n
LEFT JOIN full_names USING (k) LEFT JOIN canonical_names USING (k)"""

PROVINCE_ALIASES_SQL = f"""
aliases AS (
  SELECT k, min({{'code': province_code, 'name': name}}) AS p FROM (
    SELECT province_code, name, {_FOLD.format('alias')} AS k
    FROM (SELECT province_code, name, unnest(list_prepend(name, alt_names)) AS alias FROM provinces))
  GROUP BY k)"""

CANONICAL_REGION_TOTALS_SQL = "WITH " + VALIDATED_SQL + ", " + PROVINCE_ALIASES_SQL + f"""
SELECT p.code AS province_code, p.name AS name, sum(n) AS records, count(*) AS variants
FROM (SELECT stateProvince, count(*) AS n FROM valid GROUP BY 1) v
LEFT JOIN aliases a ON a.k = {_FOLD.format('v.stateProvince')}
GROUP BY ALL"""

COORDINATES_OUTSIDE_PROVINCE_SQL = "WITH " + VALIDATED_SQL + ", " + PROVINCE_ALIASES_SQL + f"""
SELECT v.recordKey, v.lastInterpreted, v.stateProvince, pr.province_code, v.decimalLatitude, v.decimalLongitude
FROM valid v
JOIN aliases a ON a.k = {_FOLD.format('v.stateProvince')}
JOIN provinces pr ON pr.province_code = a.p.code
WHERE isfinite(v.decimalLatitude) AND isfinite(v.decimalLongitude)
  AND (v.decimalLatitude NOT BETWEEN pr.min_lat AND pr.max_lat
       OR v.decimalLongitude NOT BETWEEN pr.min_lon AND pr.max_lon)"""

RESOLVED_SQL = """
walk(start, status, cur, hops, path) AS (
  SELECT taxonKey, taxonomicStatus, taxonKey, 0, [taxonKey] FROM taxa
  UNION ALL
  SELECT w.start, w.status, t.acceptedKey, w.hops + 1, list_append(w.path, t.acceptedKey)
  FROM walk w JOIN taxa t ON t.taxonKey = w.cur
  WHERE t.taxonomicStatus = 'SYNONYM' AND t.acceptedKey IS NOT NULL
    AND NOT list_contains(w.path, t.acceptedKey)),
ends AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops, any_value(status) AS status
         FROM walk GROUP BY start),
resolved AS (
  SELECT e.start AS taxonKey, e.status AS taxonomicStatus,
    CASE WHEN t.taxonKey IS NOT NULL AND t.taxonomicStatus <> 'SYNONYM' THEN e.cur END AS accepted_key,
    CASE WHEN t.taxonKey IS NOT NULL AND t.taxonomicStatus <> 'SYNONYM' THEN CAST(e.hops AS INTEGER) END AS hops
  FROM ends e LEFT JOIN taxa t ON t.taxonKey = e.cur)"""

SYNONYM_RESOLUTION_SQL = "WITH RECURSIVE " + RESOLVED_SQL + """
SELECT * FROM resolved"""

ACCEPTED_TAXON_TOTALS_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + """
SELECT r.accepted_key, t.canonicalName, t.taxonRank, count(*) AS records
FROM valid v JOIN resolved r ON r.taxonKey = v.taxonKey
JOIN taxa t ON t.taxonKey = r.accepted_key
WHERE r.accepted_key IS NOT NULL
GROUP BY ALL"""

SPECIES_RICHNESS_BY_REGION_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + ", " + PROVINCE_ALIASES_SQL + f"""
SELECT a.p.code AS province_code, count(DISTINCT r.accepted_key) AS species, count(*) AS records
FROM valid v
JOIN aliases a ON a.k = {_FOLD.format('v.stateProvince')}
JOIN resolved r ON r.taxonKey = v.taxonKey
JOIN taxa t ON t.taxonKey = r.accepted_key AND t.taxonRank = 'SPECIES'
GROUP BY 1"""

GRID_CELL_RICHNESS_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + """
SELECT CAST(floor(v.decimalLatitude) AS INTEGER) AS cell_lat, CAST(floor(v.decimalLongitude) AS INTEGER) AS cell_lon,
  count(DISTINCT r.accepted_key) AS species, count(*) AS records
FROM valid v
JOIN resolved r ON r.taxonKey = v.taxonKey
JOIN taxa t ON t.taxonKey = r.accepted_key AND t.taxonRank = 'SPECIES'
WHERE NOT isnan(v.decimalLatitude) AND NOT isnan(v.decimalLongitude)
  AND v.decimalLatitude BETWEEN -90 AND 90 AND v.decimalLongitude BETWEEN -180 AND 180
GROUP BY 1, 2"""

TAXONOMY_ROLLUP_COUNTS_SQL = "WITH RECURSIVE " + VALIDATED_SQL + ", " + RESOLVED_SQL + """,
up(taxonKey, ancestor, path) AS (
  SELECT taxonKey, taxonKey, [taxonKey] FROM taxa
  UNION ALL
  SELECT u.taxonKey, p.taxonKey, list_append(u.path, p.taxonKey)
  FROM up u JOIN taxa c ON c.taxonKey = u.ancestor JOIN taxa p ON p.taxonKey = c.parentKey
  WHERE NOT list_contains(u.path, p.taxonKey)),
direct AS (
  SELECT r.accepted_key AS taxonKey, count(*) AS n
  FROM valid v JOIN resolved r ON r.taxonKey = v.taxonKey
  WHERE r.accepted_key IS NOT NULL GROUP BY 1),
rolled AS (SELECT u.ancestor AS taxonKey, sum(d.n) AS records FROM direct d JOIN up u USING (taxonKey) GROUP BY 1)
SELECT r.taxonKey, t.taxonRank, t.canonicalName, coalesce(d.n, 0) AS direct, CAST(r.records AS BIGINT) AS records
FROM rolled r LEFT JOIN direct d USING (taxonKey) LEFT JOIN taxa t USING (taxonKey)"""


def region_entity_first_records(spark: SparkSession, tables: str) -> DataFrame:
    """First valid dated record of each entity in each province.

    The earliest event date wins, then the smallest recordKey.  Rows are
    reduced per (written region, entity) before the province mapping is
    joined, so the join sees aggregated rows.
    """
    provinces = read_table(spark, tables, "provinces")
    valid = valid_records(spark, tables).where(F.col("event_date").isNotNull())
    firsts = reuse(
        valid.groupBy("stateProvince", F.col("scientificName").alias("entidad")).agg(
            F.min(F.struct("event_date", "recordKey")).alias("_first"), F.count(F.lit(1)).alias("n")
        )
    )
    mapping = N.region_mapping(firsts, provinces).where(F.col("province_code").isNotNull())
    return (
        join_dimension(firsts, mapping, "stateProvince", "inner")
        .groupBy("province_code", "entidad")
        .agg(F.min("_first").alias("_first"), F.sum("n").cast("bigint").alias("records"))
        .select(
            "province_code",
            "entidad",
            F.col("_first.event_date").alias("first_date"),
            F.col("_first.recordKey").alias("recordKey"),
            "records",
        )
    )


REGION_ENTITY_FIRST_RECORDS_SQL = "WITH " + VALIDATED_SQL + ", " + PROVINCE_ALIASES_SQL + f""",
placed AS (
  SELECT a.p.code AS province_code, v.scientificName AS entidad, v.event_date, v.recordKey
  FROM valid v JOIN aliases a ON a.k = {_FOLD.format('v.stateProvince')}
  WHERE v.event_date IS NOT NULL)
SELECT province_code, entidad, min(event_date) AS first_date,
  min(recordKey) FILTER (WHERE event_date = first_date) AS recordKey, count(*) AS records
FROM (SELECT *, min(event_date) OVER (PARTITION BY province_code, entidad) AS first_date FROM placed)
GROUP BY province_code, entidad"""
