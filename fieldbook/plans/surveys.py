"""Jobs for survey planning and review, and their expected results as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import date_shape
from fieldbook.functions.geo import in_world_range
from fieldbook.operators import deliveries as DL
from fieldbook.operators import publishing as P
from fieldbook.operators import ranges as RG
from fieldbook.operators.drivers import spike_drivers as find_drivers
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.nearest import nearest_known
from fieldbook.plans.publishing import CLEAN_SQL
from fieldbook.plans.quality import VALIDATED_SQL, occurrences, valid_records
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir, stable


def delivery_quality_gate(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write accepted and suspicious monthly deliveries apart; returns the verdict on each."""
    return DL.gate_deliveries(occurrences(spark, tables), table or fresh_dir(spark, "deliveries"))


def spike_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Datasets, regions, entities and date shapes that brought more records than usual in each spike month."""
    dimensions = {
        "dataset": F.col("datasetKey"),
        "region": F.col("stateProvince"),
        "entity": F.col("scientificName"),
        "date_shape": date_shape(F.col("eventDate")),
    }
    return find_drivers(valid_records(spark, tables), dimensions)


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return P.clean_records(occurrences(spark, tables), read_table(spark, tables, "taxa"), read_table(spark, tables, "provinces"))


def national_species_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Extent and occupied area of each species in the country."""
    return RG.species_ranges(_clean(spark, tables), read_table(spark, tables, "taxa"), read_table(spark, tables, "provinces"))


def survey_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Species found and still to be expected in each province."""
    return RG.survey_completeness(_clean(spark, tables), read_table(spark, tables, "taxa"))


def partner_range_extensions(spark: SparkSession, tables: str) -> DataFrame:
    """Distance of each partner sighting from the nearest known record of its species."""
    taxa = read_table(spark, tables, "taxa")
    species = RG.accepted_species(taxa).select("accepted_key")
    on_earth = in_world_range(F.col("decimalLatitude"), F.col("decimalLongitude"))
    place = [F.col("accepted_key").alias("group"), F.col("decimalLatitude").alias("latitude"), F.col("decimalLongitude").alias("longitude")]

    rows = P.partner_rows(read_table(spark, tables, "partner_records"))
    named = join_dimension(rows.where(F.col("is_valid") & on_earth), P.written_taxa(rows, taxa, "taxon"), "taxon", "inner", derived=True)
    sightings = stable(join_dimension(named, species, "accepted_key", "inner"))
    known = join_dimension(_clean(spark, tables).where(on_earth), species, "accepted_key", "inner")
    found = nearest_known(sightings.select(F.col("record_id").alias("id"), *place), known.select(F.col("recordKey").alias("key"), *place))
    return sightings.join(found.withColumnRenamed("id", "record_id"), "record_id", "left").select(
        "record_id", "accepted_key", F.round("distance_km", 3).alias("distance_km"), "nearest_key"
    )


DELIVERY_QUALITY_GATE_SQL = "WITH " + VALIDATED_SQL + """,
deliveries AS (
  SELECT datasetKey, CAST(year(timezone('UTC', lastInterpreted)) AS INTEGER) AS y, CAST(month(timezone('UTC', lastInterpreted)) AS INTEGER) AS m,
    count(*) AS n, count(*) FILTER (WHERE NOT is_valid) AS bad
  FROM validated GROUP BY ALL),
past AS (
  SELECT d.datasetKey, d.y, d.m, any_value(d.n) AS n, any_value(d.bad) AS bad, sum(e.n) AS pn, sum(e.bad) AS pbad
  FROM deliveries d LEFT JOIN deliveries e ON e.datasetKey = d.datasetKey AND (e.y, e.m) < (d.y, d.m) GROUP BY ALL),
scored AS (
  SELECT *, (bad + pbad) / (n + pn) AS p,
    CASE WHEN p > 0 AND p < 1 THEN round((bad / n - pbad / pn) / sqrt(p * (1 - p) * (1 / n + 1 / pn)), 4) END AS z
  FROM past)
SELECT datasetKey, y, m, n AS total, CAST(bad AS BIGINT) AS invalidas, z, coalesce(z > 2.0, false) AS held FROM scored"""

SPIKE_DRIVERS_SQL = "WITH " + VALIDATED_SQL + """,
dated_valid AS (SELECT * FROM valid_ym WHERE y IS NOT NULL AND m IS NOT NULL),
series AS (SELECT y, m, count(*) AS total FROM dated_valid GROUP BY ALL),
peaks AS (
  SELECT y, m FROM series
  WHERE total >= (SELECT avg(total) + 2 * stddev_samp(total) FROM series)),
named AS (
  SELECT y, m, 'dataset' AS dimension, datasetKey AS value FROM dated_valid
  UNION ALL SELECT y, m, 'region', stateProvince FROM dated_valid
  UNION ALL SELECT y, m, 'entity', scientificName FROM dated_valid
  UNION ALL SELECT y, m, 'date_shape', CASE
    WHEN contains(trim(eventDate), '/') AND regexp_matches(trim(eventDate), '^[0-9]{4}-') THEN 'range'
    WHEN contains(trim(eventDate), '/') THEN 'slashed'
    WHEN regexp_matches(trim(eventDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T.') THEN 'iso_datetime'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}-[0-9]{2}') THEN 'iso_month'
    WHEN regexp_full_match(trim(eventDate), '[0-9]{4}') THEN 'iso_year'
    ELSE 'other' END FROM dated_valid),
usual AS (SELECT dimension, value, count(*) AS everywhere, (SELECT count(*) FROM series) AS months FROM named GROUP BY ALL),
here AS (SELECT y, m, dimension, value, count(*) AS records FROM named JOIN peaks USING (y, m) GROUP BY ALL),
ranked AS (
  SELECT *, records * months - everywhere AS lift,
    CAST(row_number() OVER (PARTITION BY y, m, dimension ORDER BY records * months - everywhere DESC, value) AS INTEGER) AS rank
  FROM here JOIN usual USING (dimension, value))
SELECT y, m, dimension, rank, value, records, everywhere / months AS usual, lift / months AS excess
FROM ranked WHERE lift > 0 AND rank <= 10"""

SURVEY_COMPLETENESS_SQL = CLEAN_SQL + """,
seen AS (
  SELECT DISTINCT province_code, accepted_key, event_date FROM clean
  WHERE province_code IS NOT NULL AND taxonRank = 'SPECIES' AND event_date IS NOT NULL AND length(event_date_raw) = 10),
days AS (SELECT province_code, count(DISTINCT event_date) AS survey_days FROM seen GROUP BY 1),
found AS (
  SELECT province_code, count(*) AS species, count(*) FILTER (WHERE n = 1) AS once, count(*) FILTER (WHERE n = 2) AS twice
  FROM (SELECT province_code, accepted_key, count(*) AS n FROM seen GROUP BY ALL) GROUP BY 1),
estimated AS (
  SELECT *, species + (survey_days - 1) / survey_days * once * (once - 1) / (2 * (twice + 1)) AS e FROM days JOIN found USING (province_code))
SELECT province_code, survey_days, species, once, twice, round(e, 4) AS estimated_species, round(species / e * 100, 4) AS completeness_pct
FROM estimated"""
