"""Merging exports into published tables.

Two jobs end here: the analysis-ready table of current records, and the merge
of a partner's export into the project's own observations.  Both resolve
written regions and taxa the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.joins import join_dimension
from fieldbook.operators.names import region_mapping, taxon_name_match
from fieldbook.operators.quality import validate
from fieldbook.operators.roles import Roles
from fieldbook.operators.taxonomy import resolve_synonyms
from fieldbook.operators.versions import KEY, ORDER, fingerprint
from fieldbook.sources.snapshots import current_parts, new_folder, publish
from fieldbook.sources.workspace import reuse, stable

CONFLICT = "CONFLICT"

PUBLISHED = (
    "recordKey long, datasetKey string, lastInterpreted timestamp, event_date date, province_code string, "
    "accepted_key long, canonicalName string, decimalLatitude double, decimalLongitude double"
)
MERGED = "record_id long, province_code string, accepted_key long, event_day date, known_as long, outcome string"


def newest_rows(occ: DataFrame, columns: list[str], roles: Roles) -> DataFrame:
    """Each recordKey's newest row, validated, and whether different rows tie for it (``conflict``).

    The greatest and smallest fingerprint at the newest time differ exactly if
    different rows stand there, so one partial aggregate finds both.
    """
    fp = fingerprint(occ)
    kept = F.struct(*[c for c in columns if c != KEY])
    # Validated first, as the outcome takes less room in the shuffle than the columns it comes from.
    newest = validate(occ, roles=roles).select(KEY, kept.alias("row"), F.struct(ORDER, fp.alias("fp")).alias("high"), F.struct(ORDER, F.bitwise_not(fp).alias("fp")).alias("low"))
    return (
        newest.groupBy(KEY)
        .agg(F.max_by("row", "high").alias("row"), F.max("high").alias("high"), F.max("low").alias("low"))
        .select(KEY, "row.*", (F.col("high.fp") != F.bitwise_not("low.fp")).alias("conflict"))
    )


def with_province(rows: DataFrame, provinces: DataFrame, region: str) -> DataFrame:
    """Append ``province_code`` of the written region, null if unknown."""
    return join_dimension(rows, region_mapping(rows, provinces, region).drop("name"), region)


def accepted_names(taxa: DataFrame) -> DataFrame:
    """(taxonKey, accepted_key, canonicalName of the accepted taxon) for taxa that resolve."""
    names = taxa.select(F.col("taxonKey").alias("accepted_key"), "canonicalName")
    return resolve_synonyms(taxa).where("accepted_key IS NOT NULL").select("taxonKey", "accepted_key").join(names, "accepted_key")


def current_records(occ: DataFrame, taxa: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each record's current row with its date, province and accepted taxon.

    ``side`` is published for valid rows and quarantine, with a ``reason``, for
    the others.
    """
    roles = Roles.resolve(occ)
    columns = [KEY, "datasetKey", ORDER, "taxonKey", roles.region, roles.latitude, roles.longitude]
    current = stable(newest_rows(occ, [*columns, "event_date", "event_date_raw", "is_valid", "invalid_reason"], roles))
    out = F.col("conflict") | ~F.col("is_valid")
    placed = join_dimension(with_province(current, provinces, roles.region), accepted_names(taxa), "taxonKey")
    return placed.select(
        KEY, "datasetKey", ORDER, "event_date", "province_code", "accepted_key", "canonicalName", roles.latitude, roles.longitude,
        F.when(F.col("conflict"), F.lit(CONFLICT)).otherwise(F.col("invalid_reason")).alias("reason"),
        F.when(out, F.lit("quarantine")).otherwise(F.lit("published")).alias("side"),
        "event_date_raw",
    )


def clean_records(occ: DataFrame, taxa: DataFrame, provinces: DataFrame) -> DataFrame:
    """The published side of :func:`current_records`, with the date text in ``event_date_raw``."""
    return current_records(occ, taxa, provinces).where("side = 'published'").drop("side", "reason")


def publish_current(occ: DataFrame, taxa: DataFrame, provinces: DataFrame, table: str) -> None:
    """Publish valid current records in ``table`` and quarantine the others with a reason.

    All rows are written in one pass, and both sides become visible together.
    """
    target = new_folder(table)
    current_records(occ, taxa, provinces).drop("event_date_raw").write.partitionBy("side").parquet(target)
    publish(occ.sparkSession, table, {side: target for side in ("published", "quarantine")})


def read_side(spark, table: str, side: str) -> DataFrame:
    """The ``published`` or ``quarantine`` side of a table written by :func:`publish_current`."""
    columns = PUBLISHED + (", reason string" if side == "quarantine" else "")
    return spark.read.schema(f"{columns}, side string").parquet(current_parts(spark, table)[side]).where(F.col("side") == side).drop("side")


def exact_day(date_text: str = "event_date_raw") -> Column:
    """The event date where the text names a full day, else null."""
    return F.when(F.length(date_text) == 10, F.col("event_date"))


def observations(occ: DataFrame, taxa: DataFrame, provinces: DataFrame) -> DataFrame:
    """The smallest recordKey of each (province_code, event_day, accepted_key) among valid rows."""
    region = Roles.resolve(occ).region
    valid = validate(occ).where("is_valid AND taxonKey IS NOT NULL").withColumn("event_day", exact_day()).where("event_day IS NOT NULL")
    written = reuse(valid.groupBy(region, "event_day", "taxonKey").agg(F.min(KEY).alias(KEY)))
    placed = join_dimension(with_province(written, provinces, region), accepted_names(taxa), "taxonKey", "inner")
    return placed.where("province_code IS NOT NULL").groupBy("province_code", "event_day", "accepted_key").agg(F.min(KEY).alias("known_as"))


def partner_rows(partner: DataFrame) -> DataFrame:
    """One validated row per ``record_id``, of which repeats are copies."""
    roles = Roles.resolve(partner)
    columns = [c for c in (roles.region, roles.entity, roles.date, roles.country, roles.latitude, roles.longitude) if c]
    single = partner.groupBy("record_id").agg(F.min(F.struct(*columns)).alias("row")).select("record_id", "row.*")
    return stable(validate(single).withColumn("event_day", exact_day()))


def written_taxa(rows: DataFrame, taxa: DataFrame, entity: str) -> DataFrame:
    """(entity as written, accepted_key) for each name in ``rows`` that the backbone knows."""
    names = taxon_name_match(rows.select(F.col(entity).alias("scientificName")), taxa)
    known = names.select(F.col("raw_name").alias(entity), F.col("taxon_key").alias("taxonKey"))
    return join_dimension(known, accepted_names(taxa), "taxonKey", "inner").select(entity, "accepted_key")


def match_partner(partner: DataFrame, occ: DataFrame, taxa: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per partner record: its province, taxon and day, and the observation it repeats.

    ``outcome`` is invalid, known or new.
    """
    roles = Roles.resolve(partner)
    rows = partner_rows(partner)
    placed = join_dimension(with_province(rows, provinces, roles.region), written_taxa(rows, taxa, roles.entity), roles.entity, derived=True)
    matched = placed.join(observations(occ, taxa, provinces), ["province_code", "event_day", "accepted_key"], "left")
    known = F.when(F.col("is_valid"), F.col("known_as"))
    outcome = F.when(~F.col("is_valid"), F.lit("invalid")).when(F.col("known_as").isNotNull(), F.lit("known")).otherwise(F.lit("new"))
    return matched.select("record_id", "province_code", "accepted_key", "event_day", known.alias("known_as"), outcome.alias("outcome"))


def merge_partner(matched: DataFrame, table: str) -> int:
    """Add the records of ``matched`` that ``table`` lacks; returns how many were added.

    New and known records go to the merged side, invalid ones to quarantine.
    Each merge adds files and leaves earlier ones as they are, so merging an
    export again adds nothing.
    """
    spark = matched.sparkSession
    parts = current_parts(spark, table)
    fresh = matched
    if parts:
        held = spark.read.schema(MERGED).parquet(*parts.values()).select("record_id")
        fresh = matched.join(held, "record_id", "left_anti")
    target = new_folder(table)
    fresh.withColumn("side", F.when(F.col("outcome") == "invalid", F.lit("quarantine")).otherwise(F.lit("merged"))).write.partitionBy(
        "side"
    ).parquet(target)
    added = spark.read.schema(MERGED).parquet(target).count()
    if added or not parts:
        publish(spark, table, parts | {f"merge-{len(parts)}": target})
    return added


def read_merged(spark, table: str) -> DataFrame:
    """Every record that merges have added, with its outcome at that time."""
    return spark.read.schema(MERGED).parquet(*current_parts(spark, table).values()).drop("side")
