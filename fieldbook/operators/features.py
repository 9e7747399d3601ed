"""Per-record features for learning curators' verdicts.

One row per recordKey, built from the record's own rows and the province list
only: column expressions over its current version, plus counts over all its
versions.  Nothing reads a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import date_shape
from fieldbook.functions.geo import coordinate_problem
from fieldbook.operators import quality as Q
from fieldbook.operators import versions as V
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.names import region_mapping
from fieldbook.sources.workspace import stable

REASONS = (Q.MISSING_REGION, Q.MISSING_ENTITY, Q.NOT_EC, Q.MISSING_COORDS)
PROBLEMS = ("missing", "nan", "out_of_range", "zero")
SHAPES = ("missing", "range", "slashed", "iso_datetime", "iso_date", "iso_month", "iso_year", "other")

NUMERIC_FEATURES = (
    ["invalid", "null_reason"]
    + [f"reason_{r.lower()}" for r in REASONS]
    + [f"coord_{p}" for p in PROBLEMS]
    + [f"shape_{s}" for s in SHAPES]
    + [
        "undated",
        "outside_province",
        "unknown_province",
        "uncertainty_missing",
        "uncertainty_negative",
        "log_uncertainty",
        "unmatched_name",
        "rank_genus",
        "issue_count",
        "versions",
        "repeats",
    ]
)


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def record_features(occ: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per recordKey: numeric features, the issue list and basisOfRecord."""
    # Written once, as both the province mapping and the features read it.
    cur = stable(Q.validate(V.current_versions(occ, repeats=True)))
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    unc = F.col("coordinateUncertaintyInMeters")

    boxes = provinces.select("province_code", "min_lat", "max_lat", "min_lon", "max_lon")
    regions = join_dimension(region_mapping(cur, provinces), boxes, "province_code")
    placed = join_dimension(cur, regions, "stateProvince")
    outside = F.col("province_code").isNotNull() & (
        ~lat.between(F.col("min_lat"), F.col("max_lat")) | ~lon.between(F.col("min_lon"), F.col("max_lon"))
    )

    reason = F.col("invalid_reason")
    cols = {
        "invalid": _flag(~F.col("is_valid")),
        "null_reason": _flag(~F.col("is_valid") & reason.isNull()),
        **{f"reason_{r.lower()}": _flag(reason == r) for r in REASONS},
        **{f"coord_{p}": _flag(F.col("_problem") == p) for p in PROBLEMS},
        **{f"shape_{s}": _flag(F.col("_shape") == s) for s in SHAPES},
        "undated": _flag(F.col("event_date").isNull()),
        "outside_province": _flag(outside),
        "unknown_province": _flag(F.col("province_code").isNull()),
        "uncertainty_missing": _flag(unc.isNull() | F.isnan(unc)),
        "uncertainty_negative": _flag(unc < 0),
        "log_uncertainty": F.log1p(F.greatest(F.coalesce(F.nanvl(unc, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))),
        "unmatched_name": _flag(F.col("taxonKey").isNull()),
        "rank_genus": _flag(F.col("taxonRank") == "GENUS"),
        "issue_count": F.size("issue").cast("double"),
    }
    described = placed.withColumns(
        {"_problem": coordinate_problem(lat, lon), "_shape": date_shape(F.col("eventDate"))}
    ).withColumns(cols)
    return described.select(
        V.KEY, *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], "issue", "basisOfRecord"
    )


def verdict_labels(flags: DataFrame) -> DataFrame:
    """1 for records any curator marked faulty (verdict other than 'ok'), else 0."""
    return flags.groupBy(V.KEY).agg(F.max(_flag(F.col("verdict") != "ok")).alias("label"))
