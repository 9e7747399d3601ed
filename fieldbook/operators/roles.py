"""Column roles.

Exports name the same data differently: a region may be ``stateProvince``,
``province`` or ``provincia``.  A role is resolved once per table, choosing the
first candidate present (case-sensitive), never per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted column names per role, in priority order.
REGION_CANDIDATES = ("stateProvince", "province", "provincia")
ENTITY_CANDIDATES = ("scientificName", "species", "taxon")
DATE_CANDIDATES = ("eventDate", "date", "fecha")
RECORD_ID_CANDIDATES = ("recordKey", "id")

COUNTRY_COLUMN = "countryCode"
LATITUDE_COLUMN = "decimalLatitude"
LONGITUDE_COLUMN = "decimalLongitude"


def pick_column(columns, candidates) -> str | None:
    """First candidate present among ``columns``, or None."""
    present = set(columns)
    for name in candidates:
        if name in present:
            return name
    return None


def require_column(columns, candidates) -> str:
    """First candidate present, or ValueError naming the candidates."""
    found = pick_column(columns, candidates)
    if found is None:
        raise ValueError(f"none of the columns {list(candidates)} is present")
    return found


@dataclass(frozen=True)
class Roles:
    """Column names that play each role in one table."""

    region: str
    entity: str
    date: str
    country: str | None = None
    latitude: str | None = None
    longitude: str | None = None

    @classmethod
    def resolve(cls, df: DataFrame) -> "Roles":
        cols = df.columns
        return cls(
            region=require_column(cols, REGION_CANDIDATES),
            entity=require_column(cols, ENTITY_CANDIDATES),
            date=require_column(cols, DATE_CANDIDATES),
            country=COUNTRY_COLUMN if COUNTRY_COLUMN in cols else None,
            latitude=LATITUDE_COLUMN if LATITUDE_COLUMN in cols else None,
            longitude=LONGITUDE_COLUMN if LONGITUDE_COLUMN in cols else None,
        )

    @property
    def has_coords(self) -> bool:
        return self.latitude is not None and self.longitude is not None


def project_roles(df: DataFrame, source: str | None = None) -> DataFrame:
    """One shape for any export: region, entity, date_text and the optional columns.

    Optional columns the table lacks come out as typed NULLs, so projections of
    different exports can be stacked with ``unionByName``.
    """
    roles = Roles.resolve(df)

    def optional(name, dtype):
        return F.col(name) if name in df.columns else F.lit(None).cast(dtype)

    cols = [
        F.col(roles.region).cast("string").alias("region"),
        F.col(roles.entity).cast("string").alias("entity"),
        F.col(roles.date).cast("string").alias("date_text"),
        optional(COUNTRY_COLUMN, "string").cast("string").alias("countryCode"),
        optional(LATITUDE_COLUMN, "double").cast("double").alias("decimalLatitude"),
        optional(LONGITUDE_COLUMN, "double").cast("double").alias("decimalLongitude"),
    ]
    if source is not None:
        cols.insert(0, F.lit(source).alias("source"))
    return df.select(*cols)
