"""The five reports, cut from one table of counts.

The counts have one row per region, entity or month and validity, not per
record, so they stay small whatever the number of records.  A job that keeps
them current has current reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.ratios import percentage
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.operators.roles import Roles

REPORT_NAMES = (
    "01_total_por_region",
    "02_top10_entidades",
    "03_pct_invalidas_por_region",
    "04_conteo_mensual",
    "05_spikes_mensuales",
)

#: What the reports need to know of a record.
COUNTED = ("region", "entity", "y", "m", "is_valid")


def with_counted(validated_rows: DataFrame, roles: Roles) -> DataFrame:
    """Set the ``COUNTED`` columns of validated rows."""
    return TS.with_year_month(validated_rows).withColumns(
        {"region": R.region_bucket(F.col(roles.region)), "entity": F.col(roles.entity)}
    )


def report_counts(rows: DataFrame, n: Column | None = None) -> DataFrame:
    """``n`` (by default the number of rows) per region, entity and month, each with validity.

    ``rows`` has the ``COUNTED`` columns.  One shuffle serves all groupings.
    """
    return rows.groupingSets([["region", "is_valid"], ["entity", "is_valid"], ["y", "m", "is_valid"]], *COUNTED).agg(
        (F.count(F.lit(1)) if n is None else n).alias("n"), F.grouping_id().alias("gid")
    )


def reports_from_counts(counts: DataFrame, k: float = TS.DEFAULT_K, top_n: int = 10) -> dict[str, DataFrame]:
    """The five reports by name; ``counts``, which each of them reads, should be stored."""
    # grouping_id bits follow (region, entity, y, m, is_valid): 1 marks an absent column.
    by_region = counts.where(F.col("gid") == 0b01110)
    by_entity = counts.where(F.col("gid") == 0b10110)
    by_month = counts.where(F.col("gid") == 0b11000)

    region_totals = (
        by_region.where(F.col("is_valid"))
        .select("region", F.col("n").alias("total_registros"))
        .orderBy(F.desc("total_registros"), F.asc("region"))
    )
    top = (
        by_entity.where(F.col("is_valid"))
        .select(F.col("entity").alias("entidad"), F.col("n").alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("entidad"))
        .limit(top_n)
    )
    rate = (
        by_region.groupBy("region")
        .agg(
            F.sum("n").cast("bigint").alias("total"),
            F.sum(F.when(~F.col("is_valid"), F.col("n")).otherwise(0)).cast("bigint").alias("invalidas"),
        )
        .withColumn("pct_invalidas", percentage(F.col("invalidas"), F.col("total")))
        .orderBy(F.desc("pct_invalidas"), F.asc("region"))
    )
    series = by_month.where(F.col("is_valid") & TS.has_month(by_month)).select("y", "m", F.col("n").alias("total"))
    monthly = series.orderBy("y", "m")
    spikes = TS.spikes(series, k).select("y", "m", "total").orderBy(F.desc("total"), F.asc("y"), F.asc("m"))
    return dict(zip(REPORT_NAMES, [region_totals, top, rate, monthly, spikes]))
