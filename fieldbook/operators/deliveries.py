"""Holding back monthly deliveries that are much worse than their dataset's history.

A delivery is what one dataset had interpreted in one calendar month.  Its
share of invalid rows is compared with that of all the dataset's earlier rows
by the usual test for two shares, so a small delivery needs a larger jump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import utc_date
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.quality import validate
from fieldbook.operators.versions import ORDER
from fieldbook.sources.snapshots import current_parts, new_folder, publish
from fieldbook.sources.workspace import reuse

MAX_Z = 2.0
DELIVERY = ["datasetKey", "y", "m"]


def with_delivery_month(occ: DataFrame) -> DataFrame:
    """Append the year and month (UTC) in which each row was interpreted."""
    day = utc_date(F.col(ORDER))
    return occ.withColumns({"y": F.year(day), "m": F.month(day)})


def judge_deliveries(occ: DataFrame, max_z: float = MAX_Z) -> DataFrame:
    """Rows, invalid rows, ``z`` and ``held`` per delivery.

    ``z`` is null, and the delivery accepted, if the dataset has no earlier
    rows or if all its rows so far are alike.  Held deliveries stay part of
    the history.  The window sees one row per delivery.
    """
    counts = (
        with_delivery_month(validate(occ))
        .groupBy(*DELIVERY)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.col("is_valid")).alias("invalidas"))
    )
    earlier = Window.partitionBy("datasetKey").orderBy("y", "m").rowsBetween(Window.unboundedPreceding, -1)
    past = counts.withColumns({"past": F.sum("total").over(earlier), "past_invalid": F.sum("invalidas").over(earlier)})
    now, before = F.col("total"), F.col("past")
    share = (F.col("invalidas") + F.col("past_invalid")) / (now + before)
    jump = F.col("invalidas") / now - F.col("past_invalid") / before
    z = F.when((share > 0) & (share < 1), F.round(jump / F.sqrt(share * (1 - share) * (1 / now + 1 / before)), 4))
    return past.select(*DELIVERY, "total", "invalidas", z.alias("z")).withColumn("held", F.coalesce(F.col("z") > max_z, F.lit(False)))


def gate_deliveries(occ: DataFrame, table: str, max_z: float = MAX_Z) -> DataFrame:
    """Write the rows of accepted deliveries and those to review; returns the verdicts.

    Both sides of ``table`` become visible together.
    """
    verdicts = reuse(judge_deliveries(occ, max_z))
    judged = join_dimension(with_delivery_month(occ), verdicts.select(*DELIVERY, "held"), DELIVERY)
    side = F.when(F.col("held"), F.lit("review")).otherwise(F.lit("accepted"))
    target = new_folder(table)
    judged.select(*occ.columns, side.alias("side")).write.partitionBy("side").parquet(target)
    publish(occ.sparkSession, table, {name: target for name in ("accepted", "review")})
    return verdicts


def read_deliveries(spark, table: str, side: str, schema) -> DataFrame:
    """The ``accepted`` or ``review`` rows of a gated table, whose columns are ``schema``."""
    rows = spark.read.schema(f"{schema.toDDL()}, side string").parquet(current_parts(spark, table)[side])
    return rows.where(F.col("side") == side).drop("side")
