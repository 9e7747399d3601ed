"""Reports per publishing dataset.

Occurrence rows are aggregated per datasetKey first; the dataset titles are
joined afterwards, so the join sees one row per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import utc_date
from fieldbook.functions.ratios import percentage
from fieldbook.operators import quality as Q
from fieldbook.operators.joins import join_dimension


def with_titles(per_dataset: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach each dataset's title; NULL for keys the catalogue lacks."""
    return join_dimension(per_dataset, datasets.select("datasetKey", "title"), "datasetKey")


def basis_of_record_mix(occ: DataFrame, datasets: DataFrame) -> DataFrame:
    """Records per (dataset, basisOfRecord) and their share of the dataset."""
    counts = occ.groupBy("datasetKey", "basisOfRecord").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("datasetKey")
    shares = counts.withColumn("share", F.col("records") / F.sum("records").over(w))
    return with_titles(shares, datasets).select(
        "datasetKey", "basisOfRecord", "title", "records", "share"
    )


def invalid_rate_by_dataset(annotated: DataFrame, datasets: DataFrame) -> DataFrame:
    """Total, invalid and invalid percentage per dataset, with its title."""
    agg = annotated.groupBy("datasetKey").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("is_valid")).alias("invalidas")
    )
    rate = agg.withColumn("pct_invalidas", percentage(F.col("invalidas"), F.col("total")))
    return with_titles(rate, datasets).select(
        "datasetKey", "title", "total", "invalidas", "pct_invalidas"
    )


def quality_scorecard(annotated_ym: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: valid rows, rows failing for each reason, and valid undated rows."""
    invalid = ~F.col("is_valid")
    reason = F.col("invalid_reason")
    agg = annotated_ym.groupBy("datasetKey").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(invalid & (reason == Q.MISSING_REGION)).alias("missing_region"),
        F.count_if(invalid & (reason == Q.MISSING_ENTITY)).alias("missing_entity"),
        F.count_if(invalid & (reason == Q.NOT_EC)).alias("not_ec"),
        F.count_if(invalid & (reason == Q.MISSING_COORDS)).alias("missing_coords"),
        F.count_if(invalid & reason.isNull()).alias("null_country_only"),
        F.count_if(F.col("is_valid") & F.col("y").isNull()).alias("undated_valid"),
    )
    return with_titles(agg, datasets).select(
        "datasetKey",
        "title",
        "total",
        "valid",
        "missing_region",
        "missing_entity",
        "not_ec",
        "missing_coords",
        "null_country_only",
        "undated_valid",
    )


def publication_lag(valid: DataFrame) -> DataFrame:
    """Days from event date to the UTC date of interpretation, per dataset."""
    lag = F.datediff(utc_date(F.col("lastInterpreted")), F.col("event_date"))
    return (
        valid.where(F.col("event_date").isNotNull())
        .withColumn("lag", lag)
        .groupBy("datasetKey")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("lag").cast("int").alias("min_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
            F.avg("lag").alias("avg_lag_days"),
        )
    )


def issue_flag_counts(occ: DataFrame) -> DataFrame:
    """Rows carrying each issue flag, and distinct datasets among them.

    Flags are de-duplicated within a row before exploding; distinct datasets
    are counted in two aggregation levels, so a common flag never gathers
    its rows in one task.
    """
    flags = occ.select("datasetKey", F.explode(F.array_distinct("issue")).alias("issue"))
    per_dataset = flags.groupBy("issue", "datasetKey").agg(F.count(F.lit(1)).alias("n"))
    return per_dataset.groupBy("issue").agg(
        F.sum("n").cast("bigint").alias("records"), F.count("datasetKey").alias("datasets")
    )


def completeness(occ: DataFrame, key: str = "datasetKey") -> DataFrame:
    """Per dataset and column: rows, missing values and their share.

    Missing means NULL, blank text, NaN, or an empty list.  One wide
    aggregate counts every column per dataset; only its small result is
    turned into one row per (dataset, column).
    """
    from pyspark.sql import types as T

    def missing(field):
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return c.isNull() | (F.trim(c) == "")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        if isinstance(field.dataType, T.ArrayType):
            return c.isNull() | (F.size(c) == 0)
        return c.isNull()

    fields = [f for f in occ.schema.fields if f.name != key]
    wide = occ.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)]
    )
    return wide.select(key, "rows", F.inline(pairs)).withColumn(
        "share", F.col("missing") / F.col("rows")
    )


def growth(occ: DataFrame) -> DataFrame:
    """Per dataset and month: records first seen, records interpreted again, and the running total.

    A record is a (datasetKey, recordKey) pair, first seen at its smallest
    ``lastInterpreted``.  Rows are first reduced to one per record and month,
    so a record with very many versions never fills a window.
    """
    day = utc_date(F.col("lastInterpreted"))
    monthly = occ.groupBy("datasetKey", "recordKey", F.year(day).alias("y"), F.month(day).alias("m")).agg(
        F.min("lastInterpreted").alias("first"), F.max("lastInterpreted").alias("last")
    )
    seen = F.min("first").over(Window.partitionBy("datasetKey", "recordKey"))
    counts = (
        monthly.withColumn("seen", seen)
        .groupBy("datasetKey", "y", "m")
        .agg(
            F.count_if(F.col("first") == F.col("seen")).alias("new_records"),
            F.count_if(F.col("last") > F.col("seen")).alias("reinterpreted"),
        )
    )
    so_far = Window.partitionBy("datasetKey").orderBy("y", "m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("total_records", F.sum("new_records").over(so_far))
