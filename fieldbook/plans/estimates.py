"""Jobs answering with approximate aggregates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import approx as A
from fieldbook.operators import quality as Q
from fieldbook.plans.quality import valid_records
from fieldbook.plans.reports import mapped_valid_cells
from fieldbook.sources.tables import read_table


def approx_distinct_entities_per_region(spark: SparkSession, tables: str) -> DataFrame:
    rows = valid_records(spark, tables).withColumnRenamed("stateProvince", "region")
    return A.approx_distinct(rows, ["region"], "scientificName")


def approx_distinct_entities_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_distinct(mapped_valid_cells(spark, tables), ["cell_lat", "cell_lon"], "scientificName")


def approx_top_entities(spark: SparkSession, tables: str, phi: float = 0.01) -> DataFrame:
    return A.frequent_items(valid_records(spark, tables), "scientificName", phi)


def approx_uncertainty_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    u = F.col("coordinateUncertaintyInMeters")
    rows = (
        valid_records(spark, tables)
        .where(u.isNotNull() & ~F.isnan(u) & (u >= 0))
        .withColumnRenamed("stateProvince", "region")
    )
    return A.quantiles(rows, ["region"], "coordinateUncertaintyInMeters")


def sampled_invalid_rate(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    rows = read_table(spark, tables, "occurrence").select("*", "_metadata.file_name", "_metadata.row_index")
    return A.sampled_invalid_rate(Q.validate(rows), ["file_name", "row_index"], fraction, seed)
