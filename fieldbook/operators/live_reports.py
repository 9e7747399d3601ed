"""The five reports over current records, kept current as records arrive.

A correction replaces its record's earlier version in every figure.  The table
therefore keeps, for each recordKey, the little that the reports need of its
newest version.  A merge compares the records of the buckets it touches before
and after, and adds the difference to the stored counts, so no figure is ever
counted anew from all records.

Records, counts and reports of a merge become visible together.  Merging the
same rows again finds no difference, which makes a replayed batch harmless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import quality as Q
from fieldbook.operators import timeseries as TS
from fieldbook.operators.report_counts import COUNTED, report_counts, reports_from_counts, with_counted
from fieldbook.operators.roles import Roles
from fieldbook.operators.versions import KEY, ORDER, bucket, fingerprint
from fieldbook.sources.snapshots import current_parts, new_folder, publish
from fieldbook.sources.workspace import stable

COUNTS = "region string, entity string, y int, m int, is_valid boolean, n long, gid long"
REPORTS = "dataset string, label string, y int, m int, total long, invalidas long, pct_invalidas double"


def newest(rows: DataFrame) -> DataFrame:
    """Each recordKey's newest version.

    ``low`` and ``high`` are the smallest and greatest fingerprint at its
    newest time.  They differ exactly if different rows tie there, and they can
    be merged in any order, with repeats, to the same result.
    """
    top = F.max(F.struct(ORDER, "high", *COUNTED)).alias("top")
    bottom = F.max(F.struct(ORDER, F.bitwise_not("low").alias("low"))).alias("bottom")
    return rows.groupBy(KEY).agg(top, bottom).select(
        KEY, f"top.{ORDER}", F.bitwise_not("bottom.low").alias("low"), "top.high", *[f"top.{c}" for c in COUNTED]
    )


def _versions(occ: DataFrame) -> DataFrame:
    roles = Roles.resolve(occ)
    prints = {"low": fingerprint(occ), "high": fingerprint(occ)}
    marked = Q.validate(occ, roles=roles).withColumns(prints)
    return with_counted(marked, roles).select(KEY, ORDER, "low", "high", *COUNTED)


def _listed(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table with the columns of ``REPORTS``."""
    names = {"region": "label", "entidad": "label", "total_registros": "total"}
    parts = [report.withColumnsRenamed(names).withColumn("dataset", F.lit(name)) for name, report in reports.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[part.split()[0] for part in REPORTS.split(", ")])


def merge_into_reports(
    spark: SparkSession, table: str, incoming: DataFrame, k: float = TS.DEFAULT_K, top_n: int = 10, buckets: int | None = None
) -> None:
    """Merge ``incoming`` occurrence rows into ``table`` and bring its reports up to date.

    Only the newest version of a recordKey counts, whenever it arrives.  While
    different rows tie for it, the recordKey counts nowhere.  Only buckets with
    incoming records are read and rewritten; their number is fixed by the first
    merge (by default the session's number of shuffle partitions).
    """
    parts = current_parts(spark, table)
    buckets = int(parts.get("buckets") or buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    fresh = stable(newest(_versions(incoming)))
    touched = [r[0] for r in fresh.select(bucket(buckets)).distinct().collect()]
    target = new_folder(table)

    def records(*folders: str) -> DataFrame:
        return spark.read.schema(fresh.schema).parquet(*folders).select(*fresh.columns)

    held = [parts[f"rows/{b}"] for b in touched if f"rows/{b}" in parts]
    merged = newest(records(*held).unionByName(fresh)) if held else fresh
    merged.withColumn("_bucket", bucket(buckets)).write.partitionBy("_bucket").parquet(f"{target}/rows")

    changes = records(f"{target}/rows").withColumn("change", F.lit(1))
    if held:
        changes = changes.unionByName(records(*held).withColumn("change", F.lit(-1)))
    counts = report_counts(changes.where("low = high"), F.sum("change"))
    if "counts" in parts:
        stored = spark.read.schema(COUNTS).parquet(parts["counts"])
        counts = counts.unionByName(stored).groupBy(*COUNTED, "gid").agg(F.sum("n").alias("n"))
    counts.where("n != 0").write.parquet(f"{target}/counts")

    reports = reports_from_counts(spark.read.schema(COUNTS).parquet(f"{target}/counts"), k, top_n)
    _listed(reports).coalesce(1).write.parquet(f"{target}/reports")
    parts |= {f"rows/{b}": f"{target}/rows/_bucket={b}" for b in touched}
    publish(spark, table, parts | {"buckets": str(buckets), "counts": f"{target}/counts", "reports": f"{target}/reports"})


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The reports as of the last finished merge; none before the first."""
    parts = current_parts(spark, table)
    return spark.read.schema(REPORTS).parquet(parts["reports"]) if parts else spark.createDataFrame([], REPORTS)
