"""Streaming jobs over occurrence records.

Each job reads files as they arrive, validates rows with the same column
expressions as the batch jobs and keeps a result table current after every
micro-batch.  Progress and operator state live in a checkpoint folder, so a
stopped job resumes where it stopped.  Late rows (older ``lastInterpreted``
than rows already seen) are counted like any other: nothing here drops data
by time, because event months lie years before arrival.

Results are written from ``foreachBatch`` into tables partitioned by batch
id with dynamic partition overwrite.  Replaying a batch after a failure
rewrites its own partition, which makes every sink idempotent and the whole
pipeline exactly-once.  Aggregates are small (one row per region or month),
so each batch writes their complete state as a snapshot; readers take the
latest snapshot.  The current-version table is large, so each batch is merged
into the stored table and rewrites only the buckets that hold its record ids.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators import live_reports as LR
from fieldbook.operators import quality as Q
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.operators import versions as V
from fieldbook.sources.workspace import fresh_dir

BATCH = "batch_id"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, then note that it is finished and what its columns are.

    The note tells an empty result from a missing one.
    """
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
    note = df.sparkSession.createDataFrame([(int(batch_id), df.schema.json())], f"{BATCH} long, columns string")
    note.coalesce(1).write.mode("overwrite").parquet(f"{path}-finished/n={int(batch_id)}")


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def written_rows(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """All rows of all batches in ``path``, and the number of the last finished batch."""
    last = spark.read.parquet(f"{path}-finished").orderBy(F.desc(BATCH)).first()
    columns = T.StructType.fromJson(json.loads(last["columns"]))
    return spark.read.schema(columns.add(BATCH, "long")).parquet(path), last[BATCH]


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the most recent batch snapshot in ``path``, which may have none."""
    table, last = written_rows(spark, path)
    return table.where(F.col(BATCH) == last).drop(BATCH)


def validate_stream(rows: DataFrame, out: str, available_now: bool = True):
    """Valid rows to ``out/valid``, invalid rows with their reason to ``out/quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(F.col("is_valid")), os.path.join(out, "valid"), batch_id)
        _write_batch(batch.where(~F.col("is_valid")), os.path.join(out, "quarantine"), batch_id)
        batch.unpersist()

    annotated = Q.validate(rows)
    return _run(annotated.writeStream.foreachBatch(sink), os.path.join(out, "_checkpoint"), available_now)


def snapshot_stream(aggregate: DataFrame, out: str, available_now: bool = True, on_batch=None):
    """Keep a complete-mode aggregate as per-batch snapshots in ``out/result``."""
    result = os.path.join(out, "result")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(sink)
    return _run(writer, os.path.join(out, "_checkpoint"), available_now)


def region_totals_aggregate(rows: DataFrame) -> DataFrame:
    valid = Q.validate(rows).where(F.col("is_valid"))
    return valid.groupBy(R.region_bucket(F.col("stateProvince")).alias("region")).agg(
        F.count(F.lit(1)).alias("total_registros")
    )


def invalid_rate_aggregate(rows: DataFrame) -> DataFrame:
    return (
        Q.validate(rows)
        .groupBy(R.region_bucket(F.col("stateProvince")).alias("region"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.col("is_valid")).alias("invalidas"))
    )


def monthly_aggregate(rows: DataFrame) -> DataFrame:
    valid = Q.validate(rows).where(F.col("is_valid"))
    return TS.month_groups(valid)


def spike_alert_stream(rows: DataFrame, out: str, k: float = TS.DEFAULT_K, available_now: bool = True):
    """Monthly counts, the current spike set, and an alert when a month enters it."""
    spikes_path = os.path.join(out, "spikes")
    alerts_path = os.path.join(out, "alerts")
    spark = rows.sparkSession

    def on_batch(series: DataFrame, batch_id: int) -> None:
        _write_batch(TS.monthly_spikes(series, k), spikes_path, batch_id)
        spikes, _ = written_rows(spark, spikes_path)
        fresh = spikes.where(F.col(BATCH) == batch_id).drop(BATCH)
        before = spikes.where(F.col(BATCH) == batch_id - 1).select("y", "m")
        entered = fresh.join(before, ["y", "m"], "left_anti")
        _write_batch(entered, alerts_path, batch_id)

    return snapshot_stream(monthly_aggregate(rows), out, available_now, on_batch)


def current_versions_stream(rows: DataFrame, out: str, available_now: bool = True):
    """Keep the latest version and the version count per recordKey in ``out/table``.

    Each batch is merged into the stored table, so the stream itself keeps no
    state but its position in the input.  Merging a replayed batch again
    changes nothing.
    """
    table = os.path.join(out, "table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.upsert_current(batch.sparkSession, table, batch)

    return _run(rows.writeStream.foreachBatch(sink), os.path.join(out, "_checkpoint"), available_now)


def read_current_versions(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The current table as of the last finished batch."""
    return V.read_current(spark, os.path.join(out, "table")).select(*columns, "versions")


def live_reports_stream(rows: DataFrame, out: str, k: float = TS.DEFAULT_K, available_now: bool = True):
    """Keep the five reports over current records in ``out/table``, up to date after every batch."""
    table = os.path.join(out, "table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        LR.merge_into_reports(batch.sparkSession, table, batch, k)

    return _run(rows.writeStream.foreachBatch(sink), os.path.join(out, "_checkpoint"), available_now)


def default_out(spark: SparkSession, label: str, out: str | None) -> str:
    return out or fresh_dir(spark, label)
