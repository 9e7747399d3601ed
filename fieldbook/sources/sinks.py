"""Report sinks: CSV with a header, or Parquet with a chosen codec."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

SUPPORTED_OUTPUT_FORMATS = ("csv", "parquet")
PARQUET_CODECS = ("none", "uncompressed", "snappy", "gzip", "zstd", "lz4")


def check_output_format(fmt: str) -> str:
    """Normalise the output format name; unknown formats raise before any write."""
    name = (fmt or "").strip().lower()
    if name not in SUPPORTED_OUTPUT_FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; expected one of {SUPPORTED_OUTPUT_FORMATS}")
    return name


def write_report(
    df: DataFrame,
    base: str,
    name: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    codec: str = "snappy",
    single_file: bool = False,
) -> str:
    """Write ``df`` to ``base/name`` and return that path.

    CSV files always carry a header line.  ``single_file`` funnels a CSV
    through one task into one part file, which suits small reports only; it
    has no effect on Parquet.
    """
    fmt = check_output_format(fmt)
    path = os.path.join(base, name)
    if fmt == "csv":
        out = df.coalesce(1) if single_file else df
        out.write.mode(mode).option("header", "true").csv(path)
    else:
        if codec not in PARQUET_CODECS:
            raise ValueError(f"unsupported parquet codec {codec!r}")
        df.write.mode(mode).option("compression", codec).parquet(path)
    return path


def read_report(spark, path: str, fmt: str = "csv", schema=None) -> DataFrame:
    """Read back a report written by :func:`write_report`."""
    fmt = check_output_format(fmt)
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("multiLine", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)
