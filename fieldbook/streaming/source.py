"""Occurrence records as a stream of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_glob(folder: str, name: str) -> str:
    """A path the file stream source accepts for table ``name`` in ``folder``.

    The source lists directories; a table stored as one file is addressed by
    a glob that matches exactly that file, and a table stored as a folder of
    part files by the folder itself.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` in arrival (file) order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
