"""Work folders for jobs that write files.

Jobs that write intermediate or output files need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; the session
is asked for it, and each run takes a fresh sub-folder of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stable(df):
    """Cut the lineage of an intermediate result by writing it to the shared folder.

    A lost executor then neither forces recomputation from the start nor
    changes how the rows are laid out.
    """
    return df.checkpoint(eager=True)


def reuse(df):
    """Keep a small intermediate result that a plan reads more than once.

    Persisted in memory and on disk: the second reader takes the stored
    rows instead of recomputing them from a large input.  Iterative
    algorithms, whose lineage grows every round, use :func:`stable` instead.
    """
    from pyspark import StorageLevel

    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.count()
    return held
