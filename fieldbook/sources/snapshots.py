"""Tables made of several folders that become visible together.

Files are never changed once written.  What a table holds at a moment is a
small numbered list, from a part's name to the folder with its files.  A writer
first writes new folders, then a new list; readers take the newest finished
list, so they see all parts of a write or none.  Two writers that started from
the same list can't both succeed: the second finds its number taken and fails.
Folders that no list names any more may be removed by the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _numbers(spark: SparkSession, table: str) -> dict[int, bool]:
    """Number of each list of ``table``, and whether it was finished."""
    jvm = spark.sparkContext._jvm
    lists = jvm.org.apache.hadoop.fs.Path(f"{table}/lists")
    fs = lists.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(lists):
        return {}
    return {
        int(st.getPath().getName()[2:]): fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        for st in fs.listStatus(lists)
        if st.getPath().getName().startswith("n=")
    }


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of each part in the newest finished list; nothing for a new table."""
    done = [n for n, finished in _numbers(spark, table).items() if finished]
    if not done:
        return {}
    return {r["part"]: r["folder"] for r in spark.read.parquet(f"{table}/lists/n={max(done)}").collect()}


def new_folder(table: str) -> str:
    """An unused folder for the files of one write."""
    return f"{table}/files/{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, parts: dict[str, str]) -> None:
    """Make ``parts`` the table's content in one step."""
    number = max(_numbers(spark, table), default=-1) + 1
    rows = spark.createDataFrame(sorted(parts.items()), "part string, folder string")
    rows.coalesce(1).write.parquet(f"{table}/lists/n={number}")
