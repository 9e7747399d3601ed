"""Record versions: exact copies, republished versions and the current table.

A record id (recordKey) can be published several times: exact repeats of a
row, and corrected versions with a newer ``lastInterpreted``.  A version is
identified by a 64-bit fingerprint of all its columns, so versions of one id
can be counted with partial aggregation instead of gathering rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.sources.snapshots import current_parts, new_folder, publish

KEY = "recordKey"
ORDER = "lastInterpreted"


def fingerprint(df: DataFrame) -> Column:
    """64-bit hash of every column of a row; equal rows hash equally.

    Hashing skips nulls, so each column's null flag, and the length and null
    flags of lists, are hashed too.
    """
    parts = []
    for field in df.schema:
        c = F.col(f"`{field.name}`")
        parts += [c, c.isNull()]
        if isinstance(field.dataType, T.ArrayType):
            parts += [F.size(c), F.transform(c, lambda x: x.isNull())]
    return F.xxhash64(*parts)


def recency(columns: list[str], *first: str) -> Column:
    """Order of the versions of one recordKey: newest lastInterpreted wins.

    Different rows that tie on time are ordered by their remaining columns in
    table order (NULL lowest), so every run and every input order keeps the
    same row.  ``first`` names extra columns compared right after the time.
    """
    rest = [c for c in columns if c not in (KEY, ORDER)]
    return F.struct(ORDER, *first, *rest)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Grouping on every column treats NULL as equal to NULL and NaN as equal to
    NaN, and compares arrays element by element.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(KEY, ORDER, "copies")
    )


def latest_rows(df: DataFrame) -> DataFrame:
    """One row per recordKey: the version with the greatest lastInterpreted.

    The greatest row in recency order, which holds all columns, so each row is
    shuffled once: partially aggregated on every task, and deterministic when
    different versions tie on time.
    """
    cols = df.columns
    latest = df.groupBy(KEY).agg(F.max(recency(cols)).alias("_row"))
    return latest.select(KEY, "_row.*").select(*cols)


def current_versions(df: DataFrame, repeats: bool = False) -> DataFrame:
    """One row per recordKey: its latest version and the number of distinct versions.

    With ``repeats``, also how many of its rows repeat another one exactly.

    One scan and one aggregate: Spark first reduces rows to distinct
    (recordKey, fingerprint) pairs, carrying the partial latest row, then
    finishes both the latest row and the version count per recordKey.
    """
    cols = df.columns
    fp = df.withColumn("_fp", fingerprint(df))
    merged = fp.groupBy(KEY).agg(
        F.max(recency(cols)).alias("_row"),
        F.count_distinct("_fp").alias("versions"),
        F.count(F.lit(1)).alias("_rows"),
    )
    counts = ["versions"]
    if repeats:
        merged = merged.withColumn("repeats", F.col("_rows") - F.col("versions"))
        counts.append("repeats")
    return merged.select(KEY, "_row.*", *counts).select(*cols, *counts)


def repeated_record_ids(df: DataFrame) -> DataFrame:
    """Record ids with two or more distinct versions and the columns that differ.

    A column differs across the versions of an id unless all its values are
    equal, NULL counting as a value: it differs when some but not all values
    are NULL, or when its smallest and largest values differ.
    """
    others = sorted(c for c in df.columns if c not in (KEY, ORDER))
    distinct = df.dropDuplicates()
    aggs = [F.count(F.lit(1)).alias("versions"), F.min(ORDER).alias("first_interpreted"),
            F.max(ORDER).alias("last_interpreted")]
    for i, c in enumerate(others):
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
    per_key = distinct.groupBy(KEY).agg(*aggs).where(F.col("versions") >= 2)
    changed = [
        F.when(
            ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("versions")))
            | ~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")),
            F.lit(c),
        )
        for i, c in enumerate(others)
    ]
    return per_key.select(
        KEY,
        "versions",
        "first_interpreted",
        "last_interpreted",
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    )


def bucket(buckets: int) -> Column:
    """Bucket of a recordKey.

    The hash is the one Spark shuffles by, so with as many shuffle partitions
    as buckets, or a multiple, each task writes to one bucket.
    """
    return F.pmod(F.hash(KEY), F.lit(buckets))


def upsert_current(spark, table: str, incoming: DataFrame, buckets: int | None = None) -> set[int]:
    """Merge ``incoming`` rows into the current table stored under ``table``.

    The table is cut into buckets by recordKey.  A merge reads and rewrites
    only the buckets that incoming rows fall into; the files of the others stay
    as they are.  ``rows/K`` holds the latest row of each recordKey in bucket K
    and ``seen/K`` the fingerprints of its versions so far.  A stored row is
    replaced only by a strictly newer one, so merging the same rows again
    changes no row.  ``buckets`` is fixed by the first merge (by default the
    session's number of shuffle partitions).  Returns the buckets written.
    """
    cols = incoming.columns
    parts = current_parts(spark, table)
    buckets = int(parts.get("buckets") or buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    touched = {r[0] for r in incoming.select(bucket(buckets)).distinct().collect()}
    rows = incoming.withColumns({"_fp": fingerprint(incoming), "_stored": F.lit(0)})
    seen = rows.select(KEY, "_fp")
    stored = [parts[f"rows/{b}"] for b in touched if f"rows/{b}" in parts]
    if stored:
        rows = rows.unionByName(spark.read.schema(rows.drop("_stored").schema).parquet(*stored).withColumn("_stored", F.lit(1)))
        seen = seen.unionByName(spark.read.parquet(*[parts[f"seen/{b}"] for b in touched if f"seen/{b}" in parts]))
    latest = rows.groupBy(KEY).agg(F.max(recency([*cols, "_fp"], "_stored")).alias("_row"))
    current = latest.select(KEY, "_row.*").select(*cols, "_fp")
    target = new_folder(table)
    for kind, df in (("rows", current), ("seen", seen.distinct())):
        df.withColumn("_bucket", bucket(buckets)).write.partitionBy("_bucket").parquet(f"{target}/{kind}")
        parts |= {f"{kind}/{b}": f"{target}/{kind}/_bucket={b}" for b in touched}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema)
    publish(spark, table, parts | {"buckets": str(buckets), "columns": columns})
    return touched


def read_current(spark, table: str) -> DataFrame:
    """The current table: each recordKey's latest row and its version count."""
    parts = current_parts(spark, table)
    columns = T.StructType.fromDDL(parts["columns"])

    def read(kind, schema):
        folders = [folder for part, folder in parts.items() if part.startswith(kind)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    seen = read("seen/", T.StructType([columns[KEY], T.StructField("_fp", T.LongType())]))
    return read("rows/", columns).join(seen.groupBy(KEY).agg(F.count(F.lit(1)).alias("versions")), KEY)
