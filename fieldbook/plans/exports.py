"""Jobs over raw export lines: scanning, profiling, quarantine and ingestion.

Ingestion is restartable.  Records and quarantined lines are written
partitioned by export_id with dynamic partition overwrite, so writing a file
again replaces its partition instead of adding to it; a ledger of finished
export_ids is appended only after both writes commit.  A restart skips the
files in the ledger and redoes any file whose run was cut short, so no file
is appended twice and none is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldbook.operators import exports as X
from fieldbook.operators.joins import lookup
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("event_date_text", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("decimalLatitude", T.DoubleType()),
        T.StructField("decimalLongitude", T.DoubleType()),
        T.StructField("export_id", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("export_id", T.LongType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("export_id", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def ingest_exports(lines: DataFrame, target: str) -> dict[str, str]:
    """Append every export file not yet in the ledger; returns the table paths."""
    spark = lines.sparkSession
    paths = {
        "records": os.path.join(target, "records"),
        "quarantine": os.path.join(target, "quarantine"),
        "ledger": os.path.join(target, "ledger"),
    }
    done = _read_or_empty(spark, paths["ledger"], LEDGER_SCHEMA)
    pending = lines.join(lookup(done), "export_id", "left_anti")
    records, quarantined = X.parse_records(pending)
    for df, key in ((records, "records"), (quarantined, "quarantine")):
        # Rebalance by file before a partitioned write: one file per export
        # instead of one per (task, export), with AQE splitting huge exports.
        (
            df.hint("rebalance", "export_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_id")
            .parquet(paths[key])
        )
    pending.select("export_id").distinct().write.mode("append").parquet(paths["ledger"])
    return paths


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested records in their published column order."""
    table = _read_or_empty(spark, os.path.join(target, "records"), RECORDS_SCHEMA)
    return table.select(
        "export_id",
        "line_no",
        "record_id",
        "region",
        "entity",
        "event_date_text",
        "countryCode",
        "decimalLatitude",
        "decimalLongitude",
    )


def export_ingest(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Ingest every export file that ``target`` doesn't hold yet, and read the table."""
    target = target or fresh_dir(spark, "export-ingest")
    ingest_exports(read_table(spark, tables, "export_lines"), target)
    return read_ingested(spark, target)


def tsv_scan(spark: SparkSession, tables: str) -> DataFrame:
    return X.scan(read_table(spark, tables, "export_lines"))


def tsv_infer_schema(spark: SparkSession, tables: str) -> DataFrame:
    return X.infer_types(read_table(spark, tables, "export_lines"))


def malformed_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return X.malformed_lines(read_table(spark, tables, "export_lines"))


def export_header_profile(spark: SparkSession, tables: str) -> DataFrame:
    return X.header_profile(read_table(spark, tables, "export_lines"))


# Expected results as SQL (DuckDB dialect) for the jobs above.
_LINES_SQL = r"""
l AS (
  SELECT export_id, line_no,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
         ELSE regexp_replace(line, '\r$', '') END AS text
  FROM export_lines),
h AS (SELECT export_id, string_split(text, chr(9)) AS header FROM l WHERE line_no = 1),
d AS (
  SELECT l.export_id, l.line_no, l.text, h.header,
    CASE WHEN l.text = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(l.text, chr(9)) END AS fields
  FROM l JOIN h USING (export_id) WHERE l.line_no > 1)"""


def _first_present_sql(candidates) -> str:
    whens = " ".join(f"WHEN list_contains(header, '{c}') THEN '{c}'" for c in candidates)
    return f"CASE {whens} END"


TSV_SCAN_SQL = "WITH " + _LINES_SQL + """
SELECT export_id, line_no, header[i] AS column_name, CASE WHEN fields[i] <> '' THEN fields[i] END AS value
FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM d WHERE text <> '')"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + _LINES_SQL + """
SELECT * FROM (
  SELECT export_id, line_no,
    CASE WHEN text = '' THEN 'empty'
         WHEN list_bool_or(list_transform(fields,
                lambda f: starts_with(f, '"') AND (length(f) < 2 OR NOT ends_with(f, '"')))) THEN 'unclosed_quote'
         WHEN len(fields) < len(header) THEN 'short'
         WHEN len(fields) > len(header) THEN 'long' END AS problem,
    CAST(len(fields) AS BIGINT) AS fields, CAST(len(header) AS BIGINT) AS expected, text AS line
  FROM d)
WHERE problem IS NOT NULL"""

EXPORT_HEADER_PROFILE_SQL = "WITH " + _LINES_SQL + f"""
SELECT export_id, header AS header_columns,
  {_first_present_sql(X.REGION_CANDIDATES)} AS region_col,
  {_first_present_sql(X.ENTITY_CANDIDATES)} AS entity_col,
  {_first_present_sql(X.DATE_CANDIDATES)} AS date_col,
  list_contains(header, 'countryCode') AS has_country,
  list_contains(header, 'decimalLatitude') AND list_contains(header, 'decimalLongitude') AS has_coords,
  CAST(coalesce(n, 0) AS BIGINT) AS data_lines
FROM h LEFT JOIN (SELECT export_id, count(*) AS n FROM l WHERE line_no > 1 AND text <> '' GROUP BY 1) c
USING (export_id)"""


def _role_value_sql(candidates) -> str:
    return f"fields[list_position(header, {_first_present_sql(candidates)})]"


EXPORT_INGEST_SQL = "WITH " + _LINES_SQL + f"""
SELECT export_id, line_no,
  TRY_CAST(nullif({_role_value_sql(X.RECORD_ID_CANDIDATES)}, '') AS BIGINT) AS record_id,
  nullif({_role_value_sql(X.REGION_CANDIDATES)}, '') AS region,
  nullif({_role_value_sql(X.ENTITY_CANDIDATES)}, '') AS entity,
  nullif({_role_value_sql(X.DATE_CANDIDATES)}, '') AS event_date_text,
  nullif({_role_value_sql(['countryCode'])}, '') AS countryCode,
  TRY_CAST(nullif({_role_value_sql(['decimalLatitude'])}, '') AS DOUBLE) AS decimalLatitude,
  TRY_CAST(nullif({_role_value_sql(['decimalLongitude'])}, '') AS DOUBLE) AS decimalLongitude
FROM d WHERE text <> '' AND len(fields) = len(header)"""

TSV_INFER_SCHEMA_SQL = "WITH " + _LINES_SQL + f"""
, cols AS (
  SELECT export_id, i, header[i] AS column_name, {_first_present_sql(X.DATE_CANDIDATES)} AS date_col
  FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM h)),
vals AS (
  SELECT export_id, unnest(range(1, len(fields) + 1)) AS i, unnest(fields) AS v
  FROM d
  WHERE text <> '' AND len(fields) = len(header)
    AND NOT list_bool_or(list_transform(fields, lambda f: starts_with(f, '"')))),
stats AS (
  SELECT export_id, i, count(*) AS n,
    count(*) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)) AS not_int,
    count(*) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS not_long,
    count(*) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                OR v = 'NaN')) AS not_double
  FROM vals WHERE v <> '' GROUP BY ALL)
SELECT c.export_id, c.column_name,
  CASE WHEN c.column_name = c.date_col THEN 'string'
       WHEN coalesce(s.n, 0) = 0 THEN 'string'
       WHEN s.not_int = 0 THEN 'int'
       WHEN s.not_long = 0 THEN 'bigint'
       WHEN s.not_double = 0 THEN 'double'
       ELSE 'string' END AS spark_type
FROM cols c LEFT JOIN stats s USING (export_id, i)"""
