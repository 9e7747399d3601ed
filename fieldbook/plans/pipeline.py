"""The end-to-end report job and the file-writing jobs around it.

The report job reads the occurrence table once.  Validation is a projection;
one grouping-sets aggregate then computes every count the five reports need
(per region and validity, per entity and validity, per month and validity)
in a single shuffle.  That aggregate has one row per group, not per record,
so it is checkpointed to the shared folder and the five datasets are cut from
it without touching the input again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators import layout as L
from fieldbook.operators import quality as Q
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.operators.exports import optional_columns
from fieldbook.operators.joins import join_dimension
from fieldbook.operators.report_counts import report_counts, reports_from_counts, with_counted
from fieldbook.operators.roles import COUNTRY_COLUMN, LATITUDE_COLUMN, LONGITUDE_COLUMN, Roles
from fieldbook.plans import exports as X
from fieldbook.plans.quality import VALIDATED_SQL, occurrences, valid_records, validated
from fieldbook.sources.sinks import check_output_format, read_report, write_report
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir, stable

def build_reports(
    df: DataFrame, rules: Q.QualityRules = Q.DEFAULT_RULES, k: float = TS.DEFAULT_K, top_n: int = 10
) -> dict[str, DataFrame]:
    """The five reports of the job from one scan and one shuffle of ``df``."""
    roles = Roles.resolve(df)
    return reports_of(Q.validate(df, rules, roles), roles, k, top_n)


def reports_of(validated_rows: DataFrame, roles: Roles, k: float = TS.DEFAULT_K, top_n: int = 10) -> dict[str, DataFrame]:
    """The five reports of rows that are already validated."""
    return reports_from_counts(stable(report_counts(with_counted(validated_rows, roles))), k, top_n)


def run_report_job(
    df: DataFrame,
    out_dir: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    codec: str = "snappy",
    k: float = TS.DEFAULT_K,
    rules: Q.QualityRules = Q.DEFAULT_RULES,
    single_file: bool = False,
) -> dict[str, str]:
    """Validate ``df`` and write the five named datasets; returns name -> path.

    ``single_file`` writes each CSV dataset as one file, which suits small reports.
    """
    check_output_format(fmt)
    return write_reports(build_reports(df, rules, k), out_dir, fmt, mode, codec, single_file)


def write_reports(
    reports: dict[str, DataFrame], out_dir: str, fmt: str = "csv", mode: str = "overwrite", codec: str = "snappy", single_file: bool = False
) -> dict[str, str]:
    """Write each report into its own folder of ``out_dir``; returns name -> path."""
    fmt = check_output_format(fmt)
    # The five writes are independent small jobs; submitting them together
    # lets the scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = {
            name: pool.submit(write_report, report, out_dir, name, fmt, mode, codec, single_file)
            for name, report in reports.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _row_counts(spark: SparkSession, paths: dict[str, str], fmt: str) -> DataFrame:
    parts = [
        read_report(spark, path, fmt).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def report_job(
    spark: SparkSession, tables: str, out_dir: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Write the five datasets, then count the rows read back from each."""
    out_dir = out_dir or fresh_dir(spark, "report-job")
    paths = run_report_job(occurrences(spark, tables), out_dir, fmt=fmt)
    return _row_counts(spark, paths, fmt)


def export_rows(lines: DataFrame, target: str) -> DataFrame:
    """Ingested rows of all export files, validated by the rules that each file's header allows.

    A file without a country column, or without both coordinate columns, isn't
    held to the rule that needs them.
    """
    X.ingest_exports(lines, target)
    rows = Q.with_event_dates(X.read_ingested(lines.sparkSession, target), EXPORT_ROLES)
    switched = join_dimension(rows, optional_columns(lines), "export_id", derived=True)
    skip = {Q.NOT_EC: ~F.col("has_country"), Q.MISSING_COORDS: ~F.col("has_coords")}
    preds = [(code, skip[code] | rule if code in skip else rule) for code, rule in Q.rule_predicates(EXPORT_ROLES)]
    return switched.withColumns({"is_valid": Q.validity(preds), "invalid_reason": Q.first_reason(preds)})


EXPORT_ROLES = Roles("region", "entity", "event_date_text", COUNTRY_COLUMN, LATITUDE_COLUMN, LONGITUDE_COLUMN)


def run_export_report_job(
    lines: DataFrame, out_dir: str, fmt: str = "csv", single_file: bool = True, target: str | None = None
) -> dict[str, str]:
    """From raw export lines to the five reports; ingested rows are kept in ``target``."""
    check_output_format(fmt)
    target = target or fresh_dir(lines.sparkSession, "export-report-ingest")
    return write_reports(reports_of(export_rows(lines, target), EXPORT_ROLES), out_dir, fmt, single_file=single_file)


def export_report_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Files, rows and records of each report written from the raw export files."""
    out_dir = out_dir or fresh_dir(spark, "export-report")
    parts = []
    for name, path in run_export_report_job(read_table(spark, tables, "export_lines"), out_dir).items():
        report = read_report(spark, path)
        total = F.col("total_registros" if "total_registros" in report.columns else "total")
        counts = report.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(total.cast("bigint")), F.lit(0)).alias("records"))
        files = spark.read.text(path).select(F.input_file_name().alias("file")).agg(F.count_distinct("file").alias("files"))
        parts.append(files.join(counts).select(F.lit(name).alias("dataset"), "files", "rows", "records"))
    return reduce(DataFrame.unionByName, parts)


def quarantine(annotated: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write valid rows and quarantined (invalid) rows in one pass.

    The rows are written once, partitioned by side, so the input is scanned
    once and the two folders ``side=valid`` and ``side=invalid`` appear
    together when the write job commits.
    """
    side = F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("invalid"))
    annotated.withColumn("side", side).write.mode(mode).partitionBy("side").parquet(out_dir)
    return {"valid": f"{out_dir}/side=valid", "invalid": f"{out_dir}/side=invalid"}


def _quarantined_counts(spark: SparkSession, annotated: DataFrame, out_dir: str) -> DataFrame:
    """Write ``annotated`` through :func:`quarantine`; rows per (side, reason) read back."""
    quarantine(annotated, out_dir)
    return (
        spark.read.parquet(out_dir)
        .groupBy("side", "invalid_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def validate_and_quarantine(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Rows written per (side, reason), read back from the two folders."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    return _quarantined_counts(spark, validated(spark, tables), out_dir)


def partner_validate_and_quarantine(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine split of the partner export, whose columns carry Spanish names.

    Roles are resolved by name (provincia, taxon, fecha), the same rules
    apply, and every row is written once, valid or quarantined, keeping all
    of its columns; repeated sends stay repeated.
    """
    out_dir = out_dir or fresh_dir(spark, "partner-quarantine")
    return _quarantined_counts(spark, Q.validate(read_table(spark, tables, "partner_records")), out_dir)


def invalid_rate_two_tables(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Invalid rate from all rows and the quarantined rows written by the quarantine job."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    rows = validated(spark, tables)
    quarantine(rows, out_dir)
    # Read with a schema: a table without invalid rows leaves no folder for them.
    written = spark.read.schema(T.StructType([*rows.schema, T.StructField("side", T.StringType())])).parquet(out_dir)
    rejects = written.where("side = 'invalid'").drop("side")
    return R.invalid_rate_two_tables(occurrences(spark, tables), rejects)


REGION_TOTALS_SCHEMA = T.StructType(
    [T.StructField("region", T.StringType()), T.StructField("total_registros", T.LongType())]
)


def csv_sink(spark: SparkSession, tables: str, base: str | None = None, name: str = "01_total_por_region") -> DataFrame:
    """Region totals written as CSV with a header and read back with their types."""
    base = base or fresh_dir(spark, "csv-sink")
    path = write_report(R.region_totals(valid_records(spark, tables)), base, name, fmt="csv")
    return read_report(spark, path, "csv", schema=REGION_TOTALS_SCHEMA)


def csv_single_file_sink(spark: SparkSession, tables: str, base: str | None = None) -> DataFrame:
    """Invalid rate per region written as one CSV file; counts files and lines."""
    base = base or fresh_dir(spark, "csv-single")
    report = R.invalid_rate_by_region(validated(spark, tables))
    path = write_report(report, base, "03_pct_invalidas_por_region", fmt="csv", single_file=True)
    header = ",".join(report.columns)
    lines = spark.read.text(path).withColumn("file", F.input_file_name())
    return lines.agg(
        F.count_distinct("file").alias("part_files"),
        F.count_if(F.col("value") == header).alias("header_lines"),
        F.count_if((F.col("value") != header) & (F.col("value") != "")).alias("data_lines"),
    )


def parquet_sink(
    spark: SparkSession, tables: str, base: str | None = None, codec: str = "snappy"
) -> DataFrame:
    """Invalid rate per region written as Parquet with ``codec`` and read back."""
    base = base or fresh_dir(spark, "parquet-sink")
    report = R.invalid_rate_by_region(validated(spark, tables))
    path = write_report(report, base, "03_pct_invalidas_por_region", fmt="parquet", codec=codec)
    return spark.read.parquet(path)


def sink_save_modes(spark: SparkSession, tables: str, base: str | None = None, fmt: str = "csv") -> DataFrame:
    """Rows read back after writing region totals twice with each save mode."""
    base = base or fresh_dir(spark, "save-modes")
    report = R.region_totals(valid_records(spark, tables))
    parts = []
    for mode in ("overwrite", "append"):
        for _ in range(2):
            path = write_report(report, base, mode, fmt=fmt, mode=mode)
        parts.append(
            read_report(spark, path, fmt).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(mode).alias("mode"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def replicate_rows(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    return L.replicate_rows(valid_records(spark, tables), n)


def repartition_rows(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    return L.repartition_rows(valid_records(spark, tables), n)


# Expected results as SQL (DuckDB dialect) for the jobs above.
VALIDATE_AND_QUARANTINE_SQL = "WITH " + VALIDATED_SQL + """
SELECT CASE WHEN is_valid THEN 'valid' ELSE 'invalid' END AS side, invalid_reason, count(*) AS records
FROM validated GROUP BY ALL"""

CSV_SINGLE_FILE_SINK_SQL = "WITH " + VALIDATED_SQL + """
SELECT CAST(1 AS BIGINT) AS part_files, CAST(1 AS BIGINT) AS header_lines,
  count(DISTINCT coalesce(stateProvince, 'SIN_REGION')) AS data_lines
FROM validated"""

SINK_SAVE_MODES_SQL = "WITH " + VALIDATED_SQL + """,
n AS (SELECT count(DISTINCT stateProvince) AS n FROM valid)
SELECT 'overwrite' AS mode, n AS rows FROM n
UNION ALL SELECT 'append', 2 * n FROM n"""

PARTNER_VALIDATE_AND_QUARANTINE_SQL = """
SELECT CASE WHEN is_valid THEN 'valid' ELSE 'invalid' END AS side, invalid_reason, count(*) AS records
FROM (
  SELECT
    coalesce(provincia IS NOT NULL AND taxon IS NOT NULL AND countryCode = 'EC'
             AND decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL, false) AS is_valid,
    CASE WHEN provincia IS NULL THEN 'MISSING_REGION'
         WHEN taxon IS NULL THEN 'MISSING_ENTITY'
         WHEN countryCode <> 'EC' THEN 'NOT_EC'
         WHEN decimalLatitude IS NULL OR decimalLongitude IS NULL THEN 'MISSING_COORDS' END
      AS invalid_reason
  FROM partner_records)
GROUP BY ALL"""

REPORT_JOB_SQL = "WITH " + VALIDATED_SQL + """,
series AS (SELECT y, m, count(*) AS total FROM valid_ym
           WHERE y IS NOT NULL AND m IS NOT NULL GROUP BY y, m),
stats AS (SELECT avg(total) AS mu, stddev_samp(total) AS sigma FROM series)
SELECT '01_total_por_region' AS dataset, (SELECT count(DISTINCT stateProvince) FROM valid) AS rows
UNION ALL SELECT '02_top10_entidades', (SELECT least(count(DISTINCT scientificName), 10) FROM valid)
UNION ALL SELECT '03_pct_invalidas_por_region',
  (SELECT count(DISTINCT coalesce(stateProvince, 'SIN_REGION')) FROM validated)
UNION ALL SELECT '04_conteo_mensual', (SELECT count(*) FROM series)
UNION ALL SELECT '05_spikes_mensuales',
  (SELECT count(*) FROM series, stats WHERE sigma IS NOT NULL AND total >= mu + 2.0 * sigma)"""


EXPORT_REPORT_JOB_SQL = f"WITH ingested AS ({X.EXPORT_INGEST_SQL}), files AS ({X.EXPORT_HEADER_PROFILE_SQL})" + r""",
checked AS (
  SELECT i.*, trim(split_part(event_date_text, '/', 1), ' ') AS raw,
    coalesce(region IS NOT NULL AND entity IS NOT NULL AND (NOT has_country OR countryCode = 'EC')
      AND (NOT has_coords OR (decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL)), false) AS is_valid
  FROM ingested i JOIN files USING (export_id)),
months AS (
  SELECT year(d) AS y, month(d) AS m, count(*) AS total FROM (
    SELECT CASE WHEN regexp_full_match(norm, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(norm AS DATE) END AS d
    FROM (SELECT CASE length(raw) WHEN 10 THEN raw WHEN 7 THEN raw || '-01' WHEN 4 THEN raw || '-01-01' END AS norm
          FROM checked WHERE is_valid))
  WHERE d IS NOT NULL GROUP BY ALL),
reports AS (
  SELECT '01_total_por_region' AS dataset, count(*) AS n FROM checked WHERE is_valid GROUP BY region
  UNION ALL (SELECT '02_top10_entidades', count(*) FROM checked WHERE is_valid GROUP BY entity ORDER BY count(*) DESC LIMIT 10)
  UNION ALL SELECT '03_pct_invalidas_por_region', count(*) FROM checked GROUP BY region
  UNION ALL SELECT '04_conteo_mensual', total FROM months
  UNION ALL SELECT '05_spikes_mensuales', total FROM months
    WHERE total >= (SELECT avg(total) + 2 * stddev_samp(total) FROM months))
SELECT d.dataset, CAST(1 AS BIGINT) AS files, count(n) AS rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS records
FROM (SELECT unnest(['01_total_por_region', '02_top10_entidades', '03_pct_invalidas_por_region', '04_conteo_mensual',
                     '05_spikes_mensuales']) AS dataset) d
LEFT JOIN reports USING (dataset) GROUP BY 1"""
