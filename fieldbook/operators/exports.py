"""Raw tab-separated export files held as lines.

An export file arrives as rows (export_id, line_no, line): line 1 is the
header, the rest are records.  Files differ in column order and naming, so
each line is split on tabs and matched to its own file's header by a join on
export_id; the header table has one row per file, not per line.  Quotes are
ordinary characters when splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.roles import (
    COUNTRY_COLUMN,
    DATE_CANDIDATES,
    ENTITY_CANDIDATES,
    LATITUDE_COLUMN,
    LONGITUDE_COLUMN,
    RECORD_ID_CANDIDATES,
    REGION_CANDIDATES,
)
from fieldbook.operators.joins import lookup
from fieldbook.sources.tsv import check_input_format

BOM = "\ufeff"


def _text(line: Column, line_no: Column) -> Column:
    """Line text without a trailing carriage return, and without a BOM on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def _split(text: Column) -> Column:
    return F.split(text, "\t", -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: export_id and its header column names."""
    return lines.where(F.col("line_no") == 1).select(
        "export_id", _split(_text(F.col("line"), F.col("line_no"))).alias("header")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with their text, fields and the file's header."""
    body = lines.where(F.col("line_no") > 1).select(
        "export_id", "line_no", _text(F.col("line"), F.col("line_no")).alias("text")
    )
    # One header row per file: broadcast when few enough, so lines of one
    # very large file are never gathered into one partition by a shuffle.
    return body.join(lookup(headers(lines), derived=True), "export_id").withColumn(
        "fields", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(_split(F.col("text")))
    )


def _has_unclosed_quote(fields: Column) -> Column:
    return F.exists(
        fields,
        lambda f: f.startswith('"') & ((F.length(f) < 2) | ~f.endswith('"')),
    )


def first_present(header: Column, candidates) -> Column:
    """Name of the first candidate present in a header array, or NULL."""
    return F.coalesce(
        *[F.when(F.array_contains(header, c), F.lit(c)) for c in candidates], F.lit(None).cast("string")
    )


def _field(fields: Column, header: Column, name: Column) -> Column:
    """Value of the named column in a record; NULL when absent or empty."""
    pos = F.when(name.isNotNull(), F.array_position(header, name)).otherwise(F.lit(0))
    value = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(value != "", value)


def scan(lines: DataFrame, fmt: str = "tsv") -> DataFrame:
    """Long form of every file: (export_id, line_no, column_name, value).

    Fields are assigned to header columns by position: missing trailing
    fields are NULL, surplus fields are dropped, empty fields are NULL and
    spaces are kept.  Empty lines yield nothing.
    """
    check_input_format(fmt)
    rows = data_lines(lines).where(F.col("text") != "")
    cols = rows.select(
        "export_id", "line_no", "fields", F.posexplode("header").alias("pos", "column_name")
    )
    value = F.try_element_at(F.col("fields"), (F.col("pos") + 1).cast("int"))
    return cols.select("export_id", "line_no", "column_name", F.when(value != "", value).alias("value"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read as records, with the first problem found."""
    rows = data_lines(lines)
    n = F.size("fields").cast("bigint")
    expected = F.size("header").cast("bigint")
    problem = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(_has_unclosed_quote(F.col("fields")), F.lit("unclosed_quote"))
        .when(n < expected, F.lit("short"))
        .when(n > expected, F.lit("long"))
    )
    return (
        rows.select(
            "export_id",
            "line_no",
            problem.alias("problem"),
            n.alias("fields"),
            expected.alias("expected"),
            F.col("text").alias("line"),
        )
        .where(F.col("problem").isNotNull())
    )


def header_profile(lines: DataFrame) -> DataFrame:
    """Per file: header columns, the column filling each role, and data line count."""
    h = headers(lines)
    counts = (
        lines.where(F.col("line_no") > 1)
        .where(_text(F.col("line"), F.col("line_no")) != "")
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
    header = F.col("header")
    return h.join(counts, "export_id", "left").select(
        "export_id",
        header.alias("header_columns"),
        first_present(header, REGION_CANDIDATES).alias("region_col"),
        first_present(header, ENTITY_CANDIDATES).alias("entity_col"),
        first_present(header, DATE_CANDIDATES).alias("date_col"),
        F.array_contains(header, COUNTRY_COLUMN).alias("has_country"),
        (F.array_contains(header, LATITUDE_COLUMN) & F.array_contains(header, LONGITUDE_COLUMN)).alias(
            "has_coords"
        ),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )


def optional_columns(lines: DataFrame) -> DataFrame:
    """Per file: whether its header has a country column and both coordinate columns."""
    header = F.col("header")
    return headers(lines).select(
        "export_id",
        F.array_contains(header, COUNTRY_COLUMN).alias("has_country"),
        (F.array_contains(header, LATITUDE_COLUMN) & F.array_contains(header, LONGITUDE_COLUMN)).alias("has_coords"),
    )


INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_types(lines: DataFrame, infer: bool = True) -> DataFrame:
    """Spark type per (file, header column) inferred from well-formed lines.

    The date role always stays 'string'.  Whole numbers within 32 bits give
    'int', larger ones 'bigint', decimal numbers or NaN 'double', anything
    else (or no value at all) 'string'.
    """
    h = headers(lines)
    columns = h.select(
        "export_id",
        F.posexplode("header").alias("pos", "column_name"),
        first_present(F.col("header"), DATE_CANDIDATES).alias("date_col"),
    )
    if not infer:
        return columns.select("export_id", "column_name", F.lit("string").alias("spark_type"))
    rows = data_lines(lines).where(
        (F.col("text") != "")
        & (F.size("fields") == F.size("header"))
        & ~F.exists("fields", lambda f: f.startswith('"'))
    )
    values = rows.select(
        "export_id", F.posexplode("fields").alias("pos", "value")
    ).where(F.col("value") != "")
    v = F.col("value")
    whole = v.rlike(INT_PATTERN)
    stats = values.groupBy("export_id", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~(whole & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(~(whole & v.try_cast("bigint").isNotNull())).alias("not_long"),
        F.count_if(~(v.rlike(DECIMAL_PATTERN) | (v == "NaN"))).alias("not_double"),
    )
    typed = (
        F.when(F.col("column_name") == F.col("date_col"), F.lit("string"))
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_long") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return columns.join(stats, ["export_id", "pos"], "left").select(
        "export_id", "column_name", typed.alias("spark_type")
    )


def parse_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Role columns of well-formed records, and the quarantined lines.

    A record is well formed when it has exactly as many fields as its header.
    Empty lines are skipped; every other line goes to one of the two outputs.
    """
    rows = data_lines(lines).where(F.col("text") != "")
    header, fields = F.col("header"), F.col("fields")
    good = F.size(fields) == F.size(header)

    def role(candidates):
        return _field(fields, header, first_present(header, candidates))

    def named(name):
        return _field(fields, header, F.lit(name))

    records = rows.where(good).select(
        "export_id",
        "line_no",
        role(RECORD_ID_CANDIDATES).try_cast("bigint").alias("record_id"),
        role(REGION_CANDIDATES).alias("region"),
        role(ENTITY_CANDIDATES).alias("entity"),
        role(DATE_CANDIDATES).alias("event_date_text"),
        named(COUNTRY_COLUMN).alias("countryCode"),
        named(LATITUDE_COLUMN).try_cast("double").alias("decimalLatitude"),
        named(LONGITUDE_COLUMN).try_cast("double").alias("decimalLongitude"),
    )
    quarantined = rows.where(~good).select("export_id", "line_no", F.col("text").alias("line"))
    return records, quarantined
