"""Tab-separated export files.

Exports are read with Spark's CSV source using a tab separator.  Inference
types the columns, but the date role is always kept as text: inference can
type mixed-precision dates as timestamps, and the date rules work on text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldbook.operators.roles import DATE_CANDIDATES, pick_column

SUPPORTED_INPUT_FORMATS = ("tsv",)


def check_input_format(fmt: str) -> str:
    """Normalise the input format name; anything but TSV raises ValueError."""
    name = (fmt or "").strip().lower()
    if name not in SUPPORTED_INPUT_FORMATS:
        raise ValueError(f"unsupported input format {fmt!r}; expected one of {SUPPORTED_INPUT_FORMATS}")
    return name


def read_tsv(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "tsv",
    header: bool = True,
    infer_schema: bool = True,
    **options,
) -> DataFrame:
    """Read tab-separated files sharing one header.

    With inference on, types are inferred in one pass and the date role is
    then forced back to string, keeping every other inferred field: an
    explicit CSV schema binds by position, so the full inferred schema is
    reused with only the date field replaced.  Extra reader options, such as
    ``quote=""``, pass through.
    """
    check_input_format(fmt)
    reader = spark.read.options(sep="\t", header=str(header).lower(), **options)
    if not infer_schema:
        return reader.csv(path)
    inferred = reader.option("inferSchema", "true").csv(path)
    date_col = pick_column(inferred.columns, DATE_CANDIDATES)
    if date_col is None:
        return inferred
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name == date_col else f
        for f in inferred.schema.fields
    ]
    return reader.schema(T.StructType(fields)).csv(path)
