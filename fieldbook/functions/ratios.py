"""Percentages as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column, scale: int = 4) -> Column:
    """part / whole * 100 in double precision, rounded half-up to ``scale`` places."""
    return F.round(part.cast("double") / whole.cast("double") * F.lit(100.0), scale)
