"""Joins with dimension tables and derived lookups.

Spark broadcasts a side when its measured bytes are below the session's
threshold, and shuffles both sides otherwise.  Stored tables have a known size;
lookups derived from a large table get one by being kept before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldbook.sources.workspace import reuse


def lookup(small: DataFrame, derived: bool = False) -> DataFrame:
    """``small``, computed once and of known size if it is ``derived`` from a large table."""
    return reuse(small) if derived else small


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left", derived: bool = False) -> DataFrame:
    """Join ``facts`` with a dimension table."""
    return facts.join(lookup(dim, derived), on, how)
