"""Name folding for matching text that was typed many ways.

Region and taxon names arrive with varying case, outer and doubled spaces and
both Unicode normal forms.  Folding them to one key lets differently written
names match.  Spark has no Unicode normalisation function, so folding runs as
an Arrow-batched pandas UDF.  Callers apply it to distinct values (a few
thousand names), never to every row, and join the keys back.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def fold_text(value: str | None) -> str | None:
    """NFC, outer white space removed, inner runs made one space, case-folded."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


def _fold_udf():
    # Built in a closure so the function ships to Python workers by value and
    # executors need no copy of this package.
    def fold(values):
        import unicodedata as ud

        def one(v):
            return " ".join(ud.normalize("NFC", v).split()).casefold()

        return values.map(one, na_action="ignore")

    return pandas_udf(fold, "string")


_FOLD = None


def folded_name(c: Column) -> Column:
    """Column expression folding names to a matching key (see :func:`fold_text`)."""
    global _FOLD
    if _FOLD is None:
        _FOLD = _fold_udf()
    return _FOLD(c)
