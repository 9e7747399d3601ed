"""Event-date expressions.

Published event dates are free text: full dates, year-months, bare years,
ranges "start/end", timestamps, padded text and junk.  The project's rule
keeps the start of a range, completes partial dates by their length alone and
parses the result strictly, so bad text becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Exact year-month text with a real month (01-12), used as a fallback.
YEAR_MONTH_PATTERN = r"^([0-9]{4})-(0[1-9]|1[0-2])\z"


def range_start(text: Column) -> Column:
    """Text before the first "/" (all of it when there is none), spaces trimmed."""
    return F.trim(F.substring_index(text, "/", 1))


def complete_partial_date(raw: Column) -> Column:
    """Complete a date by length: 10 kept, 7 gains "-01", 4 gains "-01-01", else NULL."""
    n = F.length(raw)
    return (
        F.when(n == 10, raw)
        .when(n == 7, F.concat(raw, F.lit("-01")))
        .when(n == 4, F.concat(raw, F.lit("-01-01")))
    )


def parse_iso_date(norm: Column) -> Column:
    """The calendar date spelled YYYY-MM-DD, or NULL when the text spells none.

    The pattern admits exactly four, two and two digits; the cast then
    rejects impossible days and months ("2020-02-30", "2020-13-01") by
    returning NULL.  A cast is several times cheaper than a formatter.
    """
    return F.when(norm.rlike(ISO_DATE_PATTERN), norm.try_cast("date"))


def event_date_columns(date_text: Column) -> dict[str, Column]:
    """The three derived columns, in order: raw start, completed text, parsed date."""
    raw = range_start(date_text)
    norm = complete_partial_date(raw)
    return {
        "event_date_raw": raw,
        "event_date_norm": norm,
        "event_date": parse_iso_date(norm),
    }


def fallback_year(event_date: Column, raw: Column) -> Column:
    """Year of the parsed date, else of exact YYYY-MM text with month 01-12."""
    return F.when(event_date.isNotNull(), F.year(event_date)).when(
        raw.rlike(YEAR_MONTH_PATTERN),
        F.regexp_extract(raw, YEAR_MONTH_PATTERN, 1).cast("int"),
    )


def fallback_month(event_date: Column, raw: Column) -> Column:
    """Month of the parsed date, else of exact YYYY-MM text with month 01-12."""
    return F.when(event_date.isNotNull(), F.month(event_date)).when(
        raw.rlike(YEAR_MONTH_PATTERN),
        F.regexp_extract(raw, YEAR_MONTH_PATTERN, 2).cast("int"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_shape(text: Column) -> Column:
    """Shape of raw date text after trimming spaces, first match wins."""
    t = F.trim(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(F.contains(t, F.lit("/")) & t.rlike(r"^[0-9]{4}-"), F.lit("range"))
        .when(F.contains(t, F.lit("/")), F.lit("slashed"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T.+"), F.lit("iso_datetime"))
        .when(t.rlike(ISO_DATE_PATTERN), F.lit("iso_date"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.lit("iso_month"))
        .when(t.rlike(r"^[0-9]{4}\z"), F.lit("iso_year"))
        .otherwise(F.lit("other"))
    )
