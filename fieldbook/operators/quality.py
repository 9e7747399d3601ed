"""Quality rules, validity flags and reason codes.

Rules are data: an ordered list of (reason code, predicate) pairs.  The
validity flag is the AND of the enabled predicates with NULL counted as
failure; the reason is the code of the first predicate that is definitely
false.  A NULL country code therefore makes a row invalid without giving it
the ``NOT_EC`` reason, so validity must never be derived from the reason.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.dates import event_date_columns
from fieldbook.operators.roles import Roles

# Reason codes, in the order the rules are checked.
MISSING_REGION = "MISSING_REGION"
MISSING_ENTITY = "MISSING_ENTITY"
NOT_EC = "NOT_EC"
MISSING_COORDS = "MISSING_COORDS"
BAD_DATE = "BAD_DATE"
REASON_ORDER = (MISSING_REGION, MISSING_ENTITY, NOT_EC, MISSING_COORDS, BAD_DATE)

DERIVED_COLUMNS = ("event_date_raw", "event_date_norm", "event_date", "is_valid", "invalid_reason")


@dataclass(frozen=True)
class QualityRules:
    """Switches of the quality rules; the region rule always applies."""

    require_entity: bool = True
    require_country_ec: bool = True
    require_coords: bool = True
    require_eventdate: bool = False
    country_code: str = "EC"


DEFAULT_RULES = QualityRules()


def with_event_dates(df: DataFrame, roles: Roles | None = None) -> DataFrame:
    """Append event_date_raw, event_date_norm and event_date from the date role."""
    roles = roles or Roles.resolve(df)
    dtype = df.schema[roles.date].dataType
    c = F.col(roles.date)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        day = F.to_date(c)
        text = F.date_format(day, "yyyy-MM-dd")
        return df.withColumns({"event_date_raw": text, "event_date_norm": text, "event_date": day})
    return df.withColumns(event_date_columns(c.cast("string")))


def rule_predicates(roles: Roles, rules: QualityRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Enabled rules as (reason code, predicate), in checking order.

    Rules whose columns the table lacks are skipped; the date rule reads the
    ``event_date`` column added by :func:`with_event_dates`.
    """
    preds = [(MISSING_REGION, F.col(roles.region).isNotNull())]
    if rules.require_entity:
        preds.append((MISSING_ENTITY, F.col(roles.entity).isNotNull()))
    if rules.require_country_ec and roles.country is not None:
        preds.append((NOT_EC, F.col(roles.country) == F.lit(rules.country_code)))
    if rules.require_coords and roles.has_coords:
        preds.append(
            (MISSING_COORDS, F.col(roles.latitude).isNotNull() & F.col(roles.longitude).isNotNull())
        )
    if rules.require_eventdate:
        preds.append((BAD_DATE, F.col("event_date").isNotNull()))
    return preds


def validity(preds: list[tuple[str, Column]]) -> Column:
    """AND of the predicates, NULL counted as failure; never NULL."""
    return F.coalesce(functools.reduce(lambda a, b: a & b, [p for _, p in preds]), F.lit(False))


def first_reason(preds: list[tuple[str, Column]]) -> Column:
    """Code of the first predicate that is false; a NULL predicate gives no code."""
    return F.coalesce(*[F.when(~p, F.lit(code)) for code, p in preds], F.lit(None).cast("string"))


def validate(
    df: DataFrame, rules: QualityRules = DEFAULT_RULES, roles: Roles | None = None
) -> DataFrame:
    """Every input column plus the derived date columns, is_valid and invalid_reason.

    A pure projection: no shuffle, and the column expressions stay inside
    whole-stage code generation.
    """
    roles = roles or Roles.resolve(df)
    dated = with_event_dates(df, roles)
    preds = rule_predicates(roles, rules)
    return dated.withColumns({"is_valid": validity(preds), "invalid_reason": first_reason(preds)})


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid rows of a validated table: disjoint and exhaustive."""
    return annotated.where(F.col("is_valid")), annotated.where(~F.col("is_valid"))


def valid_rows(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the rules, with the derived columns."""
    return validate(df, rules).where(F.col("is_valid"))


def invalid_rows(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows failing the rules, with the derived columns and the reason."""
    return validate(df, rules).where(~F.col("is_valid"))


def quality_summary(annotated: DataFrame) -> DataFrame:
    """Raw, valid and invalid row counts in one aggregate over one scan."""
    return annotated.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )


def reason_counts(annotated: DataFrame) -> DataFrame:
    """Invalid rows per reason code, the NULL reason included."""
    return (
        annotated.where(~F.col("is_valid"))
        .groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def rule_switch_outcomes(df: DataFrame, country_code: str = "EC") -> DataFrame:
    """Valid counts and reasons under all 16 combinations of the switchable rules.

    Each rule's outcome is evaluated once per row, and rows are first reduced
    to at most 48 distinct outcome patterns.  The 16 switch settings are then
    applied to those patterns, so the data is scanned once and nothing grows
    with the number of combinations.
    """
    roles = Roles.resolve(df)
    dated = with_event_dates(df, roles)

    def outcome(name, present, pred):
        return (pred if present else F.lit(True)).alias(name)

    patterns = (
        dated.select(
            F.col(roles.region).isNotNull().alias("region_ok"),
            F.col(roles.entity).isNotNull().alias("entity_ok"),
            outcome(
                "country_ok",
                roles.country is not None,
                F.col(roles.country or roles.region) == F.lit(country_code),
            ),
            outcome(
                "coords_ok",
                roles.has_coords,
                F.col(roles.latitude or roles.region).isNotNull()
                & F.col(roles.longitude or roles.region).isNotNull(),
            ),
            F.col("event_date").isNotNull().alias("date_ok"),
        )
        .groupBy("region_ok", "entity_ok", "country_ok", "coords_ok", "date_ok")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    switches = [
        F.struct(
            F.lit(e).alias("require_entity"),
            F.lit(c).alias("require_country_ec"),
            F.lit(k).alias("require_coords"),
            F.lit(d).alias("require_eventdate"),
        )
        for e, c, k, d in itertools.product([True, False], repeat=4)
    ]
    combos = patterns.select("*", F.explode(F.array(*switches)).alias("s")).select("*", "s.*")

    def enabled(flag, ok):
        return F.when(F.col(flag), F.col(ok)).otherwise(F.lit(True))

    preds = [
        (MISSING_REGION, F.col("region_ok")),
        (MISSING_ENTITY, enabled("require_entity", "entity_ok")),
        (NOT_EC, enabled("require_country_ec", "country_ok")),
        (MISSING_COORDS, enabled("require_coords", "coords_ok")),
        (BAD_DATE, enabled("require_eventdate", "date_ok")),
    ]
    return (
        combos.withColumns({"is_valid": validity(preds), "invalid_reason": first_reason(preds)})
        .groupBy(
            "require_entity",
            "require_country_ec",
            "require_coords",
            "require_eventdate",
            "is_valid",
            "invalid_reason",
        )
        .agg(F.sum("n").cast("bigint").alias("records"))
    )
