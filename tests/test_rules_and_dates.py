"""Edge rows of the quality rules and the date rule, built in the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import quality as Q
from fieldbook.operators import reports as R
from fieldbook.operators import timeseries as TS
from fieldbook.operators.roles import Roles, project_roles

NAN = float("nan")
# Made-up records covering each rule, date shape and NULL case.
EDGE_ROWS = [
    (1, "Pichincha", "a", "EC", -0.2, -78.5, "2020-03-15"),
    (2, "Pichincha", "a", "EC", -0.2, -78.5, "2020-03"),
    (3, "Pichincha", "b", "EC", -0.2, -78.5, "2020"),
    (4, "Napo", "a", "EC", -1.0, -77.8, "2020-03-15/2020-04-20"),
    (5, "Napo", "b", "EC", -1.0, -77.8, "2020-03-15T10:30:00"),
    (6, "Napo", "c", "EC", -1.0, -77.8, None),
    (7, "Napo", "c", "EC", -1.0, -77.8, " 2020-04-02 "),
    (8, "Loja", "a", "EC", -4.0, -79.2, "2020/03/15"),
    (9, "Loja", "b", "EC", -4.0, -79.2, "2020-02-30"),
    (10, "Loja", "c", "EC", -4.0, -79.2, "2020-13"),
    (11, " ", "d", "EC", 999.0, NAN, "15/03/2020"),
    (12, None, None, "PE", None, None, None),
    (13, "Pichincha", None, "PE", -0.2, -78.5, "2020-05-01"),
    (14, "Napo", "a", "PE", None, -77.8, "2020-05-01"),
    (15, "Napo", "a", "ec", -1.0, -77.8, "2020-05-01"),
    (16, "Pichincha", "a", "EC", None, -78.5, "2020-05-01"),
    (17, "Pichincha", "a", None, -0.2, -78.5, "2020-05-01"),
    (18, "Azuay", "a", None, -2.9, None, "2020-05-01"),
]
SCHEMA = (
    "id int, stateProvince string, scientificName string, countryCode string, "
    "decimalLatitude double, decimalLongitude double, eventDate string"
)
D = datetime.date


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_dates_validity_and_reasons(edge):
    got = {r.id: (r.event_date, r.is_valid, r.invalid_reason) for r in Q.validate(edge).collect()}
    assert got == {
        1: (D(2020, 3, 15), True, None),
        2: (D(2020, 3, 1), True, None),
        3: (D(2020, 1, 1), True, None),
        4: (D(2020, 3, 15), True, None),
        5: (None, True, None),
        6: (None, True, None),
        7: (D(2020, 4, 2), True, None),
        8: (D(2020, 1, 1), True, None),
        9: (None, True, None),
        10: (None, True, None),
        11: (None, True, None),
        12: (None, False, "MISSING_REGION"),
        13: (D(2020, 5, 1), False, "MISSING_ENTITY"),
        14: (D(2020, 5, 1), False, "NOT_EC"),
        15: (D(2020, 5, 1), False, "NOT_EC"),
        16: (D(2020, 5, 1), False, "MISSING_COORDS"),
        17: (D(2020, 5, 1), False, None),
        18: (D(2020, 5, 1), False, "MISSING_COORDS"),
    }


def test_date_rule_marks_undated_rows(edge):
    rows = Q.validate(edge, Q.QualityRules(require_eventdate=True)).collect()
    bad = sorted(r.id for r in rows if r.invalid_reason == "BAD_DATE")
    assert bad == [5, 6, 9, 10, 11]
    assert sum(r.is_valid for r in rows) == 6


def test_reports_on_edge_rows(edge):
    annotated = Q.validate(edge)
    valid = annotated.where("is_valid")
    assert [tuple(r) for r in Q.quality_summary(annotated).collect()] == [(18, 11, 7)]
    assert [tuple(r) for r in R.region_totals(valid).collect()] == [
        ("Napo", 4), ("Loja", 3), ("Pichincha", 3), (" ", 1)
    ]
    assert [tuple(r) for r in R.top_entities(valid).collect()] == [("a", 4), ("b", 3), ("c", 3), ("d", 1)]
    assert [tuple(r) for r in R.invalid_rate_by_region(annotated).collect()] == [
        ("Azuay", 1, 1, 100.0),
        ("SIN_REGION", 1, 1, 100.0),
        ("Pichincha", 6, 3, 50.0),
        ("Napo", 6, 2, 33.3333),
        (" ", 1, 0, 0.0),
        ("Loja", 3, 0, 0.0),
    ]
    monthly = TS.monthly_counts(valid)
    assert [tuple(r) for r in monthly.collect()] == [(2020, 1, 2), (2020, 3, 3), (2020, 4, 1)]
    assert TS.monthly_spikes(monthly, 2.0).count() == 0
    assert [tuple(r) for r in TS.monthly_spikes(monthly, 1.0).collect()] == [(2020, 3, 3)]


def test_year_month_fallback_accepts_only_real_months(spark):
    df = spark.createDataFrame(
        [("2020-07", None), ("2020-13", None), ("2020-00", None), ("2021-03", D(2021, 3, 1))],
        "event_date_raw string, event_date date",
    )
    got = [tuple(r) for r in TS.with_year_month(df).select("y", "m").collect()]
    assert got == [(2020, 7), (None, None), (None, None), (2021, 3)]


@pytest.mark.parametrize(
    "totals,k,expected",
    [
        ([], 2, []),
        ([7], 2, []),
        ([5, 5, 5], 2, [5, 5, 5]),
        ([1, 2, 3], 1, [3]),
        ([1, 2, 3], 1.1, []),
        ([10] * 9 + [100], 2, [100]),
        ([100] * 9 + [10], 2, []),
        ([1, 1, 1, 1, 1000], 2, []),
    ],
)
def test_spike_series(spark, totals, k, expected):
    rows = [(2000 + i // 12, i % 12 + 1, t) for i, t in enumerate(totals)]
    series = spark.createDataFrame(rows, "y int, m int, total bigint")
    got = [r.total for r in TS.monthly_spikes(series, k).collect()]
    assert got == expected
    assert TS.monthly_spikes(series, k).columns == ["y", "m", "total"]


def test_roles_pick_first_candidate_and_fail_without_one(spark):
    df = spark.createDataFrame([("x", "s", "n", "d")], "species string, scientificName string, provincia string, fecha string")
    roles = Roles.resolve(df)
    assert (roles.region, roles.entity, roles.date) == ("provincia", "scientificName", "fecha")
    assert roles.country is None and not roles.has_coords
    assert project_roles(df).columns == [
        "region", "entity", "date_text", "countryCode", "decimalLatitude", "decimalLongitude"
    ]
    with pytest.raises(ValueError):
        Roles.resolve(df.drop("fecha"))
    with pytest.raises(ValueError):
        Roles.resolve(df.withColumnRenamed("provincia", "stateprovince"))


def test_missing_optional_columns_skip_their_rules(spark):
    df = spark.createDataFrame([("R", "E", "2020", 1.0)], "provincia string, taxon string, fecha string, decimalLatitude double")
    row = Q.validate(df).first()
    assert row.is_valid and row.invalid_reason is None


def test_rule_switch_laws(spark, sf0001):
    from fieldbook.plans.quality import occurrences

    occ = occurrences(spark, sf0001)
    n = occ.count()
    out = Q.rule_switch_outcomes(occ)
    keys = ["require_entity", "require_country_ec", "require_coords", "require_eventdate"]
    sums = {tuple(r[:4]): r[4] for r in out.groupBy(*keys).agg(F.sum("records")).collect()}
    assert len(sums) == 16 and set(sums.values()) == {n}
    for e, c, k, d in sums:
        direct = Q.validate(occ, Q.QualityRules(e, c, k, d)).where("is_valid").count()
        got = out.where(
            (F.col("require_entity") == e)
            & (F.col("require_country_ec") == c)
            & (F.col("require_coords") == k)
            & (F.col("require_eventdate") == d)
            & F.col("is_valid")
        ).agg(F.sum("records")).first()[0] or 0
        assert got == direct
