"""Deliveries, spike drivers, ranges and nearest records against brute force and SQL."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import deliveries, nearest, ranges
from fieldbook.operators.nearest import nearest_known
from fieldbook.plans import publishing
from fieldbook.plans import surveys as S
from fieldbook.plans.quality import occurrences
from fieldbook.sources.tables import read_table
from tests.oracle import assert_matches, duckdb_rows, normalised


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (S.delivery_quality_gate, S.DELIVERY_QUALITY_GATE_SQL),
        (S.spike_drivers, S.SPIKE_DRIVERS_SQL),
        (S.survey_completeness, S.SURVEY_COMPLETENESS_SQL),
    ],
    ids=lambda p: getattr(p, "__name__", "sql"),
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    assert_matches(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_both_sides_of_the_gate_hold_all_rows(spark, sf0001, workdir):
    occ = occurrences(spark, sf0001)
    verdicts = deliveries.gate_deliveries(occ, workdir, max_z=0.5)
    held = verdicts.where("held").agg(F.sum("total")).first()[0]
    accepted, review = (deliveries.read_deliveries(spark, workdir, side, occ.schema) for side in ("accepted", "review"))
    assert 0 < held == review.count()
    assert accepted.unionByName(review).exceptAll(occ).count() == 0 and accepted.count() + held == occ.count()


def _distance(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_points_match_every_pair(spark):
    rng = random.Random(4)

    def place():
        if rng.random() < 0.5:  # half of them crowded together
            return rng.gauss(-1, 0.01), rng.gauss(-78, 0.01)
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    known = [(i, i % 3, *place()) for i in range(400)] + [(900, 5, 90.0, 0.0), (901, 5, 0.0, -180.0)]
    points = [(i, i % 4, *place()) for i in range(200)] + [(900, 5, 90.0, 77.0), (901, 5, 0.0, 180.0), (902, 0, *known[0][2:])]
    found = nearest_known(
        spark.createDataFrame(points, "id long, group long, latitude double, longitude double"),
        spark.createDataFrame(known, "key long, group long, latitude double, longitude double"),
    )
    got = {r["id"]: r for r in found.collect()}
    at = {k: (lat, lon) for k, _, lat, lon in known}
    for i, group, *here in points:
        ways = [_distance(here, (lat, lon)) for _, g, lat, lon in known if g == group]
        assert (i in got) == bool(ways)
        if ways:
            assert got[i]["distance_km"] == pytest.approx(min(ways), abs=1e-4)
            assert _distance(here, at[got[i]["nearest_key"]]) == pytest.approx(min(ways), abs=1e-4)


def test_partner_distances_match_every_pair(spark, data_root):
    folder = f"{data_root}/odd"
    sightings = S.partner_range_extensions(spark, folder).collect()
    _, merged = duckdb_rows(folder, f"SELECT record_id, accepted_key FROM ({publishing.MERGE_PARTNER_EXPORT_SQL}) WHERE outcome <> 'invalid'")
    _, places = duckdb_rows(folder, "SELECT DISTINCT record_id, decimalLatitude, decimalLongitude FROM partner_records")
    _, known = duckdb_rows(folder, publishing.CLEAN_SQL + " SELECT accepted_key, decimalLatitude, decimalLongitude FROM clean WHERE taxonRank = 'SPECIES'")
    species = {r["taxonKey"] for r in read_table(spark, folder, "taxa").where("taxonRank = 'SPECIES'").collect()}

    def usable(lat, lon):
        return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180

    at = {i: (lat, lon) for i, lat, lon in places}
    expected = {}
    for i, key in merged:
        if key in species and usable(*at[i]):
            ways = [_distance(at[i], p) for k, *p in known if k == key and usable(*p)]
            expected[i] = (key, min(ways, default=None))
    assert len(sightings) == len(expected) > 0
    for r in sightings:
        key, way = expected[r["record_id"]]
        assert r["accepted_key"] == key and (r["distance_km"] is None) == (way is None)
        assert way is None or r["distance_km"] == pytest.approx(way, abs=2e-3)


def test_positions_lie_in_their_numbered_cube(spark):
    places = [(0.0, 0.0), (90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -90.0), (-2.19, -79.88), (51.5, -0.12)]
    points = nearest.with_position(spark.createDataFrame(places, "latitude double, longitude double"), "latitude", "longitude")
    for side in nearest.CUBE_SIDES_KM:
        cubes = points.withColumn("cube", nearest._cube(side))
        assert [r[0] for r in cubes.select(nearest._to_cube(F.col("cube"), side)).collect()] == [0.0] * len(places)
        assert cubes.where(nearest._to_cube(F.col("cube") + 2, side) >= (0.99 * side) ** 2).count() == len(places)


def test_newest_rows_carry_their_validity_instead_of_its_columns(spark):
    # Made-up record: its correction, interpreted a day later, lacks the region.
    rows = [(1, "2024-01-01 00:00:00", "Napo", "2020-05-06"), (1, "2024-01-02 00:00:00", None, "2020-05-07")]
    occ = spark.createDataFrame(rows, "recordKey long, at string, stateProvince string, eventDate string").select(
        "recordKey", F.col("at").cast("timestamp").alias("lastInterpreted"), "stateProvince", F.lit("Aa bb").alias("scientificName"), "eventDate"
    )
    newest = S.P.newest_rows(occ, ["recordKey", "event_date_raw", "is_valid"], S.P.Roles.resolve(occ))
    assert [tuple(r) for r in newest.collect()] == [(1, "2020-05-07", False, False)]


def test_hull_keeps_outer_corners_only():
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    inner = [(x / 2, y / 2) for x in range(9) for y in range(9)]
    assert sorted(ranges.hull(square + inner)) == sorted(square)
    assert ranges.area(ranges.hull(square + inner)) == 16
    assert ranges.area(ranges.hull([(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)])) == 0


def test_ranges_match_direct_computation(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        publishing.CLEAN_SQL + """
        SELECT accepted_key, decimalLatitude, decimalLongitude FROM clean c WHERE taxonRank = 'SPECIES' AND EXISTS (
          SELECT 1 FROM provinces p WHERE decimalLatitude BETWEEN min_lat AND max_lat AND decimalLongitude BETWEEN min_lon AND max_lon)""",
    )
    points = {}
    for key, lat, lon in rows:
        points.setdefault(key, []).append((6371 * math.radians(lon), 6371 * math.sin(math.radians(lat))))

    def extent(ps):
        """Cross products along edges that have every point on one side."""
        ps, total = sorted(set(ps)), 0.0
        ox, oy = ps[0]
        for a in ps:
            for b in ps:
                if a != b and all((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) >= 0 for c in ps):
                    total += (a[0] - ox) * (b[1] - oy) - (b[0] - ox) * (a[1] - oy)
        return total / 2

    got = {r["accepted_key"]: r for r in S.national_species_ranges(spark, sf001).collect()}
    assert got.keys() == points.keys()
    for key, ps in points.items():
        assert got[key]["records"] == len(ps)
        assert got[key]["occupied_km2"] == 4 * len({(math.floor(x / 2), math.floor(y / 2)) for x, y in ps})
        if len(ps) <= 60:
            assert got[key]["extent_km2"] == pytest.approx(extent(ps), abs=1e-2)


def test_repeats_change_no_range(spark, sf0001):
    occ, taxa, provinces = (read_table(spark, sf0001, t) for t in ("occurrence", "taxa", "provinces"))
    once, twice = (
        ranges.species_ranges(S.P.clean_records(rows, taxa, provinces), taxa, provinces).collect() for rows in (occ, occ.union(occ))
    )
    assert normalised(map(tuple, once)) == normalised(map(tuple, twice))
