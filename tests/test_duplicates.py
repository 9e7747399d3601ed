"""Duplicate clusters and cross-dataset duplicates against brute force."""

import itertools
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fieldbook.functions.text import fold_text
from fieldbook.operators import clusters as C
from fieldbook.plans import duplicates as PD
from fieldbook.plans import quality as PQ


def _brute_clusters(points, tol=0.01):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for p in points:
        parent[p.recordKey] = p.recordKey
        groups[(p.name_key, p.event_date)].append(p)
    for members in groups.values():
        for a, b in itertools.combinations(members, 2):
            if abs(a.lat - b.lat) <= tol and abs(a.lon - b.lon) <= tol:
                ra, rb = find(a.recordKey), find(b.recordKey)
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for k in parent:
        members[find(k)].append(k)
    out = set()
    for root, keys in members.items():
        if len(keys) >= 2:
            out |= {(k, min(keys), len(keys)) for k in keys}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    points = PD.cluster_points(PQ.occurrences(spark, folder))
    expected = _brute_clusters(points.collect())
    got = {tuple(r) for r in PD.duplicate_cluster_components(spark, folder).collect()}
    assert expected, "the data should hold some clusters"
    assert got == expected


def test_current_rows_are_found_once(spark, sf001):
    # Names and points are both taken from the stored points, not from the table again.
    assert PD.cluster_points(PQ.occurrences(spark, sf001)).inputFiles() == []


def test_clusters_link_transitively_across_cells(spark):
    # A chain of points 0.009 apart crossing several grid cells, a diagonal
    # pair, and a lone point just too far away; made up for the test.
    rows = [
        (1, "a", "2020-01-01", 0.0005, 0.0005),
        (2, "a", "2020-01-01", 0.0095, 0.0095),
        (3, "a", "2020-01-01", 0.0185, 0.0185),
        (4, "a", "2020-01-01", 0.0400, 0.0400),
        (5, "a", "2020-01-02", 0.0005, 0.0005),
        (6, "b", "2020-01-01", 0.0006, 0.0005),
        (7, "b", "2020-01-01", -0.0050, 0.0080),
    ]
    df = spark.createDataFrame(rows, "recordKey long, name_key string, event_date string, lat double, lon double")
    got = sorted(tuple(r) for r in C.duplicate_clusters(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (6, 6, 2), (7, 6, 2)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_in_crowded_cells_match_brute_force(spark, seed):
    # Random points packed into a few grid cells, some on cell edges and some
    # repeated, so that many diagonal neighbours decide links; made up for the test.
    import random

    rnd = random.Random(seed)
    rows = []
    for key in range(1, 401):
        name, day = rnd.choice("ab"), rnd.choice(["2020-01-01", "2020-01-02"])
        if rnd.random() < 0.1:
            lat, lon = rnd.randrange(0, 5) / 100, rnd.randrange(0, 5) / 100
        else:
            lat, lon = round(rnd.uniform(0, 0.05), 4), round(rnd.uniform(0, 0.05), 4)
        if rows and rnd.random() < 0.05:
            lat, lon = rows[-1][3], rows[-1][4]
        rows.append((key, name, day, lat, lon))
    df = spark.createDataFrame(rows, "recordKey long, name_key string, event_date string, lat double, lon double")
    expected = _brute_clusters(df.collect())
    got = {tuple(r) for r in C.duplicate_clusters(df).collect()}
    assert got == expected


def _round3(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_cross_dataset_duplicates_match_brute_force(spark, sf001):
    import math

    rows = PQ.valid_records(spark, sf001).collect()
    groups = defaultdict(lambda: [set(), 0])
    for r in rows:
        lat, lon = r.decimalLatitude, r.decimalLongitude
        if r.event_date is None or not (math.isfinite(lat) and math.isfinite(lon)):
            continue
        key = (fold_text(r.scientificName), r.event_date, _round3(lat), _round3(lon))
        groups[key][0].add(r.datasetKey)
        groups[key][1] += 1
    expected = {k + (len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {tuple(r) for r in PD.cross_dataset_duplicates(spark, sf001).collect()}
    assert got == expected


def test_current_table_upserts_only_newer_versions(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from fieldbook.operators import versions as V
    from fieldbook.plans import records as PRC

    from tests.oracle import normalised

    occ = PQ.occurrences(spark, sf001)
    batch = normalised(V.current_versions(occ).collect())
    # Feed the rows in two halves by arrival time, newest first, then all again.
    cut = occ.agg(F.percentile_approx("lastInterpreted", 0.5)).first()[0]
    table = workdir + "/current"
    V.upsert_current(spark, table, occ.where(F.col("lastInterpreted") >= cut))
    V.upsert_current(spark, table, occ.where(F.col("lastInterpreted") < cut))
    V.upsert_current(spark, table, occ)
    got = normalised(V.read_current(spark, table).select(*occ.columns, "versions").collect())
    assert got == batch
    assert normalised(PRC.occurrence_current_versions(spark, sf001, workdir + "/t2").collect()) == batch
    # Running the job again on its own table leaves the same content.
    assert normalised(PRC.occurrence_current_versions(spark, sf001, workdir + "/t2").collect()) == batch
