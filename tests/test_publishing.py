"""Published tables, merges, places and name suggestions on small made-up rows."""

import datetime
import os
import random

from pyspark.sql import functions as F

from fieldbook.operators import places, publishing, suggestions, versions
from fieldbook.plans import pipeline
from fieldbook.plans import publishing as jobs
from fieldbook.plans.quality import occurrences
from fieldbook.sources.tables import read_table
from tests.oracle import normalised


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_terms_match_every_pair(spark):
    rng = random.Random(5)
    terms = [("".join(rng.choices("aeñlzt ", k=rng.randint(4, 12))), i) for i in range(60)]
    names = ["".join(rng.choices("aeñlzt😀x", k=rng.randint(1, 15))) for _ in range(80)] + ["", "q" * 300]
    found = suggestions.closest_terms(
        spark.createDataFrame([(n,) for n in set(names)], "name string"), spark.createDataFrame(terms, "term string, term_key long")
    )
    expected = {n: min((_edits(n, t), k) for t, k in terms) for n in set(names)}
    assert {r["name"]: (r["distance"], r["term_key"]) for r in found.collect()} == expected


def test_closest_terms_without_terms(spark):
    found = suggestions.closest_terms(spark.createDataFrame([("a",)], "name string"), spark.createDataFrame([], "term string, term_key long"))
    assert [tuple(r) for r in found.collect()] == [("a", None, None)]


def test_points_meet_exactly_the_boxes_that_hold_them(spark):
    boxes = [("A", "a", -2.0, 1.0, -80.0, -78.5), ("B", "b", 0.5, 3.0, -79.0, -77.0), ("C", "c", 5.0, 5.0, 10.0, 10.0)]
    provinces = spark.createDataFrame(boxes, "province_code string, name string, min_lat double, max_lat double, min_lon double, max_lon double")
    rng = random.Random(2)
    points = [(rng.randint(-6, 8) / 2, rng.randint(-162, -152) / 2) for _ in range(300)]
    points += [(5.0, 10.0), (None, -79.0), (float("nan"), -79.0), (float("inf"), -79.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double")
    found = {r["id"]: r["found"] and r["found"]["province_code"] for r in places.locate(rows, provinces, "lat", "lon").collect()}
    for i, (lat, lon) in enumerate(points):
        held = [c for c, _, s, n, w, e in boxes if lat is not None and s <= lat <= n and w <= lon <= e]
        assert found[i] == (held[0] if len(held) == 1 else None)


def _files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet") and "/lists/" not in d}


def test_small_merge_leaves_other_buckets_alone(spark, sf0001, workdir):
    occ = occurrences(spark, sf0001)
    table = os.path.join(workdir, "current")
    assert versions.upsert_current(spark, table, occ, buckets=16) == set(range(16))
    before = versions.current_parts(spark, table)
    newer = occ.limit(1).withColumn("lastInterpreted", F.lit(datetime.datetime(2030, 1, 1))).checkpoint()
    (touched,) = versions.upsert_current(spark, table, newer)
    after = versions.current_parts(spark, table)
    assert {p for p in after if before[p] != after[p]} == {f"rows/{touched}", f"seen/{touched}"}
    expected = versions.current_versions(occ.union(newer))
    got = versions.read_current(spark, table).select(*expected.columns)
    assert normalised(map(tuple, got.collect())) == normalised(map(tuple, expected.collect()))


def test_conflicts_go_to_quarantine_and_runs_repeat(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    occ, taxa, provinces = (read_table(spark, folder, t) for t in ("occurrence", "taxa", "provinces"))
    twin = occ.where("countryCode = 'EC'").limit(1).checkpoint()
    both = occ.union(twin.withColumn("lastInterpreted", F.lit(datetime.datetime(2030, 1, 1)))).union(
        twin.withColumns({"lastInterpreted": F.lit(datetime.datetime(2030, 1, 1)), "locality": F.lit("elsewhere")})
    )
    both = both.checkpoint()
    seen = []
    for rows in (both, both.orderBy(F.rand(3))):
        publishing.publish_current(rows, taxa, provinces, workdir)
        out = publishing.read_side(spark, workdir, "quarantine")
        published = publishing.read_side(spark, workdir, "published")
        assert out.count() + published.count() == occ.select("recordKey").distinct().count()
        assert [r["recordKey"] for r in out.where("reason = 'CONFLICT'").collect()].count(twin.first()["recordKey"]) == 1
        seen.append((normalised(map(tuple, out.collect())), normalised(map(tuple, published.collect()))))
    assert seen[0] == seen[1]


def test_merging_a_partner_export_again_adds_nothing(spark, sf0001, workdir):
    first = jobs.merge_partner_export(spark, sf0001, workdir)
    rows, files = normalised(map(tuple, first.collect())), _files(workdir)
    again = jobs.merge_partner_export(spark, sf0001, workdir)
    assert normalised(map(tuple, again.collect())) == rows
    listed = set(publishing.current_parts(spark, workdir).values())
    assert len(listed) == 1 and files <= _files(workdir)


def test_trends_sum_to_nothing_and_ignore_repeats(spark, sf0001):
    from fieldbook.operators.trends import species_trends
    from fieldbook.plans.quality import valid_records

    valid, taxa = valid_records(spark, sf0001), read_table(spark, sf0001, "taxa")
    once = {r["accepted_key"]: r for r in species_trends(valid, taxa).collect()}
    twice = {r["accepted_key"]: r for r in species_trends(valid.union(valid), taxa).collect()}
    assert abs(sum(r["trend"] for r in once.values())) < 1e-6
    assert all(twice[k]["trend"] == r["trend"] and twice[k]["records"] == 2 * r["records"] for k, r in once.items())


def test_export_reports_follow_each_files_header(spark, workdir):
    lines = [
        (1, 1, "id\tprovincia\ttaxon\tfecha"), (1, 2, "7\tLoja\tAus bus\t2020-01-05"), (1, 3, "8\t\tAus bus\t2020-01-05"),
        (2, 1, "recordKey\tstateProvince\tscientificName\teventDate\tcountryCode"), (2, 2, "1\tLoja\tAus bus\t2020\tPE"), (2, 3, "broken"),
    ]
    df = spark.createDataFrame(lines, "export_id long, line_no long, line string")
    rows = pipeline.export_rows(df, os.path.join(workdir, "in"))
    assert {(r["export_id"], r["line_no"]): r["is_valid"] for r in rows.collect()} == {(1, 2): True, (1, 3): False, (2, 2): False}
    for single in (True, False):
        paths = pipeline.run_export_report_job(df, os.path.join(workdir, f"out-{single}"), single_file=single)
        assert all(any(f.endswith(".csv") for f in os.listdir(p)) for p in paths.values())
    for path in pipeline.run_export_report_job(df, os.path.join(workdir, "parquet"), fmt="parquet").values():
        assert spark.read.parquet(path).count() >= 0
