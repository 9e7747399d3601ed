"""Empty results, text with line breaks, and values that only look alike."""

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from fieldbook.functions import dates
from fieldbook.operators import versions
from fieldbook.operators.clusters import duplicate_clusters
from fieldbook.plans import pipeline, streams
from fieldbook.sources.sinks import read_report, write_report


def _valid_table(spark, source, workdir):
    """A copy of the occurrence table without invalid rows."""
    from fieldbook.plans.quality import occurrences, valid_records

    columns = occurrences(spark, source).columns
    valid_records(spark, source).select(*columns).limit(500).coalesce(1).write.parquet(os.path.join(workdir, "occurrence.parquet"))
    return workdir


def test_jobs_work_without_invalid_rows(spark, sf0001, workdir):
    tables = _valid_table(spark, sf0001, workdir)
    rates = pipeline.invalid_rate_two_tables(spark, tables)
    assert rates.count() > 0 and rates.where("invalidas != 0").isEmpty()
    assert streams.streaming_validation(spark, tables).count() == 500


def test_no_spikes_is_an_empty_result(spark, sf0001, workdir):
    from fieldbook.plans.quality import occurrences

    one_month = occurrences(spark, sf0001).where("eventDate = '2020-03-01'").limit(3)
    one_month.coalesce(1).write.parquet(os.path.join(workdir, "occurrence.parquet"))
    assert streams.streaming_spike_alerts(spark, workdir).count() == 0


def test_csv_keeps_line_breaks(spark, workdir):
    df = spark.createDataFrame([("Azuay\nnorte", 3), ("Loja", 1)], "region string, n int")
    path = write_report(df, workdir, "r")
    assert sorted(r["region"] for r in read_report(spark, path).collect()) == ["Azuay\nnorte", "Loja"]


def test_versions_tell_nulls_in_different_columns_apart(spark):
    rows = [(1, "x", None, [None, "a"]), (1, None, "x", ["a"]), (1, "x", None, ["a", None])]
    df = spark.createDataFrame(rows, "recordKey long, a string, b string, c array<string>")
    assert df.select(versions.fingerprint(df).alias("f")).distinct().count() == 3


def test_unfinished_merge_does_not_block_the_next(spark, workdir):
    df = spark.createDataFrame([(1, 5, "x")], "recordKey long, lastInterpreted int, a string")
    table = os.path.join(workdir, "current")
    versions.upsert_current(spark, table, df.limit(0))
    os.makedirs(f"{table}/lists/n=1")  # a merge that ended while it wrote its list
    versions.upsert_current(spark, table, df)
    assert versions.read_current(spark, table).count() == 1


def test_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2020-03\n",), ("2020-03",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(dates.YEAR_MONTH_PATTERN)).collect()] == [False, True]


def test_points_exactly_the_tolerance_apart_are_linked(spark):
    rng = random.Random(8)
    grid = [(i, "n", "d", rng.randint(-500, 500) / 100, rng.randint(0, 30) / 100) for i in range(400)]
    found = duplicate_clusters(spark.createDataFrame(grid, "recordKey long, name_key string, event_date string, lat double, lon double"))
    part = list(range(400))
    exact = [(Decimal(str(a)), Decimal(str(b))) for _, _, _, a, b in grid]
    for i in range(400):
        for k in range(i):
            if part[i] != part[k] and all(abs(x - y) <= Decimal("0.01") for x, y in zip(exact[i], exact[k], strict=True)):
                low, high = sorted((part[i], part[k]))
                part = [low if p == high else p for p in part]
    assert {r["recordKey"]: r["cluster_id"] for r in found.collect()} == {i: p for i, p in enumerate(part) if part.count(p) > 1}
