"""Learned models: held-out quality, k-means fixed points, forecast shape."""

import math

import pytest
from pyspark.sql import functions as F

from fieldbook.operators.forecast import seasonal_forecast
from fieldbook.operators.kmeans import kmeans_by_group
from fieldbook.plans import learning as PL
from fieldbook.plans import reports as PR
from fieldbook.plans import quality as PQ
from fieldbook.sources.tables import read_table


def test_verdict_scores_cover_every_record_and_rank_held_out_faults(spark, data_root):
    folder = f"{data_root}/sf0.1"
    occ = PQ.occurrences(spark, folder)
    scores, auc = PL.train_verdict_model(
        occ,
        read_table(spark, folder, "curation_flags"),
        read_table(spark, folder, "provinces"),
    )
    assert auc >= 0.65
    assert scores.schema["score"].metadata == {"held_out_auc": auc}
    assert scores.count() == occ.select("recordKey").distinct().count()
    bounds = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_kmeans_separates_two_blobs_in_a_hot_group(spark):
    # Two made-up blobs for one group and a single point for another.
    rows = [("a", 10.0 + i * 1e-3, 0.0) for i in range(500)] + [("a", -10.0, 5.0 + i * 1e-3) for i in range(300)]
    rows.append(("b", 1.0, 1.0))
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(6)
    got = sorted((r.g, round(r.centre_x, 4), r.records) for r in kmeans_by_group(df, "g", k=2).collect())
    assert got == [("a", -10.0, 300), ("a", 10.2495, 500), ("b", 1.0, 1)]


def test_kmeans_centres_are_means_of_nearest_points(spark, sf001):
    clusters = PL.species_range_kmeans(spark, sf001)
    from fieldbook.plans.outliers import species_points

    pts = species_points(spark, sf001).toPandas()
    cent = clusters.toPandas()
    assert cent.records.sum() == len(pts)
    merged = pts.reset_index(names="point").merge(cent, on="accepted_key")
    merged["d"] = (merged.decimalLatitude - merged.centre_lat) ** 2 + (merged.decimalLongitude - merged.centre_lon) ** 2
    nearest = merged.loc[merged.groupby("point").d.idxmin()]
    means = nearest.groupby(["accepted_key", "cluster"])[["decimalLatitude", "decimalLongitude"]].mean()
    centres = cent.set_index(["accepted_key", "cluster"]).loc[means.index]
    assert (means.decimalLatitude - centres.centre_lat).abs().max() < 1e-3
    assert (means.decimalLongitude - centres.centre_lon).abs().max() < 1e-3


def test_forecast_flags_an_outlier_month_and_extends_the_series(spark):
    # A flat made-up series of 10 per month over four years with one burst.
    rows = [("r", 2000 + t // 12, t % 12 + 1, 100 if t == 30 else 10) for t in range(48)]
    series = spark.createDataFrame(rows, "region string, y int, m int, total bigint")
    out = seasonal_forecast(series, "region", horizon=6).collect()
    history = [r for r in out if r.kind == "history"]
    ahead = [r for r in out if r.kind == "forecast"]
    assert len(history) == 48 and len(ahead) == 6
    assert [(r.y, r.m) for r in history if r.flagged] == [(2002, 7)]
    assert (ahead[0].y, ahead[0].m) == (2004, 1) or min((r.y, r.m) for r in ahead) == (2004, 1)
    assert all(r.expected is not None and not math.isnan(r.expected) for r in ahead)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_forecast_history_matches_monthly_totals(spark, data_root, scale):
    out = PL.monthly_count_forecast(spark, f"{data_root}/{scale}")
    hist = out.where(F.col("kind") == "history").agg(F.sum("total")).first()[0]
    assert hist == PR.monthly_counts(spark, f"{data_root}/{scale}").agg(F.sum("total")).first()[0]
