"""Exact medians and species outliers against pandas brute force."""

import pandas as pd
import pytest

from fieldbook.operators.order_stats import exact_median, value_ranks
from fieldbook.plans import outliers as PO


def test_exact_median_even_odd_and_hot_group(spark):
    # One hot group spread over many partitions, one even group, one single value.
    rows = [("hot", float(v)) for v in range(1, 2002)] + [("even", 1.0), ("even", 4.0), ("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.med for r in exact_median(df, ["g"], "v", "med").collect()}
    assert got == {"hot": 1001.0, "even": 2.5, "one": 7.0}


def test_a_value_that_most_rows_share_is_one_row_of_the_ranks(spark):
    # Nine in ten rows hold the same value.
    df = spark.range(20_000).selectExpr("'g' AS g", "IF(id % 10 = 0, id, -5) * 1.0D AS v")
    ranks = value_ranks(df, ["g"], "v")
    assert ranks.count() == 2001
    assert tuple(ranks.where("v = -5").first()) == ("g", -5.0, 1, 18_000, 20_000)
    assert exact_median(df, ["g"], "v", "med").first().med == -5.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outliers_match_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    pts = PO.species_points(spark, folder).toPandas()
    expected = set()
    for key, g in pts.groupby("accepted_key"):
        if len(g) < PO.MIN_ROWS:
            continue
        med_lat, med_lon = g.decimalLatitude.median(), g.decimalLongitude.median()
        mad_lat = (g.decimalLatitude - med_lat).abs().median()
        mad_lon = (g.decimalLongitude - med_lon).abs().median()
        lim_lat = 3 * max(1.4826 * mad_lat, 0.01)
        lim_lon = 3 * max(1.4826 * mad_lon, 0.01)
        far = ((g.decimalLatitude - med_lat).abs() > lim_lat) | ((g.decimalLongitude - med_lon).abs() > lim_lon)
        expected |= {(r.recordKey, key) for r in g[far].itertuples()}
    got_df = PO.species_coordinate_outliers(spark, folder).toPandas()
    got = set(zip(got_df.recordKey, got_df.accepted_key))
    assert expected and got == expected
    assert isinstance(got_df, pd.DataFrame)
