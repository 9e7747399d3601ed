"""Approximate jobs meet their stated error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from fieldbook.plans import estimates as PE
from fieldbook.plans import quality as PQ
from fieldbook.plans import reports as PR


def test_distinct_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r.region: r.entities for r in PR.distinct_entities_per_region(spark, folder).collect()}
    got = {r.region: (r.records, r.est_entities) for r in PE.approx_distinct_entities_per_region(spark, folder).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        est = got[region][1]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n
    cells = PR.grid_cell_counts(spark, folder).collect()
    est_cells = {(r.cell_lat, r.cell_lon): r.est_entities for r in PE.approx_distinct_entities_per_cell(spark, folder).collect()}
    for r in cells:
        est = est_cells[(r.cell_lat, r.cell_lon)]
        assert est == r.entities if r.entities < 100 else abs(est - r.entities) <= 0.05 * r.entities


def test_frequent_entities_bounds(spark, sf001):
    valid = PQ.valid_records(spark, sf001)
    n = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("scientificName").count().collect()}
    got = {r.entidad: r.est_total for r in PE.approx_top_entities(spark, sf001).collect()}
    phi, eps = 0.01, 0.001
    assert {e for e, c in exact.items() if c >= phi * n} <= set(got)
    assert all(exact[e] >= (phi - eps) * n and abs(got[e] - exact[e]) <= eps * n for e in got)


def test_quantile_ranks_within_one_percent(spark, sf001):
    u = F.col("coordinateUncertaintyInMeters")
    rows = PQ.valid_records(spark, sf001).where(u.isNotNull() & ~F.isnan(u) & (u >= 0)).select(
        "stateProvince", "coordinateUncertaintyInMeters"
    ).toPandas()
    got = {r.region: r for r in PE.approx_uncertainty_quantiles(spark, sf001).collect()}
    for region, g in rows.groupby("stateProvince"):
        values = sorted(g.coordinateUncertaintyInMeters)
        n = len(values)
        r = got[region]
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_sampled_rate_is_repeatable_and_close(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = sorted(map(tuple, PE.sampled_invalid_rate(spark, folder, seed=5).collect()))
    b = sorted(map(tuple, PE.sampled_invalid_rate(spark, folder, seed=5).collect()))
    assert a == b
    exact = {r.region: (r.total, r.pct_invalidas) for r in PR.invalid_rate_by_region(spark, folder).collect()}
    big = [(r, e) for r, (n, e) in exact.items() if n >= 10_000]
    est = {r[0]: r[2] for r in a}
    assert big
    for region, pct in big:
        assert abs(est[region] - pct) <= 2.0
