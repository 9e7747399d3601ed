"""Streaming jobs: restarts over growing input end at the batch answers."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldbook.operators import live_reports as LR
from fieldbook.plans import quality as PQ
from fieldbook.plans import records as PRC
from fieldbook.plans import reports as PR
from fieldbook.plans import streams as PS
from fieldbook.sources.tables import read_table
from fieldbook.streaming import jobs as S
from fieldbook.streaming.source import file_stream
from tests.oracle import assert_matches

PARTS = 5


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    """The sf0.001 occurrence table cut into files in arrival order."""
    occ = read_table(spark, sf0001, "occurrence")
    staged = os.path.join(tempfile.mkdtemp(prefix="fieldbook-arrivals-"), "parts")
    (
        occ.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("lastInterpreted")))
        .repartition(PARTS, "_part")
        .sortWithinPartitions("lastInterpreted")
        .write.partitionBy("_part")
        .parquet(staged)
    )
    files = []
    for i in range(1, PARTS + 1):
        part_dir = os.path.join(staged, f"_part={i}")
        files += sorted(os.path.join(part_dir, f) for f in os.listdir(part_dir) if f.endswith(".parquet"))
    return occ.schema, files


def _feed(files, inbox, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, f"{i:04d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def _run_with_restarts(spark, arrivals, start):
    """Feed files in three rounds, stopping and restarting the query between them."""
    schema, files = arrivals
    inbox = tempfile.mkdtemp(prefix="fieldbook-inbox-")
    out = tempfile.mkdtemp(prefix="fieldbook-stream-")
    for upto in (1, len(files) // 2, len(files)):
        _feed(files, inbox, upto)
        start(file_stream(spark, inbox, schema, max_files_per_trigger=1), out)
    return out


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_region_totals_survive_restarts(spark, sf0001, arrivals):
    out = _run_with_restarts(spark, arrivals, lambda rows, o: S.snapshot_stream(S.region_totals_aggregate(rows), o))
    _same(S.latest_snapshot(spark, f"{out}/result"), PR.region_totals(spark, sf0001))


def test_invalid_rate_survives_restarts(spark, sf0001, arrivals):
    out = _run_with_restarts(spark, arrivals, lambda rows, o: S.snapshot_stream(S.invalid_rate_aggregate(rows), o))
    expected = PR.invalid_rate_by_region(spark, sf0001).select("region", "total", "invalidas")
    _same(S.latest_snapshot(spark, f"{out}/result"), expected)


def test_monthly_counts_and_spikes_survive_restarts(spark, sf0001, arrivals):
    out = _run_with_restarts(spark, arrivals, lambda rows, o: S.spike_alert_stream(rows, o))
    _same(S.latest_snapshot(spark, f"{out}/result"), PR.monthly_counts(spark, sf0001))
    _same(S.latest_snapshot(spark, f"{out}/spikes"), PR.monthly_spikes(spark, sf0001))
    alerts = spark.read.parquet(f"{out}/alerts")
    final = S.latest_snapshot(spark, f"{out}/spikes").select("y", "m")
    # Every month in the final spike set raised an alert when it entered.
    assert final.join(alerts.select("y", "m"), ["y", "m"], "left_anti").count() == 0


def test_validation_writes_every_row_once(spark, sf0001, arrivals):
    out = _run_with_restarts(spark, arrivals, lambda rows, o: S.validate_stream(rows, o))
    cols = ["recordKey", "lastInterpreted", "event_date", "is_valid", "invalid_reason"]
    got = spark.read.parquet(f"{out}/valid").select(*cols).unionByName(
        spark.read.parquet(f"{out}/quarantine").select(*cols)
    )
    expected = PQ.validated(spark, sf0001).select(*cols)
    _same(got, expected)


def test_current_versions_survive_restarts(spark, sf0001, arrivals):
    schema, _ = arrivals
    out = _run_with_restarts(spark, arrivals, lambda rows, o: S.current_versions_stream(rows, o))
    got = S.read_current_versions(spark, out, schema.names)
    expected = PRC.occurrence_current_versions(spark, sf0001)
    assert got.count() == expected.count()
    keyed = ["recordKey", "lastInterpreted", "versions"]
    _same(got.select(*keyed), expected.select(*keyed))


def test_live_reports_survive_restarts_and_any_order(spark, sf0001, arrivals):
    schema, files = arrivals
    backwards = (schema, files[::-1])
    for order in (arrivals, backwards):
        out = _run_with_restarts(spark, order, lambda rows, o: S.live_reports_stream(rows, o))
        assert_matches(LR.read_reports(spark, f"{out}/table"), sf0001, PS.LIVE_REPORT_JOB_SQL)


def test_live_reports_replace_corrected_and_tied_records(spark, sf0001, workdir):
    row = read_table(spark, sf0001, "occurrence").limit(1).drop("recordKey", "lastInterpreted", "stateProvince", "scientificName", "countryCode")
    row = row.withColumns({"decimalLatitude": F.lit(0.5), "decimalLongitude": F.lit(-78.5), "countryCode": F.lit("EC")})

    def merge(*versions):
        """Merge made-up versions: (recordKey, day, region, entity)."""
        rows = spark.createDataFrame(versions, "recordKey long, day string, stateProvince string, scientificName string")
        LR.merge_into_reports(spark, workdir, rows.withColumn("lastInterpreted", F.to_timestamp("day")).drop("day").crossJoin(row))
        totals = LR.read_reports(spark, workdir).where("dataset = '03_pct_invalidas_por_region'")
        return {r.label: (r.total, r.invalidas) for r in totals.collect()}

    assert LR.read_reports(spark, workdir).count() == 0
    first = [(1, "2024-01-01", "Napo", "a"), (2, "2024-01-01", "Napo", None), (2, "2024-01-01", "Napo", None)]
    assert merge(*first) == {"Napo": (2, 1)}
    assert merge(*first) == {"Napo": (2, 1)}  # a replayed batch
    assert merge((1, "2024-01-02", "Loja", "a"), (1, "2023-01-01", "Azuay", "a")) == {"Napo": (1, 1), "Loja": (1, 0)}
    assert merge((1, "2024-01-02", "Loja", "b")) == {"Napo": (1, 1)}  # two different newest rows
    assert merge((1, "2024-01-02", "Loja", "a")) == {"Napo": (1, 1)}
    assert merge((1, "2024-01-03", None, "a")) == {"Napo": (1, 1), "SIN_REGION": (1, 1)}
    assert merge() == {"Napo": (1, 1), "SIN_REGION": (1, 1)}
