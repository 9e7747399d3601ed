"""Export-line jobs against SQL statements of their expected results, plus restartable ingestion."""

import pytest

from fieldbook.plans import exports as PX
from tests.oracle import assert_matches

CASES = [
    (PX.tsv_scan, PX.TSV_SCAN_SQL),
    (PX.malformed_line_quarantine, PX.MALFORMED_LINE_QUARANTINE_SQL),
    (PX.export_header_profile, PX.EXPORT_HEADER_PROFILE_SQL),
    (PX.tsv_infer_schema, PX.TSV_INFER_SCHEMA_SQL),
    (PX.export_ingest, PX.EXPORT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "export_id bigint, line_no bigint, line string")


def test_ingest_appends_each_file_once_across_restarts(spark, workdir):
    header = "recordKey\tstateProvince\tscientificName\teventDate"
    first = [(1, 1, "\ufeff" + header + "\r"), (1, 2, "10\tNapo\ta\t2020\r"), (1, 3, "11\tNapo\r")]
    second = [(2, 1, "id\tprovincia\ttaxon\tfecha"), (2, 2, "20\tLoja\tb\t2021-01"), (2, 3, "")]
    PX.ingest_exports(_lines(spark, first), workdir)
    # A restart sees both files; only the new one is appended.
    PX.ingest_exports(_lines(spark, first + second), workdir)
    PX.ingest_exports(_lines(spark, first + second), workdir)
    got = sorted(tuple(r) for r in PX.read_ingested(spark, workdir).collect())
    assert got == [
        (1, 2, 10, "Napo", "a", "2020", None, None, None),
        (2, 2, 20, "Loja", "b", "2021-01", None, None, None),
    ]
    quarantined = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert [(r.line_no, r.line) for r in quarantined] == [(3, "11\tNapo")]


def test_ingest_redoes_a_file_whose_run_was_cut_short(spark, workdir):
    rows = [(5, 1, "id\ttaxon\tprovincia\tfecha"), (5, 2, "1\tx\tP\t2020")]
    PX.ingest_exports(_lines(spark, rows), workdir)
    # Lose the ledger, as if the run stopped after writing records: rerunning
    # overwrites the file's partition instead of appending it again.
    spark.createDataFrame([], "export_id bigint").write.mode("overwrite").parquet(f"{workdir}/ledger")
    PX.ingest_exports(_lines(spark, rows), workdir)
    assert PX.read_ingested(spark, workdir).count() == 1


def test_unknown_input_format_fails(spark):
    from fieldbook.operators import exports as X

    with pytest.raises(ValueError):
        X.scan(_lines(spark, [(1, 1, "a")]), fmt="xlsx")
