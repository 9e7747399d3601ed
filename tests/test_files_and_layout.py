"""Tab-separated sources, report sinks, layout operators and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import layout as L
from fieldbook.operators import quality as Q
from fieldbook.operators import reports as R
from fieldbook.operators.report_counts import REPORT_NAMES
from fieldbook.plans import pipeline as PP
from fieldbook.plans import quality as PQ
from fieldbook.plans import reports as PR
from fieldbook.sources.sinks import read_report, write_report
from fieldbook.sources.tsv import read_tsv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_tsv_keeps_dates_as_text_and_pads_short_rows(spark, workdir):
    # A made-up export with Spanish headers, a short row and a blank field.
    path = _write(
        os.path.join(workdir, "export.tsv"),
        "provincia\ttaxon\tfecha\tcountryCode\tdecimalLatitude\tdecimalLongitude\n"
        "Napo\ta\t2020-03-15\tEC\t-1.0\t-77.8\n"
        "Loja\tb\t2020-03\tEC\t-4.0\t-79.2\n"
        " \tc\t2020\t\t\n"
        "Azuay\td\n",
    )
    df = read_tsv(spark, path)
    types = dict(df.dtypes)
    assert types["fecha"] == "string" and types["decimalLatitude"] == "double"
    rows = df.collect()
    assert [r.fecha for r in rows] == ["2020-03-15", "2020-03", "2020", None]
    assert rows[2].provincia == " " and rows[2].countryCode is None
    assert rows[3].taxon == "d" and rows[3].decimalLongitude is None
    valid = Q.validate(df)
    assert [r.event_date is not None for r in valid.collect()] == [True, True, True, False]


def test_tsv_without_inference_is_all_text_and_unknown_format_fails(spark, workdir):
    path = _write(os.path.join(workdir, "e.tsv"), "eventDate\tdecimalLatitude\n2020\t1.5\n")
    assert set(t for _, t in read_tsv(spark, path, infer_schema=False).dtypes) == {"string"}
    with pytest.raises(ValueError):
        read_tsv(spark, path, fmt="xlsx")


def test_unclosed_quote_can_be_read_literally(spark, workdir):
    path = _write(os.path.join(workdir, "q.tsv"), 'a\tb\n"open\tx\nz\ty\n')
    literal = read_tsv(spark, path, infer_schema=False, quote="").collect()
    assert [(r.a, r.b) for r in literal] == [('"open', "x"), ("z", "y")]


def test_sinks_round_trip_and_save_modes(spark, sf0001, workdir):
    report = PR.invalid_rate_by_region(spark, sf0001)
    expected = sorted(map(tuple, report.collect()))
    path = write_report(report, workdir, "rate", fmt="parquet", codec="zstd")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == expected
    assert any(f.endswith(".zstd.parquet") for f in os.listdir(path))
    single = write_report(report, workdir, "one", fmt="csv", single_file=True)
    assert len([f for f in os.listdir(single) if f.startswith("part-")]) == 1
    for mode, factor in (("overwrite", 1), ("append", 2)):
        for _ in range(2):
            p = write_report(report, workdir, f"m-{mode}", fmt="csv", mode=mode)
        assert read_report(spark, p, "csv").count() == factor * len(expected)
    with pytest.raises(ValueError):
        write_report(report, workdir, "bad", fmt="xlsx")
    assert not os.path.exists(os.path.join(workdir, "bad"))


def test_report_job_writes_five_datasets_and_rejects_unknown_format(spark, sf0001, workdir):
    out = os.path.join(workdir, "job")
    with pytest.raises(ValueError):
        PP.run_report_job(PQ.occurrences(spark, sf0001), out, fmt="json")
    assert not os.path.exists(out)
    paths = PP.run_report_job(PQ.occurrences(spark, sf0001), out, fmt="parquet")
    assert sorted(os.listdir(out)) == sorted(REPORT_NAMES)
    got = sorted(map(tuple, spark.read.parquet(paths["01_total_por_region"]).collect()))
    assert got == sorted(map(tuple, PR.region_totals(spark, sf0001).collect()))
    again = PP.run_report_job(PQ.occurrences(spark, sf0001), out, fmt="parquet")
    assert sorted(map(tuple, spark.read.parquet(again["05_spikes_mensuales"]).collect())) == sorted(
        map(tuple, PR.monthly_spikes(spark, sf0001).collect())
    )


def test_layout_operators_preserve_reports(spark, sf0001):
    valid = PQ.valid_records(spark, sf0001)
    base = sorted(map(tuple, R.region_totals(valid).collect()))
    assert sorted(map(tuple, R.region_totals(L.repartition_rows(valid, 5)).collect())) == base
    assert L.repartition_rows(valid, 5).rdd.getNumPartitions() == 5
    tripled = sorted(map(tuple, R.region_totals(L.replicate_rows(valid, 3)).collect()))
    assert tripled == [(r, 3 * n) for r, n in base]
    assert L.replicate_rows(valid, 0) is valid and L.replicate_rows(valid, None) is valid


def _shuffled_bytes(df):
    """Bytes that ``df`` writes for its shuffles."""

    def written(node):
        own = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        return (own.get().value() if own.isDefined() else 0) + sum(written(children.apply(i)) for i in range(children.size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


def test_repartitioned_rows_travel_in_less_than_half_the_room(spark):
    rows = spark.range(40_000, numPartitions=2).select(
        "id",
        F.concat(F.lit("Provincia "), F.hash("id") % 20).alias("region"),
        F.concat(F.lit("Genus species"), F.hash("id", F.lit(1)) % 500).alias("name"),
        *[(F.hash("id", F.lit(i)) % 50).cast("double").alias(f"x{i}") for i in range(8)],
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan holds its figures
    try:
        assert _shuffled_bytes(L.repartition_rows(rows, 4)) < 0.5 * _shuffled_bytes(rows.repartition(4))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repartitioned_rows_are_unchanged_and_evenly_dealt(spark):
    rows = spark.range(0, 3000, numPartitions=3).select(
        (F.col("id") % 700).alias("a.b"),  # with copies
        F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("name"),
        F.col("id").cast("string").alias("name"),
        F.create_map(F.lit("k"), "id").alias("m"),
        F.array(F.struct(F.lit(None).cast("string").alias("x"), F.lit("ñ").alias("y"))).alias("s"),
        F.timestamp_micros(F.col("id") - 10**15).alias("t"),
        F.lit(None).cast("decimal(20,3)").alias("d"),
    )
    dealt = L.repartition_rows(rows, 7)
    assert dealt.schema == rows.schema
    assert sorted(map(str, dealt.collect())) == sorted(map(str, rows.collect()))
    sizes = dealt.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 3
    # Many partitions of two rows each don't all end in the same place.
    sizes = L.repartition_rows(spark.range(100, numPartitions=50), 8).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 100 and max(sizes) <= 16
    spans = spark.range(10).select(F.expr("make_interval(0, 0, 0, int(id))").alias("span"))
    assert L.repartition_rows(spans, 3).count() == 10
    assert L.repartition_rows(spark.range(10).select(), 3).count() == 10


def test_invalid_rate_forms_agree_and_laws_hold(spark, sf0001, workdir):
    annotated = PQ.validated(spark, sf0001)
    one = sorted(map(tuple, R.invalid_rate_by_region(annotated).collect()))
    # Drop one region's rejects so the left join has an unmatched bucket.
    rejects = annotated.where(~F.col("is_valid") & (F.col("stateProvince") != F.lit(one[0][0])))
    two = sorted(map(tuple, R.invalid_rate_two_tables(annotated, rejects).collect()))
    assert [r for r in two if r[0] == one[0][0]][0][2] == 0
    assert sorted(map(tuple, PP.invalid_rate_two_tables(spark, sf0001, workdir + "/q").collect())) == one
    n = annotated.count()
    assert sum(r[1] for r in one) == n
    valid_n = annotated.where("is_valid").count()
    assert sum(r[1] for r in PR.region_totals(spark, sf0001).collect()) == valid_n


def test_core_plans_stay_in_the_jvm_and_scan_once(spark, sf0001):
    for job in (PR.invalid_rate_by_region, PR.monthly_spikes, PR.region_totals, PQ.quality_summary):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("Scan parquet") == 1, plan
    scan = PR.region_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<scientificName:string,countryCode:string,stateProvince:string" in scan


def test_csv_sink_round_trip_trims_outer_spaces(spark, sf0001, workdir):
    got = PP.csv_sink(spark, sf0001, base=workdir)
    assert got.dtypes == [("region", "string"), ("total_registros", "bigint")]
    expected = sorted((r.strip(), n) for r, n in PR.region_totals(spark, sf0001).collect())
    got_rows = sorted((r or "", n) for r, n in got.collect())
    assert got_rows == expected


def test_report_job_from_a_tsv_export_matches_the_parquet_run(spark, sf0001, workdir):
    # An empty tab-separated field reads as NULL, so empty text cannot
    # survive the export; compare against the table with empty text as NULL.
    occ = PQ.occurrences(spark, sf0001).drop("issue").replace("", None)
    tsv = os.path.join(workdir, "export")
    # Keep outer spaces of text values and write NULL as an empty field.
    (
        occ.write.option("sep", "\t")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", "\u0000")
        .option("emptyValue", "")
        .csv(tsv)
    )
    from_tsv = read_tsv(spark, tsv, quote="", emptyValue="")
    assert dict(from_tsv.dtypes)["eventDate"] == "string"
    out_tsv = PP.run_report_job(from_tsv, os.path.join(workdir, "a"), fmt="parquet")
    out_pq = PP.run_report_job(occ, os.path.join(workdir, "b"), fmt="parquet")
    for name in REPORT_NAMES:
        a = sorted(map(tuple, spark.read.parquet(out_tsv[name]).collect()))
        b = sorted(map(tuple, spark.read.parquet(out_pq[name]).collect()))
        assert a == b, name
