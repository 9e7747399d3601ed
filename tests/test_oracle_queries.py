"""Every job with an SQL statement of its expected result returns the same rows as DuckDB at sf0.01."""

import pytest

from fieldbook.plans import pipeline as PP
from fieldbook.plans import publishing as PU
from fieldbook.plans import quality as PQ
from fieldbook.plans import records as PRC
from fieldbook.plans import reports as PR
from fieldbook.plans import streams as PS
from fieldbook.plans import taxonomy as PT
from tests.oracle import assert_matches

CASES = [
    (PQ.normalize_dates, PQ.NORMALIZE_DATES_SQL, False),
    (PQ.validate_records, PQ.VALIDATE_RECORDS_SQL, False),
    (PQ.validate_with_date_rule, PQ.VALIDATE_WITH_DATE_RULE_SQL, False),
    (PQ.quality_summary, PQ.QUALITY_SUMMARY_SQL, False),
    (PQ.invalid_reason_counts, PQ.INVALID_REASON_COUNTS_SQL, False),
    (PQ.invalid_reason_by_region, PQ.INVALID_REASON_BY_REGION_SQL, False),
    (PQ.year_month_fallback, PQ.YEAR_MONTH_FALLBACK_SQL, False),
    (PQ.date_format_profile, PQ.DATE_FORMAT_PROFILE_SQL, False),
    (PQ.coordinate_range_check, PQ.COORDINATE_RANGE_CHECK_SQL, False),
    (PQ.partner_invalid_rate_by_region, PQ.PARTNER_INVALID_RATE_BY_REGION_SQL, False),
    (PQ.resolve_roles, PQ.RESOLVE_ROLES_SQL, False),
    (PQ.rule_region, PQ.RULE_REGION_SQL, False),
    (PQ.rule_entity, PQ.RULE_ENTITY_SQL, False),
    (PQ.rule_country, PQ.RULE_COUNTRY_SQL, False),
    (PQ.rule_coords, PQ.RULE_COORDS_SQL, False),
    (PQ.rule_date, PQ.RULE_DATE_SQL, False),
    (PR.region_totals, PR.REGION_TOTALS_SQL, True),
    (PR.top_entities, PR.TOP_ENTITIES_SQL, True),
    (PR.invalid_rate_by_region, PR.INVALID_RATE_BY_REGION_SQL, True),
    (PR.invalid_rate_by_month, PR.INVALID_RATE_BY_MONTH_SQL, False),
    (PR.monthly_counts, PR.MONTHLY_COUNTS_SQL, True),
    (PR.monthly_stats, PR.MONTHLY_STATS_SQL, False),
    (PR.monthly_spikes, PR.MONTHLY_SPIKES_SQL, True),
    (PR.region_monthly_counts, PR.REGION_MONTHLY_COUNTS_SQL, False),
    (PR.region_monthly_spikes, PR.REGION_MONTHLY_SPIKES_SQL, False),
    (PR.entity_monthly_spikes, PR.ENTITY_MONTHLY_SPIKES_SQL, False),
    (PR.top_entities_per_region, PR.TOP_ENTITIES_PER_REGION_SQL, False),
    (PR.distinct_entities_per_region, PR.DISTINCT_ENTITIES_PER_REGION_SQL, False),
    (PR.entity_first_last_dates, PR.ENTITY_FIRST_LAST_DATES_SQL, False),
    (PR.region_year_rollup, PR.REGION_YEAR_ROLLUP_SQL, False),
    (PR.seasonal_profile, PR.SEASONAL_PROFILE_SQL, False),
    (PR.grid_cell_counts, PR.GRID_CELL_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    assert_matches(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:17], ids=[c[0].__name__ for c in CASES[:17]])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql, ordered):
    folder = f"{data_root}/odd"
    assert_matches(job(spark, folder), folder, sql, ordered=ordered)


MORE = [
    (PRC.basis_of_record_mix, PRC.BASIS_OF_RECORD_MIX_SQL),
    (PRC.issue_flag_counts, PRC.ISSUE_FLAG_COUNTS_SQL),
    (PRC.invalid_rate_by_dataset, PRC.INVALID_RATE_BY_DATASET_SQL),
    (PRC.dataset_quality_scorecard, PRC.DATASET_QUALITY_SCORECARD_SQL),
    (PRC.publication_lag_by_dataset, PRC.PUBLICATION_LAG_BY_DATASET_SQL),
    (PRC.exact_duplicate_rows, PRC.EXACT_DUPLICATE_ROWS_SQL),
    (PRC.curation_verdict_summary, PRC.CURATION_VERDICT_SUMMARY_SQL),
    (PT.taxon_name_match, PT.TAXON_NAME_MATCH_SQL),
    (PT.canonical_region_totals, PT.CANONICAL_REGION_TOTALS_SQL),
    (PT.coordinates_outside_province, PT.COORDINATES_OUTSIDE_PROVINCE_SQL),
    (PR.recorder_activity, PR.RECORDER_ACTIVITY_SQL),
    (PRC.dataset_completeness, PRC.DATASET_COMPLETENESS_SQL),
    (PT.region_entity_first_records, PT.REGION_ENTITY_FIRST_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


FULL = [
    (PQ.valid_records, PQ.VALID_RECORDS_SQL),
    (PQ.invalid_records, PQ.INVALID_RECORDS_SQL),
    (PQ.validate_with_rule_switches, PQ.VALIDATE_WITH_RULE_SWITCHES_SQL),
    (PP.replicate_rows, PQ.VALID_RECORDS_SQL),
    (PP.repartition_rows, PQ.VALID_RECORDS_SQL),
    (PP.validate_and_quarantine, PP.VALIDATE_AND_QUARANTINE_SQL),
    (PP.partner_validate_and_quarantine, PP.PARTNER_VALIDATE_AND_QUARANTINE_SQL),
    (PP.csv_single_file_sink, PP.CSV_SINGLE_FILE_SINK_SQL),
    (PP.parquet_sink, PR.INVALID_RATE_BY_REGION_SQL),
    (PP.sink_save_modes, PP.SINK_SAVE_MODES_SQL),
    (PP.report_job, PP.REPORT_JOB_SQL),
    (PP.invalid_rate_two_tables, PR.INVALID_RATE_BY_REGION_SQL),
    (PRC.repeated_record_ids, PRC.REPEATED_RECORD_IDS_SQL),
    (PRC.occurrence_current_versions, PRC.OCCURRENCE_CURRENT_VERSIONS_SQL),
    (PT.synonym_resolution, PT.SYNONYM_RESOLUTION_SQL),
    (PT.accepted_taxon_totals, PT.ACCEPTED_TAXON_TOTALS_SQL),
    (PT.species_richness_by_region, PT.SPECIES_RICHNESS_BY_REGION_SQL),
    (PT.grid_cell_richness, PT.GRID_CELL_RICHNESS_SQL),
    (PT.taxonomy_rollup_counts, PT.TAXONOMY_ROLLUP_COUNTS_SQL),
    (PU.taxon_name_suggestions, PU.TAXON_NAME_SUGGESTIONS_SQL),
    (PU.recover_missing_regions, PU.RECOVER_MISSING_REGIONS_SQL),
    (PU.publish_clean_occurrences, PU.PUBLISH_CLEAN_OCCURRENCES_SQL),
    (PU.merge_partner_export, PU.MERGE_PARTNER_EXPORT_SQL),
    (PU.species_trends, PU.SPECIES_TRENDS_SQL),
    (PU.dataset_growth, PU.DATASET_GROWTH_SQL),
    (PP.export_report_job, PP.EXPORT_REPORT_JOB_SQL),
    (PS.live_report_job, PS.LIVE_REPORT_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", FULL, ids=[c[0].__name__ for c in FULL])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_full_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql)
