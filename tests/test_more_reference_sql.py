"""More jobs compared with their reference SQL run in DuckDB over the same tables."""

import pytest

from helpers import assert_same_rows, data_dir
from segmenta import queries as q
from segmenta.functions import columns_sql as C
from segmenta.operators import scope_sql as S
from segmenta.plans import reports_sql as R

CASES = [
    (q.plan_source, S.PLAN_SOURCE_SQL),
    (q.city_resolution, S.CITY_RESOLUTION_SQL),
    (q.multi_plan_scope, S.MULTI_PLAN_SCOPE_SQL),
    (q.plan_scope, S.PLAN_SCOPE_SQL),
    (q.plan_overlap, S.PLAN_OVERLAP_SQL),
    (q.partner_count, S.PARTNER_COUNT_SQL),
    (q.partner_count_exact, S.PARTNER_COUNT_EXACT_SQL),
    (q.roots_without_partner, S.ROOTS_WITHOUT_PARTNER_SQL),
    (q.multi_branch_roots, S.MULTI_BRANCH_ROOTS_SQL),
    (q.headcount_dedup, S.HEADCOUNT_DEDUP_SQL),
    (q.headcount_conflicts, S.HEADCOUNT_CONFLICTS_SQL),
    (q.root_headcount_sum, S.ROOT_HEADCOUNT_SUM_SQL),
    (q.headcount_enrichment, S.HEADCOUNT_ENRICHMENT_SQL),
    (q.simples_flag_decode, S.SIMPLES_FLAG_DECODE_SQL),
    (q.mei_flag, S.MEI_FLAG_SQL),
    (q.status_reason, S.STATUS_REASON_SQL),
    (q.mei_status_consistency, S.MEI_STATUS_CONSISTENCY_SQL),
    (q.best_headcount, S.BEST_HEADCOUNT_SQL),
    (q.establishment_enrichment, S.ESTABLISHMENT_ENRICHMENT_SQL),
    (q.secondary_activity_explode, S.SECONDARY_ACTIVITY_EXPLODE_SQL),
    (q.plan_validation, S.PLAN_VALIDATION_SQL),
    (q.duplicate_rows_audit, S.DUPLICATE_ROWS_AUDIT_SQL),
    (q.unmatched_codes, S.UNMATCHED_CODES_SQL),
    (q.cnpj_check_digit_validation, S.CNPJ_CHECK_DIGIT_VALIDATION_SQL),
    (q.previous_snapshot_scan, R.PREVIOUS_SNAPSHOT_SCAN_SQL),
    (q.snapshot_merge_latest, R.SNAPSHOT_MERGE_LATEST_SQL),
    (q.status_transitions, R.STATUS_TRANSITIONS_SQL),
    (q.reactivated_establishments, R.REACTIVATED_ESTABLISHMENTS_SQL),
    (q.vanished_establishments, R.VANISHED_ESTABLISHMENTS_SQL),
    (q.plan_summary, R.PLAN_SUMMARY_SQL),
    (q.monthly_openings, R.MONTHLY_OPENINGS_SQL),
    (q.bi_capital_band_counts, R.BI_CAPITAL_BAND_COUNTS_SQL),
    (q.bi_headcount_band_counts, R.BI_HEADCOUNT_BAND_COUNTS_SQL),
    (q.bi_city_activity_counts, R.BI_CITY_ACTIVITY_COUNTS_SQL),
    (q.top_activities_per_plan, R.TOP_ACTIVITIES_PER_PLAN_SQL),
    (q.largest_companies_per_plan, R.LARGEST_COMPANIES_PER_PLAN_SQL),
    (q.registry_wide_enrichment, R.REGISTRY_WIDE_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), sql, d)


COLUMN_CASES = [
    (q.opening_date_parse, C.OPENING_DATE_PARSE_SQL),
    (q.capital_bands, C.CAPITAL_BANDS_SQL),
    (q.headcount_band, C.HEADCOUNT_BAND_SQL),
    (q.label_normalization, C.LABEL_NORMALIZATION_SQL),
    (q.root_branch_summary, C.ROOT_BRANCH_SUMMARY_SQL),
    (q.state_capital_band_distribution, C.STATE_CAPITAL_BAND_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", COLUMN_CASES, ids=[c[0].__name__ for c in COLUMN_CASES])
def test_column_job_equals_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), sql, d)
