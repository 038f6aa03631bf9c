"""Reporting, audit and drift jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from creditmart.plans import reports, reports_sql
from tests.compare import assert_same_rows

CASES = [
    ("loan_months", reports_sql.LOAN_MONTHS_SQL),
    ("loan_applications", reports_sql.LOAN_APPLICATIONS_SQL),
    ("ever_delinquent_label", reports_sql.EVER_DELINQUENT_LABEL_SQL),
    ("label_definition_grid", reports_sql.LABEL_DEFINITION_GRID_SQL),
    ("vintage_default_curve", reports_sql.VINTAGE_DEFAULT_CURVE_SQL),
    ("delinquency_bucket_summary", reports_sql.DELINQUENCY_BUCKET_SUMMARY_SQL),
    ("roll_rate_matrix", reports_sql.ROLL_RATE_MATRIX_SQL),
    ("portfolio_monthly_summary", reports_sql.PORTFOLIO_MONTHLY_SUMMARY_SQL),
    ("loan_performance_summary", reports_sql.LOAN_PERFORMANCE_SUMMARY_SQL),
    ("monthly_new_applications", reports_sql.MONTHLY_NEW_APPLICATIONS_SQL),
    ("customer_exposure_by_month", reports_sql.CUSTOMER_EXPOSURE_BY_MONTH_SQL),
    ("top_customers_by_exposure", reports_sql.TOP_CUSTOMERS_BY_EXPOSURE_SQL),
    ("collections_queue", reports_sql.COLLECTIONS_QUEUE_SQL),
    ("cure_rate_by_vintage", reports_sql.CURE_RATE_BY_VINTAGE_SQL),
    ("early_closure_by_vintage", reports_sql.EARLY_CLOSURE_BY_VINTAGE_SQL),
    ("default_rate_by_segment", reports_sql.DEFAULT_RATE_BY_SEGMENT_SQL),
    ("row_count_audit", reports_sql.ROW_COUNT_AUDIT_SQL),
    ("duplicate_key_report", reports_sql.DUPLICATE_KEY_REPORT_SQL),
    ("loan_month_gaps", reports_sql.LOAN_MONTH_GAPS_SQL),
    ("customer_key_variants", reports_sql.CUSTOMER_KEY_VARIANTS_SQL),
    ("financials_cleaning_report", reports_sql.FINANCIALS_CLEANING_REPORT_SQL),
    ("clickstream_monthly_stats", reports_sql.CLICKSTREAM_MONTHLY_STATS_SQL),
    ("feature_missingness_report", reports_sql.FEATURE_MISSINGNESS_REPORT_SQL),
    ("applications_without_features", reports_sql.APPLICATIONS_WITHOUT_FEATURES_SQL),
    ("features_without_label", reports_sql.FEATURES_WITHOUT_LABEL_SQL),
    ("point_in_time_audit", reports_sql.POINT_IN_TIME_AUDIT_SQL),
    ("clickstream_match_staleness", reports_sql.CLICKSTREAM_MATCH_STALENESS_SQL),
    ("clickstream_history_join", reports_sql.CLICKSTREAM_HISTORY_JOIN_SQL),
    ("latest_clickstream_per_customer", reports_sql.LATEST_CLICKSTREAM_PER_CUSTOMER_SQL),
    ("customer_profile_asof", reports_sql.CUSTOMER_PROFILE_ASOF_SQL),
    ("population_stability_index", reports_sql.POPULATION_STABILITY_INDEX_SQL),
    ("feature_information_value", reports_sql.FEATURE_INFORMATION_VALUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, odd_dir, name, sql):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same_rows(df, sql, odd_dir)


def test_label_preview_is_first_page(spark, odd_dir):
    df = reports.label_preview(spark, odd_dir)
    assert assert_same_rows(df, reports_sql.LABEL_PREVIEW_SQL, odd_dir, ordered=True) == 20
