"""Every table job equals its cross-check SQL, run by DuckDB over the same Parquet files."""

import pytest

from exportlens import jobs
from exportlens.plans import customers, deliveries, items, quality, report
from duckdb_check import assert_same_bag

PAIRS = {
    "order_total_report": report.ORDER_TOTAL_REPORT_SQL,
    "order_total_by_gender_and_age_bucket": report.ORDER_TOTAL_BY_GENDER_AND_AGE_BUCKET_SQL,
    "order_total_by_age_bucket": report.ORDER_TOTAL_BY_AGE_BUCKET_SQL,
    "report_reconciliation": report.REPORT_RECONCILIATION_SQL,
    "approx_distinct_customers_by_gender": report.DISTINCT_CUSTOMERS_BY_GENDER_SQL,
    "approx_order_total_quantiles_by_age_bucket": report.ORDER_TOTAL_QUANTILES_BY_AGE_BUCKET_SQL,
    "order_total_by_month": report.ORDER_TOTAL_BY_MONTH_SQL,
    "order_total_by_month_and_gender": report.ORDER_TOTAL_BY_MONTH_AND_GENDER_SQL,
    "order_trends_by_age_bucket": report.ORDER_TRENDS_BY_AGE_BUCKET_SQL,
    "join_inner": report.JOIN_INNER_SQL,
    "customer_order_rows": report.CUSTOMER_ORDER_ROWS_SQL,
    "blank_to_null": quality.BLANK_TO_NULL_SQL,
    "exclude_status": quality.EXCLUDE_STATUS_SQL,
    "sum_by_key": quality.SUM_BY_KEY_SQL,
    "number_or_default": quality.NUMBER_OR_DEFAULT_SQL,
    "int_or_null": quality.INT_OR_NULL_SQL,
    "bucketize": quality.BUCKETIZE_SQL,
    "order_total_by_status": quality.ORDER_TOTAL_BY_STATUS_SQL,
    "status_value_profile": quality.STATUS_VALUE_PROFILE_SQL,
    "gender_value_profile": quality.GENDER_VALUE_PROFILE_SQL,
    "column_fill_profile": quality.COLUMN_FILL_PROFILE_SQL,
    "repeated_row_counts": quality.REPEATED_ROW_COUNTS_SQL,
    "orphan_orders": quality.ORPHAN_ORDERS_SQL,
    "customers_without_orders": quality.CUSTOMERS_WITHOUT_ORDERS_SQL,
    "duplicate_customer_ids": quality.DUPLICATE_CUSTOMER_IDS_SQL,
    "unparsable_order_totals": quality.UNPARSABLE_ORDER_TOTALS_SQL,
    "unbucketed_ages": quality.UNBUCKETED_AGES_SQL,
    "unparsable_order_dates": quality.UNPARSABLE_ORDER_DATES_SQL,
    "orphan_id_candidates": quality.ORPHAN_ID_CANDIDATES_SQL,
    "dashboard_cube": report.DASHBOARD_CUBE_SQL,
    "customer_identity_groups": customers.IDENTITY_GROUPS_SQL,
    "customer_rfm_scores": customers.RFM_SCORES_SQL,
    "customer_cohort_retention": customers.COHORT_RETENTION_SQL,
    "best_selling_items": items.BEST_SELLERS_SQL,
    "item_recommendations": items.RECOMMENDATIONS_SQL,
    "late_deliveries": deliveries.LATE_DELIVERIES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_cross_check_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_bag(getattr(jobs, name)(spark, data_dir), data_dir, PAIRS[name])


def test_salted_pair_rows_match_cross_check(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    c = spark.read.parquet(f"{data_dir}/customer_export.parquet")
    o = spark.read.parquet(f"{data_dir}/order_export.parquet")
    salted = report.kept_pair_rows(c, o, hot_rows=25, keep_status=True, kept_only=False)
    assert_same_bag(salted, data_dir, report.JOIN_INNER_SQL)
