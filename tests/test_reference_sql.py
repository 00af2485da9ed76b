"""Each job against its reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from ledgerlens.plans import audit, builds, clusters, gold, gold_extras, postings, profiles, relationships, reports, segments, silver, spend
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (audit.bronze_row_counts, audit.BRONZE_ROW_COUNTS_SQL),
    (audit.bronze_nulls_accounts, audit.BRONZE_NULLS_ACCOUNTS_SQL),
    (audit.bronze_nulls_customers, audit.BRONZE_NULLS_CUSTOMERS_SQL),
    (audit.bronze_nulls_transactions, audit.BRONZE_NULLS_TRANSACTIONS_SQL),
    (audit.bronze_dup_accounts, audit.BRONZE_DUP_ACCOUNTS_SQL),
    (audit.bronze_dup_customers, audit.BRONZE_DUP_CUSTOMERS_SQL),
    (audit.bronze_range_balance, audit.BRONZE_RANGE_BALANCE_SQL),
    (audit.bronze_range_age_income, audit.BRONZE_RANGE_AGE_INCOME_SQL),
    (audit.bronze_range_txn, audit.BRONZE_RANGE_TXN_SQL),
    (audit.bronze_orphan_accounts, audit.BRONZE_ORPHAN_ACCOUNTS_SQL),
    (audit.bronze_orphan_transactions, audit.BRONZE_ORPHAN_TRANSACTIONS_SQL),
    (silver.silver_accounts, silver.SILVER_ACCOUNTS_SQL),
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_transactions, silver.SILVER_TRANSACTIONS_SQL),
    (silver.customer_age, silver.CUSTOMER_AGE_SQL),
    (audit.layer_reconciliation, audit.LAYER_RECONCILIATION_SQL),
    (audit.silver_nulls_accounts, audit.SILVER_NULLS_ACCOUNTS_SQL),
    (audit.silver_nulls_customers, audit.SILVER_NULLS_CUSTOMERS_SQL),
    (audit.silver_nulls_transactions, audit.SILVER_NULLS_TRANSACTIONS_SQL),
    (audit.silver_range_balance, audit.SILVER_RANGE_BALANCE_SQL),
    (audit.silver_range_age_income, audit.SILVER_RANGE_AGE_INCOME_SQL),
    (audit.silver_range_txn, audit.SILVER_RANGE_TXN_SQL),
    (audit.silver_orphan_accounts, audit.SILVER_ORPHAN_ACCOUNTS_SQL),
    (audit.silver_orphan_transactions, audit.SILVER_ORPHAN_TRANSACTIONS_SQL),
    (audit.data_quality_scorecard, audit.DATA_QUALITY_SCORECARD_SQL),
    (gold.tx_enriched, gold.TX_ENRICHED_SQL),
    (gold.customer_rfm, gold.CUSTOMER_RFM_SQL),
    (gold.top_customers, gold.TOP_CUSTOMERS_SQL),
    (gold.top_customers_from_raw, gold.TOP_CUSTOMERS_SQL),
    (gold.branch_summary, gold.BRANCH_SUMMARY_SQL),
    (gold.top_branches, gold.TOP_BRANCHES_SQL),
    (gold.monthly_trend, gold.MONTHLY_TREND_SQL),
    (gold_extras.enrichment_loss, gold_extras.ENRICHMENT_LOSS_SQL),
    (gold_extras.customer_360, gold_extras.CUSTOMER_360_SQL),
    (segments.rfm_scores, segments.RFM_SCORES_SQL),
    (segments.rfm_segments, segments.RFM_SEGMENTS_SQL),
    (segments.segment_counts, segments.SEGMENT_COUNTS_SQL),
    (segments.segment_value, segments.SEGMENT_VALUE_SQL),
    (segments.segment_vs_overall, segments.SEGMENT_VS_OVERALL_SQL),
    (segments.segment_spend, segments.SEGMENT_SPEND_SQL),
    (segments.segment_uplift, segments.SEGMENT_UPLIFT_SQL),
    (reports.monthly_amount_series, reports.MONTHLY_AMOUNT_SERIES_SQL),
    (reports.monthly_volume_series, reports.MONTHLY_VOLUME_SERIES_SQL),
    (reports.branch_ranking, reports.BRANCH_RANKING_SQL),
    (reports.branch_report, reports.BRANCH_REPORT_SQL),
    (reports.branch_top_report, reports.BRANCH_TOP_REPORT_SQL),
    (reports.rfm_metrics, reports.RFM_METRICS_SQL),
    (reports.rfm_summary, reports.RFM_SUMMARY_SQL),
    (clusters.tx_with_customer, clusters.TX_WITH_CUSTOMER_SQL),
    (clusters.tx_features, clusters.TX_FEATURES_SQL),
    (clusters.rfm_snapshot, clusters.RFM_SNAPSHOT_SQL),
    (clusters.top_customers_snapshot, clusters.TOP_CUSTOMERS_SNAPSHOT_SQL),
    (clusters.rfm_standardized, clusters.RFM_STANDARDIZED_SQL),
    (spend.merchant_activity, spend.MERCHANT_ACTIVITY_SQL),
    (spend.category_spend, spend.CATEGORY_SPEND_SQL),
    (profiles.province_normalization_audit, profiles.PROVINCE_NORMALIZATION_AUDIT_SQL),
    (profiles.currency_exposure, profiles.CURRENCY_EXPOSURE_SQL),
    (profiles.account_open_cohorts, profiles.ACCOUNT_OPEN_COHORTS_SQL),
    (relationships.customer_tenure, relationships.CUSTOMER_TENURE_SQL),
    (relationships.dormant_accounts, relationships.DORMANT_ACCOUNTS_SQL),
    (relationships.product_cross_sell, relationships.PRODUCT_CROSS_SELL_SQL),
]

BUILD_CASES = [
    (builds.silver_build, builds.SILVER_BUILD_SQL),
    (builds.gold_build, builds.GOLD_BUILD_SQL),
    (builds.segment_build, builds.SEGMENT_BUILD_SQL),
    (audit.bronze_audit, audit.BRONZE_AUDIT_SQL),
    (audit.silver_audit, audit.SILVER_AUDIT_SQL),
    (gold_extras.transaction_quarantine, gold_extras.TRANSACTION_QUARANTINE_SQL),
    (postings.double_postings, postings.DOUBLE_POSTINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    import os
    data_dir = os.path.join(data_root, "sf0.01" if folder == "sf01" else "odd")
    got = job(spark, data_dir).collect()
    _, expected = duckdb_rows(sql, data_dir)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BUILD_CASES, ids=[c[0].__name__ for c in BUILD_CASES])
def test_builds_match_reference_sql(spark, data_root, store, folder, job, sql):
    import os
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir, store=store).collect()
    _, expected = duckdb_rows(sql, data_dir)
    assert_same_rows(got, expected)
