"""Tests comparing each SQL-expressible job with its reference SQL on generated, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tillwise.errors import ModelError
from tillwise.plans import (
    cleaning,
    cleaning_sql,
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    end_to_end,
    exports,
    exports_sql,
    loading,
    loading_sql,
    merges,
    merges_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from tillwise.streaming import raw_feeds, raw_feeds_sql, sales, sales_sql

REFERENCE_SQL_BY_JOB = {
    loading.etl_star_schema_load: loading_sql.LOADED_SALES,
    loading.warehouse_append_load: loading_sql.APPEND_REPORT,
    loading.strict_append_load: loading_sql.STRICT_APPEND_REPORT,
    loading.strict_load_gate: loading_sql.LOAD_GATE,
    loading.etl_rejected_rows: loading_sql.REJECTED_ROWS,
    cleaning.impute_category_prices: cleaning_sql.IMPUTED_PRICES,
    cleaning.impute_median_units: cleaning_sql.IMPUTED_UNITS,
    cleaning.price_sales: cleaning_sql.PRICED_SALES,
    cleaning.normalize_dates: cleaning_sql.NORMALIZED_DATES,
    cleaning.clamp_sales_to_join_date: cleaning_sql.CLAMPED_SALES,
    cleaning.derive_customer_emails: cleaning_sql.DERIVED_EMAILS,
    cleaning.qualify_product_names: cleaning_sql.QUALIFIED_NAMES,
    cleaning.assign_sale_keys: cleaning_sql.ASSIGNED_KEYS,
    cleaning.assign_dimension_keys: cleaning_sql.ASSIGNED_DIMENSION_KEYS,
    quality.null_audit: quality_sql.NULL_AUDIT,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.orphan_sales: quality_sql.ORPHAN_SALES,
    quality.row_counts: quality_sql.ROW_COUNTS,
    quality.persona_coverage: quality_sql.PERSONA_COVERAGE,
    quality.unlabeled_purchasers: quality_sql.UNLABELED_PURCHASERS,
    quality.segmentation_acceptance_checks: quality_sql.ACCEPTANCE_CHECKS,
    merges.customer_dimension_upsert: merges_sql.MERGED_CUSTOMERS,
    merges.product_catalog_upsert: merges_sql.MERGED_PRODUCTS,
    merges.sales_corrections_merge: merges_sql.RESTATED_MONTHS,
    merges.rfm_incremental_refresh: merges_sql.REFRESHED_RFM,
    reports.category_revenue_share: reports_sql.CATEGORY_REVENUE_SHARE,
    reports.segment_spending: reports_sql.SEGMENT_SPENDING,
    reports.monthly_activity: reports_sql.MONTHLY_ACTIVITY,
    reports.top_customers: reports_sql.TOP_CUSTOMERS,
    reports.join_cohorts: reports_sql.JOIN_COHORTS,
    reports.product_performance: reports_sql.PRODUCT_PERFORMANCE,
    reports.monthly_revenue_growth: reports_sql.MONTHLY_REVENUE_GROWTH,
    reports.top_products_per_segment: reports_sql.TOP_PRODUCTS_PER_SEGMENT,
    reports.reprice_stored_sales: reports_sql.REPRICED_SALES,
    reports.pareto_share: reports_sql.PARETO_SHARE,
    reports.revenue_concentration_curve: reports_sql.CONCENTRATION_CURVE,
    reports.product_repeat_buyers: reports_sql.REPEAT_BUYERS,
    reports.products_bought_together: reports_sql.BOUGHT_TOGETHER,
    customers.rfm_features: customers_sql.RFM_FEATURES,
    customers.rfm_quintile_scores: customers_sql.QUINTILE_SCORES,
    customers.segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.purchase_intervals: customers_sql.PURCHASE_INTERVALS,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_lifecycle_by_month: customers_sql.LIFECYCLE_BY_MONTH,
    customers.rolling_active_customers: customers_sql.ROLLING_ACTIVE_CUSTOMERS,
    customers.duplicate_accounts: customers_sql.DUPLICATE_ACCOUNTS,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.kpi_cards: dashboard_sql.KPI_CARDS,
    dashboard.monthly_trend: dashboard_sql.MONTHLY_TREND,
    dashboard.trend_highlights: dashboard_sql.TREND_HIGHLIGHTS,
    dashboard.category_revenue: dashboard_sql.CATEGORY_REVENUE,
    dashboard.segment_scatter: dashboard_sql.SEGMENT_SCATTER,
    dashboard.scatter_density_grid: dashboard_sql.DENSITY_GRID,
    dashboard.persona_slicer_cube: dashboard_sql.SLICER_CUBE,
    exports.dashboard_export: exports_sql.DASHBOARD_PANELS,
    exports.csv_export_round_trip: exports_sql.CUSTOMERS_READ_BACK,
    exports.sales_wide_extract: exports_sql.WIDE_SALES,
    exports.persona_audience_export: exports_sql.PERSONA_AUDIENCES,
    scoring.segment_write_back: scoring_sql.RELABELLED_CUSTOMERS,
    scoring.assign_clusters: scoring_sql.NEAREST_TWO_CLUSTERS,
    scoring.cluster_persona_naming: scoring_sql.RENAMED_CLUSTERS,
    scoring.cluster_variance_explained: scoring_sql.VARIANCE_EXPLAINED,
    scoring.cluster_silhouette: scoring_sql.SILHOUETTE,
    scoring.rfm_feature_drift: scoring_sql.FEATURE_DRIFT,
    scoring.segment_migration: scoring_sql.SEGMENT_MIGRATION,
    scoring.segment_history: scoring_sql.PERSONA_HISTORY,
    end_to_end.store_refresh_run: merges_sql.REFRESHED_CUSTOMERS,
    raw_feeds.stream_sales_ingest: raw_feeds_sql.INGESTED_SALES,
    raw_feeds.stream_daily_category_revenue: raw_feeds_sql.DAILY_CATEGORY_REVENUE,
    raw_feeds.stream_customer_updates: raw_feeds_sql.CURRENT_CUSTOMERS,
    raw_feeds.stream_feed_quality: raw_feeds_sql.FEED_QUALITY,
    sales.stream_kpi_summary: sales_sql.CURRENT_KPIS,
    sales.stream_monthly_segment_activity: sales_sql.MONTHLY_SEGMENT_ACTIVITY,
    sales.stream_persona_scoring: sales_sql.CURRENT_PERSONAS,
}

ORDERED_JOBS = {
    reports.category_revenue_share,
    reports.segment_spending,
    reports.monthly_activity,
    reports.top_customers,
    reports.join_cohorts,
    reports.product_performance,
    customers.segment_summary,
    dashboard.monthly_trend,
    dashboard.category_revenue,
}


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_JOB, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, data):
    input_dir = request.getfixturevalue(data)
    if data == "empty" and query is scoring.cluster_persona_naming:
        with pytest.raises(ModelError, match="non-empty clusters"):
            query(spark, input_dir)
    else:
        assert_matches_sql(
            query(spark, input_dir),
            input_dir,
            REFERENCE_SQL_BY_JOB[query],
            ordered=query in ORDERED_JOBS,
        )
