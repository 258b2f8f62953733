"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    get_sample_dir,
)
from tillhouse.plans.analytics import jobs as analytics
from tillhouse.plans.analytics import sql as analytics_sql
from tillhouse.plans.insights import jobs as insights
from tillhouse.plans.insights import sql as insights_sql
from tillhouse.plans.loading import jobs as loading
from tillhouse.plans.loading import sql as loading_sql
from tillhouse.plans.metadata import jobs as metadata
from tillhouse.plans.metadata import sql as metadata_sql
from tillhouse.plans.migration import jobs as migration
from tillhouse.plans.migration import sql as migration_sql
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.quality import sql as quality_sql
from tillhouse.session import overridden

REFERENCE_SQL = {
    loading.incremental_load: loading_sql.FACT_FROM_SOURCE,
    loading.csv_upload_load: loading_sql.STAGED_UPLOADS,
    loading.load_run_growth: loading_sql.GROWTH_BY_RUN,
    loading.backfill_batch_summary: loading_sql.GROWTH_BY_BATCH,
    loading.resume_stopped_load: loading_sql.RESUMED_BATCHES,
    loading.batch_rollback: loading_sql.DIMENSIONS_FROM_RETAINED_BATCHES,
    loading.dimension_labels_load: loading_sql.LABELLED_DIMENSIONS,
    loading.load_status: loading_sql.STAGING_STATUS,
    loading.csv_scan_positions: loading_sql.SCANNED_RECORDS,
    loading.normalize_headers: loading_sql.HEADER_LAYOUTS,
    loading.coerce_types: loading_sql.TYPED_ROWS,
    loading.batch_reject_counts: loading_sql.DELIVERY_COUNTS,
    loading.dedup_against_staging: loading_sql.UNSTAGED_LINES,
    loading.bulk_append_replace: loading_sql.BULK_TABLE_STATES,
    loading.fact_append_idempotent: loading_sql.FACT_FROM_STAGING,
    loading.upsert_products: loading_sql.PRODUCT_DIMENSION,
    loading.upsert_customers: loading_sql.CUSTOMER_DIMENSION,
    loading.upsert_countries: loading_sql.COUNTRY_DIMENSION,
    loading.clustered_range_read: loading_sql.DAILY_NET_TOTALS,
    loading.file_audit: loading_sql.FILE_LOG,
    loading.staging_rows: loading_sql.STAGED_ROWS,
    loading.quarantine_rows: loading_sql.QUARANTINED_ROWS,
    migration.merge_prior_products: migration_sql.MERGED_PRODUCTS,
    migration.merge_prior_customers: migration_sql.MERGED_CUSTOMERS,
    migration.merge_prior_countries: migration_sql.MERGED_COUNTRIES,
    migration.cumulative_merge_overcount: migration_sql.PRODUCT_OVERCOUNT,
    analytics.analytics_publish: analytics_sql.CONTROL_TOTALS,
    analytics.overview_kpis: analytics_sql.OVERVIEW,
    analytics.sales_by_country: analytics_sql.SALES_BY_COUNTRY,
    analytics.monthly_revenue_trend: analytics_sql.MONTHLY_REVENUE_TREND,
    analytics.top_products: analytics_sql.RANKED_PRODUCTS,
    analytics.customer_analysis: analytics_sql.SCORED_CUSTOMERS,
    analytics.daily_sales_summary: analytics_sql.DAILY_SALES_SUMMARY,
    analytics.returns_analysis: analytics_sql.RETURNS_BY_PRODUCT,
    analytics.returns_with_rate: analytics_sql.RETURN_RATES,
    analytics.returns_by_rate: analytics_sql.RETURNS_BY_RATE,
    analytics.customer_segments: analytics_sql.SEGMENT_BREAKDOWN,
    analytics.sales_metrics_range: analytics_sql.SALES_METRICS,
    analytics.products_topk: analytics_sql.TOP_PRODUCTS,
    analytics.top_products_k: analytics_sql.RANKED_TOP_PRODUCTS,
    analytics.customers_by_segment: analytics_sql.TOP_CUSTOMERS,
    analytics.customer_analysis_topk: analytics_sql.TOP_CUSTOMER_SCORES,
    analytics.countries_topk: analytics_sql.TOP_COUNTRIES,
    analytics.country_kpis: analytics_sql.COUNTRY_KPIS,
    analytics.daily_last_k: analytics_sql.RECENT_DAILY_SALES,
    analytics.serving_records: analytics_sql.PRODUCT_RECORDS,
    quality.source_export_and_profile: quality_sql.PROFILE_SUMMARY_SQL,
    quality.quality_metrics: quality_sql.CHECK_RESULTS_SQL,
    quality.profile_value_ranges: quality_sql.VALUE_RANGES_SQL,
    quality.profile_top_values: quality_sql.TOP_VALUES_SQL,
    quality.profile_first_rows: quality_sql.SAMPLE_ROWS_SQL,
    quality.duplicate_rows: quality_sql.DUPLICATE_LINES_SQL,
    quality.pk_violations: quality_sql.DUPLICATE_KEYS_SQL,
    quality.schema_limit_violations: quality_sql.OVERSIZED_VALUES_SQL,
    quality.staging_reconciliation: quality_sql.BATCH_RECONCILIATION_SQL,
    quality.source_tag_totals: quality_sql.FLOW_BY_TAG_SQL,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS_SQL,
    quality.model_audit: quality_sql.MODEL_AUDIT_SQL,
    quality.profile_columns: quality_sql.COLUMN_COUNTS_SQL,
    metadata.lake_deploy: metadata_sql.MEASURED_CATALOG,
    metadata.run_log_close: metadata_sql.CLOSED_RUNS,
    metadata.run_history: metadata_sql.RECENT_RUNS,
    metadata.latest_run_per_type: metadata_sql.CURRENT_STATES,
    metadata.run_health_daily: metadata_sql.DAILY_HEALTH,
    metadata.loaded_row_ranges: metadata_sql.LOADED_RANGES,
    metadata.catalog_usage_refresh: metadata_sql.CATALOG_USAGE,
    metadata.catalog_refresh: metadata_sql.REFRESHED_CATALOG,
    metadata.user_access_audit: metadata_sql.MONTHLY_ACCESS,
    metadata.lineage_closure: metadata_sql.DEPENDENCIES,
    metadata.catalog_change_impact: metadata_sql.CHANGE_IMPACT,
    metadata.lineage_refresh_order: metadata_sql.REFRESH_LEVELS,
    insights.invoice_totals: insights_sql.INVOICE_TOTALS,
    insights.cohort_retention: insights_sql.COHORT_RETENTION,
    insights.segment_migration: insights_sql.SEGMENT_MIGRATION,
    insights.product_abc_classes: insights_sql.ABC_CLASSES,
    insights.basket_pairs: insights_sql.FREQUENT_PRODUCT_PAIRS,
    insights.return_to_sale_matching: insights_sql.MATCHED_RETURNS,
    insights.region_revenue_rollup: insights_sql.REGION_ROLLUP,
    insights.guest_sales_by_weekday: insights_sql.SALES_BY_HOUR,
    insights.top_products_by_country_month: insights_sql.TOP_PRODUCTS_BY_COUNTRY_MONTH,
    insights.rolling_active_customers: insights_sql.ROLLING_ACTIVITY,
    insights.product_code_families: insights_sql.CODE_FAMILIES,
}
# Columns whose text or value the reference SQL does not determine. Other tests cover them.
EXCLUDED_COLUMNS = {
    loading.file_audit: ["error_message"],
    loading.staging_rows: ["load_timestamp", "file_name"],
    loading.quarantine_rows: ["raw_data_json"],
    quality.profile_columns: ["data_type", "size_bytes"],
}


def compare(job, spark, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df, REFERENCE_SQL[job], data_dir, EXCLUDED_COLUMNS.get(job, ())
    )
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield comparison futures for the selected jobs on one dataset, run concurrently as each leaves most cores idle."""
    data_dir = {
        "sample": get_sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with overridden(
        spark, LARGE_DATA_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job, spark, data_dir) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()
