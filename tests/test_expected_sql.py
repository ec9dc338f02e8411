"""Compare each deterministic job with its reference SQL, run in DuckDB against the same tables."""

import pytest

from starmart.incremental import expected_sql as incremental_sql
from starmart.incremental import queries as incremental
from starmart.plans import expected_sql as plans_sql
from starmart.plans import queries as plans
from starmart.plans.facts import FACT_KEYS
from starmart.profiling import expected_sql as profiling_sql
from starmart.profiling import queries as profiling
from starmart.quality import expected_sql as quality_sql
from starmart.quality import queries as quality
from starmart.reports import expected_sql as reports_sql
from starmart.reports import queries as reports
from starmart.steps import expected_sql as steps_sql
from starmart.steps import queries as steps
from starmart.streaming import expected_sql as streaming_sql
from starmart.streaming import queries as streaming
from tests.support import assert_matches_sql

# Reference SQL for each job's full result.
EXPECTED_SQL_BY_QUERY = {
    plans.star_build_quarantine: plans_sql.SALES_WITH_REASON,
    plans.star_build_custom_model: plans_sql.FULFILMENT_SIZES,
    plans.dim_geography: plans_sql.DIM_GEOGRAPHY,
    plans.dim_date: plans_sql.DIM_DATE,
    plans.fact_orders: plans_sql.ORDER_FACT,
    plans.star_add_dimension: plans_sql.ROUTES,
    plans.export_customers: plans_sql.CUSTOMER_JSON,
    plans.star_export_portuguese: plans_sql.PORTUGUESE_SALES,
    plans.fact_status_snapshots: plans_sql.STATUS_SNAPSHOTS,
    quality.quality_gate: quality_sql.GATE_REPORT,
    quality.quality_gate_strict: quality_sql.STRICT_GATE_REPORT,
    quality.check_not_null: quality_sql.NOT_NULL_KEYS,
    quality.check_unique: quality_sql.UNIQUE_KEYS,
    quality.check_non_negative: quality_sql.NON_NEGATIVE_AMOUNTS,
    quality.check_source_keys: quality_sql.KEY_HEALTH,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.check_foreign_key: quality_sql.ORPHAN_VALUES,
    quality.check_accepted_values: quality_sql.UNACCEPTED_STATUSES,
    quality.check_value_ranges: quality_sql.RANGE_VIOLATIONS,
    quality.fact_reconciliation: quality_sql.ORDER_RECONCILIATION,
    quality.geo_outlier_points: quality_sql.OUTLIER_POINTS,
    quality.place_name_conformance: quality_sql.PLACE_NAMES,
    quality.customer_identity_merge: quality_sql.MERGED_IDENTITIES,
    quality.quality_trend: quality_sql.MONTHLY_VIOLATIONS,
    quality.check_address_states: quality_sql.STATE_MISMATCHES,
    quality.check_status_transitions: quality_sql.STATUS_TRANSITIONS,
    quality.sales_deduplicated: quality_sql.DEDUPLICATED_SALES,
    profiling.profile_measures: profiling_sql.MEASURE_PROFILE,
    profiling.profile_source_columns: profiling_sql.COLUMN_PROFILE,
    profiling.profile_column_dependencies: profiling_sql.COLUMN_DEPENDENCIES,
    profiling.profile_drift: profiling_sql.MONTHLY_DRIFT,
    profiling.category_mix_drift: profiling_sql.CATEGORY_MIX_DRIFT,
    profiling.price_outliers: profiling_sql.PRICE_OUTLIERS,
    profiling.daily_volume_anomalies: profiling_sql.VOLUME_ANOMALIES,
    profiling.heavy_join_keys: profiling_sql.HEAVY_KEYS,
    profiling.feed_freshness: profiling_sql.EXPORT_LAG,
    incremental.orders_upsert: incremental_sql.CURRENT_ORDERS,
    incremental.fact_month_backfill: incremental_sql.BACKFILLED_TOTALS,
    incremental.sales_summary_refresh: incremental_sql.DAILY_SUMMARY,
    incremental.star_run_diff: incremental_sql.CHANGED_SALES,
    incremental.fact_point_in_time: incremental_sql.SALES_AS_OF_PURCHASE,
    reports.sales_by_quarter_category: reports_sql.SALES_BY_QUARTER_AND_CATEGORY,
    reports.sales_cube: reports_sql.SALES_CUBE,
    reports.sales_growth_by_month: reports_sql.MONTHLY_GROWTH,
    reports.sales_rolling_by_state: reports_sql.ROLLING_BY_STATE,
    reports.sales_by_weekday: reports_sql.WEEKDAY_SALES,
    reports.revenue_by_status_pivot: reports_sql.REVENUE_BY_STATUS,
    reports.top_products_per_category: reports_sql.BEST_SELLERS,
    reports.product_abc_classes: reports_sql.ABC_CLASSES,
    reports.sales_by_photo_count: reports_sql.SALES_BY_PHOTO_COUNT,
    reports.product_pair_affinity: reports_sql.PRODUCT_PAIRS,
    reports.copurchase_groups: reports_sql.PRODUCT_FAMILIES,
    reports.seller_scorecard: reports_sql.SELLER_SCORECARD,
    reports.state_trade_flows: reports_sql.TRADE_FLOWS,
    reports.freight_by_distance: reports_sql.FREIGHT_BY_DISTANCE,
    reports.sales_geo_grid: reports_sql.DEMAND_GRID,
    reports.nearest_seller_coverage: reports_sql.SELLER_COVERAGE,
    reports.customer_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.customer_rfm: reports_sql.RFM_SCORES,
    streaming.stream_fact_append: plans_sql.SALES,
    streaming.stream_daily_sales: streaming_sql.SELLER_DAILY_SALES,
    streaming.stream_quality_monitor: streaming_sql.SELLER_VIOLATIONS,
    streaming.stream_order_item_match: streaming_sql.MATCHED_ITEMS,
    streaming.stream_order_milestones: streaming_sql.ORDER_MILESTONES,
    streaming.stream_status_counts: streaming_sql.STATUS_COUNTS,
    streaming.stream_stalled_orders: streaming_sql.STALLED_UPDATES,
    steps.stored_table_sizes: steps_sql.TABLE_ROW_COUNTS,
    steps.stored_amount_profile: steps_sql.AMOUNT_PROFILE,
    steps.item_measures: steps_sql.ITEM_MEASURES,
    steps.complete_orders: steps_sql.COMPLETE_ORDERS,
    steps.items_without_product_id: steps_sql.ITEMS_WITH_NULL_PRODUCT_ID,
    steps.orders_with_unaccepted_status: steps_sql.ORDERS_WITH_UNACCEPTED_STATUS,
    steps.items_with_negative_price: steps_sql.ITEMS_WITH_NEGATIVE_PRICE,
    steps.items_with_orders: steps_sql.ITEMS_WITH_ORDERS,
    steps.sellers_with_positions: steps_sql.SELLERS_WITH_COORDINATES,
    steps.products_with_translations: steps_sql.PRODUCTS_WITH_TRANSLATIONS,
    steps.orders_with_calendar: steps_sql.ORDERS_WITH_CALENDAR,
    steps.items_of_unknown_products: steps_sql.ITEMS_WITH_UNKNOWN_PRODUCTS,
    steps.mean_amounts_by_seller: steps_sql.MEAN_AMOUNTS_BY_SELLER,
    steps.distinct_points: steps_sql.DISTINCT_POINTS,
    steps.item_counts: steps_sql.ITEM_COUNTS,
    steps.distinct_item_ids: steps_sql.DISTINCT_ITEM_IDS,
    steps.amount_summary: steps_sql.AMOUNT_SUMMARY,
    steps.purchase_dates: steps_sql.PURCHASE_DATES,
    steps.purchase_years: steps_sql.PURCHASE_YEARS,
    steps.purchase_months: steps_sql.PURCHASE_MONTHS,
    steps.purchase_days_of_month: steps_sql.PURCHASE_DAYS_OF_MONTH,
    steps.purchase_quarters: steps_sql.PURCHASE_QUARTERS,
    steps.purchase_weekdays: steps_sql.PURCHASE_WEEKDAYS,
    steps.spaced_labels: steps_sql.SPACED_LABELS,
    steps.title_case_labels: steps_sql.TITLE_CASE_LABELS,
    steps.defaulted_labels: steps_sql.DEFAULTED_LABELS,
    steps.readable_labels: steps_sql.READABLE_LABELS,
    steps.items_with_buyers: steps_sql.ITEMS_WITH_BUYERS,
    steps.dimension_sizes: steps_sql.DIMENSION_KEY_COUNTS,
}
# Reference SQL for all columns except the hashed surrogate key, which only has to be non-null and unique.
KEYED_SQL_BY_QUERY = {
    plans.dim_customer: (plans_sql.DIM_CUSTOMER, "customer_key"),
    plans.dim_product: (plans_sql.DIM_PRODUCT, "product_key"),
    plans.dim_seller: (plans_sql.DIM_SELLER, "seller_key"),
    incremental.dim_product_upsert: (incremental_sql.CURRENT_PRODUCTS, "product_key"),
    incremental.late_product_resolution: (incremental_sql.PLACEHOLDERS, "product_key"),
    incremental.dim_product_scd2: (incremental_sql.PRODUCT_VERSIONS, "version_key"),
    incremental.dim_customer_scd2: (incremental_sql.ADDRESS_VERSIONS, "version_key"),
    steps.keyed_order_lines: (steps_sql.ORDER_LINES, "line_key"),
}
FACT_SQL_BY_QUERY = {
    plans.fact_sales: plans_sql.SALES,
    plans.fact_sales_by_business_key: plans_sql.SALES_BY_PERSON,
}


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_QUERY, ids=name_of)
def test_result_matches_sql(spark, exports, job):
    assert_matches_sql(job(spark, exports), exports, EXPECTED_SQL_BY_QUERY[job])


@pytest.mark.parametrize("job", KEYED_SQL_BY_QUERY, ids=name_of)
def test_result_with_hashed_key_matches_sql(spark, exports, job):
    assert_matches_sql(job(spark, exports), exports, *KEYED_SQL_BY_QUERY[job])


@pytest.mark.parametrize("job", FACT_SQL_BY_QUERY, ids=name_of)
def test_fact_table_matches_sql(spark, exports, job):
    assert_matches_sql(
        job(spark, exports).drop(*FACT_KEYS.values()), exports, FACT_SQL_BY_QUERY[job]
    )
