"""The mart models, sold-line metrics, reports and checks agree with their SQL statements."""

import pytest

from tallyhouse import jobs
from tallyhouse.plans import analytics_sql, models_sql, operations_sql, quality_sql, sales_sql, warehouse_sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "dim_users": (jobs.dim_users, models_sql.DIM_USERS_SQL, False),
    "dim_products": (jobs.dim_products, models_sql.DIM_PRODUCTS_SQL, False),
    "dim_distribution_centers": (jobs.dim_distribution_centers, models_sql.DIM_DISTRIBUTION_CENTERS_SQL, False),
    "fact_orders": (jobs.fact_orders, models_sql.FACT_ORDERS_SQL, False),
    "fact_order_items": (jobs.fact_order_items, models_sql.FACT_ORDER_ITEMS_SQL, False),
    "orphan_order_items": (jobs.orphan_order_items, models_sql.ORPHAN_ORDER_ITEMS_SQL, False),
    "orders_without_date": (jobs.orders_without_date, models_sql.ORDERS_WITHOUT_DATE_SQL, False),
    "active_orders": (jobs.active_orders, models_sql.ACTIVE_ORDERS_SQL, False),
    "sold_order_items": (jobs.sold_order_items, models_sql.SOLD_ORDER_ITEMS_SQL, False),
    "sales_lines": (jobs.sales_lines, sales_sql.SALES_LINES_SQL, False),
    "daily_commerce_metrics": (jobs.daily_commerce_metrics, sales_sql.DAILY_COMMERCE_METRICS_SQL, True),
    "daily_summary_metrics": (jobs.daily_summary_metrics, sales_sql.DAILY_SUMMARY_METRICS_SQL, True),
    "daily_top_category": (jobs.daily_top_category, sales_sql.DAILY_TOP_CATEGORY_SQL, False),
    "recent_daily_sales": (jobs.recent_daily_sales, sales_sql.RECENT_DAILY_SALES_SQL, True),
    "recent_category_sales": (jobs.recent_category_sales, sales_sql.RECENT_CATEGORY_SALES_SQL, True),
    "recent_top_categories": (jobs.recent_top_categories, sales_sql.RECENT_TOP_CATEGORIES_SQL, True),
    "quality_report": (jobs.quality_report, quality_sql.QUALITY_REPORT_SQL, True),
    "sold_lines_without_product": (jobs.sold_lines_without_product, analytics_sql.SOLD_LINES_WITHOUT_PRODUCT_SQL, False),
    "daily_revenue_by_distribution_center": (jobs.daily_revenue_by_distribution_center, analytics_sql.DAILY_REVENUE_BY_DISTRIBUTION_CENTER_SQL, False),
    "daily_revenue_by_traffic_source": (jobs.daily_revenue_by_traffic_source, analytics_sql.DAILY_REVENUE_BY_TRAFFIC_SOURCE_SQL, False),
    "monthly_revenue_by_country": (jobs.monthly_revenue_by_country, analytics_sql.MONTHLY_REVENUE_BY_COUNTRY_SQL, False),
    "daily_revenue_by_department": (jobs.daily_revenue_by_department, analytics_sql.DAILY_REVENUE_BY_DEPARTMENT_SQL, False),
    "monthly_category_revenue": (jobs.monthly_category_revenue, analytics_sql.MONTHLY_CATEGORY_REVENUE_SQL, False),
    "order_status_daily_counts": (jobs.order_status_daily_counts, analytics_sql.ORDER_STATUS_DAILY_COUNTS_SQL, False),
    "item_status_mix_by_category": (jobs.item_status_mix_by_category, analytics_sql.ITEM_STATUS_MIX_BY_CATEGORY_SQL, False),
    "declared_vs_actual_item_count": (jobs.declared_vs_actual_item_count, analytics_sql.DECLARED_VS_ACTUAL_ITEM_COUNT_SQL, False),
    "top_products_by_revenue": (jobs.top_products_by_revenue, analytics_sql.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    "category_revenue_share": (jobs.category_revenue_share, analytics_sql.CATEGORY_REVENUE_SHARE_SQL, False),
    "running_revenue_to_date": (jobs.running_revenue_to_date, analytics_sql.RUNNING_REVENUE_TO_DATE_SQL, True),
    "daily_category_rollup": (jobs.daily_category_rollup, analytics_sql.DAILY_CATEGORY_ROLLUP_SQL, False),
    "customer_lifetime_revenue": (jobs.customer_lifetime_revenue, analytics_sql.CUSTOMER_LIFETIME_REVENUE_SQL, False),
    "distinct_events": (jobs.distinct_events, operations_sql.DISTINCT_EVENTS_SQL, False),
    "daily_event_counts": (jobs.daily_event_counts, operations_sql.DAILY_EVENT_COUNTS_SQL, False),
    "inventory_on_hand_by_center": (jobs.inventory_on_hand_by_center, operations_sql.INVENTORY_ON_HAND_BY_CENTER_SQL, False),
    "data_freshness_report": (jobs.data_freshness_report, operations_sql.DATA_FRESHNESS_REPORT_SQL, False),
    "duplicate_raw_keys": (jobs.duplicate_raw_keys, operations_sql.DUPLICATE_RAW_KEYS_SQL, False),
    "validate_export_schemas": (jobs.validate_export_schemas, operations_sql.VALIDATE_EXPORT_SCHEMAS_SQL, False),
    "partitioned_fact_export": (jobs.partitioned_fact_export, operations_sql.PARTITIONED_FACT_EXPORT_SQL, False),
    "daily_conversion_funnel": (jobs.daily_conversion_funnel, operations_sql.DAILY_CONVERSION_FUNNEL_SQL, False),
    "new_vs_returning_buyers": (jobs.new_vs_returning_buyers, analytics_sql.NEW_VS_RETURNING_BUYERS_SQL, False),
    "monthly_top_categories": (jobs.monthly_top_categories, analytics_sql.MONTHLY_TOP_CATEGORIES_SQL, False),
    "buyer_repeat_rate": (jobs.buyer_repeat_rate, analytics_sql.BUYER_REPEAT_RATE_SQL, False),
    "stage_all_sources": (jobs.stage_all_sources, warehouse_sql.STAGE_ALL_SOURCES_SQL, False),
    "stage_single_source": (jobs.stage_single_source, warehouse_sql.STAGE_SINGLE_SOURCE_SQL, False),
    "transform_dimensions": (jobs.transform_dimensions, warehouse_sql.TRANSFORM_DIMENSIONS_SQL, False),
    "transform_facts": (jobs.transform_facts, warehouse_sql.TRANSFORM_FACTS_SQL, False),
    "publish_metric_views": (jobs.publish_metric_views, warehouse_sql.PUBLISH_METRIC_VIEWS_SQL, False),
    "transform_all": (jobs.transform_all, warehouse_sql.TRANSFORM_ALL_SQL, False),
    "full_refresh": (jobs.full_refresh, warehouse_sql.FULL_REFRESH_SQL, False),
    **{
        f"check_{name}": (getattr(jobs, f"check_{name}"), sql, False)
        for name, sql in quality_sql.CHECK_SQL.items()
    },
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    path = data_dir(folder)
    rows = assert_same(job(spark, path), path, sql, ordered=ordered)
    assert rows > 0
