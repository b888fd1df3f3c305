"""DuckDB SQL stating what the sold-line metrics and reports return.

Built on ``models_sql.MART_CTES``; revenue is summed as DECIMAL(18,6) and
returned as DOUBLE, as the Spark jobs do.
"""

from __future__ import annotations

from tallyhouse.plans.models_sql import MART_CTES

# Mart CTEs plus every sold line with its order date, buyer and category.
SALES_LINES_CTES = MART_CTES + """,
sales_lines AS (
    SELECT i.order_item_id, i.order_id, o.user_id, o.order_date, i.product_id, p.category, i.line_revenue
    FROM fact_order_items i
    JOIN fact_orders o ON o.order_id = i.order_id
    LEFT JOIN dim_products p ON p.product_id = i.product_id
    WHERE o.order_status NOT IN ('cancelled', 'canceled')
      AND i.item_status NOT IN ('cancelled', 'canceled', 'returned')
),
dated_lines AS (SELECT * FROM sales_lines WHERE order_date IS NOT NULL)"""

SALES_LINES_SQL = SALES_LINES_CTES + "\nSELECT * FROM sales_lines"

METRIC_CTES = SALES_LINES_CTES + """,
by_category AS (
    SELECT order_date, category,
           COUNT(DISTINCT order_id) AS category_order_volume,
           COUNT(*) AS units_sold,
           SUM(CAST(line_revenue AS DECIMAL(18,6))) AS category_revenue
    FROM dated_lines GROUP BY order_date, category
),
by_day AS (
    SELECT order_date,
           COUNT(DISTINCT order_id) AS daily_order_volume,
           SUM(CAST(line_revenue AS DECIMAL(18,6))) AS daily_revenue
    FROM dated_lines GROUP BY order_date
),
daily_commerce_metrics AS (
    SELECT c.order_date, c.category, c.category_order_volume, c.units_sold,
           CAST(c.category_revenue AS DOUBLE) AS category_revenue,
           d.daily_order_volume, CAST(d.daily_revenue AS DOUBLE) AS daily_revenue
    FROM by_category c JOIN by_day d ON c.order_date = d.order_date
),
daily_summary_metrics AS (
    SELECT order_date, daily_order_volume, CAST(daily_revenue AS DOUBLE) AS daily_revenue FROM by_day
),
daily_top_category AS (
    SELECT order_date, category, CAST(category_revenue AS DOUBLE) AS category_revenue
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY order_date ORDER BY category_revenue DESC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM by_category
    ) WHERE rn = 1
)"""

DAILY_COMMERCE_METRICS_SQL = METRIC_CTES + """
SELECT * FROM daily_commerce_metrics
ORDER BY order_date, category_revenue DESC, category ASC NULLS LAST"""

DAILY_SUMMARY_METRICS_SQL = METRIC_CTES + "\nSELECT * FROM daily_summary_metrics ORDER BY order_date"

DAILY_TOP_CATEGORY_SQL = METRIC_CTES + "\nSELECT * FROM daily_top_category"

RECENT_DAILY_SALES_SQL = METRIC_CTES + """
SELECT order_date, daily_order_volume, daily_revenue FROM daily_summary_metrics
ORDER BY order_date DESC LIMIT 10"""

RECENT_CATEGORY_SALES_SQL = METRIC_CTES + """
SELECT order_date, category, units_sold, category_revenue FROM daily_commerce_metrics
ORDER BY order_date DESC, category_revenue DESC, category ASC NULLS LAST LIMIT 10"""

RECENT_TOP_CATEGORIES_SQL = METRIC_CTES + """
SELECT order_date, category, category_revenue FROM daily_top_category
ORDER BY order_date DESC LIMIT 10"""
