"""DuckDB SQL stating what the sales breakdowns return."""

from __future__ import annotations

from tallyhouse.plans.sales_sql import METRIC_CTES, SALES_LINES_CTES

_MONEY = "CAST(SUM(CAST(line_revenue AS DECIMAL(18,6))) AS DOUBLE)"

SOLD_LINES_WITHOUT_PRODUCT_SQL = SALES_LINES_CTES + f"""
SELECT product_id, COUNT(*) AS lines, {_MONEY} AS revenue,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM sales_lines l
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = l.product_id)
GROUP BY product_id"""

DAILY_REVENUE_BY_DISTRIBUTION_CENTER_SQL = SALES_LINES_CTES + f"""
SELECT l.order_date, p.distribution_center_id, c.center_name,
       COUNT(*) AS units_sold, COUNT(DISTINCT l.order_id) AS order_volume, {_MONEY} AS revenue
FROM dated_lines l
LEFT JOIN dim_products p ON p.product_id = l.product_id
LEFT JOIN dim_distribution_centers c ON c.distribution_center_id = p.distribution_center_id
GROUP BY l.order_date, p.distribution_center_id, c.center_name"""

DAILY_REVENUE_BY_TRAFFIC_SOURCE_SQL = SALES_LINES_CTES + f"""
SELECT l.order_date, u.traffic_source, COUNT(DISTINCT l.order_id) AS order_volume,
       COUNT(DISTINCT l.user_id) AS buyers, {_MONEY} AS revenue
FROM dated_lines l LEFT JOIN dim_users u ON u.user_id = l.user_id
GROUP BY l.order_date, u.traffic_source"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = SALES_LINES_CTES + f"""
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, u.country,
       COUNT(DISTINCT l.order_id) AS order_volume, COUNT(DISTINCT l.user_id) AS buyers, {_MONEY} AS revenue
FROM dated_lines l LEFT JOIN dim_users u ON u.user_id = l.user_id
GROUP BY 1, 2"""

DAILY_REVENUE_BY_DEPARTMENT_SQL = SALES_LINES_CTES + f"""
SELECT l.order_date, p.department, COUNT(*) AS units_sold,
       COUNT(DISTINCT l.order_id) AS order_volume, {_MONEY} AS revenue
FROM dated_lines l LEFT JOIN dim_products p ON p.product_id = l.product_id
GROUP BY l.order_date, p.department"""

MONTHLY_CATEGORY_REVENUE_SQL = SALES_LINES_CTES + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       COUNT(DISTINCT order_id) AS order_volume, COUNT(*) AS units_sold, {_MONEY} AS revenue
FROM dated_lines GROUP BY 1, 2"""

ORDER_STATUS_DAILY_COUNTS_SQL = SALES_LINES_CTES + """
SELECT order_date, order_status, COUNT(*) AS orders FROM fact_orders GROUP BY 1, 2"""

ITEM_STATUS_MIX_BY_CATEGORY_SQL = SALES_LINES_CTES + """
SELECT p.category, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE i.item_status = 'returned') AS returned,
       COUNT(*) FILTER (WHERE i.item_status IN ('cancelled', 'canceled')) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE i.item_status = 'returned') AS DOUBLE) / COUNT(*) AS return_rate
FROM fact_order_items i LEFT JOIN dim_products p ON p.product_id = i.product_id
GROUP BY p.category"""

DECLARED_VS_ACTUAL_ITEM_COUNT_SQL = SALES_LINES_CTES + """
SELECT o.order_id, o.order_status, o.num_of_item AS declared,
       CAST(COALESCE(a.actual, 0) AS BIGINT) AS actual
FROM fact_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS actual FROM fact_order_items GROUP BY order_id) a
  ON a.order_id = o.order_id
WHERE o.num_of_item <> COALESCE(a.actual, 0)"""

TOP_PRODUCTS_BY_REVENUE_SQL = SALES_LINES_CTES + """,
totals AS (
    SELECT product_id, COUNT(*) AS units_sold, SUM(CAST(line_revenue AS DECIMAL(18,6))) AS revenue
    FROM sales_lines GROUP BY product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.revenue DESC, t.product_id ASC NULLS LAST) AS INTEGER) AS rank,
       t.product_id, p.product_name, t.units_sold, CAST(t.revenue AS DOUBLE) AS revenue
FROM totals t LEFT JOIN dim_products p ON p.product_id = t.product_id
ORDER BY rank LIMIT 10"""

CATEGORY_REVENUE_SHARE_SQL = METRIC_CTES + """
SELECT order_date, category, category_revenue, daily_revenue,
       CASE WHEN daily_revenue = 0 THEN NULL ELSE category_revenue / daily_revenue END AS revenue_share
FROM daily_commerce_metrics"""

RUNNING_REVENUE_TO_DATE_SQL = METRIC_CTES + """
SELECT order_date, daily_order_volume, CAST(daily_revenue AS DOUBLE) AS daily_revenue,
       CAST(SUM(daily_order_volume) OVER w AS BIGINT) AS cumulative_order_volume,
       CAST(SUM(daily_revenue) OVER w AS DOUBLE) AS cumulative_revenue
FROM by_day
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date"""

DAILY_CATEGORY_ROLLUP_SQL = SALES_LINES_CTES + f"""
SELECT 'day_category' AS level, order_date, category, COUNT(DISTINCT order_id) AS order_volume,
       COUNT(*) AS units_sold, {_MONEY} AS revenue
FROM dated_lines GROUP BY order_date, category
UNION ALL
SELECT 'day', order_date, NULL, COUNT(DISTINCT order_id), COUNT(*), {_MONEY}
FROM dated_lines GROUP BY order_date
UNION ALL
SELECT 'total', NULL, NULL, COUNT(DISTINCT order_id), COUNT(*), {_MONEY}
FROM dated_lines"""

CUSTOMER_LIFETIME_REVENUE_SQL = SALES_LINES_CTES + f"""
SELECT l.user_id, u.country, u.traffic_source, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(*) AS units_sold, {_MONEY} AS revenue,
       MIN(l.order_date) AS first_order_date, MAX(l.order_date) AS last_order_date
FROM dated_lines l LEFT JOIN dim_users u ON u.user_id = l.user_id
GROUP BY l.user_id, u.country, u.traffic_source"""

NEW_VS_RETURNING_BUYERS_SQL = SALES_LINES_CTES + """,
buyer_days AS (SELECT DISTINCT user_id, order_date FROM dated_lines WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(order_date) AS first_day FROM buyer_days GROUP BY user_id)
SELECT d.order_date, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE d.order_date = f.first_day) AS new_buyers,
       COUNT(*) FILTER (WHERE d.order_date <> f.first_day) AS returning_buyers
FROM buyer_days d JOIN firsts f ON f.user_id = d.user_id
GROUP BY d.order_date"""

MONTHLY_TOP_CATEGORIES_SQL = SALES_LINES_CTES + """,
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, COUNT(*) AS units_sold,
           SUM(CAST(line_revenue AS DECIMAL(18,6))) AS revenue
    FROM dated_lines GROUP BY 1, 2
)
SELECT month, category, units_sold, CAST(revenue AS DOUBLE) AS revenue
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY revenue DESC, category ASC NULLS LAST) AS rn
    FROM monthly
) WHERE rn = 1"""

BUYER_REPEAT_RATE_SQL = SALES_LINES_CTES + """,
per_buyer AS (
    SELECT user_id, COUNT(DISTINCT order_date) AS days FROM dated_lines WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(date_trunc('month', u.created_at_utc) AS DATE) AS signup_month, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE b.days >= 2) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE b.days >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM per_buyer b LEFT JOIN dim_users u ON u.user_id = b.user_id
GROUP BY 1"""
