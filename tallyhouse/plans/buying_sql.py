"""DuckDB SQL stating what the reports on visits, baskets and waiting times return.

Built on the fragments of ``models_sql`` and ``sales_sql``; each statement takes the plainest way to its
result, such as comparing an order with every earlier event of its buyer.
"""

from __future__ import annotations

from tallyhouse.plans.models_sql import LATEST_ITEMS_SQL, MART_CTES, clean_sql, code_sql
from tallyhouse.plans.sales_sql import SALES_LINES_CTES

ORDER_LAST_VISIT_SQL = MART_CTES + """
SELECT order_id, user_id, created_at_utc AS ordered_at, session_id, traffic_source, visited_at
FROM (
    SELECT o.*, e.session_id, e.traffic_source, e.created_at AS visited_at,
           ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY e.created_at DESC NULLS LAST, e.id DESC) AS place
    FROM fact_orders o
    LEFT JOIN web_events e ON e.user_id = o.user_id AND e.created_at <= o.created_at_utc
    WHERE o.order_status NOT IN ('cancelled', 'canceled')
) WHERE place = 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_LINES_CTES + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM sales_lines),
sold AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id)
SELECT p.product_a, p.product_b, p.orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY x.product_id, y.product_id HAVING COUNT(*) >= 5
) p
JOIN sold a ON a.product_id = p.product_a
JOIN sold b ON b.product_id = p.product_b"""

PRODUCT_VIEWS_AND_SALES_SQL = SALES_LINES_CTES + r""",
views AS (
    SELECT TRY_CAST(regexp_extract(uri, '^/product/([0-9]+)(\?.*)?$', 1, 's') AS BIGINT) AS product_id,
           COUNT(DISTINCT id) AS views, COUNT(DISTINCT session_id) AS sessions
    FROM web_events WHERE event_type = 'product' AND regexp_matches(uri, '^/product/([0-9]+)(\?.*)?$', 's')
    GROUP BY 1
),
sales AS (
    SELECT product_id, COUNT(*) AS units_sold, CAST(SUM(CAST(line_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue
    FROM sales_lines GROUP BY product_id
)
SELECT product_id, p.product_name, COALESCE(views, 0) AS views, COALESCE(sessions, 0) AS sessions,
       COALESCE(units_sold, 0) AS units_sold, COALESCE(revenue, 0) AS revenue,
       CAST(COALESCE(units_sold, 0) AS DOUBLE) / sessions AS units_per_session
FROM views FULL JOIN sales USING (product_id) LEFT JOIN dim_products p USING (product_id)"""

FULFILMENT_TIMES_SQL = MART_CTES + f""",
waits AS (
    SELECT p.distribution_center_id,
           CAST(FLOOR((epoch_us(i.shipped_at) - epoch_us(o.ordered_at)) / 3600000000.0) AS BIGINT) AS to_ship,
           CAST(FLOOR((epoch_us(i.delivered_at) - epoch_us(o.ordered_at)) / 3600000000.0) AS BIGINT) AS to_deliver
    FROM ({LATEST_ITEMS_SQL.replace("sale_price ASC NULLS LAST", "sale_price ASC NULLS LAST, shipped_at ASC NULLS LAST, delivered_at ASC NULLS LAST")}) i
    JOIN (SELECT order_id, MIN(created_at) AS ordered_at FROM shop_orders GROUP BY order_id) o ON o.order_id = i.order_id
    LEFT JOIN dim_products p ON p.product_id = i.product_id
)
SELECT w.distribution_center_id, ANY_VALUE(c.center_name) AS center_name,
       COUNT(to_ship) AS shipped_units, quantile_disc(to_ship, 0.5) AS median_hours_to_ship,
       quantile_disc(to_ship, 0.9) AS p90_hours_to_ship,
       COUNT(to_deliver) AS delivered_units, quantile_disc(to_deliver, 0.5) AS median_hours_to_deliver,
       quantile_disc(to_deliver, 0.9) AS p90_hours_to_deliver
FROM waits w LEFT JOIN dim_distribution_centers c ON c.distribution_center_id = w.distribution_center_id
GROUP BY w.distribution_center_id"""

FACT_WEB_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT ON (id) * FROM web_events),
placed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY sequence_number, created_at, id) AS place FROM seen
)
SELECT session_id, MIN(user_id) AS user_id, MIN(created_at) AS started_at, MAX(created_at) AS ended_at,
       COUNT(*) AS events, MAX(CASE WHEN place = 1 THEN split_part(uri, '?', 1) END) AS landing_page,
       MAX(CASE WHEN place = 1 THEN traffic_source END) AS traffic_source,
       COUNT(DISTINCT CASE WHEN event_type = 'product' THEN NULLIF(regexp_extract(uri, '^/product/([0-9]+)', 1), '') END) AS products_viewed,
       COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM placed GROUP BY session_id"""

DIM_USERS_HISTORY_SQL = f"""
WITH versions AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id, created_at ORDER BY first_name ASC NULLS LAST,
            last_name ASC NULLS LAST, email ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST,
            city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, traffic_source ASC NULLS LAST) AS place,
            MAX(created_at) OVER (PARTITION BY id) AS latest
        FROM shop_users
    ) WHERE place = 1 AND (created_at IS NOT NULL OR latest IS NULL)
)
SELECT id AS user_id, {clean_sql('first_name', 'Unknown')} AS first_name, {clean_sql('last_name', 'Unknown')} AS last_name,
       {code_sql('email', 'unknown@example.com')} AS email, CAST(age AS INTEGER) AS age, {clean_sql('gender', 'U')} AS gender,
       {clean_sql('city', 'Unknown')} AS city, {clean_sql('state', 'Unknown')} AS state,
       {clean_sql('country', 'Unknown')} AS country, {clean_sql('traffic_source', 'Unknown')} AS traffic_source,
       created_at AS valid_from, LEAD(created_at) OVER (PARTITION BY id ORDER BY created_at) AS valid_to,
       created_at IS NOT DISTINCT FROM latest AS is_current
FROM versions"""
