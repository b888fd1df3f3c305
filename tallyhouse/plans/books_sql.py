"""DuckDB SQL stating what restated revenue, stock against sales and the rows set aside by a refresh are.

For restated revenue, each closing's books are rebuilt from nothing, from the rows that were there by then.
"""

from __future__ import annotations

from tallyhouse.plans.models_sql import FACT_ORDERS_SQL, LATEST_ITEMS_SQL, MART_CTES, code_sql

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""
WITH closings AS (
    SELECT CAST(UNNEST(generate_series(
        date_trunc('month', (SELECT MIN(created_at) FROM shop_orders)) + INTERVAL 1 MONTH,
        date_trunc('month', (SELECT MAX(created_at) FROM (SELECT created_at FROM shop_orders UNION ALL SELECT created_at FROM order_items))) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH)) AS DATE) AS closing
),
orders AS (
    SELECT closing, order_id, {code_sql('status', 'unknown')} AS status, date_trunc('month', created_at) AS month,
           ROW_NUMBER() OVER (PARTITION BY closing, order_id ORDER BY created_at DESC NULLS LAST, user_id ASC NULLS LAST,
               status ASC NULLS LAST, num_of_item ASC NULLS LAST) AS place
    FROM closings JOIN shop_orders ON created_at < closing OR created_at IS NULL
),
items AS (
    SELECT closing, order_id, {code_sql('status', 'unknown')} AS status, COALESCE(sale_price, 0) AS amount,
           ROW_NUMBER() OVER (PARTITION BY closing, id ORDER BY created_at DESC NULLS LAST, order_id ASC NULLS LAST,
               user_id ASC NULLS LAST, product_id ASC NULLS LAST, inventory_item_id ASC NULLS LAST, status ASC NULLS LAST,
               sale_price ASC NULLS LAST) AS place
    FROM closings JOIN order_items ON created_at < closing OR created_at IS NULL
),
books AS (
    SELECT o.closing, CAST(o.month AS DATE) AS month, COUNT(DISTINCT o.order_id) AS order_volume, SUM(CAST(i.amount AS DECIMAL(18,6))) AS revenue
    FROM orders o JOIN items i ON i.closing = o.closing AND i.order_id = o.order_id
    WHERE o.place = 1 AND i.place = 1 AND o.month IS NOT NULL AND o.status NOT IN ('cancelled', 'canceled')
      AND i.status NOT IN ('cancelled', 'canceled', 'returned')
    GROUP BY ALL
),
filled AS (
    SELECT c.closing, m.month, COALESCE(order_volume, 0) AS order_volume, COALESCE(revenue, 0) AS revenue
    FROM closings c JOIN (SELECT month, MIN(closing) AS first FROM books GROUP BY month) m ON c.closing >= m.first
    LEFT JOIN books b ON b.closing = c.closing AND b.month = m.month
)
SELECT closing, month, order_volume, CAST(ROUND(revenue, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(revenue - COALESCE(LAG(revenue) OVER (PARTITION BY month ORDER BY closing), 0), 2) AS DOUBLE) AS revenue_change
FROM filled"""

STOCK_SALES_MISMATCHES_SQL = MART_CTES + """,
lines AS (
    SELECT i.inventory_item_id AS unit, COUNT(*) AS sold_lines, CAST(SUM(CAST(line_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    WHERE order_status NOT IN ('cancelled', 'canceled') AND item_status NOT IN ('cancelled', 'canceled', 'returned')
    GROUP BY i.inventory_item_id
)
SELECT DISTINCT id AS inventory_item_id, 'no sale' AS problem, 0 AS sold_lines, 0.0 AS revenue
FROM inventory_items WHERE sold_at IS NOT NULL AND id NOT IN (SELECT unit FROM lines WHERE unit IS NOT NULL)
UNION ALL
SELECT unit, 'still in stock', sold_lines, revenue FROM lines WHERE unit IN (SELECT id FROM inventory_items WHERE sold_at IS NULL)
UNION ALL
SELECT unit, 'sold twice', sold_lines, revenue FROM lines WHERE sold_lines > 1 AND unit IS NOT NULL"""

ROWS_SET_ASIDE_SQL = f"""
WITH orders AS ({FACT_ORDERS_SQL}), items AS ({LATEST_ITEMS_SQL})
SELECT 'fact_orders' AS table_name, order_id AS key_value, 'order without date' AS reason FROM orders WHERE order_date IS NULL
UNION ALL
SELECT 'fact_order_items', i.id, CASE WHEN o.order_id IS NULL THEN 'order missing' ELSE 'order set aside' END
FROM items i LEFT JOIN orders o ON o.order_id = i.order_id WHERE o.order_date IS NULL"""
