"""DuckDB SQL stating what the event, inventory, monitoring and export queries return."""

from __future__ import annotations

from tallyhouse.plans.models_sql import MART_CTES, clean_sql
from tallyhouse.sources.exports import EXPORT_OF_STAGING, RAW_SCHEMAS

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT id, user_id, sequence_number, session_id, created_at, ip_address, city, state,
       postal_code, browser, traffic_source, uri, event_type
FROM web_events"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, event_type, COUNT(DISTINCT id) AS events,
       COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users
FROM web_events GROUP BY 1, 2"""

INVENTORY_ON_HAND_BY_CENTER_SQL = f"""
SELECT product_distribution_center_id AS distribution_center_id,
       {clean_sql('product_category', 'Uncategorized')} AS category,
       COUNT(*) AS units_on_hand,
       CAST(SUM(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) AS stock_cost
FROM (SELECT DISTINCT * FROM inventory_items) WHERE sold_at IS NULL
GROUP BY 1, 2"""

DATA_FRESHNESS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE created_at IS NULL) "
    f"AS rows_without_time, MIN(created_at) AS earliest_created_at, MAX(created_at) AS latest_created_at "
    f"FROM {t}"
    for t in ["shop_users", "shop_orders", "order_items", "inventory_items", "web_events"]
)

DUPLICATE_RAW_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, SUM(n) AS copies, COUNT(*) AS versions "
    f"FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k} HAVING SUM(n) > 1"
    for t, k in [
        ("shop_users", "id"), ("shop_products", "id"), ("distribution_centers", "id"),
        ("shop_orders", "order_id"), ("order_items", "id"),
    ]
)

_DUCKDB_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                 "timestamp_ntz": "TIMESTAMP"}

VALIDATE_EXPORT_SCHEMAS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{EXPORT_OF_STAGING[name]}' AS table_name, '{f.name}' AS column_name, TRUE AS present, "
    f"COUNT(*) FILTER (WHERE {f.name} IS NOT NULL AND TRY_CAST({f.name} AS "
    f"{_DUCKDB_TYPES[f.dataType.simpleString()]}) IS NULL) = 0 AS castable FROM {EXPORT_OF_STAGING[name]}"
    for name, schema in RAW_SCHEMAS.items()
    for f in schema.fields
)

PARTITIONED_FACT_EXPORT_SQL = MART_CTES + """
SELECT o.order_date, COUNT(*) AS rows, CAST(SUM(CAST(i.line_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM fact_order_items i LEFT JOIN fact_orders o ON o.order_id = i.order_id
GROUP BY o.order_date"""

DAILY_CONVERSION_FUNNEL_SQL = """
WITH per_session AS (
    SELECT CAST(created_at AS DATE) AS event_date, session_id,
           MAX(CASE WHEN event_type = 'product' THEN 1 ELSE 0 END) AS product,
           MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS cart,
           MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchase
    FROM web_events GROUP BY 1, 2
)
SELECT event_date, COUNT(*) AS sessions, CAST(SUM(product) AS BIGINT) AS product_sessions,
       CAST(SUM(cart) AS BIGINT) AS cart_sessions, CAST(SUM(purchase) AS BIGINT) AS purchase_sessions,
       CAST(SUM(purchase) AS DOUBLE) / COUNT(*) AS purchase_rate
FROM per_session GROUP BY event_date"""
