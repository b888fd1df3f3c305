"""DuckDB SQL stating what the mart models return, over the raw export tables.

Used by the tests as an independent statement of each model: the exports are
registered as DuckDB views under their export names (``shop_users``,
``shop_orders`` and so on) and these queries run over them. The fragments are
composed into the statements of the metrics in ``sales_sql``.
"""

from __future__ import annotations

from tallyhouse.functions.text import SPACE_CHARACTERS


def clean_sql(col: str, default: str) -> str:
    """SQL for trimming the space characters and defaulting a blank or NULL value."""
    return f"COALESCE(NULLIF(TRIM({col}, '{SPACE_CHARACTERS}'), ''), '{default}')"


def code_sql(col: str, default: str) -> str:
    return f"LOWER({clean_sql(col, default)})"


def _latest(table: str, key: str, order: str) -> str:
    return (
        f"SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table}) WHERE rn = 1"
    )


LATEST_USERS_SQL = _latest(
    "shop_users",
    "id",
    "created_at DESC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, "
    "email ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST, city ASC NULLS LAST, "
    "state ASC NULLS LAST, country ASC NULLS LAST, traffic_source ASC NULLS LAST",
)

DIM_USERS_SQL = f"""
SELECT id AS user_id,
       {clean_sql('first_name', 'Unknown')} AS first_name,
       {clean_sql('last_name', 'Unknown')} AS last_name,
       {code_sql('email', 'unknown@example.com')} AS email,
       CAST(age AS INTEGER) AS age,
       {clean_sql('gender', 'U')} AS gender,
       {clean_sql('city', 'Unknown')} AS city,
       {clean_sql('state', 'Unknown')} AS state,
       {clean_sql('country', 'Unknown')} AS country,
       {clean_sql('traffic_source', 'Unknown')} AS traffic_source,
       created_at AS created_at_utc
FROM ({LATEST_USERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT id AS product_id,
       {clean_sql('name', 'Unknown Product')} AS product_name,
       {clean_sql('category', 'Uncategorized')} AS category,
       {clean_sql('brand', 'Unknown')} AS brand,
       {clean_sql('department', 'Unknown')} AS department,
       CAST(COALESCE(retail_price, 0) AS DOUBLE) AS retail_price,
       CAST(COALESCE(cost, 0) AS DOUBLE) AS cost,
       distribution_center_id
FROM ({_latest('shop_products', 'id',
               'name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, '
               'department ASC NULLS LAST, retail_price ASC NULLS LAST, cost ASC NULLS LAST, '
               'distribution_center_id ASC NULLS LAST')})
"""

DIM_DISTRIBUTION_CENTERS_SQL = f"""
SELECT id AS distribution_center_id,
       {clean_sql('name', 'Unknown')} AS center_name,
       latitude, longitude
FROM ({_latest('distribution_centers', 'id',
               'name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST')})
"""

FACT_ORDERS_SQL = f"""
SELECT order_id, user_id,
       {code_sql('status', 'unknown')} AS order_status,
       created_at AS created_at_utc,
       CAST(created_at AS DATE) AS order_date,
       CAST(COALESCE(num_of_item, 0) AS BIGINT) AS num_of_item
FROM ({_latest('shop_orders', 'order_id',
               'created_at DESC NULLS LAST, user_id ASC NULLS LAST, status ASC NULLS LAST, '
               'num_of_item ASC NULLS LAST')})
"""

LATEST_ITEMS_SQL = _latest(
    "order_items",
    "id",
    "created_at DESC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST, "
    "product_id ASC NULLS LAST, inventory_item_id ASC NULLS LAST, status ASC NULLS LAST, "
    "sale_price ASC NULLS LAST",
)

FACT_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id,
       {code_sql('status', 'unknown')} AS item_status,
       created_at AS created_at_utc,
       CAST(COALESCE(sale_price, 0) AS DOUBLE) AS sale_price,
       CAST(1 AS BIGINT) AS quantity,
       CAST(COALESCE(sale_price, 0) AS DOUBLE) AS line_revenue
FROM ({LATEST_ITEMS_SQL}) latest
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = latest.order_id)
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, order_id, product_id, status, created_at AS created_at_utc, sale_price
FROM ({LATEST_ITEMS_SQL}) latest
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = latest.order_id)
"""

# The five mart tables as common table expressions, for the statements built on them.
MART_CTES = f"""
WITH dim_users AS ({DIM_USERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
dim_distribution_centers AS ({DIM_DISTRIBUTION_CENTERS_SQL}),
fact_orders AS ({FACT_ORDERS_SQL}),
fact_order_items AS ({FACT_ORDER_ITEMS_SQL})"""

ORDERS_WITHOUT_DATE_SQL = MART_CTES + "\nSELECT * FROM fact_orders WHERE order_date IS NULL"

ACTIVE_ORDERS_SQL = (
    MART_CTES + "\nSELECT * FROM fact_orders WHERE order_status NOT IN ('cancelled', 'canceled')"
)

SOLD_ORDER_ITEMS_SQL = (
    MART_CTES
    + "\nSELECT * FROM fact_order_items WHERE item_status NOT IN ('cancelled', 'canceled', 'returned')"
)
