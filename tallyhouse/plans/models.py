"""Mart models: three dimensions and two facts built from the raw exports.

Each model keeps one current row per key and cleans its attributes:

* ``dim_users``: the latest sign-up record per user id.
* ``dim_products``: one record per product id, prices defaulted to zero.
* ``dim_distribution_centers``: one record per center id.
* ``fact_orders``: the latest version per order id, with a normalized status
  and the order's calendar date.
* ``fact_order_items``: the latest version per item id, kept only when its
  order exists. Deduplication comes first: when the latest version names a
  missing order the item is dropped, even if an older version was valid.

Ties on the timestamp (and copies without one) go to the row smallest on the
remaining raw columns, so every rebuild produces the same tables. NULL keys
form one group and keep one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import clean_code, clean_text, zero_if_null
from tallyhouse.operators import first_per_group, keep_latest, keep_one, keep_with_parent, orphans, sort_order

USER_TIEBREAK = [
    "first_name", "last_name", "email", "age", "gender",
    "city", "state", "country", "traffic_source",
]
PRODUCT_TIEBREAK = [
    "name", "category", "brand", "department", "retail_price", "cost", "distribution_center_id",
]
CENTER_TIEBREAK = ["name", "latitude", "longitude"]
ORDER_TIEBREAK = ["user_id", "status", "num_of_item"]
ITEM_TIEBREAK = ["order_id", "user_id", "product_id", "inventory_item_id", "status", "sale_price"]

DIM_USERS_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "age", "gender",
    "city", "state", "country", "traffic_source", "created_at_utc",
]
FACT_ORDERS_COLUMNS = [
    "order_id", "user_id", "order_status", "created_at_utc", "order_date", "num_of_item",
]
FACT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id",
    "item_status", "created_at_utc", "sale_price", "quantity", "line_revenue",
]


def latest_users(users: DataFrame) -> DataFrame:
    """The winning raw version of each user id."""
    return keep_latest(users, "id", "created_at", USER_TIEBREAK)


def clean_users(latest: DataFrame, *more: str) -> DataFrame:
    """Cleaned dimension columns of already deduplicated raw user rows, and the columns ``more`` as they are."""
    return latest.select(
        F.col("id").alias("user_id"),
        clean_text("first_name", "Unknown").alias("first_name"),
        clean_text("last_name", "Unknown").alias("last_name"),
        clean_code("email", "unknown@example.com").alias("email"),
        F.col("age").cast("int").alias("age"),
        clean_text("gender", "U").alias("gender"),
        clean_text("city", "Unknown").alias("city"),
        clean_text("state", "Unknown").alias("state"),
        clean_text("country", "Unknown").alias("country"),
        clean_text("traffic_source", "Unknown").alias("traffic_source"),
        F.col("created_at").alias("created_at_utc"),
        *more,
    )


def dim_users(users: DataFrame) -> DataFrame:
    """One cleaned current record per user id (11 columns)."""
    return clean_users(latest_users(users))


def dim_users_history(users: DataFrame) -> DataFrame:
    """Every dated version of each user, cleaned, with the period in which it held (13 columns).

    Rows of one id and time are one version. Undated rows only count for an id without a dated one.
    A version ends where the next one begins; the latest has no end and equals the user's row in ``dim_users``.
    """
    versions = first_per_group(users, ["id", "created_at"], sort_order(ascending=USER_TIEBREAK))
    following = F.lead(F.struct("created_at")).over(Window.partitionBy("id").orderBy(F.asc_nulls_first("created_at")))
    kept = versions.withColumn("next", following).where("created_at IS NOT NULL OR next IS NULL")
    return clean_users(kept, "next").select(
        *DIM_USERS_COLUMNS[:-1],
        F.col("created_at_utc").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """One cleaned record per product id, NULL prices and costs as 0.0 (8 columns)."""
    return keep_one(products, "id", PRODUCT_TIEBREAK).select(
        F.col("id").alias("product_id"),
        clean_text("name", "Unknown Product").alias("product_name"),
        clean_text("category", "Uncategorized").alias("category"),
        clean_text("brand", "Unknown").alias("brand"),
        clean_text("department", "Unknown").alias("department"),
        zero_if_null("retail_price", "double").alias("retail_price"),
        zero_if_null("cost", "double").alias("cost"),
        F.col("distribution_center_id"),
    )


def dim_distribution_centers(centers: DataFrame) -> DataFrame:
    """One cleaned record per distribution center (4 columns)."""
    return keep_one(centers, "id", CENTER_TIEBREAK).select(
        F.col("id").alias("distribution_center_id"),
        clean_text("name", "Unknown").alias("center_name"),
        F.col("latitude"),
        F.col("longitude"),
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """The winning raw version of each order id."""
    return keep_latest(orders, "order_id", "created_at", ORDER_TIEBREAK)


def clean_orders(latest: DataFrame, *more: str) -> DataFrame:
    """Fact columns of already deduplicated raw order rows, and the columns ``more`` as they are."""
    return latest.select(
        F.col("order_id"),
        F.col("user_id"),
        clean_code("status", "unknown").alias("order_status"),
        F.col("created_at").alias("created_at_utc"),
        F.col("created_at").cast("date").alias("order_date"),
        zero_if_null("num_of_item", "bigint").alias("num_of_item"),
        *more,
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """One current record per order id, cancelled and returned orders included (6 columns)."""
    return clean_orders(latest_orders(orders))


def latest_items(items: DataFrame) -> DataFrame:
    """The winning raw version of each order-item id, before any check of its order."""
    return keep_latest(items, "id", "created_at", ITEM_TIEBREAK)


def clean_items(latest: DataFrame, *more: str) -> DataFrame:
    """Fact columns of already deduplicated raw item rows, and the columns ``more`` as they are."""
    return latest.select(
        F.col("id").alias("order_item_id"),
        F.col("order_id"),
        F.col("user_id"),
        F.col("product_id"),
        F.col("inventory_item_id"),
        clean_code("status", "unknown").alias("item_status"),
        F.col("created_at").alias("created_at_utc"),
        zero_if_null("sale_price", "double").alias("sale_price"),
        F.lit(1).cast("bigint").alias("quantity"),
        zero_if_null("sale_price", "double").alias("line_revenue"),
        *more,
    )


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One current record per item whose latest version names an existing order (10 columns).

    ``orders`` is any DataFrame with an ``order_id`` column: the raw orders or
    the order fact, which hold the same set of ids.
    """
    return clean_items(keep_with_parent(latest_items(items), orders, "order_id"))


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest item versions whose order_id is NULL or names no order: what the item fact drops."""
    return orphans(latest_items(items), orders, "order_id").select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "status",
        F.col("created_at").alias("created_at_utc"),
        "sale_price",
    )


_MART_TABLES = ("dim_users", "dim_products", "dim_distribution_centers", "fact_orders", "fact_order_items")


class Mart:
    """The five mart tables as lazy DataFrames.

    Each table may be given as a DataFrame or as a function that builds one;
    a function runs on first use only, so a query that reads two tables does
    not plan the other three.

    ``current_items`` are the item fact's rows before the check that their order
    exists. Where the fact is built rather than read, a join with the orders
    starts from them, as it drops items without an order anyway.
    """

    def __init__(self, dim_users=None, dim_products=None, dim_distribution_centers=None,
                 fact_orders=None, fact_order_items=None, current_items=None):
        self._tables = {
            "dim_users": dim_users,
            "dim_products": dim_products,
            "dim_distribution_centers": dim_distribution_centers,
            "fact_orders": fact_orders,
            "fact_order_items": fact_order_items,
            "current_items": current_items,
        }

    def _table(self, name: str) -> DataFrame:
        table = self._tables[name]
        if table is not None and not isinstance(table, DataFrame):
            table = table()
            self._tables[name] = table
        return table

    dim_users = property(lambda self: self._table("dim_users"))
    dim_products = property(lambda self: self._table("dim_products"))
    dim_distribution_centers = property(lambda self: self._table("dim_distribution_centers"))
    fact_orders = property(lambda self: self._table("fact_orders"))
    fact_order_items = property(lambda self: self._table("fact_order_items"))

    @property
    def items_to_join(self) -> DataFrame:
        """The items for an inner join with the orders."""
        return self.fact_order_items if self._tables["current_items"] is None else self._table("current_items")

    def replace(self, **changes) -> "Mart":
        """A copy with some tables replaced."""
        parts = dict(self._tables)
        if "fact_order_items" in changes:
            parts["current_items"] = None
        parts.update(changes)
        return Mart(**parts)


def build_mart(exports) -> Mart:
    """Build all five models from an ``Exports`` folder without writing anything."""
    mart = Mart(
        dim_users=lambda: dim_users(exports.typed("users")),
        dim_products=lambda: dim_products(exports.typed("products")),
        dim_distribution_centers=lambda: dim_distribution_centers(exports.typed("distribution_centers")),
        fact_orders=lambda: fact_orders(exports.typed("orders")),
        fact_order_items=lambda: fact_order_items(exports.typed("order_items"), mart.fact_orders),
        current_items=lambda: clean_items(latest_items(exports.typed("order_items"))),
    )
    return mart
