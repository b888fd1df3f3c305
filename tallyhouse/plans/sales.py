"""Sold lines and the daily sales metrics built on them.

A *sold line* is an order item whose own status is not cancelled, canceled or
returned, joined to its order when the order is not cancelled or canceled.
Every other status counts, ``unknown`` included. Lines are dated by their
order, never by the item's own timestamp, and each line carries its product's
category (NULL when the product is missing, which is different from the
``Uncategorized`` category of a product with a blank one).

The three daily metrics leave out lines whose order has no date:

* ``daily_commerce_metrics``: per day and category, distinct orders, units
  (lines) and revenue, with the day's totals repeated on each row.
* ``daily_summary_metrics``: per day, distinct orders and revenue.
* ``daily_top_category``: per day, the category with the highest revenue.

All metrics start from one pre-aggregate at the grain (day, category, order).
Its grouping keys contain ``order_id``, the key the lines were joined on, so it
needs no shuffle of its own; every later aggregate moves only partial sums.
Day totals are added up from the category rows: each order is marked in one of
its categories, so that the marks of a day count its orders.
Revenue is summed as exact decimals, so totals and top-category ties do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_money
from tallyhouse.operators import first_per_group, join_dimension
from tallyhouse.plans.models import Mart

CANCELLED_STATUSES = ["cancelled", "canceled"]
UNSOLD_ITEM_STATUSES = ["cancelled", "canceled", "returned"]

DAILY_COMMERCE_COLUMNS = [
    "order_date", "category", "category_order_volume", "units_sold",
    "category_revenue", "daily_order_volume", "daily_revenue",
]


def active_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders whose cleaned status is neither ``cancelled`` nor ``canceled``."""
    return fact_orders.where(~F.col("order_status").isin(*CANCELLED_STATUSES))


def sold_order_items(fact_order_items: DataFrame) -> DataFrame:
    """Items whose cleaned status is none of ``cancelled``, ``canceled``, ``returned``."""
    return fact_order_items.where(~F.col("item_status").isin(*UNSOLD_ITEM_STATUSES))


def sold_lines(mart: Mart) -> DataFrame:
    """Sold items joined to their active order: the order's buyer and date, the item's product and revenue."""
    items = sold_order_items(mart.items_to_join).select(
        "order_item_id", "order_id", "product_id", "line_revenue"
    )
    orders = active_orders(mart.fact_orders).select("order_id", "user_id", "order_date")
    return items.join(orders, on="order_id", how="inner")


def with_product(lines: DataFrame, mart: Mart, *attributes: str) -> DataFrame:
    """Add product attributes by ``product_id``; NULL when the product is missing."""
    products = mart.dim_products.select("product_id", *attributes)
    return join_dimension(lines, products, "product_id", "left")


def sales_lines(mart: Mart) -> DataFrame:
    """Every sold line with its order date (NULL kept), buyer and product category."""
    return with_product(sold_lines(mart), mart, "category").select(
        "order_item_id", "order_id", "user_id", "order_date", "product_id", "category", "line_revenue"
    )


def dated(lines: DataFrame) -> DataFrame:
    """Lines whose order has a date; the others cannot be placed on any day."""
    return lines.where(F.col("order_date").isNotNull())


def order_category_totals(mart: Mart) -> DataFrame:
    """Dated sold lines pre-aggregated to (order_date, category, order_id): units and exact revenue."""
    return (
        dated(sales_lines(mart))
        .groupBy("order_date", "category", "order_id")
        .agg(F.count(F.lit(1)).alias("units"), sum_money("line_revenue").alias("revenue"))
    )


def order_totals(mart: Mart) -> DataFrame:
    """Dated sold lines pre-aggregated to (order_date, order_id), without the product lookup.

    The lookup is a left join on a unique key, so it neither adds nor drops
    lines; day-level figures do not need it.
    """
    return (
        dated(sold_lines(mart))
        .groupBy("order_date", "order_id")
        .agg(F.count(F.lit(1)).alias("units"), sum_money("line_revenue").alias("revenue"))
    )


def category_totals(per_order: DataFrame) -> DataFrame:
    """Per (order_date, category): distinct orders, units and exact revenue.

    ``day_orders`` counts each order in the first of its categories only, so its
    sum over a day is the day's number of distinct orders.
    """
    place = F.row_number().over(Window.partitionBy("order_date", "order_id").orderBy("category"))
    return per_order.withColumn("place", place).groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("category_order_volume"),
        F.count_if(F.col("place") == 1).alias("day_orders"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").alias("category_revenue"),
    )


def day_totals(per_order: DataFrame) -> DataFrame:
    """Per order_date: distinct orders and exact revenue."""
    return per_order.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("daily_order_volume"),
        F.sum("revenue").alias("daily_revenue"),
    )


def daily_commerce_metrics(mart: Mart) -> DataFrame:
    """Per day and category: orders, units and revenue, the day's totals alongside.

    Sorted by order_date, then category revenue descending (category breaks ties).
    """
    day = Window.partitionBy("order_date")
    return category_totals(order_category_totals(mart)).select(
        "order_date",
        "category",
        "category_order_volume",
        "units_sold",
        F.col("category_revenue").cast("double").alias("category_revenue"),
        F.sum("day_orders").over(day).alias("daily_order_volume"),
        F.sum("category_revenue").over(day).cast("double").alias("daily_revenue"),
    ).orderBy(
        F.col("order_date").asc_nulls_last(),
        F.col("category_revenue").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
    )


def daily_summary_metrics(mart: Mart) -> DataFrame:
    """Per day with a sold line: distinct orders and revenue, sorted by day."""
    return (
        day_totals(order_totals(mart))
        .select(
            "order_date",
            "daily_order_volume",
            F.col("daily_revenue").cast("double").alias("daily_revenue"),
        )
        .orderBy(F.col("order_date").asc_nulls_last())
    )


def daily_top_category(mart: Mart) -> DataFrame:
    """Per day, the category with the highest revenue; ties go to the smallest category, NULL last."""
    totals = category_totals(order_category_totals(mart))
    top = first_per_group(
        totals,
        "order_date",
        [F.col("category_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()],
    )
    return top.select(
        "order_date", "category", F.col("category_revenue").cast("double").alias("category_revenue")
    )
