"""Sales breakdowns built on the sold lines.

Every breakdown starts from the sold lines (see ``tallyhouse.plans.sales``)
and, where it groups by an attribute of a large dimension (the buyer's
country or channel), first collapses the lines to one row per order so the
dimension join moves orders, not lines. Distinct order counts at a grain that
contains the order are plain row counts, because each order has one date and
one buyer. Revenue is summed as exact decimals and returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import as_money, money_sum, sum_money
from tallyhouse.operators import first_per_group, join_dimension
from tallyhouse.plans.models import Mart
from tallyhouse.plans.sales import (
    category_totals,
    daily_commerce_metrics,
    day_totals,
    dated,
    order_category_totals,
    order_totals,
    sold_lines,
    with_product,
)


def _per_order(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines collapsed to one row per order (with ``keys``): units and exact revenue."""
    return lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("units"), sum_money("line_revenue").alias("revenue")
    )


def _with_buyer(per_order: DataFrame, mart: Mart, attribute: str) -> DataFrame:
    users = mart.dim_users.select("user_id", attribute)
    return per_order.join(users, on="user_id", how="left")


def sold_lines_without_product(mart: Mart) -> DataFrame:
    """Sold products missing from the product dimension, with their lines, revenue and date span."""
    lines = sold_lines(mart).join(mart.dim_products.select("product_id"), on="product_id", how="left_anti")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("line_revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def daily_revenue_by_distribution_center(mart: Mart) -> DataFrame:
    """Per day and the product's distribution center: units, orders and revenue, with the center's name."""
    lines = dated(with_product(sold_lines(mart), mart, "distribution_center_id"))
    totals = lines.groupBy("order_date", "distribution_center_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.count_distinct("order_id").alias("order_volume"),
        money_sum("line_revenue").alias("revenue"),
    )
    centers = mart.dim_distribution_centers.select("distribution_center_id", "center_name")
    named = join_dimension(totals, centers, "distribution_center_id", "left")
    return named.select(
        "order_date", "distribution_center_id", "center_name", "units_sold", "order_volume", "revenue"
    )


def _by_buyer_attribute(mart: Mart, period: str, attribute: str) -> DataFrame:
    lines = dated(sold_lines(mart))
    if period == "month":
        lines = lines.withColumn("month", F.trunc("order_date", "month"))
    per_order = _per_order(lines, period, "user_id")
    return (
        _with_buyer(per_order, mart, attribute)
        .groupBy(period, attribute)
        .agg(
            F.count(F.lit(1)).alias("order_volume"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def daily_revenue_by_traffic_source(mart: Mart) -> DataFrame:
    """Per day and the buyer's acquisition channel: orders, buyers and revenue."""
    return _by_buyer_attribute(mart, "order_date", "traffic_source")


def monthly_revenue_by_country(mart: Mart) -> DataFrame:
    """Per calendar month and the buyer's country: orders, buyers and revenue."""
    return _by_buyer_attribute(mart, "month", "country")


def daily_revenue_by_department(mart: Mart) -> DataFrame:
    """Per day and product department: units, orders and revenue."""
    lines = dated(with_product(sold_lines(mart), mart, "department"))
    return lines.groupBy("order_date", "department").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.count_distinct("order_id").alias("order_volume"),
        money_sum("line_revenue").alias("revenue"),
    )


def monthly_category_revenue(mart: Mart) -> DataFrame:
    """Per calendar month and category: orders, units and revenue."""
    per_order = order_category_totals(mart).withColumn("month", F.trunc("order_date", "month"))
    return per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("order_volume"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def order_status_daily_counts(mart: Mart) -> DataFrame:
    """Per order day (NULL as its own day) and status: current orders, cancelled ones included."""
    return mart.fact_orders.groupBy("order_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def item_status_mix_by_category(mart: Mart) -> DataFrame:
    """Per category, over all current items: items, returned, cancelled and the return rate."""
    items = with_product(mart.fact_order_items.select("product_id", "item_status"), mart, "category")
    status = F.col("item_status")
    return (
        items.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(status == "returned").alias("returned"),
            F.count_if(status.isin("cancelled", "canceled")).alias("cancelled"),
        )
        .withColumn("return_rate", F.col("returned").cast("double") / F.col("items").cast("double"))
    )


def declared_vs_actual_item_count(mart: Mart) -> DataFrame:
    """Orders whose declared item count differs from their items in the item fact (any status)."""
    actual = mart.fact_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("actual"))
    joined = mart.fact_orders.select("order_id", "order_status", F.col("num_of_item").alias("declared")).join(
        actual, on="order_id", how="left"
    )
    return joined.select(
        "order_id", "order_status", "declared", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual")
    ).where(F.col("declared") != F.col("actual"))


def top_products_by_revenue(mart: Mart, n: int = 10) -> DataFrame:
    """The ``n`` products with the most sold-line revenue; ties by product_id, rank 1-based."""
    totals = sold_lines(mart).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_sold"), sum_money("line_revenue").alias("exact_revenue")
    )
    order = [F.col("exact_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = totals.orderBy(*order).limit(n)
    names = mart.dim_products.select("product_id", "product_name")
    named = join_dimension(top, names, "product_id", "left")
    # At most n rows remain, so one ordered window over them is cheap.
    ranked = named.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "product_id", "product_name", "units_sold", F.col("exact_revenue").cast("double").alias("revenue")
    ).orderBy("rank")


def category_revenue_share(mart: Mart) -> DataFrame:
    """Each day-and-category row of the daily metrics with its share of the day's revenue."""
    metrics = daily_commerce_metrics(mart)
    share = F.when(F.col("daily_revenue") == 0, F.lit(None)).otherwise(
        F.col("category_revenue") / F.col("daily_revenue")
    )
    return metrics.select(
        "order_date", "category", "category_revenue", "daily_revenue", share.alias("revenue_share")
    )


def running_revenue_to_date(mart: Mart) -> DataFrame:
    """Daily revenue and order volume with running totals from the first sales day.

    The window runs over one row per calendar day, a count bounded by the time
    span and not by the data volume, so it can be ordered in one task.
    """
    days = day_totals(order_totals(mart))
    to_date = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "order_date",
        "daily_order_volume",
        F.col("daily_revenue").cast("double").alias("daily_revenue"),
        F.sum("daily_order_volume").over(to_date).cast("bigint").alias("cumulative_order_volume"),
        F.sum("daily_revenue").over(to_date).cast("double").alias("cumulative_revenue"),
    ).orderBy("order_date")


def daily_category_rollup(mart: Mart) -> DataFrame:
    """Sold-line totals per day and category, per day, and in total, tagged by level.

    Only the category rows of each day are rolled up, not the orders.
    """
    rolled = category_totals(order_category_totals(mart)).rollup("order_date", "category").agg(
        F.grouping_id().alias("gid"),
        F.when(F.grouping_id() == 0, F.sum("category_order_volume")).otherwise(F.sum("day_orders")).alias("order_volume"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("category_revenue").cast("double").alias("revenue"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("day_category"))
        .when(F.col("gid") == 1, F.lit("day"))
        .otherwise(F.lit("total"))
    )
    return rolled.where(F.col("gid").isin(0, 1, 3)).select(
        level.alias("level"), "order_date", "category", "order_volume", "units_sold", "revenue"
    )


def customer_lifetime_revenue(mart: Mart) -> DataFrame:
    """Per buyer with a dated sold line: orders, units, revenue, first and last order day, profile."""
    per_order = _per_order(dated(sold_lines(mart)), "user_id", "order_date")
    buyers = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    profile = mart.dim_users.select("user_id", "country", "traffic_source")
    return buyers.join(profile, on="user_id", how="left").select(
        "user_id", "country", "traffic_source", "orders", "units_sold", "revenue",
        "first_order_date", "last_order_date",
    )



def new_vs_returning_buyers(mart: Mart) -> DataFrame:
    """Per order day: buyers with a sold line, those buying for the first time, and returning ones.

    A buyer's first day is the earliest order day among all their dated sold
    lines; NULL buyers are not counted. Lines are first reduced to one row per
    (buyer, day), so the window over each buyer holds at most one row per
    calendar day however many orders the buyer places.
    """
    buyer_days = (
        dated(sold_lines(mart)).where(F.col("user_id").isNotNull()).select("user_id", "order_date").distinct()
    )
    first_day = F.min("order_date").over(Window.partitionBy("user_id"))
    flagged = buyer_days.withColumn("is_new", F.col("order_date") == first_day)
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("is_new").alias("new_buyers"),
        F.count_if(~F.col("is_new")).alias("returning_buyers"),
    )


def monthly_top_categories(mart: Mart) -> DataFrame:
    """Per calendar month, the category with the highest sold-line revenue.

    Ties go to the smallest category in code-point order, NULL (missing
    products) last; months are ranked on exact revenue.
    """
    per_order = order_category_totals(mart).withColumn("month", F.trunc("order_date", "month"))
    totals = per_order.groupBy("month", "category").agg(
        F.sum("units").alias("units_sold"), F.sum("revenue").alias("exact_revenue")
    )
    top = first_per_group(
        totals, "month", [F.col("exact_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    )
    return top.select("month", "category", "units_sold", F.col("exact_revenue").cast("double").alias("revenue"))


def buyer_repeat_rate(mart: Mart) -> DataFrame:
    """Per signup month: buyers with a dated sold line, those buying on two or more days, and the rate.

    The signup month is the month of the buyer's ``created_at_utc`` in the user
    dimension; buyers missing from it, or without a signup time, fall in the
    NULL month. NULL buyers are not counted.
    """
    buyer_days = (
        dated(sold_lines(mart)).where(F.col("user_id").isNotNull()).select("user_id", "order_date").distinct()
    )
    per_buyer = buyer_days.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"))
    signups = mart.dim_users.select("user_id", F.trunc("created_at_utc", "month").alias("signup_month"))
    joined = per_buyer.join(signups, on="user_id", how="left")
    return joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("days") >= 2).alias("repeat_buyers"),
        (F.count_if(F.col("days") >= 2) / F.count(F.lit(1))).cast("double").alias("repeat_rate"),
    )


def brand_gross_margin(mart: Mart) -> DataFrame:
    """Per brand (NULL for missing products): units, revenue, product cost and gross margin of sold lines.

    Lines are added up per product before the product lookup. ``units_without_cost``
    counts the lines whose cost is 0 or unknown, which make a margin look too high.
    """
    per_product = sold_lines(mart).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), sum_money("line_revenue").alias("revenue")
    )
    cost = F.coalesce(as_money("cost"), F.lit(0))
    totals = with_product(per_product, mart, "brand", "cost").groupBy("brand").agg(
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum(cost * F.col("units")).cast("double").alias("cost"),
        F.sum(F.when(cost == 0, F.col("units")).otherwise(0)).alias("units_without_cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return totals.select(
        "brand", "units_sold", "revenue", "cost", margin.alias("gross_margin"),
        F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_rate"), "units_without_cost",
    )
