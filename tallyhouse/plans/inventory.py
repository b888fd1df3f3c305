"""Stock on hand from the inventory export, and where it disagrees with the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import clean_text, money_sum
from tallyhouse.plans.models import Mart
from tallyhouse.plans.sales import active_orders, sold_order_items


def inventory_on_hand_by_center(inventory: DataFrame) -> DataFrame:
    """Unsold stock per distribution center and cleaned category: units and their cost.

    Repeated rows of the export are exact copies that share an id, so rows are
    counted once per distinct (id and the columns used). The unsold filter is
    applied first and reaches the Parquet scan.
    """
    unsold = (
        inventory.where(F.col("sold_at").isNull())
        .select(
            "id",
            F.col("product_distribution_center_id").alias("distribution_center_id"),
            clean_text("product_category", "Uncategorized").alias("category"),
            "cost",
        )
        .distinct()
    )
    return unsold.groupBy("distribution_center_id", "category").agg(
        F.count(F.lit(1)).alias("units_on_hand"),
        money_sum("cost").alias("stock_cost"),
    )


def daily_stock_levels(inventory: DataFrame) -> DataFrame:
    """Per distribution center and day with a movement: units received, units sold and units left.

    The running total orders one row per center and day, so its size follows the
    calendar and not the number of units.
    """
    units = inventory.select(
        "id",
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        F.col("created_at").cast("date").alias("received_on"),
        F.col("sold_at").cast("date").alias("sold_on"),
    ).dropDuplicates(["id"])
    move = lambda day, received, sold: F.struct(
        F.col(day).alias("stock_date"), F.lit(received).alias("received"), F.lit(sold).alias("sold")
    )
    moves = units.select("distribution_center_id", F.inline(F.array(move("received_on", 1, 0), move("sold_on", 0, 1))))
    days = moves.where(F.col("stock_date").isNotNull()).groupBy("distribution_center_id", "stock_date").agg(
        F.sum("received").alias("received"), F.sum("sold").alias("sold")
    )
    so_far = Window.partitionBy("distribution_center_id").orderBy("stock_date")
    return days.withColumn("on_hand", F.sum(F.col("received") - F.col("sold")).over(so_far))


def stock_sales_mismatches(mart: Mart, inventory: DataFrame) -> DataFrame:
    """One row per stock unit and problem, with the sold lines that name the unit and their revenue.

    ``no sale``: marked sold, but no sold line names it. ``still in stock``: a sold line names it, but it
    is not marked sold. ``sold twice``: several sold lines name it, whether or not the export lists it.
    Both sides are reduced to one row per unit before they meet.
    """
    sold = (
        sold_order_items(mart.items_to_join)
        .where("inventory_item_id IS NOT NULL")
        .join(active_orders(mart.fact_orders).select("order_id"), "order_id")
        .groupBy("inventory_item_id")
        .agg(F.count(F.lit(1)).alias("sold_lines"), money_sum("line_revenue").alias("revenue"))
    )
    units = inventory.groupBy(F.col("id").alias("inventory_item_id")).agg(F.max("sold_at").isNotNull().alias("marked_sold"))
    problems = F.array_compact(F.array(
        F.when(F.col("marked_sold") & F.col("sold_lines").isNull(), "no sale"),
        F.when(~F.col("marked_sold") & F.col("sold_lines").isNotNull(), "still in stock"),
        F.when(F.col("sold_lines") > 1, "sold twice"),
    ))
    return units.join(sold, "inventory_item_id", "full").select(
        "inventory_item_id",
        F.explode(problems).alias("problem"),
        F.coalesce("sold_lines", F.lit(0)).alias("sold_lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
